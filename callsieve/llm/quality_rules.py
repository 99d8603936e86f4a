"""Quality rules that reject texts whose character or common-word distribution is atypical for their language.

Uses only built-in Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from callsieve.llm import text_statistics as stats
from callsieve.llm.rows import expand_struct_once, let, pack_rows, unpack_rows
from callsieve.sources.scratch import scratch_table

MAX_BROADCAST_BYTES = 16 * 2**20

_REPEAT_WINDOW = 5
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Performance tuning for word counting. These settings never affect the result.
_WORD_BUCKETS = 4096
_PREVIEWED_SHARE = 0.005
_CANDIDATES_PER_COMMON_WORD = 100
_MAX_CANDIDATE_BYTES = 100
_MAX_LISTED_LANGUAGES = 10_000


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a text.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` in repeated n-grams.
    Histograms are compared only for texts that reach ``min_chars_compared`` or ``min_words_compared``, since
    shorter texts are too noisy. Distances range from 0 for identical histograms to 1 for disjoint ones.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_chars_compared: int = 100
    min_words_compared: int = 50
    max_char_distance: float = 0.28
    max_word_distance: float = 0.25


def build_language_references(
    documents: DataFrame, common_words: int = 20, min_words: int = 1000
) -> DataFrame:
    """Compute ``char_shares``, ``common_words`` and ``word_shares`` per ``lang`` over all its documents.

    Words are not normalised, and frequency ties are broken alphabetically. The last entry of ``word_shares``
    covers all other words. Documents with a null language are grouped under ''. Languages with fewer than
    ``min_words`` words in total are omitted. If much of the corpus is low quality, use a trusted corpus instead.

    Most words are rare, so only likely candidates are counted individually and the rest by hash bucket. A bucket's
    count is an upper bound for each word in it, so a language's list is exact if its last common word is more
    frequent than its largest bucket. All other languages fall back to a full word count.
    """
    texts_df = documents.select(_language().alias("lang"), "text")
    counts_df = scratch_table(
        _count_words_and_characters(
            texts_df, _candidates(texts_df, _CANDIDATES_PER_COMMON_WORD * common_words)
        )
    )
    totals_df = (
        counts_df.groupBy("lang")
        .agg(
            F.sum("count").alias("words"),
            array(*map(F.sum, stats.CHARACTER_CLASSES)).alias("chars"),
            F.max(when(col("word").isNull(), col("count")).otherwise(0)).alias(
                "fullest_bucket"
            ),
        )
        .filter(col("words") >= min_words)
    )
    top_words_df = _top_words(counts_df.dropna(subset=["word"]), common_words)
    cutoff_count = coalesce(get("common.count", common_words - 1), lit(0))
    recount_df = totals_df.join(top_words_df, "lang", "left").filter(
        cutoff_count <= col("fullest_bucket")
    )
    if hashes := [
        lang_hash
        for (lang_hash,) in recount_df.select(xxhash64("lang")).head(
            _MAX_LISTED_LANGUAGES + 1
        )
    ]:
        needs_recount = (
            xxhash64("lang").isin(hashes)
            if len(hashes) <= _MAX_LISTED_LANGUAGES
            else lit(True)
        )
        top_words_df = top_words_df.filter(~needs_recount).union(
            _top_words(_word_counts(texts_df.filter(needs_recount)), common_words)
        )
    return scratch_table(
        totals_df.join(top_words_df, "lang").select(
            "lang",
            _normalize_counts(col("chars")).alias("char_shares"),
            col("common.word").alias("common_words"),
            _normalize_counts(
                _append_remainder(col("common.count"), col("words"))
            ).alias("word_shares"),
        )
    )


def apply_quality_rules(
    documents: DataFrame,
    references: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text counts, Jensen-Shannon distances from the language reference, and pass/fail flags.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line)
    and ``n_repeat_words`` (words in repeated 5-grams). ``base_failed`` flags a base rule violation. ``kept`` is
    true if the base rules pass and neither ``char_distance`` nor ``word_distance`` is too large.

    Null text is treated as empty and fails the base rules. A distance is null, and its check is skipped, if the
    text is too short or its language has no reference. Long texts are not truncated, duplicate rows are all
    evaluated, and empty input returns no rows. Input columns are preserved unless an output column has the same name.
    """
    references = references.select("lang", "char_shares", "common_words", "word_shares")
    size_bytes = (
        references.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    df = pack_rows(documents, lang=_language(), text=coalesce("text", lit("")))
    df = df.join(
        broadcast(references) if size_bytes <= MAX_BROADCAST_BYTES else references,
        "lang",
        "left",
    )
    metrics_df = df.select(
        "*",
        expand_struct_once(
            let(stats.split_words(col("text")), lambda words: _measure(words, limits))
        ),
    )

    n_words = col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    chars_failed = _exceeds_distance_limit(
        col("char_distance"),
        limits.max_char_distance,
        size("char_shares"),
        col("word_chars"),
    )
    words_failed = _exceeds_distance_limit(
        col("word_distance"), limits.max_word_distance, size("word_shares"), n_words
    )
    metrics = {name: col(name) for name in (*_COUNTS, "char_distance", "word_distance")}
    return unpack_rows(
        metrics_df,
        **metrics,
        base_failed=base_failed,
        kept=~(base_failed | chars_failed | words_failed),
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence between two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    divergence = stats.array_sum(
        zip_with(first, second, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    )
    return sqrt(F.abs(divergence))


def _candidates(texts_df: DataFrame, top_k: int) -> list[str]:
    """Estimate the ``top_k`` most frequent words from a sample of the texts."""
    counts_df = _word_counts(texts_df.sample(_PREVIEWED_SHARE, seed=0)).filter(
        octet_length("word") <= _MAX_CANDIDATE_BYTES
    )
    return (
        counts_df.orderBy(desc("count"), "word")
        .limit(top_k)
        .agg(collect_set("word"))
        .first()[0]
    )


def _count_words_and_characters(
    texts_df: DataFrame, candidates: list[str]
) -> DataFrame:
    """Count each candidate ``word`` per ``lang``. Other words are counted by hash bucket, with a null ``word``.

    Character counts get one column per class and are attributed to a text's first word to avoid double counting.
    """
    tokenized_df = texts_df.select(
        "lang", stats.split_words(col("text")).alias("words")
    )
    class_counts = dict(
        zip(
            stats.CHARACTER_CLASSES, stats.word_character_counts(concat_ws("", "words"))
        )
    )
    words_df = tokenized_df.withColumns(class_counts).select(
        "lang", *class_counts, posexplode_outer("words").alias("place", "word")
    )
    candidate = when(col("word").isin(candidates), col("word")).alias("word")
    bucket = pmod(F.hash("word"), lit(_WORD_BUCKETS)).alias("bucket")
    class_sums = [
        F.sum(when(col("place") == 0, col(name))).alias(name) for name in class_counts
    ]
    return words_df.groupBy("lang", candidate, bucket).agg(
        F.count("place").alias("count"), *class_sums
    )


def _word_counts(texts_df: DataFrame) -> DataFrame:
    words_df = texts_df.select(
        "lang", explode(stats.split_words(col("text"))).alias("word")
    )
    return words_df.groupBy("lang", "word").count()


def _top_words(counts_df: DataFrame, top_k: int) -> DataFrame:
    """Collect the ``top_k`` most frequent words per ``lang`` into ``common``, ordered by rank."""
    # Spark applies the limit in every task before the shuffle, so no task gets a language's whole vocabulary.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    return (
        counts_df.withColumn("rank", rank)
        .filter(col("rank") <= top_k)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "word", "count"))).alias("common"))
    )


def _measure(words: Column, limits: QualityThresholds) -> Column:
    text = col("text")
    has_reference = col("char_shares").isNotNull()
    word_shares = _normalize_counts(
        _append_remainder(
            stats.count_occurrences(col("common_words"), words), size(words)
        )
    )
    word_distance = jensen_shannon_distance(word_shares, col("word_shares"))

    def build_metrics(char_counts: Column) -> Column:
        n_words = size(words)
        word_chars = stats.array_sum(char_counts)
        counts = (
            n_words,
            word_chars,
            char_counts[stats.CHARACTER_CLASSES.index("symbol")],
            stats.count_duplicates(stats.non_blank_lines(text)),
            stats.count_repeated_words(words, _REPEAT_WINDOW),
        )
        char_distance = jensen_shannon_distance(
            _normalize_counts(char_counts), col("char_shares")
        )
        return struct(
            *[count.cast("long").alias(name) for name, count in zip(_COUNTS, counts)],
            when(
                has_reference & (word_chars >= limits.min_chars_compared), char_distance
            ).alias("char_distance"),
            when(
                has_reference & (n_words >= limits.min_words_compared), word_distance
            ).alias("word_distance"),
        )

    return let(stats.character_counts(words), build_metrics)


def _exceeds_distance_limit(
    distance: Column, limit: float, n_bins: Column, sample_size: Column
) -> Column:
    """Check whether a distance exceeds the limit after correcting for the expected sampling noise."""
    expected_divergence = try_divide(n_bins - 1, 8 * math.log(2) * sample_size)
    return coalesce(distance * distance - expected_divergence > limit**2, lit(False))


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts.cast("array<double>"),
        lambda values: concat(values, array(total - stats.array_sum(values))),
    )


def _normalize_counts(counts: Column) -> Column:
    def divide_by_total(values: Column) -> Column:
        return let(
            stats.array_sum(values),
            lambda total: transform(values, lambda count: try_divide(count, total)),
        )

    return let(counts, divide_by_total)


def _language() -> Column:
    return coalesce("lang", lit(""))
