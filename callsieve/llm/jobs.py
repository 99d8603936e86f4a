"""Corpus jobs. Each applies one operator, with its production settings, to the full tables in a folder."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    avg,
    coalesce,
    col,
    crc32,
    format_string,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from callsieve.llm.decontamination import find_contamination
from callsieve.llm.encoding import TextEncoder, vocabulary_path
from callsieve.llm.piece_sampling import sample_pieces
from callsieve.llm.quality_classifier import RuleEnsemble, score_quality
from callsieve.llm.quality_rules import apply_quality_rules, build_language_references
from callsieve.llm.rows import labelled_sample
from callsieve.llm.simhash import near_duplicate_groups
from callsieve.llm.suffix_dedup import cut_repeated_passages
from callsieve.llm.token_counts import count_tokens, read_token_files
from callsieve.llm.token_store import TokenStore
from callsieve.llm.toxicity import ToxicityModel, ToxicityTrainingConfig, score_toxicity
from callsieve.llm.url_filter import filter_urls
from callsieve.sources.files import escape_glob
from callsieve.sources.scratch import new_scratch_path, scratch_table
from callsieve.sources.tables import create_small_df

# Crawl policy: (host, path, verdict) rules, and a domain blocklist that applies when no rule matches.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
BLOCKED_DOMAINS = tuple(
    f"{name}.example.{tld}"
    for name in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# End-of-document ids for token stores and flat files, respectively. Ordinary text never encodes to the latter.
END_ID = 2
END_OF_TEXT = 49407

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table.

    Text rows are large, so this also lowers the Arrow batch size unless the session already sets it.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return spark.read.parquet(
        escape_glob(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
    blocked_domains: Sequence[str] = BLOCKED_DOMAINS,
) -> DataFrame:
    """Allow or block each page by its URL, and report the matching rule."""
    verdicts = filter_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"),
        create_small_df(spark, rules, "host string, path string, verdict string"),
        create_small_df(
            spark, [(domain,) for domain in blocked_domains], "host string"
        ),
    )
    return verdicts.drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document using the base quality rules and its divergence from the language reference."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdicts = apply_quality_rules(documents, build_language_references(documents))
    return verdicts.select(
        "doc_id", *count_cols, "base_failed", "kept", "char_distance", "word_distance"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels in the ``held_out`` fold (1 of 4) are excluded from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        documents,
        train_toxicity_model(documents, read_corpus_table(spark, data_dir, "labels")),
    )
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model with the documents labelled ``toxic`` as positives and all documents as unlabelled examples.

    The other labels are used only to estimate the class prior. Labels are deduplicated by text, so duplicates
    neither bias the prior nor dominate the training sample.
    """
    train_labels = labels.filter(~_is_toxicity_holdout()).select(
        "doc_id", col("toxic").alias("label")
    )
    train_labels = scratch_table(_deduplicate_labels(documents, train_labels))
    prior = train_labels.agg(avg("label")).first()[0] or 0.0
    positives = labelled_sample(
        documents, train_labels.filter("label = 1"), config.max_examples
    )
    return ToxicityModel.fit(positives, documents, prior, config)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the tokenized corpus to ``folder``, then read it back to get each document's offset and checksum."""
    encoder = TextEncoder(vocabulary_path(WORD_TOKENIZER, tokenizer_dir))
    store = TokenStore(spark, folder or new_scratch_path(spark))
    stored = store.write(
        read_corpus_table(spark, data_dir, "documents"), encoder, END_ID
    ).read()
    return stored.select(
        "doc_id",
        "start",
        "n_tokens",
        arrow_udf(_checksums, "long")("ids").alias("ids_crc32"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence, and report what was removed."""
    deduplicated = cut_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("has_repeats", col("n_removed_words") > 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality. Labels in the ``held_out`` fold (1 of 5) are excluded from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _fold_id(5) == 0
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    model = RuleEnsemble.fit(
        documents, train_labels.select("doc_id", col("quality").alias("label"))
    )
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", "predicted")


def sampled_pieces(
    spark: SparkSession, data_dir: str, seed: int = 0, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document, and verify that it decodes to the original text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return sample_pieces(
        documents, vocabulary_path(PIECE_MODEL, tokenizer_dir), seed=seed
    ).drop("text")


def flat_file_token_counts(
    spark: SparkSession,
    folder: str,
    separator_id: int = END_OF_TEXT,
    id_type: str = "<u2",
) -> DataFrame:
    """Find the offset and length of each document in a folder of flat token files."""
    return count_tokens(read_token_files(spark, folder), separator_id, id_type)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap with benchmark items, and hash the matching item ids."""
    contamination = find_contamination(
        *[
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        ]
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _deduplicate_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate ``labels (doc_id, label)`` by text, keeping the highest label. Unmatched rows are grouped by id."""
    hashed = labels.join(
        documents.select("doc_id", xxhash64("text").alias("text_hash")),
        "doc_id",
        "left",
    )
    grouped = hashed.groupBy(coalesce("text_hash", xxhash64("doc_id")))
    return grouped.agg(F.max(struct("label", "doc_id")).alias("highest")).select(
        "highest.*"
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _is_toxicity_holdout() -> Column:
    return _fold_id(4) == 2


def _checksums(ids: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of ids, serialized as little-endian 32-bit integers."""
    values = ids.values.to_numpy().astype("<i4", copy=False)
    return pa.array(
        [
            zlib.crc32(values[start:end])
            for start, end in pairwise(ids.offsets.to_pylist())
        ],
        pa.int64(),
    )
