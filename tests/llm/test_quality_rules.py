from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, expr, length, lit

from callsieve.llm import jobs, quality_rules
from callsieve.llm.quality_rules import apply_quality_rules, build_language_references
from callsieve.llm.text_statistics import (
    WORD_PATTERN,
    character_counts,
    count_occurrences,
    count_repeated_words,
    word_character_counts,
    split_words,
)
from callsieve.sources.scratch import scratch_table
from callsieve.sources.tables import create_small_df
from tests.builders import index_by_key
from tests.costs import shuffled_bytes
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    RARE_WORDS,
    assert_extra_columns_preserved,
    documents,
    get_final_plan,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

CORPUS = [generate_text(seed, 200) for seed in range(30)]
BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_counts(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeats = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *counts, repeats, len(words) < 10 or 100 * repeats > 20 * len(words)


def distribution_distance(p_counts: Counter, q_counts: Counter) -> float:
    divergence = 0
    for key in p_counts | q_counts:
        p, q = p_counts[key] / p_counts.total(), q_counts[key] / q_counts.total()
        divergence += (
            sum(prob * math.log2(2 * prob / (p + q)) for prob in (p, q) if prob) / 2
        )
    return math.sqrt(divergence)


@pytest.fixture(scope="module")
def references(spark):
    return build_language_references(
        documents(spark, enumerate(CORPUS)), common_words=10
    )


def test_base_counts_match_python_counts_for_edge_cases(spark, references):
    input_rows = [
        *make_edge_case_rows(),
        (1, "a b c d e f\n \na b c d e f\n \na b c d e f\r\n<#>"),
        (2, "z z z z z z"),
        (3, "z " * 5),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(spark, input_rows), "kept", "N_WORDS"),
        references,
    )
    rows = result_df.collect()
    assert len(rows) == len(input_rows)
    for row in rows:
        assert tuple(row[name] for name in BASE_COLUMNS) == expected_base_counts(
            row.text
        )
        assert row.kept is not None and not (row.kept and row.base_failed)
    assert_extra_columns_preserved(rows)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))


def test_counts_repeated_words_with_three_word_vocabulary(spark):
    rng = random.Random(5)
    texts = [
        " ".join(rng.choices(["a", "b", "ab"], k=rng.randrange(40))) for _ in range(300)
    ]
    words_df = documents(spark, enumerate(texts)).select(
        "text", split_words(col("text")).alias("words")
    )
    for text, repeats in words_df.select(
        "text", count_repeated_words(col("words"), 5)
    ).collect():
        assert (
            repeats == expected_base_counts(text)[BASE_COLUMNS.index("n_repeat_words")]
        )


def test_truncated_hash_collisions_are_not_counted_as_repeats(spark, references):
    # With this many n-grams, about 20 pairs collide on the 33 hash bits used as the sort key.
    text = " ".join(map(str, [*range(600_000), *range(5)]))
    assert (
        apply_quality_rules(documents(spark, [(1, text)]), references)
        .first()
        .n_repeat_words
        == 10
    )


def test_references_and_documents_use_same_character_classes(spark):
    words_df = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        explode(split_words(col("text"))).alias("word")
    )
    rows = words_df.select(
        array(*word_character_counts(col("word"))), character_counts(array("word"))
    ).collect()
    assert rows and all(
        reference_counts == document_counts
        for reference_counts, document_counts in rows
    )


def test_rare_words_are_not_shuffled(spark, monkeypatch):
    # Each synthetic document contains the common words plus 200 words unique to it.
    rare_words = expr(
        "concat_ws(' ', transform(sequence(1, 200), place -> md5(concat(id, '-', place))))"
    )
    text = concat(lit(" ".join(COMMON_WORDS) + " "), rare_words).alias("text")
    docs_df = spark.range(2000, numPartitions=2).select(text, lit("en").alias("lang"))
    written_dfs = []
    monkeypatch.setattr(
        quality_rules,
        "scratch_table",
        lambda df: written_dfs.append(df) or scratch_table(df),
    )
    assert build_language_references(
        docs_df, common_words=10
    ).first().common_words == sorted(COMMON_WORDS)
    assert all(df.collect() for df in written_dfs)
    assert (
        0
        < sum(map(shuffled_bytes, written_dfs))
        < docs_df.agg(F.sum(length("text"))).first()[0] / 20
    )


@pytest.mark.parametrize(
    ("candidates", "max_listed"),
    [([], 1), (COMMON_WORDS[1:], 100), ([*COMMON_WORDS, *"bcdefghijk"], 100)],
)
def test_references_match_python_counts_regardless_of_candidates(
    spark, monkeypatch, candidates, max_listed
):
    """In the "tied" language, the word that wins the tie-break is not a candidate."""
    monkeypatch.setattr(quality_rules, "_candidates", lambda *_: candidates)
    monkeypatch.setattr(quality_rules, "_MAX_LISTED_LANGUAGES", max_listed)
    input_rows = [("en", text) for text in [*CORPUS, CORPUS[0], None, " "]]
    input_rows += [(lang, text) for lang in (None, "") for text in EDGE_CASE_TEXTS]
    input_rows += [
        ("tied", "k j i h g f e d c b a"),
        ("few", "of of the"),
        ("blank", None),
        ("blank", ""),
    ]
    expected = {}
    for lang, text in input_rows:
        for word in re.findall(WORD_PATTERN, text or ""):
            expected.setdefault(lang or "", Counter())[word] += 1

    docs_df = create_small_df(
        spark, input_rows, "lang string, text string"
    ).repartition(3)
    actual = index_by_key(
        build_language_references(docs_df, common_words=10, min_words=0), "lang"
    )
    assert actual.keys() == expected.keys()
    for lang, counts in expected.items():
        common_words = sorted(counts, key=lambda word: (-counts[word], word))[:10]
        bins = [counts[word] for word in common_words]
        assert actual[lang].common_words == common_words
        assert actual[lang].word_shares == [
            count / counts.total() for count in [*bins, counts.total() - sum(bins)]
        ]
        char_counts = (
            spark.range(1)
            .select(character_counts(lit(["".join(counts.elements())])))
            .first()[0]
        )
        assert actual[lang].char_shares == [
            count / sum(char_counts) for count in char_counts
        ]


def test_distances_match_jensen_shannon_definition(spark, references):
    def count_word_bins(text):
        return Counter(word if word in COMMON_WORDS else None for word in text.split())

    def count_char_bins(text):
        return Counter(
            "a" if char.islower() else char for char in "".join(text.split())
        )

    text, corpus_text = generate_text(99, 300) + " Q 77 ### ~", " ".join(CORPUS)
    row = apply_quality_rules(documents(spark, [(1, text)]), references).first()
    assert row.word_distance == pytest.approx(
        distribution_distance(count_word_bins(text), count_word_bins(corpus_text))
    )
    assert row.char_distance == pytest.approx(
        distribution_distance(count_char_bins(text), count_char_bins(corpus_text))
    )


def test_common_words_are_matched_literally(spark):
    targets = ["a.", "|", "\\E", "é", "a"]
    words = ["a.", "ab", "|", "|", "\\E", "a", "é", "aé", "a"]
    assert spark.range(1).select(count_occurrences(lit(targets), lit(words))).first()[
        0
    ] == [1, 2, 1, 1, 2]


def test_rejects_divergent_texts_unless_too_short_or_missing_reference(
    spark, references
):
    # Synthetic texts, deliberately corrupted.
    all_caps = generate_text(40, 200).upper()
    keywords = " ".join(RARE_WORDS[:200])
    texts = [
        generate_text(41, 200),
        generate_text(42, 50),
        all_caps,
        keywords,
        " ".join(RARE_WORDS[:12]).upper(),
        all_caps,
        all_caps,
    ]
    lang = expr("CASE doc_id WHEN 5 THEN 'xx' WHEN 6 THEN NULL ELSE lang END")
    rows = index_by_key(
        apply_quality_rules(
            documents(spark, enumerate(texts)).withColumn("lang", lang), references
        ),
        "doc_id",
    )
    assert [rows[doc_id].kept for doc_id in range(7)] == [
        True,
        True,
        False,
        False,
        True,
        True,
        True,
    ]
    assert {
        (rows[doc_id].char_distance, rows[doc_id].word_distance) for doc_id in (4, 5, 6)
    } == {(None, None)}


def test_handles_empty_input_and_insufficient_reference_data(spark):
    empty_df = documents(spark, [])
    assert apply_quality_rules(empty_df, build_language_references(empty_df)).isEmpty()
    assert build_language_references(
        documents(spark, [(1, None), (2, generate_text(1, 999))])
    ).isEmpty()


def test_job_counts_are_exact_and_verdicts_agree_with_labels(spark, sample_dir):
    docs_df, labels_df = (
        jobs.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    rows = (
        jobs.quality_verdicts(spark, sample_dir)
        .join(docs_df, "doc_id")
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert len(rows) == docs_df.count()
    assert all(
        tuple(row[name] for name in BASE_COLUMNS) == expected_base_counts(row.text)
        for row in rows
    )
    confusion = Counter((row.quality, row.kept) for row in rows if not row.base_failed)
    assert (
        confusion[1, True] > 50 * confusion[1, False]
        and confusion[0, False] > 5 * confusion[0, True]
    )
