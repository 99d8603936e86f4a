from __future__ import annotations

import random
import re

import pytest
import xxhash

from callsieve.llm import jobs
from callsieve.llm.suffix_dedup import SuffixArray, cut_repeated_passages
from tests.builders import index_by_key, settings
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    get_final_plan,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_dedup(rows, min_words):
    """Remove previously seen n-grams and return each row's ID, remaining text and removed word count."""

    def corpus_sort_key(row):
        doc_id, text = row
        return (
            doc_id is None,
            doc_id,
            (xxhash.xxh64_intdigest((text or "").encode(), 42) + 2**63) % 2**64,
        )

    seen, results = set(), {}
    for doc_id, text in sorted(set(map(tuple, rows)), key=corpus_sort_key):
        tokens = re.findall(r"(\S+)(\s*)", text or "", re.ASCII)
        words, removed_indices = [word for word, _ in tokens], set()
        for start in range(len(words) - min_words + 1):
            ngram_hash = hash(tuple(words[start : start + min_words]))
            removed_indices.update(
                range(start, start + min_words) if ngram_hash in seen else ()
            )
            seen.add(ngram_hash)
        remaining = "".join(
            word + space
            for i, (word, space) in enumerate(tokens)
            if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and re.match(r"\s*", text, re.ASCII)[0] + remaining,
            len(removed_indices),
        )
    return [results[tuple(row)] for row in rows]


def to_result_tuples(rows):
    return [(row.doc_id, row.text, row.n_removed_words) for row in rows]


@pytest.mark.parametrize(
    "search",
    [SuffixArray(9, 2, 10_000), SuffixArray(9, 2, 4), SuffixArray(8, 7, 2)],
    ids=str,
)
def test_matches_brute_force_with_small_vocabulary(spark, cluster_like, search):
    """With a three-word vocabulary, every suffix has many neighbours that match on only one side."""
    rng = random.Random(4)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(60))))
        for doc_id in range(120)
    ]
    rows += rows[:20]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual = cut_repeated_passages(documents(spark, rows), search).collect()
    assert_same_rows(
        to_result_tuples(actual), brute_force_dedup(rows, search.min_words)
    )
    assert sum(row.n_removed_words > 0 for row in actual) > 40


def test_keeps_first_occurrence_and_only_removes_repeats_of_at_least_50_words(spark):
    passage = generate_text(1, 50).split()
    short_passage = generate_text(2, 49)
    rows = [
        (doc_id, f" own{doc_id}\n{'  '.join(passage)} end{doc_id} {short_passage}")
        for doc_id in range(600)
    ]
    actual = index_by_key(cut_repeated_passages(documents(spark, rows)), "doc_id")
    assert actual.pop(0).text == rows[0][1]
    for doc_id, row in actual.items():
        assert (row.text, row.removed_spans) == (
            f" own{doc_id}\nend{doc_id} {short_passage}",
            [(1, 51)],
        )


def test_matches_brute_force_for_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (None, generate_text(901, 80)),
        (960, generate_text(900, 70_000)),
        (961, generate_text(5, 60)),
        (961, generate_text(5, 70)),
    ]
    actual = cut_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "N_removed_words")
    ).collect()
    assert_same_rows(to_result_tuples(actual), brute_force_dedup(rows, 50))
    assert_extra_columns_preserved(actual)


def test_seed_words_must_be_less_than_min_words():
    with pytest.raises(ValueError, match="seed_words"):
        SuffixArray(min_words=10)


def test_job_matches_brute_force_and_shuffles_texts_once(
    spark, sample_dir, cluster_like
):
    docs = (
        jobs.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = jobs.repeated_passages(spark, sample_dir)
    assert_same_rows(to_result_tuples(result_df.collect()), brute_force_dedup(docs, 50))
    assert re.search(r"ReusedExchange \[[^\]]*text#", get_final_plan(result_df))
