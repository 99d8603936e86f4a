from __future__ import annotations

import re

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from callsieve.llm.encoding import vocabulary_path
from callsieve.llm.jobs import PIECE_MODEL, read_corpus_table
from callsieve.sources.tables import create_small_df
from tests.builders import index_by_key
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    get_final_plan,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(700, 60)
QUESTION = generate_text(701, 15)
CLEAN_DOCS = {
    **{doc_id: generate_text(doc_id, 100) for doc_id in range(200)},
    200: f"{generate_text(200, 3000)} {PASSAGE}",
}

# Synthetic documents with made-up insults, duplicates, repeated passages and benchmark contamination.
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 100)} grobnak fizzwit"
    for doc_id in range(300, 340)
}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[1],
    401: CLEAN_DOCS[200] + " postscript",
    402: TOXIC_DOCS[300],
}
OVERLAPPING_DOCS = {
    500: f"{PASSAGE} {generate_text(500, 100)}",
    501: PASSAGE,
    502: f"{generate_text(502, 100)} {QUESTION}",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in [*CLEAN_DOCS, *TOXIC_DOCS]
        if doc_id % 4
    ]
    tables = {
        "documents": documents(
            spark,
            {**CLEAN_DOCS, **TOXIC_DOCS, **DUPLICATE_DOCS, **OVERLAPPING_DOCS}.items(),
        ),
        "labels": create_small_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_small_df(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_pipeline_removes_bad_content_and_preserves_clean_documents(spark, data_dir):
    rows_by_id = index_by_key(corpus_pipeline.run(spark, data_dir), "doc_id")
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == {
        **CLEAN_DOCS,
        500: generate_text(500, 100),
    }
    tokenizer = SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))
    assert all(
        tokenizer.decode(row.ids) == row.text and row.n_chars == len(row.text)
        for row in rows_by_id.values()
    )


def test_near_duplicate_removal_does_not_broadcast_probes(
    spark, data_dir, written_plans
):
    corpus_pipeline.remove_near_duplicates(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    assert set(
        re.findall(r"(\w+Join) \[open_bit.*, Inner", "".join(written_plans))
    ) == {"SortMergeJoin"}


def test_repeated_passage_removal_shuffles_text_once(spark, data_dir):
    deduped_df = corpus_pipeline.remove_repeated_passages(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    deduped_df.collect()
    assert re.search(r"ReusedExchange \[[^\]]*text#", get_final_plan(deduped_df))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    input_rows = make_edge_case_rows(long_words=20_000)
    input_df = with_conflicting_columns(
        documents(spark, input_rows).replace({"en": None, "web": None}),
        "n_removed_words",
    )
    result_df = stage(spark, input_df, data_dir)
    empty_result_df = stage(spark, input_df.filter("doc_id < 0"), data_dir)
    added_columns = ["ids", "n_tokens", "lossless"] if name == "sentencepiece" else []
    assert (
        result_df.columns == empty_result_df.columns == input_df.columns + added_columns
    )
    assert (
        result_df.dtypes[: len(input_df.columns)] == input_df.dtypes
        and empty_result_df.isEmpty()
    )
    result_rows = result_df.collect()
    assert len(result_rows) == len(input_rows) - (4 if name == "near_duplicates" else 0)
    assert_extra_columns_preserved(result_rows)
