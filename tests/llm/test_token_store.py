from __future__ import annotations

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from callsieve.llm import jobs
from callsieve.llm.encoding import TextEncoder, vocabulary_path
from callsieve.llm.token_store import StorageLayout, TokenStore
from tests.builders import CLUSTER_LIKE_CONF, settings
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_final_plan,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

WORD_TOKENIZER_PATH = vocabulary_path(jobs.WORD_TOKENIZER)
ROWS = [
    *make_edge_case_rows(long_words=50_000),
    *[(doc_id, generate_text(doc_id, 150)) for doc_id in range(400, 0, -1)],
]


def generate_boundary_case_texts():
    """Generate synthetic texts from fragments that could cause incorrect token boundaries."""
    fragments = [*"  \n\n\t\r\x1c\x85\xa0\u2003\u0301.,'!<|>_1éÉÿß×İΣ語"]
    fragments += ["'s", "'ll", "ab", "The", " word", "<|endoftext|>"]
    rng = random.Random(6)
    return [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(rng.choices(fragments, k=30)) for _ in range(1500)
    ]


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, "byte_bpe_50k.json"])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_per_word_encoding_matches_full_text_encoding(name, specials_as_text):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    texts = generate_boundary_case_texts()
    tokenizer.encode_special_tokens = specials_as_text
    encoder = TextEncoder(vocabulary_path(name), specials_as_text, cache_bytes=30_000)
    for batch in [
        [""],
        *[texts[start : start + 20] for start in range(0, len(texts), 20)],
    ]:
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in batch
        ]
        assert (
            encoder.encode([text.encode() for text in batch], 2).to_pylist() == expected
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    expected = tokenizer.encode("one, two.\nthree").ids
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    assert TextEncoder(tmp_path / "tokenizer.json").encode(
        [b"one, two.\nthree"], 2
    ).to_pylist() == [[*expected, 2]]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(spark, request, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens")
    layout = StorageLayout(request.param, row_group_bytes=20_000, page_rows=4)
    with settings(spark, CLUSTER_LIKE_CONF):
        store = TokenStore(spark, str(store_dir))
        store.write(
            with_conflicting_columns(documents(spark, ROWS), "ids"),
            TextEncoder(WORD_TOKENIZER_PATH),
            2,
            layout,
        )
    return store, sorted(store_dir.glob("documents/*.parquet")), request.param


def test_writes_all_rows_sorted_by_doc_id(written):
    store, files, _ = written
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER_PATH)
    rows = sorted(store.read().collect(), key=lambda row: row.start)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in ROWS
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(row.ids) for row in rows)
    )
    sorted_ids = [*sorted(doc_id for doc_id, _ in ROWS if doc_id), None, None]
    assert (
        [row.doc_id for row in rows]
        == pq.read_table(files)["doc_id"].to_pylist()
        == sorted_ids
    )


def test_parquet_files_use_configured_layout(written):
    _, files, encoding = written
    row_groups = [
        footer.row_group(n)
        for footer in map(pq.read_metadata, files)
        for n in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(files) > 1
    for row_group in row_groups:
        doc_ids = row_group.column(0)
        token_ids = row_group.column(4)
        assert (
            doc_ids.has_column_index
            and doc_ids.has_offset_index
            and token_ids.has_offset_index
        )
        assert "DELTA_BINARY_PACKED" in doc_ids.encodings
    largest_chunk = max(row_groups, key=lambda row_group: row_group.num_rows).column(4)
    assert {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
        encoding
    ] in largest_chunk.encodings


def test_supports_range_reads_predicate_pushdown_and_column_pruning(written):
    store, files, _ = written
    all_tokens = pq.read_table(files)["ids"].combine_chunks().flatten().to_pylist()
    for start, end in [
        (3, 7),
        (1000, 60_000),
        (len(all_tokens) - 1, len(all_tokens) + 9),
        (5, 5),
    ]:
        rows = sorted(store.read_range(start, end).collect(), key=lambda row: row.start)
        assert [token for row in rows for token in row.ids] == all_tokens[start:end]
    plan = get_final_plan(store.read().filter("doc_id = 7").drop("ids"))
    assert "EqualTo(doc_id,7)" in plan and "ids#" not in plan


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path)).write(
        documents(spark, []), TextEncoder(WORD_TOKENIZER_PATH), 2
    )
    assert store.read().isEmpty() and store.read_range(0, 10).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, [(1, "a")]), TextEncoder(WORD_TOKENIZER_PATH), 2)


def test_job_matches_reference_tokenizer_on_full_texts(spark, sample_dir):
    docs = sorted(
        jobs.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    encodings = Tokenizer.from_file(WORD_TOKENIZER_PATH).encode_batch(
        [text for _, text in docs], add_special_tokens=False
    )
    expected, start = [], 0
    for (doc_id, _), encoding in zip(docs, encodings):
        token_ids = np.array([*encoding.ids, 2], "<u4")
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        start += len(token_ids)
    assert_same_rows(jobs.stored_token_ids(spark, sample_dir).collect(), expected)
