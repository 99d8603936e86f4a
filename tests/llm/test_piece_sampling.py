from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from callsieve.llm import jobs
from callsieve.llm.encoding import vocabulary_path
from callsieve.llm.piece_lattice import PieceVocabulary, sample_long_string
from callsieve.llm.piece_sampling import decode_pieces, sample_pieces, segment
from callsieve.sources.tables import create_small_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

MODEL_FILE = vocabulary_path(jobs.PIECE_MODEL)
MODEL = SentencePieceProcessor(model_file=MODEL_FILE)


def enumerate_segmentations(text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if not MODEL.is_unknown(piece_id := MODEL.piece_to_id(text[:end])):
            yield from (
                (piece_id, *suffix_ids)
                for suffix_ids in enumerate_segmentations(text[end:])
            )


def assert_matches_expected_distribution(samples, text, vocabulary):
    segmentations = list(enumerate_segmentations("▁" + text.replace(" ", "▁")))
    observed_counts = Counter(map(tuple, samples))
    weights = np.exp([vocabulary.log_weights[list(ids)].sum() for ids in segmentations])
    expected_counts = len(samples) * weights / weights.sum()
    assert observed_counts.keys() <= set(segmentations) and len(observed_counts) > 5
    assert (
        np.abs([observed_counts[ids] for ids in segmentations] - expected_counts)
        < 5 * np.sqrt(expected_counts) + 2
    ).all()


@pytest.mark.parametrize(
    ("text", "alpha"), [("there", 0.0), ("unité a", 0.2), ("так  to", 0.5)]
)
def test_samples_match_exact_segmentation_distribution(text, alpha):
    vocabulary = PieceVocabulary(MODEL_FILE, alpha)
    num_samples = 40_000
    samples = segment(
        vocabulary,
        [text.encode()] * num_samples,
        np.arange(num_samples, dtype=np.uint64),
    )
    assert_matches_expected_distribution(samples.to_pylist(), text, vocabulary)


def test_chunked_sampling_matches_exact_distribution():
    vocabulary = PieceVocabulary(MODEL_FILE, alpha=0.1)
    samples = [
        sample_long_string(vocabulary, b" there", seed, stretch_bytes=4)
        for seed in np.arange(3000, dtype=np.uint64)
    ]
    assert_matches_expected_distribution(samples, "there", vocabulary)


def test_long_strings_without_boundaries_round_trip_and_are_batch_independent():
    vocabulary = PieceVocabulary(MODEL_FILE, alpha=0.5)
    keys = np.arange(4, dtype=np.uint64)
    texts = [
        "x" * 100_000,
        "",
        f"a {'=' * 20_000} b {'─' * 2000}{' ' * 3000}c",
        "x" * 100_000,
    ]
    samples = segment(vocabulary, [text.encode() for text in texts], keys).to_pylist()
    assert list(map(MODEL.decode, samples)) == texts
    assert (
        segment(vocabulary, [texts[0].encode()], keys[:1]).to_pylist()
        == samples[:1]
        != samples[3:]
    )


def test_edge_case_rows_round_trip_in_spark_and_sentencepiece(spark):
    encoded_df = sample_pieces(
        with_conflicting_columns(
            documents(spark, make_edge_case_rows()), "ids", "Lossless"
        ),
        MODEL_FILE,
    )
    rows = decode_pieces(
        encoded_df.withColumnRenamed("text", "original"), MODEL_FILE
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert row.text == MODEL.decode(row.ids) == (row.original or "")
        assert row.lossless and row.n_tokens == len(row.ids)
    assert_extra_columns_preserved(rows)


def test_sampling_depends_on_seed_and_key_but_not_other_rows(spark):
    def sample_token_ids(rows, partitions, seed):
        encoded_df = sample_pieces(
            documents(spark, rows, partitions), MODEL_FILE, seed=seed
        )
        return dict(encoded_df.select("doc_id", "ids").collect())

    text = generate_text(1, 300)
    baseline = sample_token_ids(
        [(1, text), (2, text), *make_edge_case_rows(long_words=1000)],
        partitions=1,
        seed=0,
    )
    assert baseline[1] != baseline[2]
    assert (
        sample_token_ids([(2, text)], partitions=3, seed=0)[2]
        == baseline[2]
        != sample_token_ids([(2, text)], partitions=1, seed=1)[2]
    )


def test_decodes_edge_case_token_ids(spark):
    rows = [
        (None,),
        ([],),
        ([1, MODEL.piece_to_id("▁a"), None, 2],),
        ([MODEL.piece_to_id("<0xFF>")],),
    ]
    decoded_df = decode_pieces(
        create_small_df(spark, rows, "ids array<int>").coalesce(1), MODEL_FILE
    )
    assert [row.text for row in decoded_df.collect()] == ["", "", "a", "\ufffd"]


def test_sampled_pieces_job_is_lossless(spark, sample_dir):
    texts_by_id = dict(
        jobs.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert {
        row.doc_id: MODEL.decode(row.ids)
        for row in jobs.sampled_pieces(spark, sample_dir).collect()
    } == texts_by_id
