from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, xxhash64

from callsieve.llm import bloom, jobs, toxicity
from callsieve.llm.toxicity import (
    TermMatrix,
    ToxicityModel,
    ToxicityTrainingConfig,
    drop_toxic,
    minimise_pu_risk,
    score_toxicity,
)
from callsieve.llm.words import LOWER_ALPHANUMERIC_TABLE, Words
from callsieve.sources.scratch import scratch_table
from callsieve.sources.tables import create_small_df
from tests.costs import shuffled_bytes
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic insults.
INSULTS = ["grobnak", "fizzwit", "snork", "blarghead"]
PREFIXED_INSULTS = [
    prefix + insult
    for prefix in ("ur", "ox", "ym", "eb", "ad", "iv")
    for insult in INSULTS
]
# Synthetic toxic text with 2,200 distinct words and one repeated insult.
LONG_TOXIC_TEXT = " ".join(
    [*[f"w{i:03x}" for i in range(2200)], *[PREFIXED_INSULTS[0]] * 40]
)
BAGGED_TRAINING = ToxicityTrainingConfig(bag_rows=200)


def text(number):
    """Generate a text that is toxic when `number` is a multiple of five."""
    return " ".join(
        [
            generate_text(number, 100),
            *random.Random(number).sample(INSULTS, 0 if number % 5 else 2),
        ]
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [
            *make_edge_case_rows(long_words=2000),
            *[(doc_id, text(doc_id)) for doc_id in range(500)],
        ],
    )


@pytest.fixture(scope="module")
def labels(spark):
    """Return partial labels that leave most toxic texts unlabelled."""
    rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)] + [
        (900, None),
        (None, 1),
        (-1, 1),
        (0, 1),
    ]
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(corpus, labels):
    return jobs.train_toxicity_model(
        with_conflicting_columns(corpus), labels, BAGGED_TRAINING
    )


def test_classifies_unseen_texts_when_most_positives_are_unlabelled(spark, model):
    rows = score_toxicity(
        documents(spark, [(doc_id, text(doc_id)) for doc_id in range(1000, 1100)]),
        model,
    ).collect()
    assert all(row.predicted == (row.doc_id % 5 == 0) for row in rows)


def test_model_is_independent_of_held_out_labels_and_partitioning(
    corpus, labels, model
):
    flipped_labels_df = labels.withColumn(
        "toxic", expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    )
    refit = jobs.train_toxicity_model(
        corpus.repartition(3), flipped_labels_df, BAGGED_TRAINING
    )
    assert (refit.bias, dict(zip(refit.terms, refit.weights))) == (
        model.bias,
        dict(zip(model.terms, model.weights)),
    )


def test_heavily_duplicated_long_toxic_text_does_not_mask_other_insults(spark):
    def make_text(doc_id):
        return " ".join(
            [
                generate_text(doc_id, 100),
                *random.Random(doc_id).sample(PREFIXED_INSULTS, 0 if doc_id % 5 else 3),
            ]
        )

    def train_model(copies):
        rows = [
            (doc_id, make_text(doc_id) if doc_id < 2000 else LONG_TOXIC_TEXT)
            for doc_id in range(2000 + copies)
        ]
        label_rows = [
            (doc_id, int(doc_id % 5 == 0 or doc_id >= 2000))
            for doc_id, _ in rows
            if doc_id % 1000 < 400
        ]
        return jobs.train_toxicity_model(
            documents(spark, rows),
            create_small_df(spark, label_rows, "doc_id long, toxic int"),
        )

    skewed_model = train_model(copies=1000)
    unseen_df = documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(5000, 5100)]
    )
    flagged_rows = (
        score_toxicity(unseen_df, skewed_model).filter("predicted = 1").collect()
    )
    assert sorted(row.doc_id for row in flagged_rows) == list(range(5000, 5100, 5))
    baseline = train_model(copies=4)
    assert (skewed_model.bias, dict(zip(skewed_model.terms, skewed_model.weights))) == (
        baseline.bias,
        dict(zip(baseline.terms, baseline.weights)),
    )


def test_unique_texts_are_not_shuffled(spark, monkeypatch):
    rows = [
        (doc_id, " ".join(map(text, range(doc_id, 10_000, 500))))
        for doc_id in range(500)
    ]
    docs_df = scratch_table(documents(spark, [*rows, *rows[:5] * 20]))
    collected_dfs = []
    to_arrow = type(docs_df).toArrow
    monkeypatch.setattr(
        type(docs_df), "toArrow", lambda df: collected_dfs.append(df) or to_arrow(df)
    )
    assert len(
        ToxicityModel.fit(
            docs_df.filter("doc_id < 100 AND doc_id % 5 = 0"), docs_df, 0.2
        ).terms
    )
    assert (
        0
        < sum(map(shuffled_bytes, collected_dfs))
        < sum(len(doc_text) for _, doc_text in rows) / 5
    )


@pytest.mark.parametrize("filter_bytes", [8, 64, bloom.MAX_FILTER_BYTES])
def test_each_distinct_text_is_summed_once_regardless_of_bloom_filter_size(
    corpus, monkeypatch, filter_bytes
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", filter_bytes)
    duplicated_df = corpus.union(corpus.filter("doc_id % 3 = 0")).select(
        xxhash64("text").alias("draw"), "text"
    )
    texts = {row.text for row in corpus.collect()}
    terms = np.unique(
        Words([doc.encode() for doc in texts if doc], LOWER_ALPHANUMERIC_TABLE).hashes
    ).view(np.int64)
    distinct_count, duplicate_filter = toxicity._distinct_count_and_duplicate_filter(
        duplicated_df
    )
    assert distinct_count == len(texts)
    sums = toxicity._sum_term_densities(duplicated_df, terms, duplicate_filter)
    assert (
        sums.tolist()
        == toxicity._sum_term_densities(duplicated_df.distinct(), terms).tolist()
    )


def test_model_includes_all_discriminative_terms(spark, corpus):
    toxic_df = documents(
        spark, [(doc_id, f"{LONG_TOXIC_TEXT} {doc_id}") for doc_id in range(2000, 2040)]
    )
    assert len(ToxicityModel.fit(toxic_df, corpus.union(toxic_df), 0.1).terms) >= len(
        set(LONG_TOXIC_TEXT.split())
    )


def test_save_and_load_preserves_scores(spark, corpus, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = ToxicityModel.load(spark, str(tmp_path / "model"))
    assert corpus.filter(
        loaded.score(col("text")) != model.score(col("text"))
    ).isEmpty()


def test_edge_case_rows_are_scored_and_retained(spark, model):
    input_rows = [
        *make_edge_case_rows(),
        (1, "GROBNAKS! " * 2000 + "Snork? " * 2000 + generate_text(1, 100_000)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, input_rows), "score", "predicted"
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    clean_rows = drop_toxic(docs_df, model).collect()
    assert len(scored_rows) == len(input_rows) == len(clean_rows) + 1
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) == (row.doc_id == 1)
        for row in scored_rows
    )
    assert_extra_columns_preserved(scored_rows + clean_rows)
    assert {row.score for row in clean_rows} == {"mine"}


def test_negative_class_risk_is_not_driven_below_zero():
    """Each positive example has a unique term, so the uncorrected PU risk would decrease without bound."""
    toxic = TermMatrix(20, 20, np.arange(20), np.arange(20), np.ones(20))
    unlabelled = TermMatrix(100, 20, np.arange(0), np.arange(0), np.ones(0))
    weights = minimise_pu_risk(
        toxic, unlabelled, 0.3, ToxicityTrainingConfig(penalty=0)
    )
    risk = (
        np.logaddexp(0, unlabelled.times(weights)).mean()
        - 0.3 * np.logaddexp(0, toxic.times(weights)).mean()
    )
    assert risk == pytest.approx(0, abs=0.02)


def test_scores_fall_back_to_prior_when_positives_or_corpus_are_empty(spark, corpus):
    for toxic_df, unlabelled_df in (
        (corpus.limit(0), corpus),
        (corpus.limit(5), corpus.limit(0)),
    ):
        scored_df = score_toxicity(
            documents(spark, [(1, text(5)), (2, None)]),
            ToxicityModel.fit(toxic_df, unlabelled_df, 0.2),
        )
        assert [row.score for row in scored_df.collect()] == pytest.approx([0.2, 0.2])


def test_fit_respects_max_examples(corpus):
    """A term must occur in at least two examples, so a single example yields an empty vocabulary."""
    toxic_df = corpus.filter("doc_id < 500 AND doc_id % 5 = 0")
    assert (
        len(
            ToxicityModel.fit(
                toxic_df, corpus, 0.2, ToxicityTrainingConfig(max_examples=1)
            ).terms
        )
        == 0
    )


def test_job_predicts_held_out_labels(spark, large_sample_dir):
    scored_df = jobs.toxicity_scores(spark, large_sample_dir).filter("held_out")
    rows = scored_df.join(
        jobs.read_corpus_table(spark, large_sample_dir, "labels"), "doc_id"
    ).collect()
    confusion = Counter((row.toxic, row.predicted) for row in rows)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.9
    )
