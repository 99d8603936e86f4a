from __future__ import annotations

import re

import numpy as np
import pytest

from callsieve.llm import jobs
from callsieve.llm.quality_classifier import (
    Rule,
    RuleEnsemble,
    RuleTrainingConfig,
    fit_lasso_logistic,
    score_quality,
)
from callsieve.sources.tables import create_small_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    get_final_plan,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def text(doc_id):
    """Generate deliberately corrupted synthetic text. It is low quality only if it has both uppercase and digits."""
    content = generate_text(doc_id, 60) + " 0123456789" * 9 * (doc_id % 2)
    return content.upper() if doc_id % 4 > 1 else content


def fit(spark, labels, partitions=2):
    rows = [
        *make_edge_case_rows(long_words=100),
        *[(doc_id, text(doc_id)) for doc_id in range(300)],
    ]
    docs_df = with_conflicting_columns(documents(spark, rows, partitions))
    return RuleEnsemble.fit(
        docs_df,
        create_small_df(spark, labels, "doc_id long, label int"),
        RuleTrainingConfig(max_rows=250),
    )


LABELS = [(doc_id, int(doc_id % 4 != 3)) for doc_id in range(300)] + [
    (0, 1),
    (900, 0),
    (901, None),
    (None, 1),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, LABELS)


def test_learns_conjunction_with_few_rules(spark, model):
    rows = score_quality(
        documents(spark, [(doc_id, text(doc_id)) for doc_id in range(1000, 1100)]),
        model,
    ).collect()
    assert sum(row.predicted == (row.doc_id % 4 != 3) for row in rows) >= 98
    assert 0 < len(model.weights) < 20 and any(
        len(rule.conditions) > 1 for rule in model.weights
    )


def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    assert fit(spark, LABELS[::-1], partitions=5) == model


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert RuleEnsemble.load(spark, str(tmp_path / "model")) == model


def test_scores_edge_case_rows_without_udfs_or_joins(spark):
    rule = (
        Rule()
        .narrowed("n_words", ">", 0.0)
        .narrowed("n_words", ">", 1.0)
        .narrowed("upper_share", "<=", 0.0)
    )
    assert str(rule) == "n_words > 1.0D AND upper_share <= 0.0D"
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "score", "n_words"
    )
    scored_df = score_quality(docs_df, RuleEnsemble(-1.0, {rule: 3.0}))
    rows = scored_df.collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        matches_rule = len((row.text or "").encode().split()) > 1 and row.text.islower()
        assert (row.score, row.predicted) == (
            pytest.approx(1 / (1 + np.exp(1 - 3 * matches_rule))),
            matches_rule,
        )
    assert_extra_columns_preserved(rows)
    assert not re.search("Python|Join", get_final_plan(scored_df))


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 1), (2, 0)], 0.5)]
)
def test_fits_constant_model_when_no_split_is_possible(spark, labels, score):
    constant_model = fit(spark, labels)
    assert score_quality(
        documents(spark, [(1, None)]), constant_model
    ).first().score == pytest.approx(score)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    labels_df = create_small_df(spark, LABELS, "doc_id long, label int")
    assert score_quality(empty_df, RuleEnsemble.fit(empty_df, labels_df)).isEmpty()


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.random((500, 12)) < 0.5
    targets = (rng.random(500) < 0.1 + 0.8 * features[:, 0]).astype(float)
    intercept, weights = fit_lasso_logistic(
        features, targets, np.full(500, 1 / 500), penalty=0.02
    )
    residuals = 1 / (1 + np.exp(-intercept - features @ weights)) - targets
    gradient = residuals @ features / 500
    assert np.flatnonzero(weights).tolist() == [0]
    assert (residuals.mean(), gradient[0]) == pytest.approx(
        (0, -0.02), abs=1e-4
    ) and np.abs(gradient[1:]).max() < 0.02


def test_quality_scores_job_predicts_held_out_labels(spark, sample_dir):
    scored_df = jobs.quality_scores(spark, sample_dir).filter("held_out")
    rows = scored_df.join(
        jobs.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert sum(row.predicted == row.quality for row in rows) / len(rows) > 0.95
