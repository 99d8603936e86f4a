from __future__ import annotations

import random
from itertools import product

import pytest

from callsieve.operators.evaluation import Evaluation, confusion_matrix
from callsieve.sources.tables import create_small_df


def scored(spark, pairs):
    return create_small_df(
        spark,
        [("run", *pair) for pair in pairs],
        "run_name STRING, label INT, score DOUBLE",
    )


@pytest.mark.parametrize(
    ("matrix", "quality"),
    [
        (
            (1_263_543, 35, 4, 21_265),
            (0.998356807511737, 0.999811932860031, 0.9990838403533088),
        ),
        (
            (1_284_787, 14, 2, 44),
            (0.7586206896551724, 0.9565217391304348, 0.8461538461538461),
        ),
    ],
)
def test_metrics_under_severe_class_imbalance(spark, matrix, quality):
    tn, fp, fn, _ = matrix
    is_flagged = f"id BETWEEN {tn} AND {tn + fp - 1} OR id >= {tn + fp + fn}"
    scored_df = spark.range(sum(matrix)).selectExpr(
        "'run' AS run_name",
        f"int(id >= {tn + fp}) AS label",
        f"if({is_flagged}, 0.9D, 0.5D) AS score",
    )
    expected = pytest.approx((*matrix, *quality), abs=1e-12, rel=0)
    assert confusion_matrix(scored_df).first()[1:] == expected
    assert Evaluation(scored_df).summary().first()[1:-1] == expected


def test_auc_equals_fraction_of_concordant_pairs(spark, cluster_like):
    rng = random.Random(3)
    fraud_scores, normal_scores = (
        [round(rng.random() ** power, 2) for _ in range(300)] for power in (0.5, 2)
    )
    u_statistic = sum(
        (fraud > normal) + (fraud == normal) / 2
        for fraud, normal in product(fraud_scores, normal_scores)
    )
    scored_df = scored(
        spark,
        [(1, score) for score in fraud_scores]
        + [(0, score) for score in normal_scores],
    )
    assert Evaluation(scored_df).summary().first().auc == pytest.approx(
        u_statistic / 300**2, abs=1e-15
    )


def test_roc_curve_drops_only_intermediate_points_between_equal_steps(
    spark, cluster_like
):
    evaluation = Evaluation(
        scored(
            spark,
            [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6), (0, 0.5), (0, 0.4), (0, 0.4)],
        )
    )

    def collect_roc_points(**options):
        return [
            tuple(row[2:5]) for row in sorted(evaluation.roc_curve(**options).collect())
        ]

    assert collect_roc_points() == [
        (None, 0, 0),
        (0.9, 1, 0),
        (0.7, 3, 0),
        (0.5, 3, 2),
        (0.4, 3, 4),
    ]
    assert len(collect_roc_points(drop_intermediate=False)) == 7
