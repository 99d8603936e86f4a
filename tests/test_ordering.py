"""Compare distributed windows and quantiles with reference results on skewed data (one key has a third of the rows)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_first,
    lag,
    lead,
    lit,
    row_number,
)

from callsieve.operators.ordering import SortedRows, with_rank
from callsieve.operators.statistics import exact_quantiles
from tests.comparison import assert_same_rows, max_partition_size

pytestmark = pytest.mark.usefixtures("cluster_like")

NUM_ROWS = 3000


@pytest.fixture
def rows(spark):
    team_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 5 = 0 THEN NULL ELSE string(id % 200) END"
    return spark.range(NUM_ROWS).selectExpr(
        "id", f"{team_expr} AS team", "nullif(pmod(hash(id), 40), 7) AS points"
    )


def sort_order():
    return [desc_nulls_first("points"), "id"]


@pytest.mark.parametrize("by", [[], ["team"]])
def test_with_rank_matches_row_number(rows, by):
    window = Window.partitionBy(*by)
    expected = rows.select(
        "*", row_number().over(window.orderBy(*sort_order())), count("*").over(window)
    )
    actual = with_rank(rows, sort_order(), by).select(
        *rows.columns, "rank", "rank_total"
    )
    assert_same_rows(actual.collect(), expected.collect())


def test_running_sum_lag_and_lead_match_window_functions(rows):
    window = Window.partitionBy("team").orderBy(*sort_order())
    amount = col("id") % 7 - 3
    expected = rows.select(
        "id",
        F.sum(amount).over(window),
        lag("points").over(window),
        lead("id").over(window),
    )
    sorted_rows = (
        SortedRows.of(rows, sort_order(), ["team"])
        .with_previous("before", "points")
        .with_next("after", "id")
    )
    actual = (
        sorted_rows.with_running_sums(so_far=amount)
        .rows()
        .select("id", "so_far", "before.points", "after.id")
    )
    assert_same_rows(actual.collect(), expected.collect())


def test_single_group_is_distributed_across_partitions(rows):
    assert (
        max_partition_size(
            SortedRows.of(
                rows.withColumn("team", lit(1)), sort_order(), ["team"]
            ).rows()
        )
        < NUM_ROWS / 4
    )


def test_ranks_and_running_sums_continue_across_slices_in_a_partition(spark):
    sorted_rows = (
        SortedRows.of(spark.range(700_000), ["id"])
        .with_rank()
        .with_running_sums(so_far=col("id"))
    )
    df = sorted_rows.with_previous("before", "id").rows()
    is_correct = (
        "rank = id + 1 AND 2 * so_far = id * rank AND before.id <=> nullif(id - 1, -1)"
    )
    assert df.where(is_correct).count() == 700_000


def test_quantiles_match_numpy(rows):
    probabilities = {
        "lowest": 0,
        "tail": 0.05,
        "q1": 0.25,
        "third": 1 / 3,
        "highest": 1,
    }
    pdf = rows.fillna(0).toPandas()
    expected = [
        (name, *np.quantile(pdf[name], list(probabilities.values())).tolist())
        for name in ("id", "points")
    ]
    assert_same_rows(
        exact_quantiles(rows, ["id", "points"], probabilities).collect(), expected
    )


def test_fifth_percentile_is_exact_at_national_scale(spark):
    scores_df = spark.range(4_282_822)
    threshold = exact_quantiles(scores_df, ["id"], {"cut": 0.05}).first().cut
    assert scores_df.where(col("id") < threshold).count() == 214_142
