"""Approximate aggregations using bounded-size sketches, for when exact results are too expensive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
    try_divide,
    when,
)

from callsieve.functions import calls as call
from callsieve.functions.arithmetic import fingerprint, total
from callsieve.operators.evaluation import is_evaluable
from callsieve.operators.outliers import is_outside_fences, with_fences
from callsieve.operators.statistics import QUARTILES, unpivot_features
from callsieve.operators.traffic import with_total_row
from callsieve.sources.tables import create_small_df

# A HyperLogLog sketch has 2**bits buckets and a standard error of about 1.04 / sqrt(2**bits).
# At low cardinality, which covers most subscribers, it uses a sparse, nearly exact representation.
SUBSCRIBER_SKETCH_BITS = 13
DAILY_SKETCH_BITS = 15

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_DISTINCT_COUNT_COLUMNS = {
    "subscribers": "msisdn",
    "devices": "imei",
    "callees": "called_number",
}


def approx_profiles(calls: DataFrame, bits: int = SUBSCRIBER_SKETCH_BITS) -> DataFrame:
    """Compute exact call counts and approximate distinct counts per subscriber in a single shuffle."""
    is_outgoing = call.is_outgoing()
    is_incoming = call.is_incoming()
    sketch_inputs = {
        "out_peers": when(is_outgoing, col("called_number")),
        "in_peers": when(is_incoming, col("calling_number")),
        "locations": call.location(),
        "devices": col("imei"),
        "active_hours": when(is_outgoing, call.calendar_hour()),
    }
    records = calls.select(
        "msisdn",
        is_outgoing.alias("outgoing"),
        is_incoming.alias("incoming"),
        *_hash_columns(sketch_inputs),
    )
    profiles = records.groupBy("msisdn").agg(
        count_if("outgoing").alias("out_calls"),
        count_if("incoming").alias("in_calls"),
        *[
            hll_sketch_estimate(hll_sketch_agg(name, bits)).alias(name)
            for name in sketch_inputs
        ],
    )
    return profiles.withColumn(
        "out_diversity", try_divide(least("out_peers", "out_calls") * 100, "out_calls")
    )


def daily_sketches(calls: DataFrame, bits: int = DAILY_SKETCH_BITS) -> DataFrame:
    """Compute the record count and HyperLogLog sketches of subscribers, devices and callees for each date."""
    sketch_inputs = {
        name: col(column) for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    records = calls.select(
        call.call_date().alias("call_date"), *_hash_columns(sketch_inputs)
    )
    sketch_exprs = [hll_sketch_agg(name, bits).alias(name) for name in sketch_inputs]
    return records.groupBy("call_date").agg(F.count("*").alias("calls"), *sketch_exprs)


def reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts for each day in ``sketches``, plus a total row from the merged sketches."""
    union_exprs = [hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS]
    sketches_with_total = with_total_row(
        sketches, total("calls").alias("calls"), *union_exprs
    )
    return sketches_with_total.withColumns(
        {name: hll_sketch_estimate(name) for name in _DISTINCT_COUNT_COLUMNS}
    )


def approx_quartiles(
    profiles: DataFrame, features: Sequence[str], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate quartiles and outlier fences per feature, with an exact count of subscribers ``outside`` the fences."""
    estimates = percentile_approx("value", list(QUARTILES.values()), accuracy)
    quartiles = [estimates[index].alias(name) for index, name in enumerate(QUARTILES)]
    per_feature = unpivot_features(profiles, features).groupBy("feature")
    fences = with_fences(per_feature.agg(F.count("*").alias("subscribers"), *quartiles))
    # Estimates depend on merge order, so collect them once before counting outliers against them.
    fence_rows = fences.collect()
    count_exprs = [
        count_if(is_outside_fences(row.feature, row.low_fence, row.high_fence))
        for row in fence_rows
    ]
    outlier_counts = profiles.agg(array(*count_exprs)).first()[0]
    rows = [(*row, count) for row, count in zip(fence_rows, outlier_counts)]
    return create_small_df(
        profiles.sparkSession, rows, f"{fences.schema.toDDL()}, outside BIGINT"
    )


def approx_auc(
    predictions: DataFrame, group_col: str = "run_name", num_quantiles: int = 1000
) -> DataFrame:
    """Compute class sizes and approximate ROC AUC per run, accurate to about ``1.2 / num_quantiles``.

    Each class's score distribution is approximated by ``num_quantiles`` evenly spaced quantiles. Unlike fixed
    bins, quantiles adapt to the density of the scores.
    """
    midpoints = expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )
    is_fraud = col("label") == 1
    score_counts = (
        predictions.filter(is_evaluable())
        .groupBy(group_col, "label")
        .agg(
            F.count("*").alias("size"),
            percentile_approx("score", midpoints, 10 * num_quantiles).alias("scores"),
        )
        .select(group_col, "label", "size", explode("scores").alias("score"))
        .groupBy(group_col, "score")
        .agg(
            count_if(is_fraud).alias("frauds"),
            count_if(~is_fraud).alias("normals"),
            F.max(when(is_fraud, col("size")).otherwise(0)).alias("positives"),
            F.max(when(~is_fraud, col("size")).otherwise(0)).alias("negatives"),
        )
        .withColumn(
            "caught",
            F.sum("frauds").over(Window.partitionBy(group_col).orderBy(desc("score"))),
        )
    )
    u_statistic = F.sum(col("normals") * (col("caught") - col("frauds") / 2))
    return score_counts.groupBy(group_col).agg(
        F.max("positives").alias("positives"),
        F.max("negatives").alias("negatives"),
        try_divide(u_statistic, F.sum("frauds") * F.sum("normals")).alias("auc"),
    )


def _hash_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Hash sketch inputs. Hashes are more compact than strings and, unlike empty strings, are never skipped."""
    return [fingerprint(column).alias(name) for name, column in columns.items()]
