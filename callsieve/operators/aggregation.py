"""Skew-tolerant totals and exact distinct counts per key, for batch and streaming DataFrames.

Rows are first grouped by key *and* value, and those groups are then counted per key. No step collects
a key's values into a set, and every step can spill to disk.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    inline,
    max_by,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from callsieve.operators.skew import KeySkewEstimate
from callsieve.session import get_shuffle_partitions

_ROWS_PER_TASK = 200_000
_MAX_EXTRA_TASKS = 2000
_PARTITIONS_PER_SALT = 4

# Each input row unpivots to exactly one row of kind 0, even if its value is null, so totals use only those rows.
_IS_TOTALS_ROW = "_kind = 0"


@dataclass(frozen=True)
class Total:
    """A SQL expression aggregated by a function that can also merge its own partial results: sum, min or max."""

    value: str
    fold: str = "sum"


@dataclass(frozen=True)
class DistinctCount:
    """The number of distinct non-null values of a SQL expression.

    ``mark`` is an integer bitmask expression with at most one bit set. Rows where it is 0 are excluded, and
    a value counts once for each bit it occurs with. Counts that differ only in their bitmask, such as
    the locations of outgoing and of incoming calls, share one pass over the values.
    """

    value: str
    mark: str = "1"


@dataclass(frozen=True)
class Subtotal:
    """The sum measure ``total``, restricted to rows where a distinct count's ``value`` equals ``text``.

    It is derived from the partial aggregates, whereas a separate ``Total`` would add a column to all of them.
    Both referenced measures must be in the same aggregation, and only batch input is supported.
    """

    total: str
    value: str
    text: str


Measure = Total | DistinctCount | Subtotal


class Aggregation:
    """Compute named measures per key.

    The intermediate results are partial aggregates (*tallies*), with one row per key and observed value. Unlike
    distinct counts, partial aggregates are mergeable, so they can be stored and updated incrementally.

    A key may be an array column. The row then counts towards each element, but is still shuffled only once.
    """

    def __init__(self, keys: Sequence[str], measures: Mapping[str, Measure]):
        self.keys = list(keys)
        self.tally_key = [*keys, "_kind", "_value"]
        self._totals = {
            name: spec for name, spec in measures.items() if isinstance(spec, Total)
        }
        self._distincts = {
            name: spec
            for name, spec in measures.items()
            if isinstance(spec, DistinctCount)
        }
        self._subtotals = {
            name: spec for name, spec in measures.items() if isinstance(spec, Subtotal)
        }
        self._values = list(
            dict.fromkeys(spec.value for spec in self._distincts.values())
        )
        self._marks = {
            spec.mark: f"_{name}_mark" for name, spec in self._distincts.items()
        }

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per key. Streaming results must be written in update mode."""
        if not self._distincts:
            total_inputs = self._under_each_key(df).selectExpr(
                *self.keys, *self._amounts()
            )
            return total_inputs.groupBy(*self.keys).agg(*self._folds())
        return self._of_stream(df) if df.isStreaming else self._of_batch(df)

    def tallies(self, df: DataFrame) -> DataFrame:
        """Compute partial aggregates. Regular keys shuffle before unpivoting; hot keys shuffle by key and value."""
        skew = KeySkewEstimate.estimate(df, self.keys)
        projected = self._narrow(df)
        partials = self.merged(
            self._split(
                repartition_by_key(
                    projected.filter(~skew.is_busy), self.keys, skew.rows
                )
            )
        )
        if skew.busy_keys:
            partials = partials.unionByName(
                self.merged(self._split(projected.filter(skew.is_busy)))
            )
        return partials

    def added(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Merge two sets of partial aggregates. Hot keys are salted; each regular key is reduced in one partition."""
        combined = left.unionByName(right)
        skew = KeySkewEstimate.estimate(combined, self.keys)
        salted = combined.withColumn(
            "_salt", when(skew.is_busy, F.hash("_kind", "_value")).otherwise(0)
        )
        salt_cols = ["_salt"] if skew.busy_keys else []
        return self.merged(
            repartition_by_key(salted, [*self.keys, *salt_cols], skew.rows), *salt_cols
        ).drop("_salt")

    def merged(self, partials: DataFrame, *extra_keys: str) -> DataFrame:
        """Merge partial aggregates into one row per key, value and ``extra_keys``."""
        bitmasks = [
            expr(f"bit_or({column}) AS {column}") for column in self._marks.values()
        ]
        return partials.groupBy(*self.tally_key, *extra_keys).agg(
            *self._folds(), *bitmasks
        )

    def of_tallies(self, partials: DataFrame) -> DataFrame:
        """Reduce merged partial aggregates to one row per key."""
        counts = [
            F.sum(bit_count(bitmask)).alias(name)
            for name, bitmask in self._tallied_marks().items()
        ]
        return partials.groupBy(*self.keys).agg(
            *self._folds(_IS_TOTALS_ROW), *counts, *self._subtotal_sums()
        )

    def _of_batch(self, df: DataFrame) -> DataFrame:
        """Aggregate a batch, reading and shuffling each row once; ``count_distinct`` would shuffle a copy per count.

        Rows with a regular key are shuffled to one partition and only then unpivoted. Rows with a hot key are
        salted by input partition, and their partial aggregates are then merged by value across the cluster.
        """
        partition_keys = [
            key for key in self.keys if key not in self._array_keys(df)
        ] or self.keys
        skew = KeySkewEstimate.estimate(df, partition_keys)
        projected = self._narrow(df)
        if not skew.busy_keys:
            return self.of_tallies(
                self.merged(
                    self._split(
                        repartition_by_key(projected, partition_keys, skew.rows)
                    )
                )
            )
        salted = projected.withColumn(
            "_salt", when(skew.is_busy, spark_partition_id()).otherwise(0)
        )
        partials = self.merged(
            self._split(
                repartition_by_key(salted, [*partition_keys, "_salt"], skew.rows)
            ),
            "_salt",
        )
        counts = [
            when(skew.is_busy, bit_count(bit_or(bitmask)))
            .otherwise(F.sum(bit_count(bitmask)))
            .alias(name)
            for name, bitmask in self._tallied_marks().items()
        ]
        hot_key_group_cols = [
            when(skew.is_busy, col(column)) for column in ("_kind", "_value")
        ]
        pre_aggregated = partials.groupBy(*self.keys, *hot_key_group_cols).agg(
            *self._folds(_IS_TOTALS_ROW), *counts, *self._subtotal_sums()
        )
        sums = [
            F.sum(name).alias(name) for name in (*self._distincts, *self._subtotals)
        ]
        return pre_aggregated.groupBy(*self.keys).agg(*self._folds(), *sums)

    def _of_stream(self, df: DataFrame) -> DataFrame:
        """Aggregate a stream by counting first occurrences. State is small per-value entries, not a growing set per key.

        On a stream, ``dropDuplicates`` shuffles every row, so all calls from a high-volume number on one device
        would land in the same partition. Deduplication therefore runs twice, first with a salt to spread the load.
        """
        num_salts = math.ceil(
            get_shuffle_partitions(df.sparkSession) / _PARTITIONS_PER_SALT
        )
        salt = (spark_partition_id() % num_salts).alias("_salt")
        unpivoted = self._split(self._narrow(df)).filter("_value IS NOT NULL")
        pre_deduped = unpivoted.select(
            *self.tally_key, *self._marks.values(), salt
        ).dropDuplicates()

        stack_args = [
            f"{index}, if(_kind = {self._values.index(spec.value)}, bigint({self._marks[spec.mark]}), 0)"
            for index, spec in enumerate(self._distincts.values())
        ]
        stack_expr = (
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (_measure, _mark)"
        )
        deduped = (
            pre_deduped.selectExpr(*self.keys, "_value", stack_expr)
            .filter("_mark <> 0")
            .dropDuplicates()
        )
        total_inputs = self._under_each_key(df).selectExpr(*self.keys, *self._amounts())
        combined = total_inputs.unionByName(
            deduped.select(*self.keys, "_measure"), allowMissingColumns=True
        )
        counts = [
            expr(f"count_if(_measure = {index}) AS {name}")
            for index, name in enumerate(self._distincts)
        ]
        return combined.groupBy(*self.keys).agg(*self._folds(), *counts)

    def _narrow(self, df: DataFrame) -> DataFrame:
        def null_if_excluded(value: str) -> str:
            bitmasks = [
                spec.mark for spec in self._distincts.values() if spec.value == value
            ]
            return f"if(({' | '.join(bitmasks)}) <> 0, {value}, NULL)"

        value_exprs = [
            f"{null_if_excluded(value)} AS _value{kind}"
            for kind, value in enumerate(self._values)
        ]
        bitmask_exprs = [
            f"{bitmask} AS {column}" for bitmask, column in self._marks.items()
        ]
        return df.selectExpr(*self.keys, *self._amounts(), *value_exprs, *bitmask_exprs)

    def _split(self, projected: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"{kind}, string(_value{kind})" for kind in range(len(self._values))
        )
        unpivoted = projected.selectExpr(
            "*", f"stack({len(self._values)}, {stack_args}) AS (_kind, _value)"
        )
        return self._under_each_key(unpivoted.filter("_kind = 0 OR _value IS NOT NULL"))

    def _array_keys(self, df: DataFrame) -> list[str]:
        return [
            key for key in self.keys if isinstance(df.schema[key].dataType, ArrayType)
        ]

    def _under_each_key(self, df: DataFrame) -> DataFrame:
        for key in self._array_keys(df):
            df = df.withColumn(key, explode(key))
        return df

    def _tallied_marks(self) -> dict[str, Column]:
        """Return the bitmask that a partial aggregate row contributes to each distinct count."""
        bitmasks = {}
        for name, spec in self._distincts.items():
            condition = (
                f"_kind = {self._values.index(spec.value)} AND _value IS NOT NULL"
            )
            bitmasks[name] = expr(f"if({condition}, {self._marks[spec.mark]}, 0)")
        return bitmasks

    def _subtotal_sums(self) -> list[Column]:
        sums = []
        for name, spec in self._subtotals.items():
            condition = (col("_kind") == self._values.index(spec.value)) & (
                col("_value") == spec.text
            )
            sums.append(
                F.sum(when(condition, col(spec.total)).otherwise(0)).alias(name)
            )
        return sums

    def _amounts(self) -> list[str]:
        return [f"{spec.value} AS {name}" for name, spec in self._totals.items()]

    def _folds(self, condition: str = "true") -> list[Column]:
        return [
            expr(f"{spec.fold}({name}) FILTER (WHERE {condition}) AS {name}")
            for name, spec in self._totals.items()
        ]


def aggregate(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Return one row per key with the named measures. Streaming results must be written in update mode."""
    return Aggregation(keys, measures).of(df)


def aggregate_to_rows(df: DataFrame, structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates in a single scan, even if the input is empty."""
    return df.agg(array(*structs).alias("_rows")).select(inline("_rows"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``. Map-side aggregation keeps hot keys cheap."""
    latest = max_by(struct(*df.columns), struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select("_latest.*")


def repartition_by_key(
    df: DataFrame, keys: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Repartition by key, scaling the partition count rather than the partition size with ``estimated_rows``.

    The count is explicit because AQE would otherwise coalesce partitions by compressed size, a poor proxy for
    aggregation memory. It is a multiple of the core count, and a high shuffle partition setting raises its cap.
    """
    if estimated_rows <= _ROWS_PER_TASK:
        return df.repartition(*keys)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(
        estimated_rows / _ROWS_PER_TASK,
        max(_MAX_EXTRA_TASKS, get_shuffle_partitions(df.sparkSession)),
    )
    return df.repartition(math.ceil(target_partitions / num_cores) * num_cores, *keys)
