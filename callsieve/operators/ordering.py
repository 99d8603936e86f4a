"""Distributed ranks, running sums and lag/lead over groups of any size.

A regular window sends a whole group to one task. Here the rows are sorted across the cluster and split
into slices of bounded size. Window functions run within each slice, and a summary with one row per slice
and group propagates offsets and boundary values between slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from callsieve.session import materialize

_GROUP = "_group"
_SLICE = "_slice"
_POSITION = "_position"

# A slice holds at most 2**16 rows and never crosses a partition boundary.
_SLICE_BITS = 16


@dataclass(frozen=True)
class SortedRows:
    """Rows indexed by sort position. Positions increase monotonically and are consecutive within a slice."""

    _sliced: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
    ) -> SortedRows:
        """Sort within the groups defined by ``by``. Tied rows go to one task, so ``order_by`` should break ties.

        Spark picks range partitions by sampling. The result is materialized so later steps see the same boundaries.
        """
        index_cols = {
            _POSITION: monotonically_increasing_id(),
            _GROUP: struct(*by) if by else lit(0),
        }
        indexed = materialize(df.orderBy(*by, *order_by).withColumns(index_cols))
        return cls(indexed.withColumn(_SLICE, shiftright(_POSITION, _SLICE_BITS)))

    def rows(self) -> DataFrame:
        return self._sliced.drop(_GROUP, _SLICE, _POSITION)

    def with_rank(self, name: str = "rank") -> SortedRows:
        """Add the 1-based row number within each group as ``name``, and the group size as ``name_total``."""
        offsets = self._offsets({name: lit(1)})
        rank = col(f"_{name}_before") + col(_POSITION) - col("_first_position") + 1
        ranked = self._sliced.join(offsets, [_GROUP, _SLICE]).withColumn(name, rank)
        return SortedRows(ranked.drop("_first_position", f"_{name}_before"))

    def with_running_sums(self, **exprs: Column) -> SortedRows:
        """For each keyword ``name``, add the inclusive running sum, and the group total as ``name_total``."""
        running_window = _slice_window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_sums = (
            self._sliced.withColumns(
                {name: F.sum(expr).over(running_window) for name, expr in exprs.items()}
            )
            .join(self._offsets(exprs), [_GROUP, _SLICE])
            .withColumns({name: col(name) + col(f"_{name}_before") for name in exprs})
        )
        return SortedRows(
            running_sums.drop("_first_position", *[f"_{name}_before" for name in exprs])
        )

    def with_previous(self, name: str, *columns: str) -> SortedRows:
        """Add a struct of ``columns`` from the previous row (lag); null on a group's first row."""
        return self._with_neighbour(name, struct(*columns), step=-1)

    def with_next(self, name: str, *columns: str) -> SortedRows:
        """Add a struct of ``columns`` from the next row (lead); null on a group's last row."""
        return self._with_neighbour(name, struct(*columns), step=1)

    def _offsets(self, exprs: Mapping[str, Column]) -> DataFrame:
        """Return, per group and slice, the first position, the sums over preceding slices and the group totals."""
        group_window = Window.partitionBy(_GROUP)
        preceding_window = group_window.orderBy(_SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        )
        sums = [F.sum(expr).alias(name) for name, expr in exprs.items()]
        slice_totals = self._sliced.groupBy(_GROUP, _SLICE).agg(
            F.min(_POSITION).alias("_first_position"), *sums
        )
        return slice_totals.select(
            _GROUP,
            _SLICE,
            "_first_position",
            *[
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"_{name}_before"
                )
                for name in exprs
            ],
            *[F.sum(name).over(group_window).alias(f"{name}_total") for name in exprs],
        )

    def _with_neighbour(self, name: str, value: Column, step: int) -> SortedRows:
        boundary_agg = max_by if step < 0 else min_by
        boundary_values = (
            self._sliced.groupBy(_GROUP, _SLICE)
            .agg(boundary_agg(value, _POSITION).alias("_carried"))
            .withColumn(
                "_carried",
                lead("_carried", step).over(Window.partitionBy(_GROUP).orderBy(_SLICE)),
            )
            .filter("_carried IS NOT NULL")
        )
        shifted = self._sliced.withColumn(name, lead(value, step).over(_slice_window()))
        joined = shifted.join(boundary_values, [_GROUP, _SLICE], "left")
        return SortedRows(
            joined.withColumn(name, coalesce(name, "_carried")).drop("_carried")
        )


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Sort and rank the rows in one step; see :meth:`SortedRows.with_rank`."""
    return SortedRows.of(df, order_by, by).with_rank(name).rows()


def top_ranked(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``. Each task emits only its local top ``n``."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank"), "*")


def _slice_window() -> WindowSpec:
    return Window.partitionBy(_GROUP, _SLICE).orderBy(_POSITION)
