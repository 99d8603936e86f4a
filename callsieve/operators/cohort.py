"""Build profiles for a subset of subscribers, avoiding a full aggregation where possible."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, lit, octet_length, struct

from callsieve.functions.arithmetic import total
from callsieve.operators.joins import join_null_safe, salted_lookup
from callsieve.operators.profiles import build_profiles
from callsieve.session import materialize

MAX_BROADCAST_BYTES = 128 * 2**20
_BYTES_PER_ENTRY = 64


class Cohort:
    """The set of distinct subscribers in a DataFrame."""

    def __init__(self, rows: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES):
        self._numbers = materialize(rows.select("msisdn").distinct())
        size_bytes = self._numbers.agg(
            total(octet_length("msisdn")) + count("*") * _BYTES_PER_ENTRY
        ).first()[0]
        self._fits_broadcast = size_bytes <= max_broadcast_bytes

    def profiles(
        self,
        calls: DataFrame,
        features: Sequence[str],
        per: Mapping[str, Column] | None = None,
        extra_counts: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Build the cohort's profiles from ``calls``. Options are passed to :func:`build_profiles`.

        A cohort within the size limit is broadcast, so other subscribers' records are dropped in the scan stage.
        A larger cohort is filtered after aggregation to avoid a shuffle join of raw calls on ``msisdn``.
        """
        if self._fits_broadcast:
            cohort_calls = join_null_safe(
                calls, broadcast(self._numbers), ["msisdn"], "left_semi"
            )
            return build_profiles(cohort_calls, features, per, extra_counts)
        return self.pick(build_profiles(calls, features, per, extra_counts))

    def mark(self, rows: DataFrame, flag_col: str, spread_by: str) -> DataFrame:
        """Add a boolean ``flag_col`` for cohort membership to ``rows``, which may be skewed on ``msisdn``.

        If the cohort is too large to broadcast, hot keys are salted using the ``spread_by`` column.
        """
        members = self._numbers.select(
            struct("msisdn").alias("_number"), lit(True).alias(flag_col)
        )
        keyed = rows.withColumn("_number", struct("msisdn"))
        if self._fits_broadcast:
            joined = keyed.join(broadcast(members), "_number", "left")
        else:
            joined = salted_lookup(keyed, members, "_number", spread_by, how="left")
        return joined.drop("_number").fillna({flag_col: False})

    def pick(self, profiles: DataFrame) -> DataFrame:
        """Filter a DataFrame with one row per subscriber to the cohort's members."""
        return join_null_safe(profiles, self._numbers, ["msisdn"])
