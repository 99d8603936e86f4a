"""Aggregation of call records into one behaviour profile per subscriber.

Records are not deduplicated. Phone numbers are compared as exact strings, and records without one are
grouped as a separate subscriber. Means and percentages are exact quotients rounded to two decimals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, unix_date

from callsieve.functions import calls as call
from callsieve.functions.arithmetic import (
    number_or_zero,
    rounded_percent,
    rounded_quotient,
)
from callsieve.operators.aggregation import (
    Aggregation,
    DistinctCount,
    Measure,
    Subtotal,
    Total,
    aggregate,
)

# The three feature sets, each in model input order.
PROFILE_FEATURES = (
    "out_calls",
    "in_calls",
    "out_duration",
    "in_duration",
    "out_avg_duration",
    "in_avg_duration",
    "out_diversity",
    "in_diversity",
    "locations",
    "out_locations",
    "in_locations",
    "active_hours",
    "devices",
    "out_peers",
    "in_peers",
    "active_days",
)
BASIC_FEATURES = (
    "calls",
    "total_duration",
    "avg_duration",
    "short_call_pct",
    "callees",
    "devices",
    "cells",
    "areas",
    "active_days",
    "calls_per_day",
    "activity_span_hours",
    "out_call_pct",
)
OUTLIER_FEATURES = (
    "calls",
    "out_calls",
    "in_calls",
    "total_duration",
    "out_duration",
    "in_duration",
    "out_avg_duration",
    "in_avg_duration",
    "out_diversity",
    "in_diversity",
    "locations",
    "out_locations",
    "in_locations",
)

# Each measure's per-record input, as SQL over the source columns and those added by ``_with_derived_columns``.
_MEASURES = {
    "calls": Total("1"),
    "out_calls": Total("outgoing"),
    "in_calls": Total("incoming"),
    "short_calls": Total(f"if(duration_seconds < {call.SHORT_CALL_SECONDS}, 1, 0)"),
    "timed_calls": Total("timed"),
    "out_timed_calls": Total("timed * outgoing"),
    "in_timed_calls": Total("timed * incoming"),
    "total_duration": Total("seconds"),
    "out_duration": Total("seconds * outgoing"),
    "in_duration": Total("seconds * incoming"),
    "out_talk_time": Total("greatest(seconds, 0) * outgoing"),
    "first_call": Total("call_time", fold="min"),
    "last_call": Total("call_time", fold="max"),
    "out_peers": DistinctCount("peer", mark="outgoing"),
    "in_peers": DistinctCount("peer", mark="incoming"),
    "callees": DistinctCount("called_number"),
    "locations": DistinctCount("location"),
    "out_locations": DistinctCount("location", mark="outgoing"),
    "in_locations": DistinctCount("location", mark="incoming"),
    "cells": DistinctCount("cell_id"),
    "areas": DistinctCount("lac"),
    "devices": DistinctCount("imei"),
    "active_days": DistinctCount("day"),
    "active_hours": DistinctCount("day", mark="shiftleft(outgoing, hour(call_time))"),
    "watched_cell_calls": Subtotal("out_calls", "location", str(call.WATCHED_CELL)),
}


def _hours_between(start: str, end: str) -> Column:
    microseconds = f"CAST({end} - {start} AS DECIMAL(20, 6)) * 1000000"
    return rounded_quotient(microseconds, "3600000000")


# Features derived from two measures. Diversity is the number of distinct peers per 100 calls.
_FORMULAS = {
    "avg_duration": (rounded_quotient, "total_duration", "timed_calls"),
    "out_avg_duration": (rounded_quotient, "out_duration", "out_timed_calls"),
    "in_avg_duration": (rounded_quotient, "in_duration", "in_timed_calls"),
    "calls_per_day": (rounded_quotient, "calls", "active_days"),
    "out_diversity": (rounded_percent, "out_peers", "out_calls"),
    "in_diversity": (rounded_percent, "in_peers", "in_calls"),
    "short_call_pct": (rounded_percent, "short_calls", "calls"),
    "out_call_pct": (rounded_percent, "out_calls", "calls"),
    "activity_span_hours": (_hours_between, "first_call", "last_call"),
}


def build_profiles(
    calls: DataFrame,
    features: Sequence[str] = PROFILE_FEATURES,
    per: Mapping[str, Column] | None = None,
    count_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per subscriber with ``features``, computing only the measures they require.

    ``calls`` may be a streaming DataFrame. ``per`` defines extra grouping keys, such as the week; if a key is
    an array, the record is counted under each of its elements.
    ``count_conditions`` adds a count of the records matching each named condition to the same aggregation.
    """
    per, count_conditions = per or {}, count_conditions or {}
    keys, (measures, columns) = [*per, "msisdn"], _resolve_features(features)
    count_measures = {name: Total(f"if({name}, 1, 0)") for name in count_conditions}
    records = _with_derived_columns(calls).withColumns({**per, **count_conditions})
    return aggregate(records, keys, {**count_measures, **measures}).select(
        *keys, *columns, *count_conditions
    )


class PartialProfiles:
    """Profiles as partial aggregates that can be stored and merged: each subscriber's totals and distinct values."""

    def __init__(self, features: Sequence[str] = PROFILE_FEATURES):
        measures, self._columns = _resolve_features(features)
        self._aggregation = Aggregation(["msisdn"], measures)
        self.key = self._aggregation.tally_key

    def of(self, calls: DataFrame) -> DataFrame:
        return self._aggregation.tallies(_with_derived_columns(calls))

    def added(self, left: DataFrame, right: DataFrame) -> DataFrame:
        return self._aggregation.added(left, right)

    def profiles(self, partial_aggregates: DataFrame) -> DataFrame:
        return self._aggregation.of_tallies(partial_aggregates).select(
            "msisdn", *self._columns
        )


def clean_features(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast ``features`` to double, fill missing values with 0, and place them in order after the other columns."""
    other_cols = [name for name in profiles.columns if name not in features]
    return profiles.select(
        *other_cols, *[number_or_zero(name).alias(name) for name in features]
    )


def _resolve_features(
    features: Sequence[str],
) -> tuple[dict[str, Measure], list[Column | str]]:
    """Return the measures required by ``features``, and the columns that derive each feature from them."""
    measures, columns = {}, []
    for feature in features:
        formula, *inputs = _FORMULAS.get(feature, (None, feature))
        measures.update({name: _MEASURES[name] for name in inputs})
        columns.append(formula(*inputs).alias(feature) if formula else feature)
    return measures, columns


def _with_derived_columns(calls: DataFrame) -> DataFrame:
    return calls.withColumns(
        {
            "outgoing": call.is_outgoing().cast("int"),
            "incoming": call.is_incoming().cast("int"),
            "timed": expr("int(duration_seconds IS NOT NULL)"),
            "seconds": expr("coalesce(duration_seconds, 0)"),
            "peer": call.peer(),
            "location": call.location(),
            "day": unix_date(call.call_date()),
        }
    )
