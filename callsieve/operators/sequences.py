"""Subscriber features based on call sequences rather than aggregate totals.

A person pauses between calls, receives callbacks, and redials. A SIM box dials new numbers in quick succession
from the same location, often switching devices. Each pair of consecutive records is one *transition*, and a
subscriber's features are the relative frequencies of each transition category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, expr, lag, struct, when

from callsieve.functions import calls as call
from callsieve.functions.arithmetic import count_true, fingerprint
from callsieve.operators.aggregation import repartition_by_key
from callsieve.operators.ordering import SortedRows
from callsieve.operators.skew import KeySkewEstimate

_STATES = ("short_out", "long_out", "in", "other")
_PAUSE_BOUNDS_SECONDS = (60, 600, 3600, 21_600, 86_400)
_CHANGE_ATTRIBUTES = ("peer", "cell", "device")

# Maps each transition attribute to its feature names, ordered by category code.
_FEATURE_GROUPS = {
    "transition": [
        f"{from_state}_then_{to_state}"
        for from_state in _STATES
        for to_state in _STATES
    ],
    "pause": [f"pause_up_to_{bound}s" for bound in _PAUSE_BOUNDS_SECONDS]
    + ["pause_longer"],
    **{attr: [f"same_{attr}", f"other_{attr}"] for attr in _CHANGE_ATTRIBUTES},
}

SEQUENCE_FEATURES = tuple(
    feature for features in _FEATURE_GROUPS.values() for feature in features
)


def build_sequence_profiles(calls: DataFrame) -> DataFrame:
    """Compute each subscriber's transition count (``steps``) and the ratio for each of ``SEQUENCE_FEATURES``.

    Events are deduplicated. Non-skewed keys are shuffled once and then processed within their partition;
    only hot keys require a distributed sort.
    """
    device = when(call.has_valid_imei(), col("imei"))
    hashed_cols = [
        fingerprint(value).alias(name)
        for name, value in zip(
            _CHANGE_ATTRIBUTES, (call.peer(), call.location(), device)
        )
    ]
    events = calls.select(
        "msisdn", "call_time", _encode_call_state().alias("state"), *hashed_cols
    )
    event_cols = ["call_time", "state", *_CHANGE_ATTRIBUTES]
    skew = KeySkewEstimate.estimate(calls, ["msisdn"])

    prev_event = lag(struct(*event_cols)).over(
        Window.partitionBy("msisdn").orderBy(*event_cols)
    )
    non_skewed_events = repartition_by_key(
        events.filter(~skew.is_busy), ["msisdn"], skew.rows
    ).distinct()
    profiles = _aggregate_transition_ratios(
        _encode_transitions(non_skewed_events.withColumn("before", prev_event))
    )
    if skew.busy_keys:
        skewed_events = SortedRows.of(
            events.filter(skew.is_busy).distinct(), event_cols, by=["msisdn"]
        )
        profiles = profiles.unionByName(
            _aggregate_transition_ratios(
                _encode_transitions(
                    skewed_events.with_previous("before", *event_cols).rows()
                )
            )
        )
    return profiles


def _encode_transitions(events: DataFrame) -> DataFrame:
    """Encode each event's transition from the previous one. Codes are null for a subscriber's first event."""
    prev_event = col("before")
    pause_seconds = (col("call_time") - prev_event["call_time"]).cast("long")
    return events.select(
        "msisdn",
        (prev_event["state"] * len(_STATES) + col("state")).alias("transition"),
        when(
            pause_seconds.isNotNull(),
            count_true(pause_seconds > bound for bound in _PAUSE_BOUNDS_SECONDS),
        ).alias("pause"),
        *[
            (col(attr) != prev_event[attr]).cast("int").alias(attr)
            for attr in _CHANGE_ATTRIBUTES
        ],
    )


def _aggregate_transition_ratios(transitions: DataFrame) -> DataFrame:
    ratio_exprs = [
        expr(
            f"count_if({group} = {code}) / greatest(count(transition), 1) AS {feature}"
        )
        for group, features in _FEATURE_GROUPS.items()
        for code, feature in enumerate(features)
    ]
    return transitions.groupBy("msisdn").agg(
        count("transition").alias("steps"), *ratio_exprs
    )


def _encode_call_state() -> Column:
    is_short = col("duration_seconds") < call.SHORT_CALL_SECONDS
    return (
        when(call.is_outgoing() & is_short, _STATES.index("short_out"))
        .when(call.is_outgoing(), _STATES.index("long_out"))
        .when(call.is_incoming(), _STATES.index("in"))
        .otherwise(_STATES.index("other"))
    )
