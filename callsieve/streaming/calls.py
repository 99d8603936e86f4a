"""Streaming jobs over call records.

No watermark is set, so late records are never dropped. The final tables therefore match the output
of the batch jobs regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    get,
    lit,
    sort_array,
)

from callsieve.functions import calls as call
from callsieve.functions.calls import WATCHED_CELL, Cell
from callsieve.operators.cohort import Cohort
from callsieve.operators.joins import join_null_safe
from callsieve.operators.profiles import PROFILE_FEATURES, build_profiles
from callsieve.operators.rules import (
    SCREENING_RULES,
    Rule,
    StrictRule,
    VolumeRule,
    get_required_features,
    match_rules,
)
from callsieve.plans.run import Run, Workspace
from callsieve.session import materialize
from callsieve.streaming.runner import Pace, Stream, upsert_or_delete


def stream_subscriber_features(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update each subscriber's 16-feature profile as calls arrive."""
    stream = Stream(Run(spark, data_dir, workspace), "profiles", pace)
    profiles = stream.table("profiles")
    _process_profile_updates(
        stream,
        lambda updates_df, batch_id: profiles.merge(batch_id, updates_df),
        PROFILE_FEATURES,
    )
    return profiles.read()


def stream_daily_rule_alerts(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    pace: Pace = Pace(),
    rules: Sequence[Rule] = SCREENING_RULES,
) -> DataFrame:
    """Evaluate the rules per subscriber and day as calls arrive, to detect SIMs active for only a few hours.

    An alert is retracted if later records for that day mean that no rule matches.
    """
    stream = Stream(Run(spark, data_dir, workspace), "daily_rule_alerts", pace)
    alerts = stream.table("alerts", key=["call_date", "msisdn"])
    output_features = ["out_calls", "out_diversity"]

    def update_alerts(daily_df: DataFrame, batch_id: int) -> None:
        flags_df = match_rules(daily_df, rules).select(
            *alerts.key,
            *output_features,
            *[rule.name for rule in rules],
            "rules_matched",
        )
        upsert_or_delete(alerts, flags_df, batch_id, col("rules_matched") > 0)

    _process_profile_updates(
        stream,
        update_alerts,
        get_required_features(rules, *output_features),
        per={"call_date": call.call_date()},
    )
    return alerts.read().drop("rules_matched")


def stream_strict_blacklist(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    pace: Pace = Pace(),
    cell: Cell = WATCHED_CELL,
    rule: StrictRule = StrictRule(),
) -> DataFrame:
    """Maintain the strict blacklist. Any outgoing call from another cell permanently excludes a subscriber."""
    stream = Stream(Run(spark, data_dir, workspace), f"strict_blacklist/{cell}", pace)
    blacklist = stream.table("blacklist")
    is_from_other_cell = call.is_outgoing() & ~cell.carried_call()
    is_blacklisted = (
        rule.matches() & (col("calls_elsewhere") == 0) & (col("out_calls") > 0)
    )
    _process_profile_updates(
        stream,
        lambda updates_df, batch_id: upsert_or_delete(
            blacklist, updates_df, batch_id, is_blacklisted
        ),
        rule.features,
        counting={"calls_elsewhere": is_from_other_cell},
    )
    return blacklist.read().drop("calls_elsewhere")


def stream_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    pace: Pace = Pace(),
    rule: VolumeRule = VolumeRule(),
) -> DataFrame:
    """Log one alert per subscriber, in the batch where its record count first exceeds the threshold.

    ``crossed_at`` is the timestamp of the first record above the threshold; late records can change it.
    """
    stream = Stream(
        Run(spark, data_dir, workspace), f"volume_alerts/above_{rule.calls_above}", pace
    )
    counters = stream.table("counters")
    alert_log = stream.log("notices")
    crossed_at = get("earliest", rule.calls_above).alias("crossed_at")

    def process_batch(calls: DataFrame, batch_id: int) -> None:
        # Configure the stream's own session to apply the window group limit before the shuffle, however high it is.
        calls.sparkSession.conf.set(
            "spark.sql.optimizer.windowGroupLimitThreshold", rule.calls_above + 1
        )
        previous_df = (
            counters.read(before=batch_id, keys_of=calls)
            if counters.exists(before=batch_id)
            else None
        )
        counters.merge(
            batch_id, _update_counters(previous_df, calls, keep=rule.calls_above + 1)
        )
        new_alerts_df = counters.written_in(batch_id).filter(
            rule.matches() & (col("calls_before") <= rule.calls_above)
        )
        alert_log.append(new_alerts_df.select("msisdn", "calls", crossed_at), batch_id)

    stream.consume(stream.source("cdr").select("msisdn", "call_time"), process_batch)
    alert_counts_df = (
        alert_log.read().groupBy("msisdn").agg(count("*").alias("notices"))
    )
    high_volume_df = (
        counters.read().filter(rule.matches()).select("msisdn", "calls", crossed_at)
    )
    return join_null_safe(high_volume_df, alert_counts_df, ["msisdn"], "left").fillna(
        {"notices": 0}
    )


def _process_profile_updates(
    stream: Stream,
    handler: Callable[[DataFrame, int], None],
    features: Sequence[str],
    per: Mapping[str, Column] | None = None,
    counting: Mapping[str, Column] | None = None,
) -> None:
    """Recompute the profiles affected by each batch over the full call history and pass them to ``handler``.

    Exact distinct counts would need several state store lookups per call. Instead, calls are appended to a
    Parquet log and each batch recomputes its subscribers' profiles, skipping row groups that contain none of
    the batch's ``per`` periods.
    """
    per, call_log = per or {}, stream.log("calls")

    def recompute_profiles(calls: DataFrame, batch_id: int) -> None:
        call_log.append(calls.withColumns(dict(per)), batch_id)
        new_calls_df = call_log.read(after=batch_id - 1)
        if not call_log.exists(before=batch_id):
            handler(build_profiles(new_calls_df, features, per, counting), batch_id)
            return
        history_df = call_log.read()
        for period_col in per:
            # Safe to collect to the driver: the number of calendar periods is small.
            affected_periods = new_calls_df.agg(collect_set(period_col)).first()[0]
            history_df = history_df.filter(
                col(period_col).isin(affected_periods) | col(period_col).isNull()
            )
        handler(
            materialize(
                Cohort(new_calls_df).profiles(history_df, features, per, counting)
            ),
            batch_id,
        )

    stream.consume(stream.source("cdr"), recompute_profiles, cache=False)


def _update_counters(
    before: DataFrame | None, calls: DataFrame, keep: int
) -> DataFrame:
    """Merge ``calls`` into per-subscriber counters: previous and new totals, and the ``keep`` earliest timestamps.

    The row number limit is applied within each task before the shuffle, so a hot key shuffles
    at most ``keep`` timestamps per task.
    """
    row_number = F.row_number().over(Window.partitionBy("msisdn").orderBy("call_time"))
    earliest_df = calls.withColumn("place", row_number).filter(col("place") <= keep)
    counts_df = calls.groupBy("msisdn").agg(
        count("*").alias("calls"), lit(0).cast("long").alias("calls_before")
    )
    partials_df = counts_df.unionByName(
        earliest_df.select("msisdn", array("call_time").alias("earliest")),
        allowMissingColumns=True,
    )
    if before is not None:
        partials_df = partials_df.unionByName(
            before.withColumn("calls_before", col("calls"))
        )
    return partials_df.groupBy("msisdn").agg(
        F.sum("calls").alias("calls"),
        F.sum("calls_before").alias("calls_before"),
        F.slice(sort_array(flatten(collect_list("earliest"))), 1, keep).alias(
            "earliest"
        ),
    )
