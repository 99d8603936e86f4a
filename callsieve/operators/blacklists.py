"""Suspect blacklists, refined with evidence from cell locations and called numbers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    localtimestamp,
    regexp_replace,
    when,
)

from callsieve.functions import calls as call
from callsieve.functions.arithmetic import rounded_percent, total
from callsieve.functions.calls import WATCHED_CELL, Cell
from callsieve.functions.text import strip_whitespace
from callsieve.operators.joins import join_null_safe, salted_lookup, with_membership
from callsieve.operators.ordering import with_rank
from callsieve.operators.profiles import build_profiles
from callsieve.operators.rules import BroadRule, Rule, StrictRule
from callsieve.session import materialize

CELL_KEYS = ["lac", "cell_id"]


def with_detected_at(
    suspects: DataFrame, as_of: datetime | str | None = None
) -> DataFrame:
    """Add a constant ``detected_at`` column: ``as_of`` if given, otherwise the query execution time."""
    detected_at = lit(str(as_of)).cast("timestamp_ntz") if as_of else localtimestamp()
    return suspects.withColumn("detected_at", detected_at)


def exclusive_cell_subscribers(
    calls: DataFrame, cell: Cell = WATCHED_CELL, profiles: DataFrame | None = None
) -> DataFrame:
    """Return callers whose outgoing calls all originate from ``cell``, with their ``out_calls`` count.

    For the watched cell, pass ``profiles`` built from these calls, including ``watched_cell_calls``, to avoid a rescan.
    """
    if profiles is None or cell != WATCHED_CELL:
        outgoing = calls.filter(call.is_outgoing()).groupBy("msisdn")
        callers = outgoing.agg(
            count("*").alias("out_calls"),
            bool_and(cell.carried_call()).alias("exclusive"),
        )
    else:
        callers = profiles.filter("out_calls > 0").withColumn(
            "exclusive", expr("watched_cell_calls = out_calls")
        )
    return callers.filter("exclusive").select("msisdn", "out_calls")


def strict_suspects(
    profiles: DataFrame, cell_subscribers: DataFrame, rule: Rule = StrictRule()
) -> DataFrame:
    """Return the profiles that match ``rule`` and belong to a subscriber in ``cell_subscribers``."""
    return profiles.filter(rule.matches()).join(cell_subscribers, "msisdn", "left_semi")


def hotlist_subscribers(calls: DataFrame, hotlist: DataFrame) -> DataFrame:
    """Return subscribers whose outgoing calls all originate from a single ``hotlist`` cell, with that cell."""
    return _single_cell_subscribers(_calls_per_cell(calls)).join(
        hotlist, CELL_KEYS, "left_semi"
    )


def suspect_cells(
    calls: DataFrame, suspects: DataFrame, hotlist: DataFrame
) -> DataFrame:
    """Return the cells that suspects call from, ranked by the number of suspects who call only from that cell."""
    flags = suspects.select("msisdn", lit(True).alias("suspect"))
    usage = materialize(
        join_null_safe(_calls_per_cell(calls), flags, ["msisdn"], "left")
    )
    cells = (
        usage.dropna(subset=CELL_KEYS)
        .groupBy(*CELL_KEYS)
        .agg(
            F.sum("out_calls").alias("out_calls"),
            count("*").alias("callers"),
            total(when(col("suspect"), col("out_calls"))).alias("suspect_calls"),
            count("suspect").alias("suspects"),
        )
        .filter(col("suspects") > 0)
    )
    exclusive_counts = (
        _single_cell_subscribers(usage.filter("suspect"))
        .groupBy(*CELL_KEYS)
        .agg(count("*").alias("exclusive_suspects"))
    )
    cells = cells.join(exclusive_counts, CELL_KEYS, "left").fillna(
        {"exclusive_suspects": 0}
    )
    order_by = [desc("exclusive_suspects"), desc("suspect_calls"), *CELL_KEYS]
    return with_rank(
        with_membership(cells, hotlist, CELL_KEYS, "on_hotlist"), order_by
    ).drop("rank_total")


def weekly_suspects(calls: DataFrame, rule: Rule = BroadRule()) -> DataFrame:
    """Find each week's suspects independently, adding a running count of weeks listed and the first week listed."""
    suspects = build_profiles(
        calls, rule.features, per={"week_start": call.week_start()}
    ).filter(rule.matches())
    cumulative_window = Window.partitionBy("msisdn").orderBy("week_start")
    return suspects.withColumns(
        {
            "times_listed": count("*").over(cumulative_window),
            "first_week": F.min("week_start").over(cumulative_window),
        }
    )


def diff_blacklist(
    old_df: DataFrame, new_df: DataFrame, rule: Rule = BroadRule()
) -> DataFrame:
    """Return subscribers ``added`` to or ``removed`` from the blacklist between the old and new profiles.

    Subscribers missing from ``new_df`` are treated as unchanged.
    """

    def with_prefix(profiles: DataFrame, prefix: str) -> DataFrame:
        feature_cols = [
            col(feature).alias(f"{prefix}_{feature}") for feature in rule.features
        ]
        return profiles.select(
            "msisdn", rule.matches().alias(f"{prefix}_listed"), *feature_cols
        )

    joined = join_null_safe(
        with_prefix(new_df, "new"), with_prefix(old_df, "old"), ["msisdn"], "left"
    ).fillna({"old_listed": False})
    return joined.filter(col("old_listed") != col("new_listed")).select(
        "msisdn",
        when(col("new_listed"), "added").otherwise("removed").alias("movement"),
        *[
            f"{prefix}_{feature}"
            for feature in rule.features
            for prefix in ("old", "new")
        ],
    )


def known_target_callers(
    calls: DataFrame,
    targets: DataFrame,
    suspects: DataFrame,
    min_targets: int = 2,
    max_callers: int = 25,
) -> DataFrame:
    """Return subscribers who called a number in ``targets``, with call counts and a ``finding``.

    Targets are entered manually, so whitespace and a leading ``+`` are stripped on both sides of the join. A target
    with more than ``max_callers`` callers may be a public number listed by mistake. Its callers are still returned,
    but those calls count towards ``busy_target_calls`` instead of ``target_calls`` and do not affect the ``finding``.

    A single target may be an acquaintance, so with fewer than ``min_targets`` distinct targets the ``finding`` is
    ``incidental``. Otherwise it is ``corroborated`` for callers in ``suspects`` and ``new_lead`` for the rest.
    """
    number = regexp_replace(strip_whitespace("called_number"), r"^\+", "").alias(
        "number"
    )
    call_counts = materialize(
        calls.filter(call.is_outgoing())
        .groupBy("msisdn", number)
        .agg(count("*").alias("calls"))
    )
    callees = (
        call_counts.filter(col("number") != "")
        .groupBy("number")
        .agg((count("*") > max_callers).alias("busy"))
    )
    matched_targets = callees.join(targets.select(number), "number", "left_semi")
    callers = (
        salted_lookup(
            call_counts, matched_targets, "number", spread_by="msisdn", how="left"
        )
        .groupBy("msisdn")
        .agg(
            F.sum("calls").alias("out_calls"),
            total(when(~col("busy"), col("calls"))).alias("target_calls"),
            count_if(~col("busy")).alias("targets_called"),
            total(when(col("busy"), col("calls"))).alias("busy_target_calls"),
        )
        .filter("target_calls > 0 OR busy_target_calls > 0")
        .withColumn("target_call_pct", rounded_percent("target_calls", "out_calls"))
    )
    flags = suspects.select("msisdn", lit(True).alias("on_blacklist"))
    finding = (
        when(col("targets_called") < max(min_targets, 1), "incidental")
        .when(col("on_blacklist"), "corroborated")
        .otherwise("new_lead")
    )
    callers = join_null_safe(callers, flags, ["msisdn"], "left").fillna(
        {"on_blacklist": False}
    )
    return callers.withColumn("finding", finding)


def _calls_per_cell(calls: DataFrame) -> DataFrame:
    """Count outgoing calls per subscriber and cell. Rows per subscriber are bounded by the network's cell count."""
    return (
        calls.filter(call.is_outgoing())
        .groupBy("msisdn", *CELL_KEYS)
        .agg(count("*").alias("out_calls"))
    )


def _single_cell_subscribers(calls_per_cell: DataFrame) -> DataFrame:
    """Return subscribers with exactly one row in ``calls_per_cell``, along with that cell."""
    return (
        calls_per_cell.groupBy("msisdn")
        .agg(count("*").alias("cells"), *[F.max(key).alias(key) for key in CELL_KEYS])
        .filter(col("cells") == 1)
        .drop("cells")
    )
