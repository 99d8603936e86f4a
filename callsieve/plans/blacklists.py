"""Jobs that apply the fraud rules and maintain the blacklists."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc

from callsieve.functions.calls import WATCHED_CELL, Cell
from callsieve.operators import blacklists, replay, traffic
from callsieve.operators.joins import join_null_safe
from callsieve.operators.profiles import build_profiles
from callsieve.operators.rules import (
    SCREENING_RULES,
    BroadRule,
    Rule,
    ShortCallRule,
    StrictRule,
    VolumeRule,
    get_required_features,
    match_rules,
)
from callsieve.plans.profiles import subscriber_features
from callsieve.plans.run import Run, Workspace
from callsieve.session import run_concurrently, materialize

BROAD, STRICT = "broad", "strict"
STRICT_BLACKLIST = f"blacklists/{STRICT}"

_VOLUME_FEATURES = (
    "calls",
    "total_duration",
    "avg_duration",
    "short_call_pct",
    "callees",
)


def volume_blacklist(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    rule: VolumeRule = VolumeRule(),
    as_of: str | None = None,
) -> DataFrame:
    """Rebuild the high-volume blacklist, return it by descending call count, and report on overall traffic.

    The blacklist and the report share a single aggregation of the calls.
    """
    run = Run(spark, data_dir, workspace)
    features = get_required_features(
        [rule], *_VOLUME_FEATURES, *traffic.SUMMARY_FEATURES
    )
    profiles = materialize(build_profiles(run.calls(), features))
    run.report("volume_blacklist", traffic=traffic.summarize_traffic(profiles))
    suspects = profiles.filter(rule.matches()).select("msisdn", *_VOLUME_FEATURES)
    stored_blacklist = run.table("blacklists/volume").replace(
        blacklists.with_detected_at(suspects, as_of)
    )
    return stored_blacklist.orderBy(desc("calls"), asc_nulls_last("msisdn"))


def broad_blacklist(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    rule: BroadRule = BroadRule(),
    as_of: str | None = None,
) -> DataFrame:
    """Rebuild the broad blacklist: all subscribers who behave like a SIM box, with their profiles."""
    run = Run(spark, data_dir, workspace)
    run.require(subscriber_features)
    suspects = run.stored_profiles().filter(rule.matches())
    return run.table(f"blacklists/{BROAD}").replace(
        blacklists.with_detected_at(suspects, as_of)
    )


def exclusive_cell_subscribers(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    profiles: DataFrame | None = None,
    *,
    cell: Cell = WATCHED_CELL,
) -> DataFrame:
    """Rebuild the list of subscribers whose outgoing calls all originate from ``cell``.

    Pass freshly built ``profiles`` that include ``watched_cell_calls`` to avoid an extra scan.
    """
    run = Run(spark, data_dir, workspace)
    return run.table(cell_list_name(cell)).replace(
        blacklists.exclusive_cell_subscribers(run.calls(), cell, profiles)
    )


def strict_blacklist(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    cell: Cell = WATCHED_CELL,
    rule: StrictRule = StrictRule(),
    as_of: str | None = None,
) -> DataFrame:
    """Rebuild the strict blacklist: subscribers on the watched cell's list whose profile also matches the rule.

    A reused workspace skips reading the calls, so different thresholds can be tested in seconds.
    """
    run = Run(spark, data_dir, workspace)
    run_concurrently(
        spark,
        lambda: run.require(subscriber_features),
        lambda: run.require(exclusive_cell_subscribers, cell=cell),
    )
    suspects = blacklists.strict_suspects(
        run.stored_profiles(), run.table(cell_list_name(cell)).read(), rule
    )
    return run.table(STRICT_BLACKLIST).replace(
        blacklists.with_detected_at(suspects, as_of)
    )


def hotlist_blacklist(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    rule: StrictRule = StrictRule(),
) -> DataFrame:
    """Apply the strict rule to all hotlist cells at once."""
    run = Run(spark, data_dir, workspace)
    candidates = materialize(
        blacklists.hotlist_subscribers(run.calls(), run.input("hotlist_cells"))
    )
    return candidates.join(
        run.profiles_of(candidates, rule.features).filter(rule.matches()), "msisdn"
    )


def suspect_cells(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    blacklist: str = BROAD,
) -> DataFrame:
    """Rank cells by the number of suspects who call only from that cell, to identify hotlist candidates."""
    run = Run(spark, data_dir, workspace)
    return blacklists.suspect_cells(
        run.calls(),
        get_blacklisted_profiles(run, blacklist),
        run.input("hotlist_cells"),
    )


def weekly_blacklist(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    rule: BroadRule = BroadRule(),
) -> DataFrame:
    """List each week's suspects using only that week's calls, distinguishing new from recurring suspects."""
    return blacklists.weekly_suspects(Run(spark, data_dir, workspace).calls(), rule)


def screen_by_rules(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    rules: Sequence[Rule] = SCREENING_RULES,
) -> DataFrame:
    """List subscribers who match at least one fraud rule, with a flag for each rule."""
    profiles = Run(spark, data_dir, workspace).profiles(
        get_required_features(rules, "out_calls")
    )
    suspects = match_rules(profiles, rules).filter(col("rules_matched") > 0)
    return suspects.select(
        "msisdn", "out_calls", *[rule.name for rule in rules], "rules_matched"
    )


def rule_short_calls(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    rule: ShortCallRule = ShortCallRule(),
) -> DataFrame:
    """List subscribers with many short calls on several devices, by total and by daily volume."""
    flags = {
        "by_total": replace(rule, per_day=False).matches(),
        "by_day": replace(rule, per_day=True).matches(),
    }
    return (
        Run(spark, data_dir, workspace)
        .profiles(rule.features)
        .withColumns(flags)
        .filter("by_total OR by_day")
    )


def known_target_callers(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    blacklist: str = BROAD,
    min_targets: int = 2,
    max_callers: int = 25,
) -> DataFrame:
    """Corroborate blacklist entries and find new leads among the callers of known bypass targets."""
    run = Run(spark, data_dir, workspace)
    targets = run.input("known_targets")
    suspects = get_blacklisted_profiles(run, blacklist)
    return blacklists.known_target_callers(
        run.calls(), targets, suspects, min_targets, max_callers
    )


def detection_delay(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    rule: BroadRule = BroadRule(),
) -> DataFrame:
    """Backtest hourly detection: when each suspect is first flagged and how much traffic blocking would prevent."""
    return replay.detection_delays(Run(spark, data_dir, workspace).calls(), rule)


def get_blacklisted_profiles(run: Run, blacklist: str, *features: str) -> DataFrame:
    """Return suspects on the ``broad`` or ``strict`` blacklist, with the broad rule's features plus ``features``.

    A reused workspace returns the stored blacklist with its original thresholds; rules are not re-evaluated.
    """
    if blacklist not in (BROAD, STRICT):
        raise ValueError(f"Unknown blacklist {blacklist!r}; choose {BROAD} or {STRICT}")
    features = get_required_features([BroadRule()], *features)
    if blacklist == BROAD and not run.workspace.reuse:
        return run.profiles(features).filter(BroadRule().matches())
    run.require(strict_blacklist)
    suspects = run.table(f"blacklists/{blacklist}").read()
    missing_features = [
        feature for feature in features if feature not in suspects.columns
    ]
    if missing_features:
        suspects = join_null_safe(
            suspects, run.profiles(missing_features), ["msisdn"], "left"
        )
    return suspects.select("msisdn", *features)


def cell_list_name(cell: Cell) -> str:
    return f"cell_lists/{cell}"
