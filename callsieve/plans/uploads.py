"""Jobs that ingest call files uploaded by switches after the main load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from callsieve.operators import blacklists, refresh, uploads
from callsieve.operators.cohort import Cohort
from callsieve.operators.rules import BroadRule
from callsieve.plans.profiles import subscriber_features
from callsieve.plans.run import BASIC_PROFILES, PROFILES, Run, Workspace
from callsieve.session import run_concurrently, materialize
from callsieve.sources.schemas import CALLS
from callsieve.sources.stored import SnapshotTable


def ingest_call_uploads(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Append valid uploaded lines to the call store, partitioned by day, and quarantine invalid ones."""
    run = Run(spark, data_dir, workspace)
    store = run.call_store()
    store.load(run.input("cdr_uploads"))
    return store.records.read().select("line_id", *CALLS.names)


def upload_quarantine(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Store every rejected line with its rejection reason and per-file counts, to help troubleshoot the switch."""
    run = Run(spark, data_dir, workspace)
    return run.table("quarantine_report").replace(
        uploads.quarantine_report(run.input("cdr_uploads"))
    )


def refresh_features_with_uploads(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Incrementally update the stored profiles with records ingested since the last refresh.

    Each profile table records its last applied load in the same commit as its rows. Reruns are
    therefore idempotent, and a restart repeats only uncommitted work.

    The full call history of the affected subscribers is reread.
    """
    run = Run(spark, data_dir, workspace)
    run_concurrently(
        spark,
        lambda: run.require(subscriber_features),
        lambda: run.require(ingest_call_uploads),
    )
    if run.table(BASIC_PROFILES).exists():
        _refresh_profiles_incrementally(run, run.table(BASIC_PROFILES))
    return _refresh_profiles_incrementally(run, run.table(PROFILES))


def blacklist_changes(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    rule: BroadRule = BroadRule(),
) -> DataFrame:
    """Preview the blacklist additions and removals that the uploaded records would cause."""
    return blacklists.diff_blacklist(
        *get_profiles_before_and_after_upload(
            Run(spark, data_dir, workspace), rule.features
        ),
        rule,
    )


def get_profiles_before_and_after_upload(
    run: Run, features: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return profiles for the subscribers in the uploaded files, before and after applying the new records."""
    calls = run.calls()
    new_calls = materialize(
        uploads.parse_valid_records(run.input("cdr_uploads")).select(CALLS.names)
    )
    history = calls.withColumn("after", lit([False, True]))
    all_calls = history.unionByName(new_calls.withColumn("after", lit([True])))
    profiles = materialize(
        Cohort(new_calls).profiles(all_calls, features, per={"after": col("after")})
    )
    return profiles.filter("NOT after").drop("after"), profiles.filter("after").drop(
        "after"
    )


def _refresh_profiles_incrementally(run: Run, table: SnapshotTable) -> DataFrame:
    records = run.call_store().records
    last_applied_load = table.latest().notes.get("last_load", -1)
    latest_load = records.latest().number
    if last_applied_load >= latest_load:
        return table.read()
    all_calls = run.calls().unionByName(records.read().select(CALLS.names))
    profiles = refresh.upsert_profiles(
        table.read(), all_calls, arrivals=records.read(after=last_applied_load)
    )
    return table.replace(profiles, sort_by="msisdn", last_load=latest_load)
