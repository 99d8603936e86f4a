"""Streaming job for fraud review verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsieve.operators.review import (
    resolve_latest_verdicts,
    rejected_requests,
    requested_verdicts,
)
from callsieve.plans.run import Run, Workspace
from callsieve.streaming.runner import Pace, Stream


def stream_verdict_upserts(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert requests into the verdict table as they arrive, and log those with an invalid status.

    Each verdict is stored with its request ID, so an older request that arrives late cannot overwrite it.
    """
    run = Run(spark, data_dir, workspace)
    stream = Stream(run, "verdicts", pace)
    verdicts = stream.table("verdicts")
    rejected_log = stream.log("rejected")
    if not verdicts.exists():
        verdicts.merge(
            0, run.verdicts().selectExpr("*", "CAST(NULL AS BIGINT) AS request_id")
        )

    def upsert_batch(requests_df: DataFrame, batch_id: int) -> None:
        updates_df = requested_verdicts(requests_df)
        existing_df = verdicts.read(before=batch_id, keys_of=updates_df)
        rejected_log.append(rejected_requests(requests_df), batch_id)
        verdicts.merge(batch_id, resolve_latest_verdicts(existing_df, updates_df))

    stream.consume(stream.source("verdict_requests"), upsert_batch)
    return verdicts.read().drop("request_id")
