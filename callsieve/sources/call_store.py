"""Storage for ingested call records and quarantined lines."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from callsieve.functions.calls import call_date
from callsieve.operators.uploads import parse_valid_records, get_rejected_lines
from callsieve.session import run_concurrently
from callsieve.sources.stored import AppendTable


class CallStore:
    """Stores valid records in ``records``, partitioned by call date, and rejected lines in ``quarantine``."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self.records = AppendTable(spark, f"{base_path}/records")
        self.quarantine = AppendTable(spark, f"{base_path}/quarantine")

    def load(self, lines_df: DataFrame) -> None:
        """Ingest raw lines idempotently, skipping any whose ``line_id`` is already stored."""
        min_id, max_id = lines_df.agg(F.min("line_id"), F.max("line_id")).first()
        id_range = range(0) if min_id is None else range(min_id, max_id + 1)
        valid_df = parse_valid_records(lines_df).withColumn("call_date", call_date())
        run_concurrently(
            self._spark,
            lambda: _append_new_rows(
                self.records, valid_df, id_range, partition_by=["call_date"]
            ),
            lambda: _append_new_rows(
                self.quarantine, get_rejected_lines(lines_df), id_range
            ),
        )


def _append_new_rows(
    table: AppendTable, df: DataFrame, ids: range, partition_by: Sequence[str] = ()
) -> None:
    """Append the rows not already in ``table``. Every ``line_id`` in ``df`` must be within ``ids``.

    Each load records its ID range and a high-water mark in its commit metadata. Deduplication stops scanning
    history once the high-water mark is below ``ids``, so a batch of higher IDs reads no earlier data.
    """
    recent = list(
        takewhile(lambda load: load.notes["highest_id"] >= ids.start, table.history())
    )
    overlapping = [
        load
        for load in recent
        if load.notes["ids"][0] < ids.stop and ids.start < load.notes["ids"][1]
    ]
    if overlapping:
        existing_df = table.read_versions(overlapping).filter(
            col("line_id").between(ids.start, ids.stop - 1)
        )
        df = df.join(existing_df, "line_id", "left_anti")
    highest_id = max([ids.stop - 1, *[load.notes["highest_id"] for load in recent]])
    # Rebalancing coalesces a day's few late records into one file and splits high-volume days.
    rebalanced_df = df.hint("rebalance", *partition_by)
    table.append(
        rebalanced_df,
        partition_by=partition_by,
        ids=[ids.start, ids.stop],
        highest_id=highest_id,
    )
