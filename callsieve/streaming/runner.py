"""Write streams to stored tables with exactly-once semantics across restarts.

Spark's checkpoint records the files in each batch and replays an incomplete batch with the same
rows. Table writes are versioned by batch ID, which makes replays idempotent.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from callsieve.models.classifier import Classifier
from callsieve.plans.run import Run
from callsieve.sources.stored import AppendTable, KeyedTable, SnapshotTable
from callsieve.sources.tables import stream_table
from callsieve.sources.versions import CHECKPOINT, VersionedFolder

# State grows with the number of distinct values, so store it on disk in RocksDB rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a stream.

    By default the stream processes all available files and stops. With an ``interval`` such as
    ``"1 minute"`` it keeps polling for new files. ``files_per_batch`` limits the size of each micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = 1000


class Stream:
    """A named stream in a job run. Its checkpoint and tables share a directory and must be kept together."""

    def __init__(self, run: Run, name: str, pace: Pace = Pace()):
        self._run, self._pace = run, pace
        self._folder = run.path(f"streams/{name}")

    def source(self, table: str) -> DataFrame:
        """Read an input table as a stream, with the configured limit on files per batch."""
        return stream_table(
            self._run.spark, self._run.data_dir, table, self._pace.files_per_batch
        )

    def frozen_model(self, get_model: Callable[[], Classifier]) -> Classifier:
        """Load the stream's model snapshot, which is saved once before the first batch and never refreshed."""
        spark = self._run.spark
        model_store = VersionedFolder(self._run.spark, f"{self._folder}/model")
        if not model_store.exists():
            model_store.commit(partial(get_model().save, spark))
        return Classifier.load(spark, model_store.latest().folder)

    def frozen_table(
        self, name: str, build_table: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return a static table, which is built once before the first batch and never refreshed."""
        table = SnapshotTable(self._run.spark, f"{self._folder}/{name}")
        return table.read() if table.exists() else table.replace(build_table())

    def table(self, name: str, key: Sequence[str] = ("msisdn",)) -> KeyedTable:
        return KeyedTable(self._run.spark, f"{self._folder}/{name}", key)

    def log(self, name: str) -> AppendTable:
        return AppendTable(self._run.spark, f"{self._folder}/{name}")

    def consume(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        cache: bool = True,
    ) -> None:
        """Pass each micro-batch of new or updated rows to ``handler``, along with a 1-based batch ID.

        ``cache`` can be disabled if the handler reads the entire batch exactly once.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Evaluating the batch updates the streaming state, so it must be fully evaluated exactly once.
            if cache:
                batch_df.persist().count()
            try:
                handler(batch_df, batch_id + 1)
            finally:
                batch_df.unpersist()

        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _STREAM_START_LOCK, _temporary_conf_defaults(
            self._run.spark, _STATE_STORE_DEFAULTS
        ):
            query = writer.start(checkpointLocation=f"{self._folder}/{CHECKPOINT}")
        try:
            query.awaitTermination()
        finally:
            query.stop()


def upsert_or_delete(
    table: KeyedTable, updates_df: DataFrame, batch_id: int, condition: Column
) -> None:
    """Upsert the updated rows that satisfy ``condition`` and delete those that no longer do."""
    deletes_df = (
        table.read(before=batch_id, keys_of=updates_df.filter(~condition))
        if table.exists(before=batch_id)
        else None
    )
    table.merge(batch_id, updates_df.filter(condition), deletes_df)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session, so a starting query inherits them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
