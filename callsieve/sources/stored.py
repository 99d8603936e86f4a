"""Versioned tables with atomic overwrites, appends and upserts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from callsieve.operators.aggregation import latest_per_key
from callsieve.operators.joins import join_null_safe
from callsieve.sources.formats import PARQUET, FileFormat
from callsieve.sources.versions import Version, VersionedFolder

_BATCH, _DELETED = "_batch", "_deleted"


class _VersionedTable(VersionedFolder):
    """Base class for versioned tables. Each commit stores its schema, so reads need no schema inference."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat = PARQUET
    ):
        super().__init__(spark, path)
        self._format = file_format

    def _write(
        self,
        rows: DataFrame,
        version_number: int | None = None,
        partition_by: Sequence[str] = (),
        whole: bool = True,
        **notes: Any,
    ) -> Version:
        def write_data(version_dir: str) -> None:
            self._format.write(rows, version_dir, partition_by)

        return self.commit(
            write_data, version_number, whole, schema=rows.schema.jsonValue(), **notes
        )

    def read_versions(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            raise self._missing()
        schema = StructType.fromJson(versions[0].notes["schema"])
        version_dirs = [version.folder for version in versions]
        return self._format.read(
            self.spark, schema, *version_dirs, basePath=self.path
        ).select(schema.names)


class SnapshotTable(_VersionedTable):
    """A table that is fully overwritten on each write."""

    def replace(
        self,
        rows: DataFrame,
        sort_by: str | None = None,
        partition_by: Sequence[str] = (),
        **notes: Any,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot.

        With ``sort_by``, files are range-partitioned on that column, so selective lookups can
        skip most of the data.
        """
        version = self._write(
            rows.orderBy(sort_by) if sort_by else rows,
            partition_by=partition_by,
            **notes,
        )
        return self.read_versions([version])

    def read(self) -> DataFrame:
        return self.read_versions([self.latest()])


class AppendTable(_VersionedTable):
    """An append-only table."""

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
        **notes: Any,
    ) -> None:
        """Append ``rows``. The write is idempotent for a given ``batch_id``."""
        self._write(rows, batch_id, partition_by, whole=False, **notes)

    def read(self, after: int = -1) -> DataFrame:
        """Read all rows, or only those appended after version ``after``."""
        return self.read_versions(
            list(takewhile(lambda version: version.number > after, self.history()))
        )


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key, updated by streaming micro-batches.

    Each batch writes only its changed rows, and reads return the latest row per key. Every
    ``compact_every`` batches the table is compacted into a full snapshot, which bounds read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_every: int = 16,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self._compact_every = compact_every

    def merge(
        self, batch_id: int, upserts_df: DataFrame, deletes_df: DataFrame | None = None
    ) -> None:
        """Upsert ``upserts_df`` and delete the keys in ``deletes_df``. Replaying a batch is idempotent."""
        changes_df = upserts_df.withColumn(_DELETED, lit(False))
        if deletes_df is not None:
            tombstones_df = deletes_df.select(*self.key, lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn(_BATCH, lit(batch_id).cast("long"))

        prior_versions = self.in_force(before=batch_id)
        should_compact = len(prior_versions) >= self._compact_every
        if should_compact:
            changes_df = latest_per_key(
                self.read_versions(prior_versions).unionByName(changes_df),
                self.key,
                [_BATCH],
            )
            changes_df = changes_df.filter(~col(_DELETED))
        self._write(changes_df, batch_id, whole=should_compact or not prior_versions)

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest state, or the state prior to batch ``before``, optionally limited to keys in ``keys_of``."""
        versions = self.in_force(before)
        df = self.read_versions(versions)
        if keys_of is not None:
            df = join_null_safe(
                df, keys_of.select(self.key).distinct(), self.key, "left_semi"
            )
        if len(versions) > 1:
            df = latest_per_key(df, self.key, [_BATCH])
        return df.filter(~col(_DELETED)).drop(_BATCH, _DELETED)

    def written_in(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        df = self.read_versions(self.in_force(before=batch_id + 1)[:1])
        return df.filter((col(_BATCH) == batch_id) & ~col(_DELETED)).drop(
            _BATCH, _DELETED
        )
