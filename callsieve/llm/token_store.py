"""Store a tokenized corpus in Parquet list columns, with a layout optimised for selective reads."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from callsieve.llm.blocks import split_into_blocks, broadcast_with_code, text_bytes
from callsieve.llm.encoding import ENCODING_BLOCK_BYTES, TextEncoder
from callsieve.operators.ordering import SortedRows
from callsieve.sources.formats import PARQUET, FileFormat

MAX_BROADCAST_SHARDS = 2_000_000

_DOCUMENTS_SCHEMA = (
    "doc_id long, shard int, offset long, end_offset long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long, shard_end long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet writer settings for a token store.

    Token ids use ``dictionary`` or ``delta`` encoding; the other columns are monotonic and always delta-encoded. A
    row group is the unit of read parallelism, and a page is the smallest unit readable through the page indexes.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def file_format(self) -> FileFormat:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"Unknown encoding '{self.encoding}'; choose dictionary or delta"
            )
        options = {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 * 2**20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }
        return FileFormat("parquet", options)


class TokenStore:
    """A folder with a ``documents`` table sorted by id, one file per shard, and a small ``shards`` table.

    Document offsets are relative to their shard, and shard offsets to the corpus. Texts are therefore
    shuffled and encoded only once, and the token ids are never shuffled.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._documents_path = f"{folder.rstrip('/')}/documents"
        self._shards_path = f"{folder.rstrip('/')}/shards"

    def write(
        self,
        documents: DataFrame,
        encoder: TextEncoder,
        end_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> TokenStore:
        """Encode each ``text`` in full, append ``end_id`` and write the store, which must not already exist.

        Null texts are treated as empty and encode to just ``end_id``. Rows are not deduplicated. Ties on id are broken
        by text hash, and null ids sort last. Empty input produces an empty store. Other columns are
        ignored. The shard table is written last, so a partially written store cannot be read.
        """
        broadcast_encoder = broadcast_with_code(self._spark, encoder)

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for block in split_into_blocks(batches, ENCODING_BLOCK_BYTES):
                ids = broadcast_encoder.value.encode(block["text"].to_pylist(), end_id)
                shard = np.full(len(block), TaskContext.get().partitionId(), np.int32)
                offsets = ids.offsets.to_numpy().astype(np.int64) + tokens_written
                position_columns = {
                    "shard": shard,
                    "offset": offsets[:-1],
                    "end_offset": offsets[1:],
                }
                yield pa.record_batch(
                    {"doc_id": block["doc_id"], **position_columns, "ids": ids}
                )
                tokens_written = offsets[-1]

        texts = documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        sorted_texts = texts.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
        layout.file_format().write(
            sorted_texts.mapInArrow(encode_shard, _DOCUMENTS_SCHEMA),
            self._documents_path,
        )

        shard_sizes = (
            self._documents().groupBy("shard").agg(F.max("end_offset").alias("size"))
        )
        shards = (
            SortedRows.of(shard_sizes, ["shard"])
            .with_running_sums(shard_end=col("size"))
            .rows()
        )
        PARQUET.write(
            shards.selectExpr("shard", "shard_end - size AS shard_start", "shard_end"),
            self._shards_path,
        )
        return self

    def read(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

        Token pages are only read if ``ids`` is selected, and a filter on ``doc_id`` skips row groups and pages.
        """
        return self._placed(self._documents())

    def read_range(self, start: int, end: int) -> DataFrame:
        """Like :meth:`read`, but for the corpus token range ``[start, end)``, trimming documents at its boundaries."""
        overlapping_shards = self._shards().filter(
            (col("shard_end") > start) & (col("shard_start") < end)
        )
        first, last = overlapping_shards.agg(
            *[agg_func(struct("shard", "shard_start")) for agg_func in (F.min, F.max)]
        ).first()
        if first is None or start >= end:
            return self.read().limit(0)
        shard = col("shard")
        overlaps_range = (
            shard.between(first.shard, last.shard)
            & ((shard > first.shard) | (col("end_offset") > start - first.shard_start))
            & ((shard < last.shard) | (col("offset") < end - last.shard_start))
        )
        trimmed_start = greatest("start", lit(start))
        size = least(col("start") + col("n_tokens"), lit(end)) - trimmed_start
        ids = F.slice("ids", _to_int(trimmed_start - col("start") + 1), _to_int(size))
        return self._placed(self._documents().filter(overlaps_range)).withColumns(
            {"start": trimmed_start, "n_tokens": size, "ids": ids}
        )

    def _documents(self) -> DataFrame:
        return PARQUET.read(self._spark, _DOCUMENTS_SCHEMA, self._documents_path)

    def _shards(self) -> DataFrame:
        return PARQUET.read(self._spark, _SHARDS_SCHEMA, self._shards_path)

    def _placed(self, documents: DataFrame) -> DataFrame:
        shards = self._shards()
        joined_df = documents.join(
            broadcast(shards) if shards.count() <= MAX_BROADCAST_SHARDS else shards,
            "shard",
        )
        return joined_df.selectExpr(
            "doc_id",
            "shard_start + offset AS start",
            "end_offset - offset AS n_tokens",
            "ids",
        )


def _to_int(number: Column) -> Column:
    return number.cast("int")
