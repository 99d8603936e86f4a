"""Count tokens per document in flat, unindexed token id files by scanning for the separator token."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    expr,
    least,
    lit,
    size,
    when,
)

from callsieve.sources.files import escape_glob
from callsieve.sources.scratch import scratch_table

BLOCK_TOKENS = 2**22

_BYTES_PER_TASK = 128 * 2**20
_BLOCK_COLUMNS = ["path", "size", "first"]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's ``path``, ``length`` and ``content``. Files are only read if ``content`` is selected."""
    return (
        spark.read.format("binaryFile")
        .load(escape_glob(folder))
        .select("path", "length", "content")
    )


def count_tokens(
    files: DataFrame,
    separator_id: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count tokens per document in ``files (path, length)``, each a raw array of NumPy dtype ``id_type``.

    Each row has the ``path``, the zero-based ``document`` index in that file, its ``start`` token offset, ``n_tokens``
    excluding the separator, and whether it is ``terminated`` by one. Tasks read blocks of ``block_tokens`` tokens
    independently, so even a single large file is scanned in parallel. A prefix scan over each block's document count
    and last end offset then gives the number of preceding documents and the start of the block's first document.

    If PyArrow cannot open the filesystem, blocks are sliced from the ``content`` column of :func:`read_token_files`
    instead. Spark loads that column one whole file at a time, so each file must then fit in a task's memory.

    A document may span any number of blocks. Consecutive separators delimit an empty document, and tokens after the
    last separator form an unterminated one. Empty files, null paths or lengths, and empty input produce no rows.
    Files are deduplicated and other columns are ignored. A file ending in a partial token id raises ``ValueError``.
    """
    dtype = np.dtype(id_type)
    if not np.iinfo(dtype).min <= separator_id <= np.iinfo(dtype).max:
        raise ValueError(f"Ids of type {id_type} cannot be {separator_id}")

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch.to_pylist()):
                ids = np.frombuffer(
                    block.get("data")
                    or _read_range(block["path"], block["offset"], block["bytes"]),
                    dtype,
                )
                ends = np.flatnonzero(ids == separator_id) + block["first"]
                if (
                    block["first"] + len(ids) == block["size"]
                    and ids[-1] != separator_id
                ):
                    ends = np.append(ends, block["size"])
                yield batch.select(_BLOCK_COLUMNS).slice(row, 1).append_column(
                    "ends", pa.array([ends], pa.list_(pa.int64()))
                )

    blocks = _split_files_into_blocks(files, dtype.itemsize, block_tokens)
    scanned_blocks = blocks.mapInArrow(
        find_document_ends, "path string, size long, first long, ends array<long>"
    ).filter("size(ends) > 0")
    summary_columns = {"documents": size("ends"), "last_end": element_at("ends", -1)}
    scanned_blocks = scratch_table(
        scanned_blocks.dropDuplicates(_BLOCK_COLUMNS).withColumns(summary_columns)
    )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = scanned_blocks.select(
        "path",
        "first",
        coalesce(F.sum("documents").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    spans_expr = "transform(ends, (stop, i) -> struct(i, coalesce(get(ends, i - 1), end_before) + 1, stop))"
    return (
        scanned_blocks.join(block_offsets, ["path", "first"])
        .selectExpr(
            "path",
            "size",
            "documents_before",
            f"inline({spans_expr}) AS (place, start, stop)",
        )
        .selectExpr(
            "path",
            "documents_before + place AS document",
            "start",
            "stop - start AS n_tokens",
            "stop < size AS terminated",
        )
    )


def _split_files_into_blocks(
    files: DataFrame, id_bytes: int, block_tokens: int
) -> DataFrame:
    """Return one row per block: ``path``, file ``size`` in tokens, ``first`` token offset, and byte range or ``data``."""

    def explode_blocks(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("*", f"length div {id_bytes} AS size")
            .selectExpr(
                "*", f"explode(sequence(0L, size - 1, {block_tokens}L)) AS first"
            )
            .withColumn("offset", col("first") * id_bytes)
            .withColumn(
                "bytes", least(col("size") - col("first"), lit(block_tokens)) * id_bytes
            )
        )

    files = files.filter("path IS NOT NULL AND length > 0")
    distinct_files = scratch_table(files.select("path", "length").distinct())
    is_truncated = col("length") % id_bytes != 0
    total_bytes, sample_path, truncated_path = distinct_files.agg(
        F.sum("length"), F.min("path"), F.min(when(is_truncated, col("path")))
    ).first()
    if truncated_path:
        raise ValueError(
            f"{truncated_path} does not hold a whole number of {id_bytes}-byte ids"
        )
    if (
        sample_path
        and ("content", "binary") in files.dtypes
        and not _supports_range_reads(sample_path)
    ):
        data = expr("substring(content, int(offset) + 1, int(bytes)) AS data")
        return explode_blocks(files.select("path", "length", "content")).select(
            *_BLOCK_COLUMNS, data
        )
    num_partitions = max(
        (total_bytes or 0) // _BYTES_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    return explode_blocks(distinct_files).repartition(num_partitions, "path", "first")


def _supports_range_reads(path: str) -> bool:
    try:
        _read_range(path, 0, 1)
    except (OSError, pa.ArrowException):
        return False
    return True


def _read_range(path: str, offset: int, num_bytes: int) -> bytes:
    uri = (
        path
        if path.startswith("/")
        else quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )
    filesystem, file_path = FileSystem.from_uri(uri)
    with filesystem.open_input_file(file_path) as file:
        return file.read_at(num_bytes, offset)
