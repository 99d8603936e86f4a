"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    get,
    inline,
    lit,
    sort_array,
    transform,
    xxhash64,
)

ROW_COLUMN = "row"
DOCUMENT_KEYS = ["doc", "text_hash"]
SPANS_SCHEMA = "array<struct<start:int,end:int>>"

_MAX_DOC_ID = 2**63 - 1


def document_key_columns() -> dict[str, Column]:
    """Return the two non-null join keys that identify a document and define the corpus order.

    Rows with the same id and text count as one document. Null ids sort last.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return dict(zip(DOCUMENT_KEYS, [doc_id, xxhash64("text")]))


def named(**columns: Column) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack each input row into a struct to avoid column name collisions, and add ``columns`` alongside it."""
    return rows.select(F.struct("*").alias(ROW_COLUMN), *named(**columns))


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the packed columns and add ``results``, overwriting any columns with the same name."""
    if not results:
        return rows.select(f"{ROW_COLUMN}.*")
    temp_column = f"results_{uuid.uuid4().hex}"
    unpacked_df = rows.select(
        f"{ROW_COLUMN}.*", F.struct(*named(**results)).alias(temp_column)
    )
    return unpacked_df.withColumns(
        {name: col(temp_column)[name] for name in results}
    ).drop(temp_column)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct into columns, using a generator so downstream filters and projections do not recompute it."""
    return inline(array(struct))


def merge_spans(spans: Column) -> Column:
    """Sort an array of half-open ``(start, end)`` spans and merge overlapping or adjacent ones."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return arrays_zip(merged_starts, merged_ends).cast(SPANS_SCHEMA)

    return let(
        F.struct(
            *named(starts=sort_array(spans["start"]), ends=sort_array(spans["end"]))
        ),
        merge,
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of ``spans``, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` of ``labels (doc_id, label)`` by hash and return ``doc_id``, ``text`` and ``label``.

    Null ids and labels are ignored, and duplicate ids keep their highest label. The row limit makes the labels
    safe to broadcast, which avoids shuffling the text.
    """
    deduped_df = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_df = deduped_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    return documents.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
