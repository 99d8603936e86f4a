"""Benchmark contamination detection in training texts using winnowing (Schleimer et al., SIGMOD 2003)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    least,
    lit,
    sort_array,
    struct,
    zip_with,
)

from callsieve.llm.blocks import (
    apply_block_udf,
    to_list_array,
    sizes_to_offsets,
    text_bytes,
    expand_run_indices,
)
from callsieve.llm.bloom import BloomFilter
from callsieve.llm.rows import (
    DOCUMENT_KEYS,
    SPANS_SCHEMA,
    total_span_length,
    expand_struct_once,
    document_key_columns,
    merge_spans,
    named,
    pack_rows,
    unpack_rows,
)
from callsieve.llm.words import LOWER_ALPHANUMERIC_TABLE, Minimisers, Words
from callsieve.sources.scratch import scratch_table

_FINGERPRINT_SCHEMA = (
    "struct<window:int,hash:long,start:int,end:int,left:array<long>,right:array<long>>"
)
_PREFILTER_ERROR_RATE = 1e-4


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find the spans of each document that match a benchmark item.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_words``, ``hit_spans``, ``n_hit`` and ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item in ``benchmark (item_id, text)``, or the entire item if it is
    shorter. ``hit_spans`` (zero-based word indices, end exclusive) cover every occurrence of every window.

    Both sides keep the n-gram with the minimum hash in each window, so no shared window is missed. These
    fingerprints are joined, and each hit is extended over the matching words around it. A size-bounded Bloom filter
    drops the fingerprints that cannot match, so the corpus is scanned once and only likely hits are shuffled.

    On both sides, null and empty texts have no words and long texts are not truncated. Duplicate rows get the same
    result, and a null ``doc_id`` is processed like any other. ``item_ids`` is deduplicated; an item with a null id
    contributes to the spans but is not listed. An empty benchmark gives no hits, and an empty corpus gives no rows.
    Other columns are ignored.
    """
    window_sizes = range(1, window_words + 1)
    items = benchmark.select(
        "item_id", expand_struct_once(_winnow_text(window_sizes))
    ).select("*", inline("fingerprints"))
    items = scratch_table(
        items.filter(col("window") == least("n_words", lit(window_words)))
        .selectExpr(
            "window", "hash", "left AS item_left", "right AS item_right", "item_id"
        )
        .distinct()
    )
    num_fingerprints, window_sizes = items.agg(
        count("*"), collect_set("window")
    ).first()
    prefilter = BloomFilter.build(
        items.select("hash"), num_fingerprints, _PREFILTER_ERROR_RATE
    )
    winnowed = expand_struct_once(
        _winnow_text(sorted(window_sizes) or [window_words], prefilter)
    )
    fingerprinted = scratch_table(
        documents.select("doc_id", *named(**document_key_columns()), winnowed)
    )

    hits = (
        fingerprinted.select(*DOCUMENT_KEYS, inline("fingerprints"))
        .join(items, ["window", "hash"])
        .withColumn(
            "start", col("start") - _common_prefix_length(col("left"), col("item_left"))
        )
        .withColumn(
            "end", col("end") + _common_prefix_length(col("right"), col("item_right"))
        )
        .filter(col("end") - col("start") >= col("window"))
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            collect_set(struct("start", "end")).alias("spans"),
            collect_set("item_id").alias("item_ids"),
        )
        .withColumn("spans", merge_spans(col("spans")))
    )
    spans = coalesce("spans", array().cast(SPANS_SCHEMA))
    hit_cols = named(
        hit_spans=spans,
        n_hit=total_span_length(spans),
        item_ids=sort_array(coalesce("item_ids", array())),
    )
    return fingerprinted.join(hits, DOCUMENT_KEYS, "left").select(
        "doc_id", "text_hash", "n_words", *hit_cols
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`. All others, including null and empty texts, are unchanged."""
    hits = find_contamination(documents, benchmark, window_words).filter("n_hit > 0")
    contaminated = scratch_table(
        hits.select(document_key_columns()["doc"].alias("doc"), "text_hash").distinct()
    )
    return unpack_rows(
        pack_rows(documents, **document_key_columns()).join(
            contaminated, DOCUMENT_KEYS, "left_anti"
        )
    )


def _winnow_text(
    window_sizes: Sequence[int], prefilter: BloomFilter | None = None
) -> Column:
    """Compute a text's ``n_words`` and its ``fingerprints`` for each window size, applying ``prefilter`` if given."""

    def winnow(block: pa.RecordBatch) -> pa.Array:
        words = Words(block["text"].to_pylist(), LOWER_ALPHANUMERIC_TABLE)
        row_indices, fingerprints = zip(
            *[_compute_fingerprints(words, size, prefilter) for size in window_sizes]
        )
        row_indices = np.concatenate(row_indices)
        sorted_by_row = pa.concat_arrays(fingerprints).take(
            np.argsort(row_indices, kind="stable")
        )
        grouped_by_row = to_list_array(
            sorted_by_row,
            sizes_to_offsets(np.bincount(row_indices, minlength=len(block))),
        )
        return pa.StructArray.from_arrays(
            [words.counts, grouped_by_row], ["n_words", "fingerprints"]
        )

    return apply_block_udf(
        winnow,
        f"n_words long, fingerprints array<{_FINGERPRINT_SCHEMA}>",
        text=text_bytes(),
    )


def _compute_fingerprints(
    words: Words, window_size: int, prefilter: BloomFilter | None
) -> tuple[np.ndarray, pa.Array]:
    """Return each fingerprint's row index, and the fingerprints with their context word hashes, nearest first."""
    ngram_size = window_size // 2 + 1
    minimisers = words.minimisers(ngram_size, window_size)
    if prefilter:
        candidates = prefilter.passing(minimisers.hashes)
        minimisers = Minimisers(*[field[candidates] for field in minimisers])

    def get_context_hashes(
        starts: np.ndarray, direction: int, lengths: np.ndarray
    ) -> pa.Array:
        runs, steps = expand_run_indices(lengths)
        return to_list_array(
            words.hashes.view(np.int64)[starts[runs] + direction * steps],
            sizes_to_offsets(lengths),
        )

    row_indices = words.text_of[minimisers.index]
    start = (minimisers.index - words.offsets[row_indices]).astype(np.int32)
    fields = {
        "window": np.full(len(row_indices), window_size, np.int32),
        "hash": minimisers.hashes.view(np.int64),
        "start": start,
        "end": start + np.int32(ngram_size),
        "left": get_context_hashes(minimisers.index - 1, -1, minimisers.left),
        "right": get_context_hashes(minimisers.index + ngram_size, 1, minimisers.right),
    }
    return row_indices, pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _common_prefix_length(first: Column, second: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    matches = zip_with(first, second, lambda x, y: coalesce(x == y, lit(False)))
    return (array_position(array_append(matches, False), False) - 1).cast("int")
