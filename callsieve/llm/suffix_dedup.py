"""Exact substring deduplication: remove repeated passages from a corpus using a sparse suffix array.

Only suffixes that start at a minimiser are indexed, about one word in eighteen (Grabowski and Raniszewski,
SPIRE 2015). Identical passages have the same minimiser, so these suffixes cover all of their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    rank,
    regexp_extract,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from callsieve.llm.blocks import (
    to_binary_array,
    split_into_blocks,
    sizes_to_offsets,
    text_bytes,
    expand_run_indices,
)
from callsieve.llm.rows import (
    DOCUMENT_KEYS,
    SPANS_SCHEMA,
    total_span_length,
    document_key_columns,
    merge_spans,
    named,
)
from callsieve.llm.words import CASE_PRESERVING_TABLE, GOLDEN_GAMMA, Words, mix64
from callsieve.operators.joins import salted_lookup
from callsieve.sources.scratch import scratch_table

_POSITION_SCHEMA = "doc long, text_hash long, position int"
_BATCH_ROWS = 2**14


@dataclass(frozen=True)
class SuffixArray:
    """Finds duplicate passages of at least ``min_words`` words.

    A suffix starts with a *seed* of ``seed_words`` words. Its ``left`` and ``right`` context is stored as 32-bit
    word codes and limited to the windows that have this seed as their minimiser. Suffixes with the same seed
    form a bucket, and buckets larger than ``slice_size`` are split into slices.
    """

    min_words: int = 50
    seed_words: int = 16
    slice_size: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.seed_words < self.min_words:
            raise ValueError("seed_words must be positive and less than min_words")

    def shared_anchors(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``anchors`` whose seed occurs more than once, since a unique seed cannot match."""
        texts = documents.select(*named(**document_key_columns(), text=text_bytes()))
        anchors = scratch_table(
            texts.mapInArrow(
                self._anchors, f"{_POSITION_SCHEMA}, seed long, left int, right int"
            )
        )
        # For huge buckets, the slice size is the square root of the bucket size, which limits both size and count.
        num_slices = ceil(
            col("count") / greatest(lit(self.slice_size), sqrt("count"))
        ).cast("int")
        seeds = scratch_table(
            anchors.groupBy("seed")
            .count()
            .filter("count > 1")
            .select("seed", num_slices.alias("slices"))
        )
        matched_anchors = salted_lookup(anchors, seeds, "seed", spread_by="doc")
        anchor = struct("position", "seed", "left", "right", "slices")
        return matched_anchors.groupBy(*DOCUMENT_KEYS).agg(
            collect_set(anchor).alias("anchors")
        )

    def repeats(self, anchored_df: DataFrame) -> DataFrame:
        """Return each document's merged duplicate ``spans``. The input needs ``text`` and ``anchors`` columns."""
        schema = f"{_POSITION_SCHEMA}, seed long, slices int, left binary, right binary"
        suffixes = anchored_df.mapInArrow(self._suffixes, schema)
        sorted_suffixes = (
            suffixes.withColumn(
                "slice", pmod(F.hash(*DOCUMENT_KEYS, "position"), col("slices"))
            )
            .repartition("seed", "slice")
            .sortWithinPartitions("seed", "slice", "right")
        )
        matches = sorted_suffixes.mapInArrow(
            self._matches, "doc long, text_hash long, start int, end int, passage long"
        )
        # Each slice of a split bucket emits its first occurrence of a passage; all but the earliest are duplicates.
        passage_window = Window.partitionBy(
            coalesce("passage", xxhash64(*DOCUMENT_KEYS, "start"))
        ).orderBy(*DOCUMENT_KEYS, "start")
        spans = matches.withColumn("rank", rank().over(passage_window)).filter(
            "passage IS NULL OR rank > 1"
        )
        spans_by_document = spans.groupBy(*DOCUMENT_KEYS).agg(
            collect_set(struct("start", "end")).alias("spans")
        )
        return spans_by_document.withColumn("spans", merge_spans(col("spans")))

    def _anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            words = Words(block["text"].to_pylist(), CASE_PRESERVING_TABLE)
            minimisers = words.minimisers(self.seed_words, self.min_words)
            rows = words.text_of[minimisers.index]
            yield _batch(
                block,
                rows,
                position=(minimisers.index - words.offsets[rows]).astype(np.int32),
                seed=minimisers.hashes.view(np.int64),
                left=minimisers.left.astype(np.int32),
                right=minimisers.right.astype(np.int32),
            )

    def _suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            words = Words(
                block["text"].cast(pa.binary()).to_pylist(), CASE_PRESERVING_TABLE
            )
            codes = words.hashes.astype(np.uint32)
            all_anchors = block["anchors"].flatten()
            all_rows, _ = expand_run_indices(
                block["anchors"].value_lengths().to_numpy()
            )
            for start in range(0, len(all_rows), _BATCH_ROWS):
                anchors, rows = (
                    all_anchors[start : start + _BATCH_ROWS],
                    all_rows[start : start + _BATCH_ROWS],
                )
                index = words.offsets[rows] + anchors.field("position").to_numpy()
                yield _batch(
                    block,
                    rows,
                    **{
                        name: anchors.field(name)
                        for name in ("position", "seed", "slices")
                    },
                    left=_extract_context(
                        codes, index - 1, -1, anchors.field("left").to_numpy()
                    ),
                    right=_extract_context(
                        codes,
                        index + self.seed_words,
                        1,
                        anchors.field("right").to_numpy(),
                    ),
                )

    def _matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans within each slice, plus cross-slice candidates identified by a ``passage`` hash."""
        context_words = self.min_words - self.seed_words
        for suffixes in _align_batches_to_slices(batches):
            left = _SeedContexts(suffixes["left"], context_words)
            right = _SeedContexts(suffixes["right"], context_words)
            is_duplicate, is_first = _compare_neighbours(suffixes, left, right)
            position = suffixes["position"].to_numpy()

            rows = np.flatnonzero(is_duplicate.any(axis=1))
            start = position[rows] - (
                context_words - is_duplicate[rows, ::-1].argmax(axis=1)
            )
            end = position[rows] - is_duplicate[rows].argmax(axis=1) + self.min_words
            yield _build_span_batch(
                suffixes, rows, start, end, pa.nulls(len(rows), pa.int64())
            )

            split_rows = np.flatnonzero(suffixes["slices"].to_numpy() > 1)
            seeds = suffixes["seed"].to_numpy().view(np.uint64)[split_rows, None]
            passage_hashes = (
                mix64(seeds + left.prefix_hashes(split_rows))
                + right.prefix_hashes(split_rows)[:, ::-1]
            )
            candidates, left_words = np.nonzero(is_first[split_rows])
            start = position[split_rows[candidates]] - left_words
            yield _build_span_batch(
                suffixes,
                split_rows[candidates],
                start,
                start + self.min_words,
                passage_hashes[candidates, left_words].view(np.int64),
            )


def cut_repeated_passages(
    documents: DataFrame, suffix_array: SuffixArray = SuffixArray()
) -> DataFrame:
    """Remove duplicate passages of at least ``suffix_array.min_words`` words from ``text``, keeping the first.

    Words are compared exactly, ignoring the whitespace between them. Occurrences are ordered by document id,
    then by position in the text. Each word is removed along with its trailing whitespace. All rows are
    returned, with ``removed_spans`` (zero-based word indices, end exclusive) and ``n_removed_words`` added.

    Null, empty and short texts are unchanged, and long texts are processed in full. Rows with the same id and text
    count as one document and get the same result. Other ties on id are broken by text hash, and null ids sort last.
    Empty input gives empty output. Other columns are preserved unless their names collide with an output column.
    """
    temp_names = [f"column{i}" for i in range(len(documents.columns))]
    temp_names[[name.lower() for name in documents.columns].index("text")] = "text"
    # As long as the caller keeps all columns, both joins have the same input, so Spark shuffles the texts only once.
    keyed_df = documents.select("*", *document_key_columns().values()).toDF(
        *temp_names, *DOCUMENT_KEYS
    )
    anchored_df = keyed_df.join(
        suffix_array.shared_anchors(documents).hint("shuffle_hash"), DOCUMENT_KEYS
    )
    with_spans_df = keyed_df.join(
        suffix_array.repeats(anchored_df).hint("shuffle_hash"), DOCUMENT_KEYS, "left"
    )

    text = when(col("spans").isNull(), col("text")).otherwise(
        _remove_spans(col("text"), col("spans"))
    )
    spans = coalesce("spans", array().cast(SPANS_SCHEMA))
    result_columns = {
        "removed_spans": spans,
        "n_removed_words": total_span_length(spans),
    }
    input_columns = [
        col(temp_name).alias(name)
        for temp_name, name in zip(temp_names, documents.columns)
        if name.lower() not in result_columns
    ]
    return with_spans_df.withColumn("text", text).select(
        *input_columns, *named(**result_columns)
    )


class _SeedContexts:
    """A zero-padded matrix of left or right context words, with one row per seed and the nearest word first."""

    def __init__(self, contexts: pa.Array, reach: int):
        context_bytes = contexts.to_pylist()
        self.reach = reach
        self.lengths = np.array([len(context) // 4 for context in context_bytes])
        self.sort_keys = np.array(context_bytes, f"S{4 * reach}")
        self._codes = self.sort_keys.view(np.uint32).reshape(len(context_bytes), reach)

    def shared_with_previous(
        self, order: np.ndarray, slice_ids: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) array of the contexts in ``order``, with -1 at each slice start."""
        codes = self._codes[order]
        lcp = np.logical_and.accumulate(codes[1:] == codes[:-1], axis=1).sum(axis=1)
        return np.append(-1, np.where(np.diff(slice_ids[order]) == 0, lcp, -1))

    def prefix_hashes(self, rows: np.ndarray) -> np.ndarray:
        """Hash the first 0, 1, ... ``reach`` words of each row in ``rows``."""
        terms = mix64(
            self._codes[rows]
            + np.arange(1, self.reach + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        return np.pad(terms.cumsum(axis=1), [(0, 0), (1, 0)])


def _compare_neighbours(
    suffixes: pa.RecordBatch, left: _SeedContexts, right: _SeedContexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of duplicate and first-occurrence windows, indexed by suffix and left context length.

    Suffixes whose right contexts share a prefix form a contiguous run in the array, and the same holds for left
    contexts when sorted by them. Two windows are equal if they belong to the same run on both sides. This also
    finds matches that are separated by a third suffix that is more similar only on the right.
    """
    slice_ids = np.cumsum(_is_slice_start(suffixes))
    left_order = np.lexsort([left.sort_keys, slice_ids])
    right_lcp = right.shared_with_previous(np.arange(len(suffixes)), slice_ids)
    left_lcp = left.shared_with_previous(left_order, slice_ids)
    left_rank = np.argsort(left_order)

    position_keys = np.stack(
        [suffixes[name].to_numpy() for name in ("position", *reversed(DOCUMENT_KEYS))]
    )
    corpus_order = np.lexsort(position_keys)
    corpus_rank = np.cumsum(
        np.append(True, np.diff(position_keys[:, corpus_order]).any(axis=0))
    )[np.argsort(corpus_order)]

    is_duplicate, is_first = np.zeros((2, len(suffixes), left.reach + 1), bool)
    for left_words in range(left.reach + 1):
        right_words = left.reach - left_words
        rows = corpus_order[
            ((left.lengths >= left_words) & (right.lengths >= right_words))[
                corpus_order
            ]
        ]
        right_run = np.cumsum(right_lcp < right_words)[rows]
        left_run = np.cumsum(left_lcp < left_words)[left_rank[rows]]
        _, first_indices, window_ids = np.unique(
            (right_run << 32) + left_run, return_index=True, return_inverse=True
        )
        is_duplicate[rows, left_words] = (
            corpus_rank[rows] > corpus_rank[rows[first_indices]][window_ids]
        )
        is_first[rows[first_indices], left_words] = True
    return is_duplicate, is_first


def _is_slice_start(suffixes: pa.RecordBatch) -> np.ndarray:
    seeds = suffixes["seed"].to_numpy()
    slice_ids = suffixes["slice"].to_numpy()
    return np.append(
        True, (seeds[1:] != seeds[:-1]) | (slice_ids[1:] != slice_ids[:-1])
    )


def _align_batches_to_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no slice crosses a batch boundary."""
    pending = []
    for batch in batches:
        suffixes = pa.concat_batches([*pending, batch])
        last_slice_start = np.flatnonzero(_is_slice_start(suffixes))[-1]
        if last_slice_start:
            yield suffixes.slice(0, last_slice_start)
        pending = [suffixes.slice(last_slice_start)]
    yield from pending


def _extract_context(
    codes: np.ndarray, starts: np.ndarray, direction: int, lengths: np.ndarray
) -> pa.Array:
    context_ids, offsets = expand_run_indices(lengths)
    return to_binary_array(
        codes[starts[context_ids] + direction * offsets], sizes_to_offsets(lengths)
    )


def _batch(
    source: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a batch with the document keys of the given ``rows`` of ``source``, followed by ``columns``."""
    return pa.record_batch(
        {**{name: source[name].take(rows) for name in DOCUMENT_KEYS}, **columns}
    )


def _build_span_batch(
    suffixes: pa.RecordBatch,
    rows: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    passage_hashes: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    return _batch(
        suffixes,
        rows,
        start=start.astype(np.int32),
        end=end.astype(np.int32),
        passage=passage_hashes,
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words covered by ``spans``, which must be sorted and non-overlapping."""

    def build_mask_segment(span: Column, i: Column) -> Column:
        gap = span["start"] - coalesce(get(spans, i - 1)["end"], lit(0))
        return concat(
            array_repeat(lit(False), gap),
            array_repeat(lit(True), span["end"] - span["start"]),
        )

    words = regexp_extract_all(text, lit(r"\S+\s*"), 0)
    removal_mask = flatten(transform(spans, build_mask_segment))
    remaining_words = zip_with(
        words,
        removal_mask,
        lambda word, is_removed: when(is_removed, "").otherwise(word),
    )
    return concat_ws("", regexp_extract(text, r"^\s*", 0), remaining_words)
