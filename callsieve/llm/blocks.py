"""Helpers for processing texts with NumPy in blocks, so that task memory scales only with the longest text."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct

from callsieve.llm.rows import named

BLOCK_BYTES = 2**20


def text_bytes(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``block_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        block_starts = np.flatnonzero(
            np.diff(sizes_to_offsets(sizes)[:-1] // block_bytes, prepend=-1)
        )
        for start, end in pairwise([*block_starts, len(batch)]):
            yield batch.slice(start, end - start)


def apply_block_udf(
    function: Callable[[pa.RecordBatch], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
    **inputs: Column,
) -> Column:
    """Apply ``function`` as an Arrow UDF to blocks of the ``inputs`` columns, which must include ``text``."""

    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            function,
            split_into_blocks(
                map(pa.RecordBatch.from_struct_array, batches), block_bytes
            ),
        )

    return arrow_udf(map_blocks, return_type)(struct(*named(**inputs)))


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object and its code using cloudpickle. Each Python worker deserializes it once for all its tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over ``values``, split at the element ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Chunks:
    """Texts split into short, dictionary-encoded chunks. Most chunks repeat, so each distinct one is processed once.

    ``find_boundaries`` returns a mask of the bytes that start a chunk; every text also starts a new chunk.
    ``distinct`` holds the unique chunks, ``codes`` each chunk's index into ``distinct``, and ``offsets`` the
    index of each text's first chunk.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        find_boundaries: Callable[[np.ndarray], np.ndarray],
    ):
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = sizes_to_offsets([len(text) for text in texts])
        is_boundary = np.append(find_boundaries(data), True)
        is_boundary[text_starts] = True
        chunk_starts = np.flatnonzero(is_boundary)
        self.offsets = np.searchsorted(chunk_starts, text_starts)
        encoded = to_binary_array(data, chunk_starts).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
