"""SentencePiece sampling for subword regularisation (Kudo, ACL 2018), with lossless decoding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, size, xxhash64

from callsieve.llm.blocks import (
    Chunks,
    apply_block_udf,
    to_list_array,
    broadcast_with_code,
    text_bytes,
    expand_run_indices,
)
from callsieve.llm.piece_lattice import Lattice, PieceVocabulary
from callsieve.llm.rows import pack_rows, unpack_rows
from callsieve.llm.words import GOLDEN_GAMMA, mix64

_BLOCK_BYTES = 2 * 2**20


def sample_pieces(
    documents: DataFrame, model_file: str, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample a segmentation of ``text``, adding ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Forward filtering and backward sampling give an exact sample over all segmentations. The distribution is
    uniform at ``alpha`` 0 and concentrates on the most likely segmentation as ``alpha`` grows. Results depend only
    on ``seed``, ``doc_id`` and the text, so they are stable across partitionings and task retries. Use a different
    seed for each epoch.

    Text is not normalised, and out-of-vocabulary characters use byte fallback. Null text is treated as empty and
    yields no ids; long text is not truncated. Duplicate rows get the same ids, and a null ``doc_id`` is a valid key.
    Empty input returns no rows. Input columns are preserved unless an output column has the same name.
    """
    if alpha < 0:
        raise ValueError("alpha must not be negative")
    vocab_bc = broadcast_with_code(
        documents.sparkSession, PieceVocabulary(model_file, alpha)
    )

    def encode(block: pa.RecordBatch) -> pa.Array:
        ids = segment(
            vocab_bc.value,
            block["text"].to_pylist(),
            block["key"].to_numpy().view(np.uint64),
        )
        return pa.StructArray.from_arrays(
            [ids, pc.equal(decode_to_bytes(vocab_bc.value, ids), block["text"])],
            ["ids", "lossless"],
        )

    key = xxhash64(lit(seed).cast("long"), col("doc_id").cast("long"))
    sampled = apply_block_udf(
        encode,
        "ids array<int>, lossless boolean",
        _BLOCK_BYTES,
        text=text_bytes(),
        key=key,
    )
    ids = col("drawn.ids")
    output_columns = {
        "ids": ids,
        "n_tokens": size(ids).cast("long"),
        "lossless": col("drawn.lossless"),
    }
    return unpack_rows(pack_rows(documents, drawn=sampled), **output_columns)


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into the ``text`` column.

    A null or empty array decodes to an empty string, and null or control ids are skipped. Invalid UTF-8 bytes
    become replacement characters. Out-of-vocabulary ids raise an error.
    """
    vocab_bc = broadcast_with_code(df.sparkSession, PieceVocabulary(model_file))

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return decode_to_bytes(vocab_bc.value, ids)

    return df.withColumn("text", make_valid_utf8(decode("ids").cast("string")))


def segment(
    vocabulary: PieceVocabulary, texts: list[bytes], keys: np.ndarray
) -> pa.ListArray:
    """Sample piece ids for each text, after adding SentencePiece's leading space.

    Texts are split into chunks at boundaries that no piece can span. The forward pass runs once per distinct
    chunk, and each occurrence is sampled independently.
    """
    chunks = Chunks([text and b" " + text for text in texts], vocabulary.cuts_before)
    row, position = expand_run_indices(np.diff(chunks.offsets))
    lattice = Lattice(vocabulary, chunks.distinct.to_numpy(zero_copy_only=False))
    ids, offsets = lattice.sample(
        chunks.codes, mix64(mix64(keys)[row] + position.view(np.uint64) * GOLDEN_GAMMA)
    )
    return to_list_array(ids, offsets[chunks.offsets])


def decode_to_bytes(vocabulary: PieceVocabulary, ids: pa.ListArray) -> pa.Array:
    """Decode each list of piece ids to bytes and strip the leading space."""
    offsets = ids.offsets.to_numpy()
    pieces = vocabulary.spellings.take(ids.values[offsets[0] : offsets[-1]]).fill_null(
        b""
    )
    texts = pc.binary_join(to_list_array(pieces, offsets - offsets[0]), b"")
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
