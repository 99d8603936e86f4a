"""Tokenization with a ``tokenizers`` file, using a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from callsieve.llm.blocks import (
    Chunks,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
)

ENCODING_BLOCK_BYTES = 4 * 2**20
CACHE_BYTES = 64 * 2**20

_BYTES_PER_ENTRY = 120
_MISSES_BEFORE_RESET = 16
_WORDS_PER_CALL = 256

# ASCII punctuation, excluding the brackets, pipes and underscores used in special tokens.
_PUNCTUATION = b"!\"#$%&'()*+,-./:;=?@\\^`{}~"

# A space or newline followed by Latin-1 letters. The token byte lengths of such a word sum to its own length.
_PLAIN_WORD = r"^[ \n](?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"

# Tokenizer steps that need no context across the start of whitespace or a letter-to-punctuation boundary.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLITTERS = (
    [{**_BYTE_LEVEL, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {**_BYTE_LEVEL, "use_regex": False},
    ],
)


def vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], filename))


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer is known to encode words independently, it is called only for words missing from a
    size-bounded cache; broadcast the encoder to share that cache across a worker's tasks. Otherwise, texts
    are encoded in full. With ``specials_as_text``, special token strings are treated as ordinary text.
    """

    def __init__(
        self,
        tokenizer_file: str,
        specials_as_text: bool = False,
        cache_bytes: int = CACHE_BYTES,
    ):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._specials_as_text = specials_as_text
        self._by_word = _encodes_words_independently(json.loads(self._definition))
        self._cache: dict[bytes, bytes] = {}
        self._cache_bytes = cache_bytes
        self._learnt_bytes = 0

    def encode(self, texts: Sequence[bytes], eos_id: int) -> pa.ListArray:
        """Encode each UTF-8 text as 32-bit token ids and append ``eos_id``."""
        ids, offsets = (
            self._word_by_word(texts) if self._by_word else self._whole(texts)
        )
        return to_list_array(
            np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. The end-of-word suffix counts as one whitespace byte."""
        vocabulary = self._tokenizer.get_vocab()
        word_suffix = self._tokenizer.model.end_of_word_suffix or " "
        sizes = [len(token.replace(word_suffix, " ")) for token in vocabulary]
        return np.bincount(list(vocabulary.values()), sizes).astype(np.int64)

    def _whole(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode full texts and return the flattened token ids with each text's start offset."""
        strings = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _word_by_word(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        chunks = Chunks(texts, _find_word_boundaries)
        words = chunks.distinct.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._cache.get, words), object, len(words))
        misses = np.flatnonzero(np.equal(encoded, None))
        is_plain = pc.match_substring_regex(
            chunks.distinct.take(misses), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        for indices, encode in (
            (misses[is_plain], self._in_a_row),
            (misses[~is_plain], self._whole),
        ):
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch_indices = indices[start : start + _WORDS_PER_CALL]
                encoded[batch_indices] = to_binary_array(
                    *encode(words[batch_indices])
                ).to_numpy(zero_copy_only=False)
        self._remember(words[misses], encoded[misses])
        encoded_chunks = pa.array(encoded, pa.binary()).take(chunks.codes)
        offsets = (
            sizes_to_offsets(pc.binary_length(encoded_chunks).to_numpy())[
                chunks.offsets
            ]
            // 4
        )
        return (
            np.frombuffer(encoded_chunks.buffers()[2], np.int32, offsets[-1]),
            offsets,
        )

    def _in_a_row(self, plain_words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one text and split the ids by byte length. Matches :meth:`_whole` at twice the speed."""
        ids, _ = self._whole([b"".join(plain_words)])
        return ids, np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets(list(map(len, plain_words))),
        )

    def _remember(self, words: Sequence[bytes], encoded: Sequence[bytes]) -> None:
        """Cache the encoded words if they fit.

        Frequent words tend to be seen first, so a full cache is reset only after a large number of misses.
        """
        if self._learnt_bytes > _MISSES_BEFORE_RESET * self._cache_bytes:
            self._cache, self._learnt_bytes = {}, 0
        self._learnt_bytes += (
            sum(map(len, words))
            + sum(map(len, encoded))
            + _BYTES_PER_ENTRY * len(words)
        )
        if self._learnt_bytes <= self._cache_bytes:
            self._cache.update(zip(words, encoded))


def _encodes_words_independently(definition: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return step.get(sequence_key, [step]) if step else []

    def is_chunk_safe(token: dict) -> bool:
        needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return (
            not needs_context
            and re.fullmatch(r"[<\[][\w|]+[>\]]", token["content"], re.ASCII)
            is not None
        )

    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers") in _WORD_SPLITTERS
        and all(map(is_chunk_safe, definition.get("added_tokens", [])))
        and not definition["model"].get("dropout")
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries: a space or newline after a visible character, or punctuation after a letter."""
    raw_bytes = data.tobytes()

    def is_in(byte_values: Sequence[int]) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    after_visible = np.zeros(len(data), bool)
    after_visible[1:] = is_in(range(0x21, 0x7F))[:-1]
    # These are lead bytes of two-byte UTF-8 characters, none of which is whitespace.
    after_visible[2:] |= is_in(range(0xC3, 0xE0))[:-2]
    is_boundary = after_visible & ((data == ord(" ")) | (data == ord("\n")))
    is_boundary[1:] |= (
        is_in(string.ascii_letters.encode())[:-1] & is_in(_PUNCTUATION)[1:]
    )
    return is_boundary
