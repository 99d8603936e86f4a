"""Document-level text statistics as built-in column expressions, each running in O(n log n) time or better.

Spark interprets lambdas instead of compiling them, so per-word lambdas are limited to hashing and comparison.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import accumulate, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_max,
    array_remove,
    concat,
    concat_ws,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from callsieve.llm.rows import let, named

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Character classes to count. Caseless letters count as lowercase, and unmatched characters as "other".
_CLASS_PATTERNS = {
    "lower": r"[a-z]+|[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    "upper": r"[\p{Lu}\p{Lt}]+",
    "punctuation": r"""[.,;:!?'"()\-\p{Pi}\p{Pf}]+""",
    "digit": r"\p{N}+",
    "symbol": r"[#*$%&|<>]+",
}
CHARACTER_CLASSES = (*_CLASS_PATTERNS, "other")

_START_BITS = 31


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split text into the words that ``WORD_PATTERN`` would match, without running the regular expression."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def count_duplicates(values: Column) -> Column:
    """Count duplicate array elements, excluding first occurrences."""
    return let(values, lambda array: size(array) - size(array_distinct(array)))


def character_counts(words: Column) -> Column:
    """Count the characters in each of ``CHARACTER_CLASSES`` across an array of words.

    Classes are stripped one at a time, most common first, so most characters are scanned only once.
    """

    def strip_and_count(text: Column, patterns: list[str]) -> Column:
        def build_counts(remainder: Column) -> Column:
            return concat(
                F.array(length(text) - length(remainder)),
                strip_and_count(remainder, patterns[1:]),
            )

        return (
            let(regexp_replace(text, patterns[0], ""), build_counts)
            if patterns
            else F.array(length(text))
        )

    return let(
        concat_ws("", words),
        lambda text: strip_and_count(text, list(_CLASS_PATTERNS.values())),
    )


def word_character_counts(word: Column) -> list[Column]:
    """Count the characters per class in a single word, avoiding higher-order functions so Spark can use codegen."""
    patterns = _CLASS_PATTERNS.values()
    remainders = accumulate(
        patterns, lambda acc, pattern: regexp_replace(acc, pattern, ""), initial=word
    )
    return [before - after for before, after in pairwise([*map(length, remainders), 0])]


def count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams of ``ngram_size`` words, including first occurrences.

    A hash prefilter rules out most texts and most n-grams in the rest. The candidates are then compared exactly.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(ngram_size)]

    def count_duplicate_ngram_words(hashes: Column) -> Column:
        # Pack the start position into the low bits so that each (hash, start) pair sorts as a single number.
        packed_hashes = transform(
            hashes, lambda ngram_hash, start: shiftleft(ngram_hash, _START_BITS) + start
        )
        candidates = _values_with_duplicate_keys(
            packed_hashes, lambda packed: shiftright(packed, _START_BITS)
        )
        starts = transform(
            candidates, lambda packed: packed.bitwiseAND(2**_START_BITS - 1).cast("int")
        )
        ngrams = transform(
            starts,
            lambda start: struct(
                *named(window=concat_ws(" ", *get_ngram(start)), start=start)
            ),
        )
        return let(
            sort_array(
                _values_with_duplicate_keys(ngrams, lambda ngram: ngram["window"])[
                    "start"
                ]
            ),
            count_covered_words,
        )

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            transform(
                starts,
                lambda start, i: least(start - get(starts, i - 1), lit(ngram_size)),
            )
        )

    # N-grams truncated by the end of the text all have different lengths, so they cannot be duplicates.
    hashes = transform(words, lambda word, start: xxhash64(word, *get_ngram(start)[1:]))
    return let(
        hashes,
        lambda array: when(
            count_duplicates(array) > 0, count_duplicate_ngram_words(array)
        ).otherwise(0),
    ).cast("long")


def count_occurrences(targets: Column, words: Column) -> Column:
    """Count the occurrences in ``words`` of each word in ``targets``, which should be a small array."""

    def filter_matches(max_bytes: Column) -> Column:
        return F.filter(
            words,
            lambda word: (octet_length(word) <= max_bytes)
            & array_contains(targets, word),
        )

    def count_matches(matches: Column) -> Column:
        return transform(
            targets, lambda word: size(matches) - size(array_remove(matches, word))
        )

    return let(
        let(array_max(transform(targets, octet_length)), filter_matches), count_matches
    )


def array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda total, number: total + number)


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose ``key`` occurs more than once. Sorting the values must also sort them by ``key``."""

    def select_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: key(x).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            ),
        )

    return let(sort_array(values), select_duplicates)
