"""Builders for small test corpora. All texts and addresses in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from callsieve.sources.tables import create_small_df

COMMON_WORDS = "the of and to a in is that it for".split()
RARE_WORDS = [
    "".join(syllables)
    for syllables in product("ba ke li mo nu ra se ti vo zé".split(), repeat=3)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "  padded\u00a0with  ÄÖ\u3000spaces \n\n",
    "nul\x00byte \x1c\x85 ▁mark 😀 日本語のテキスト e\u0301 İ ẞ ΟΔΟΣ.",
    "it's <|endoftext|> 12,345.6 x&&& 's.'t ×÷",
    "x" * 3000,
    "again " * 400,
]

# Names the operators use for intermediate and output columns.
INTERNAL_COLUMN_NAMES = (
    "row doc text_hash key keys found count rank copy start end spans seed label draw drawn window hash chars words"
    " position anchors fingerprint component shard offset char_shares upper_share a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text in which about a third of the words come from ``COMMON_WORDS``."""
    rng = random.Random(seed)
    words = [
        rng.choice(COMMON_WORDS if rng.random() < 1 / 3 else RARE_WORDS)
        for _ in range(num_words)
    ]
    return "".join(
        word + (".\n" if i % 14 == 13 else " ") for i, word in enumerate(words)
    ).strip()


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 2,
) -> DataFrame:
    records = [
        (doc_id, text, "en", "web", text and len(text) or 0) for doc_id, text in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return create_small_df(spark, records, schema).repartition(partitions)


def make_edge_case_rows(
    long_words: int = 200_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a text longer than a block, a duplicate row, a duplicate ID and two null IDs."""
    texts = [*EDGE_CASE_TEXTS, generate_text(900, long_words)]
    duplicate_rows = [(950, generate_text(901, 80))] * 2
    return [
        *enumerate(texts, 900),
        *duplicate_rows,
        (951, "left"),
        (951, "right"),
        (None, "no id"),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def assert_extra_columns_preserved(rows: Sequence) -> None:
    assert rows and {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {
        "mine"
    }


def get_final_plan(df: DataFrame) -> str:
    """Return the final physical plan of ``df``, or its current plan if it has not been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
