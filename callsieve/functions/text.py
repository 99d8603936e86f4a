"""Column expressions for user-entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace

# The lookbehind anchors a match to the start of a whitespace run, so long runs are matched in linear time.
_OUTER_WHITESPACE_PATTERN = (
    r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, replacing null with an empty string."""
    return regexp_replace(null_to_empty(text), _OUTER_WHITESPACE_PATTERN, "")


def matches_search(text: Column, pattern: str) -> Column:
    """Return whether the text contains ``pattern``, which may use the SQL LIKE wildcards ``%`` and ``_``.

    An empty pattern matches everything, including null.
    """
    if not pattern:
        return lit(True)
    return text.like("%" + pattern.replace("\\", "\\\\") + "%")
