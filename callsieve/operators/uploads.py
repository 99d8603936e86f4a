"""Validation and parsing of raw call record files delivered by switches.

Each file has a header, followed by one call record per line as unquoted, comma-separated fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    nullif,
    split,
    substring_index,
    when,
)

from callsieve.operators.joins import salted_lookup
from callsieve.session import materialize
from callsieve.sources.schemas import CALLS

_FIELD_COUNT_PATTERN = rf"\A[^,]*+(?:,[^,]*+){{{len(CALLS) - 1}}}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_DURATION_PATTERN = r"\A(?:-?[0-9]{1,9})?\z"


def rejection_reason() -> Column:
    """Return the first validation check that ``raw_line`` fails, or null if it is valid."""
    line = col("raw_line")
    call_time = substring_index(line, ",", 1)
    duration = substring_index(line, ",", -1)
    return (
        when(line.isNull() | (line == ""), "empty")
        .when(~line.rlike(_FIELD_COUNT_PATTERN), "field_count")
        .when(
            ~call_time.rlike(_TIMESTAMP_PATTERN)
            | call_time.try_cast("timestamp_ntz").isNull(),
            "call_time",
        )
        .when(~duration.rlike(_DURATION_PATTERN), "duration")
    )


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse valid lines into call records, keeping ``line_id`` and ``file_name``. Empty fields become null."""
    valid_lines = _drop_headers(lines).filter(rejection_reason().isNull())
    fields = [
        nullif(get("fields", index), lit("")).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(CALLS)
    ]
    return valid_lines.withColumn("fields", split("raw_line", ",")).select(
        "line_id", "file_name", *fields
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines unchanged, with their source file, line number and rejection ``reason``."""
    lines_with_reason = _drop_headers(lines).withColumn("reason", rejection_reason())
    return lines_with_reason.select(
        "line_id", "file_name", "line_no", "raw_line", "reason"
    ).dropna(subset=["reason"])


def quarantine_report(lines: DataFrame) -> DataFrame:
    """Return rejected lines with per-file counts, to distinguish isolated errors from a faulty switch."""
    rejected_lines = materialize(get_rejected_lines(lines))
    reject_counts = rejected_lines.groupBy("file_name").agg(
        count("*").alias("file_rejects")
    )
    line_counts = (
        _drop_headers(lines).groupBy("file_name").agg(count("*").alias("file_lines"))
    )
    report = salted_lookup(
        rejected_lines,
        reject_counts.join(line_counts, "file_name"),
        "file_name",
        spread_by="line_id",
    )
    return report.select(*rejected_lines.columns, "file_rejects", "file_lines")


def _drop_headers(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_no") != 1)
