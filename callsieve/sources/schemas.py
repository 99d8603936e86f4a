"""Schemas of the input tables.

Phone numbers and network codes are strings to preserve ``+`` and leading zeros. Timestamps have no
time zone: they are in the network's local time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_TIME = TimestampNTZType()
_INT = IntegerType()
_ID = LongType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CALLS = _build_schema(
    call_time=_TIME,
    call_type=_TEXT,
    imsi=_TEXT,
    imei=_TEXT,
    msisdn=_TEXT,
    lac=_TEXT,
    cell_id=_TEXT,
    last_lac=_TEXT,
    last_cell_id=_TEXT,
    calling_number=_TEXT,
    called_number=_TEXT,
    duration_seconds=_INT,
)
CASES = _build_schema(
    case_id=_ID,
    msisdn=_TEXT,
    origin=_TEXT,
    remark=_TEXT,
    added_by=_TEXT,
    added_at=_TIME,
    kind=_TEXT,
)
VERDICTS = _build_schema(
    msisdn=_TEXT, status=_TEXT, remark=_TEXT, reviewer=_TEXT, verified_at=_TIME
)

INPUT_TABLES = {
    "cdr": CALLS,
    "cdr_uploads": _build_schema(
        line_id=_ID, file_name=_TEXT, line_no=_INT, received_at=_TIME, raw_line=_TEXT
    ),
    "past_scores": _build_schema(
        run_name=_TEXT, msisdn=_TEXT, split=_TEXT, label=_INT, score=DoubleType()
    ),
    "verdicts": VERDICTS,
    "verdict_requests": _build_schema(
        request_id=_ID,
        msisdn=_TEXT,
        status=_TEXT,
        remark=_TEXT,
        reviewer=_TEXT,
        requested_at=_TIME,
    ),
    "review_cases": CASES,
    "case_entries": CASES,
    "case_deletions": _build_schema(request_id=_ID, case_id=_ID, requested_at=_TIME),
    "lookup_requests": _build_schema(request_id=_ID, msisdn=_TEXT, requested_at=_TIME),
    "hotlist_cells": _build_schema(lac=_TEXT, cell_id=_TEXT, listed_at=_TIME),
    "known_targets": _build_schema(called_number=_TEXT),
}
