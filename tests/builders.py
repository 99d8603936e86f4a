"""Builders for small test inputs. All phone numbers, devices and people in the tests are fictional."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from callsieve.functions.calls import INCOMING, OUTGOING
from callsieve.sources.schemas import CALLS, INPUT_TABLES

START_TIME = datetime(2025, 3, 3)
WATCHED_CELL_FIELDS = {"lac": "412", "cell_id": "54312"}

# Make small inputs execute like large ones: multiple partitions and no automatic broadcast joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Make AQE coalesce small partitions, as it does when partitions far outnumber cores.
COALESCE_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.shuffle.partitions": "200",
}


def at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def call(
    msisdn: str | None,
    call_type: str | None = OUTGOING,
    peer: str | None = "peer",
    **overrides,
) -> dict:
    """Build a call record, using defaults for unspecified columns."""
    caller, callee = (peer, msisdn) if call_type == INCOMING else (msisdn, peer)
    return {
        "call_time": START_TIME,
        "call_type": call_type,
        "imei": f"phone of {msisdn}",
        "msisdn": msisdn,
        "lac": "100",
        "cell_id": "1",
        "calling_number": caller,
        "called_number": callee,
        "duration_seconds": 60,
        **overrides,
    }


def make_simbox_calls(
    msisdn: str | None, count: int = 20, first: int = 0, **overrides
) -> list[dict]:
    """Build outgoing calls one minute apart, each to a distinct number."""
    indices = range(first, first + count)
    return [
        call(msisdn, peer=f"callee {i}", **{"call_time": at(minutes=i), **overrides})
        for i in indices
    ]


def as_line(record: Mapping) -> str:
    """Serialize a call record as the comma-separated line a network switch would emit."""
    return ",".join(
        "" if record.get(name) is None else str(record[name]) for name in CALLS.names
    )


def make_upload_rows(
    lines: Sequence[str | None], file_name: str = "a.csv", first_id: int = 0
) -> list[dict]:
    """Build the rows of one uploaded file: a header followed by ``lines``."""
    return [
        {
            "line_id": first_id + line_no,
            "file_name": file_name,
            "line_no": line_no,
            "received_at": START_TIME,
            "raw_line": line,
        }
        for line_no, line in enumerate([",".join(CALLS.names), *lines], start=1)
    ]


def verdict(msisdn: str, status: str = "confirmed", **overrides) -> dict:
    return {
        "msisdn": msisdn,
        "status": status,
        "reviewer": "desk",
        "verified_at": START_TIME,
        **overrides,
    }


def make_verdict_request(
    request_id: int, msisdn: str | None, status: str | None = "confirmed", **overrides
) -> dict:
    base_fields = {"request_id": request_id, "msisdn": msisdn, "status": status}
    return {
        **base_fields,
        "reviewer": f"desk {request_id}",
        "requested_at": START_TIME,
        **overrides,
    }


def case(
    case_id: int, msisdn: str | None, kind: str | None = "fraud", **overrides
) -> dict:
    return {
        "case_id": case_id,
        "msisdn": msisdn,
        "kind": kind,
        "added_by": "desk",
        "added_at": START_TIME,
        **overrides,
    }


def make_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def write_tables(data_dir: str | Path, **tables: Sequence[Mapping]) -> str:
    """Append one Parquet file to each named input table in ``data_dir``."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table_name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def index_by_key(df: DataFrame, key: str = "msisdn") -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _to_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))
