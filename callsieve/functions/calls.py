"""Column expressions derived from call detail records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, hour, lit, trunc, unix_date, when

# The call_type values that switches write for outgoing and incoming calls.
OUTGOING = "mSOriginating"
INCOMING = "mSTerminating"

SHORT_CALL_SECONDS = 30


@dataclass(frozen=True)
class Cell:
    """A radio cell, keyed by location area code and cell id because cell ids are not unique across areas."""

    lac: str
    cell_id: str

    def __str__(self) -> str:
        return f"{self.lac}-{self.cell_id}"

    def carried_call(self) -> Column:
        """Return whether the call started in this cell; false if its location is unknown."""
        return col("lac").eqNullSafe(self.lac) & col("cell_id").eqNullSafe(self.cell_id)


# Default cell monitored by the strict blacklist.
WATCHED_CELL = Cell("412", "54312")


def is_outgoing() -> Column:
    return col("call_type").eqNullSafe(OUTGOING)


def is_incoming() -> Column:
    return col("call_type").eqNullSafe(INCOMING)


def direction() -> Column:
    """Classify a record as ``outgoing``, ``incoming`` or ``other`` (SMS, forwarded calls and unknown types)."""
    return (
        when(is_outgoing(), "outgoing")
        .when(is_incoming(), "incoming")
        .otherwise("other")
    )


def peer() -> Column:
    """Return the other party's number for an outgoing or incoming call."""
    return when(is_outgoing(), col("called_number")).when(
        is_incoming(), col("calling_number")
    )


def location() -> Column:
    """Return ``lac-cell_id``, or null if either part is null."""
    return concat("lac", lit("-"), "cell_id")


def call_date() -> Column:
    """Return the call date in the network's local time, regardless of the session time zone."""
    return col("call_time").cast("date")


def calendar_hour() -> Column:
    """Return the call time as whole hours since the epoch, unique per date and hour."""
    return unix_date(call_date()) * 24 + hour("call_time")


def week_start() -> Column:
    """Return the Monday of the call's week."""
    return trunc(call_date(), "week")


def has_valid_imei() -> Column:
    """Return whether ``imei`` identifies a handset. Empty and all-zero IMEIs are shared by unrelated phones."""
    return col("imei").rlike("[^0]")
