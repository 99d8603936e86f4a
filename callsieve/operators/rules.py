"""Fraud detection rules, expressed as predicates on subscriber profiles.

A SIM box terminates international calls as local ones. Its SIMs call many distinct numbers, rarely receive
calls, stay in one location, and rotate between devices. Each rule detects some of these patterns; its fields
are its thresholds. A comparison with a null feature is treated as false.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from callsieve.functions.arithmetic import count_true


class Rule(ABC):
    """A named predicate. ``features`` lists its inputs, so that jobs compute only the required features."""

    name: ClassVar[str]
    features: ClassVar[tuple[str, ...]]

    @abstractmethod
    def condition(self) -> str:
        """Return the rule as a SQL predicate."""

    def matches(self) -> Column:
        """Return a non-null boolean column indicating whether each profile matches."""
        return expr(f"coalesce({self.condition()}, false)")


@dataclass(frozen=True)
class BypassRule(Rule):
    """Flags subscribers with many outgoing calls, no repeated callees and no incoming talk time."""

    name = "bypass"
    features = ("out_calls", "out_diversity", "in_duration")
    min_diversity: float = 100
    min_calls: int = 30

    def condition(self) -> str:
        return f"out_diversity >= {self.min_diversity} AND in_duration = 0 AND out_calls >= {self.min_calls}"


@dataclass(frozen=True)
class DeviceRotationRule(Rule):
    """Flags SIMs used in several devices."""

    name = "device_rotation"
    features = ("out_calls", "devices")
    min_devices: int = 3
    min_calls: int = 3

    def condition(self) -> str:
        return f"devices >= {self.min_devices} AND out_calls >= {self.min_calls}"


@dataclass(frozen=True)
class FixedLocationRule(Rule):
    """Flags subscribers who call many distinct numbers from few locations."""

    name = "fixed_location"
    features = ("out_calls", "out_diversity", "locations")
    max_locations: int = 3
    min_diversity: float = 85
    min_calls: int = 15

    def condition(self) -> str:
        return (
            f"locations <= {self.max_locations} AND out_diversity >= {self.min_diversity}"
            f" AND out_calls >= {self.min_calls}"
        )


@dataclass(frozen=True)
class BurstRule(Rule):
    """Flags subscribers whose outgoing calls fall within a few active hours, with no repeated callees."""

    name = "burst"
    features = ("out_calls", "out_diversity", "active_hours")
    max_hours: int = 3
    min_diversity: float = 100
    min_calls: int = 7

    def condition(self) -> str:
        return (
            f"active_hours <= {self.max_hours} AND out_diversity >= {self.min_diversity}"
            f" AND out_calls >= {self.min_calls}"
        )


@dataclass(frozen=True)
class OffnetRule(Rule):
    """Flags subscribers with many incoming calls and high outgoing diversity, typical of a relay between networks."""

    name = "offnet"
    features = ("out_diversity", "in_calls")
    min_diversity: float = 95
    min_incoming: int = 15

    def condition(self) -> str:
        return (
            f"out_diversity >= {self.min_diversity} AND in_calls >= {self.min_incoming}"
        )


@dataclass(frozen=True)
class BroadRule(Rule):
    """Flags active callers with at least one SIM box indicator. Used for the standard blacklist."""

    name = "broad"
    features = ("out_calls", "out_diversity", "devices", "locations")
    min_calls: int = 15
    min_diversity: float = 85
    min_devices: int = 3
    max_locations: int = 3

    def condition(self) -> str:
        return (
            f"out_calls >= {self.min_calls} AND (out_diversity >= {self.min_diversity}"
            f" OR devices >= {self.min_devices} OR locations <= {self.max_locations})"
        )


@dataclass(frozen=True)
class StrictRule(Rule):
    """Additional criteria for blacklisting a subscriber who calls only from a watched cell.

    ``diversity_floor`` applies to the unrounded diversity and excludes legitimate residents of the area.
    """

    name = "strict"
    features = ("out_calls", "out_peers", "out_diversity", "locations")
    min_calls: int = 3
    min_diversity: float = 90
    max_locations: int = 3
    diversity_floor: float = 50

    def condition(self) -> str:
        return (
            f"msisdn IS NOT NULL AND out_calls >= {self.min_calls}"
            f" AND (out_diversity >= {self.min_diversity} OR locations <= {self.max_locations})"
            f" AND 100 * out_peers >= {self.diversity_floor} * out_calls"
        )


@dataclass(frozen=True)
class VolumeRule(Rule):
    """Flags subscribers with more than ``calls_above`` records of any type."""

    name = "volume"
    features = ("calls",)
    calls_above: int = 50

    def condition(self) -> str:
        return f"calls > {self.calls_above}"


@dataclass(frozen=True)
class ShortCallRule(Rule):
    """Flags many short calls on several devices. Volume is the total, or the mean per active day if ``per_day``."""

    name = "short_calls"
    features = ("calls", "calls_per_day", "avg_duration", "devices")
    calls_above: int = 50
    duration_below: float = 30
    min_devices: int = 3
    per_day: bool = False

    def condition(self) -> str:
        volume_col = "calls_per_day" if self.per_day else "calls"
        return (
            f"{volume_col} > {self.calls_above} AND avg_duration < {self.duration_below}"
            f" AND devices >= {self.min_devices}"
        )


@dataclass(frozen=True)
class VoteRule(Rule):
    """Flags subscribers whose basic profile matches at least ``min_votes`` of five weak indicators."""

    name = "vote"
    features = ("calls", "short_call_pct", "cells", "devices", "calls_per_day")
    calls_above: int = 50
    short_call_pct_above: float = 60
    max_cells: int = 3
    min_devices: int = 2
    calls_per_day_above: float = 20
    min_votes: int = 2

    def votes(self) -> Column:
        """Count how many of the five indicators each profile matches."""
        return expr(self._votes())

    def condition(self) -> str:
        return f"{self._votes()} >= {self.min_votes}"

    def _votes(self) -> str:
        indicators = [
            f"calls > {self.calls_above}",
            f"short_call_pct > {self.short_call_pct_above}",
            f"cells <= {self.max_cells}",
            f"devices >= {self.min_devices}",
            f"calls_per_day > {self.calls_per_day_above}",
        ]
        return " + ".join(f"if({indicator}, 1, 0)" for indicator in indicators)


SCREENING_RULES = (
    BypassRule(),
    DeviceRotationRule(),
    FixedLocationRule(),
    BurstRule(),
    OffnetRule(),
    BroadRule(),
)


def get_required_features(
    rules: Sequence[Rule], *extra_features: str
) -> tuple[str, ...]:
    """Return ``extra_features`` followed by the features that ``rules`` require, deduplicated."""
    return tuple(
        dict.fromkeys(
            [*extra_features, *(feature for rule in rules for feature in rule.features)]
        )
    )


def match_rules(
    profiles: DataFrame, rules: Sequence[Rule] = SCREENING_RULES
) -> DataFrame:
    """Add a boolean column named after each rule, and the number of matching rules as ``rules_matched``."""
    flagged = profiles.withColumns({rule.name: rule.matches() for rule in rules})
    return flagged.withColumn(
        "rules_matched", count_true(col(rule.name) for rule in rules)
    )
