"""Search configuration: area, time period, vessel name filter and speed range."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

# Speed-over-ground thresholds, in knots: a vessel is stationary below STILL_KNOTS and in transit
# at or above TRANSIT_KNOTS. Reports above MAX_KNOTS are treated as erroneous.
STILL_KNOTS = 0.3
TRANSIT_KNOTS = 5.0
MAX_KNOTS = 50.0

# Distance thresholds, in nautical miles: a contact, an encounter, the range within which vessels
# count as nearby, and the maximum plausible distance between consecutive reports.
COLLISION_NM = 0.1
ENCOUNTER_NM = 0.5
VICINITY_NM = 5.0
JUMP_NM = 5.0

# Maximum reporting gaps, in seconds: within a track leg, and within a voyage.
LEG_GAP_S = 600
VOYAGE_GAP_S = 1800

# Duration of the track shown before and after an event, in seconds.
TRACK_WINDOW_S = 600

# Angles, in degrees: the grid cell size, and the extent below which a vessel counts as stationary.
CELL_DEG = 0.15
STATIONARY_EXTENT_DEG = 0.005

# Name keywords that identify rescue, coast guard, pilot and tug vessels, which approach others intentionally.
SERVICE_KEYWORDS = (
    "KBV",
    "RESCUE",
    "SAR",
    "PILOT",
    "TUG",
    "SPARBANKEN",
    "SJÖMANSHUSET",
    "KUSTBEVAKNING",
)


@dataclass(frozen=True)
class Area:
    """A circular search area. Defaults to the waters off Bornholm."""

    lat: float = 55.225
    lon: float = 14.245
    radius_nm: float = 50.0

    def __post_init__(self) -> None:
        if not (-90 <= self.lat <= 90 and -180 <= self.lon <= 180):
            raise ValueError(f"centre ({self.lat}, {self.lon}) is not on the globe")
        if not self.radius_nm >= 0:
            raise ValueError(f"radius must be zero or more, not {self.radius_nm}")


@dataclass(frozen=True)
class Period:
    """An inclusive time range, given as naive UTC datetimes. Defaults to December 2021."""

    start: datetime = datetime(2021, 12, 1)
    end: datetime = datetime(2021, 12, 31, 23, 59, 59)

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError("give the period in UTC, without a time zone")
        if self.end < self.start:
            raise ValueError(
                f"period ends ({self.end}) before it starts ({self.start})"
            )


@dataclass(frozen=True)
class NameRule:
    """A rule for excluding vessels from a search by name.

    The default is strict: keywords match as substrings ("SAR" in "CAESAR"), and pings without a
    name are also excluded. ``whole_words`` and ``keep_unnamed`` relax these checks, respectively.
    """

    keywords: tuple[str, ...] = SERVICE_KEYWORDS
    whole_words: bool = False
    keep_unnamed: bool = False


@dataclass(frozen=True)
class Search:
    """Configuration for a closest-approach search."""

    area: Area = Area()
    period: Period = Period()
    names: NameRule = NameRule()
    min_knots: float = TRANSIT_KNOTS
    max_knots: float = MAX_KNOTS
    jump_nm: float = JUMP_NM
    cell_deg: float = CELL_DEG

    def __post_init__(self) -> None:
        if not self.min_knots <= self.max_knots:
            raise ValueError(
                f"speed band {self.min_knots} to {self.max_knots} knots is empty"
            )
        if not (self.cell_deg > 0 and self.jump_nm >= 0):
            raise ValueError(
                "cell_deg must be positive and jump_nm must not be negative"
            )


DEFAULT_SEARCH = Search()
