"""Parse raw text reports into typed pings, validate them, and deduplicate to one fix per vessel and timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, expr, struct, when

from keelwatch.config import MAX_KNOTS
from keelwatch.functions import with_costly
from keelwatch.functions.parsing import decimal_number, report_time, whole_number
from keelwatch.operators.ranking import first_per_key

REPORT_COLUMNS = (
    "mmsi",
    "time_text",
    "lat",
    "lon",
    "sog",
    "cog",
    "ship_type",
    "ship_name",
    "nav_status",
)
PING_COLUMNS = (
    "mmsi",
    "ts",
    "lat",
    "lon",
    "sog",
    "cog",
    "ship_type",
    "ship_name",
    "nav_status",
)

# Tie-breakers for reports with the same vessel and timestamp, so that results do not depend on
# input order.
PING_ORDER = ("lat", "lon", "sog", "cog", "ship_name", "ship_type", "nav_status")

# A vessel's MMSI has nine digits.
IS_MMSI = "mmsi BETWEEN 100000000 AND 999999999"

# Predicates a valid ping must satisfy, keyed by rejection reason. The first failing rule is reported.
_VALIDATION_RULES = {
    "mmsi_unreadable": "mmsi IS NOT NULL",
    "time_unreadable": "ts IS NOT NULL",
    "position_unreadable": "lat IS NOT NULL AND lon IS NOT NULL",
    "mmsi_range": IS_MMSI,
    "lat_range": "lat BETWEEN -90 AND 90",
    "lon_range": "lon BETWEEN -180 AND 180",
    "sog_range": f"sog IS NULL OR sog BETWEEN 0 AND {MAX_KNOTS}",
}


def parse_reports(reports: DataFrame) -> DataFrame:
    """Parse text reports into pings. Unparseable values become null; extra columns pass through."""
    # Parse the position first, so an area filter can drop most rows before the other columns are parsed.
    pings = with_costly(reports, "lat", decimal_number("lat"))
    pings = with_costly(pings, "lon", decimal_number("lon"))
    pings = with_costly(pings, "sog", decimal_number("sog"))
    pings = with_costly(pings, "mmsi", whole_number("mmsi"))
    pings = with_costly(pings, "ts", report_time("time_text"))
    extra_cols = [name for name in reports.columns if name not in REPORT_COLUMNS]
    return pings.withColumn("cog", decimal_number("cog")).select(
        *PING_COLUMNS, *extra_cols
    )


def is_valid() -> Column:
    """Check that a ping has an MMSI, a timestamp and a position, and no physically impossible values."""
    return expr(" AND ".join(f"({rule})" for rule in _VALIDATION_RULES.values()))


def valid_pings(reports: DataFrame) -> DataFrame:
    """Parse reports and keep those that pass :func:`is_valid`, without deduplicating."""
    return parse_reports(reports).filter(is_valid())


def validate_reports(reports: DataFrame) -> DataFrame:
    """Parse every report, adding its original fields as ``raw`` and its first rejection ``reason``, if any."""
    reason = coalesce(
        *(when(expr(f"NOT ({rule})"), name) for name, rule in _VALIDATION_RULES.items())
    )
    return parse_reports(
        reports.withColumn("raw", struct(*reports.columns))
    ).withColumn("reason", reason)


def rejected_reports(reports: DataFrame) -> DataFrame:
    """Return the raw reports that :func:`valid_pings` drops, with the rejection ``reason``."""
    return (
        validate_reports(reports).filter("reason IS NOT NULL").select("raw.*", "reason")
    )


def prune_ping_columns(pings: DataFrame, through: str) -> DataFrame:
    """Drop the columns after ``through`` in ``PING_ORDER``.

    Later columns only break ties on all earlier ones, so results for the remaining columns are
    unaffected. This keeps unused string columns out of scans, sorts and shuffles.
    """
    return pings.drop(*PING_ORDER[PING_ORDER.index(through) + 1 :])


def ping_order(pings: DataFrame) -> list[Column]:
    """Return the sort order within a vessel and timestamp, using the columns present in ``pings``."""
    return [asc_nulls_last(name) for name in PING_ORDER if name in pings.columns]


def first_per_instant(
    pings: DataFrame, keys: Sequence[str] = ("ts", "mmsi")
) -> DataFrame:
    """Deduplicate pings to one fix per vessel and timestamp, keeping the first by ``PING_ORDER``."""
    return first_per_key(pings, keys, ping_order(pings))
