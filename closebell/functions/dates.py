"""Date and timestamp expressions that are independent of the session time zone."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.defaults import UTC

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Inclusive range of epoch milliseconds covering the years 1 to 9999.
_VALID_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)

# ISO 8601 with five capture groups: date, hour and minute, second, fraction, offset.
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(?::(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
# The common case: a fully specified timestamp that needs no defaults.
_FULL_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)


def _wall_clock_seconds(instant: Column | str, zone: str) -> Column:
    return F.unix_seconds(
        instant if zone == UTC else F.from_utc_timestamp(instant, zone)
    )


def to_local_date(instant: Column | str, zone: str = UTC) -> Column:
    """Return the timestamp's local date in ``zone``."""
    return F.date_from_unix_date(
        F.floor(_wall_clock_seconds(instant, zone) / SECONDS_PER_DAY).cast("int")
    )


def to_local_hour(instant: Column | str, zone: str = UTC) -> Column:
    """Return the timestamp's local hour (0 to 23) in ``zone``."""
    return F.pmod(
        F.floor(_wall_clock_seconds(instant, zone) / SECONDS_PER_HOUR), F.lit(24)
    ).cast("int")


def timestamp_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to seconds, or null outside the years 1 to 9999."""
    return F.when(
        millis.between(*_VALID_MILLIS),
        F.timestamp_seconds((millis / 1000).cast("long")),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset. Invalid input returns null.

    A plain cast would use the session time zone for strings without an offset and accept fragments like "2025".
    """

    def extract(group: int, default: str) -> Column:
        return F.regexp_replace(
            F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group), "^$", default
        )

    parts = (
        extract(1, "invalid"),
        extract(2, "00:00"),
        extract(3, "00"),
        extract(4, "0"),
        extract(5, "Z"),
    )
    normalized = F.when(text.rlike(_FULL_ISO_TIMESTAMP_PATTERN), text).otherwise(
        F.format_string("%sT%s:%s.%s%s", *parts)
    )
    return normalized.try_cast("timestamp")


def is_in_dates(column: str, days: Collection[date]) -> Column:
    """Check whether the date column is in ``days``. Unlike ``isin``, this avoids one JVM call per date."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.expr(f"`{column}` IN ({date_literals})") if days else F.lit(False)


def within_utc_days(instant: str, first: date, last: date) -> Column:
    """Check whether the timestamp's UTC date is in ``[first, last]``, allowing Parquet predicate pushdown."""
    first_midnight, last_midnight = (
        F.unix_date(F.lit(day)).cast("long") * SECONDS_PER_DAY for day in (first, last)
    )
    start = F.timestamp_seconds(first_midnight)
    end = F.timestamp_seconds(last_midnight + SECONDS_PER_DAY)
    return (F.col(instant) >= start) & (F.col(instant) < end)


def overlapping_days(day: date, zone: str) -> set[date]:
    """Return the UTC dates that can overlap a local date in ``zone``, or vice versa."""
    return (
        {day}
        if zone == UTC
        else {day + timedelta(days=offset) for offset in (-1, 0, 1)}
    )


def is_weekday(day: Column | str) -> Column:
    """Check whether the date falls on Monday to Friday."""
    return F.weekday(day) < 5


def iso_year(day: Column | str) -> Column:
    """Return the ISO week-numbering year, which can differ from the calendar year around New Year."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def iso_week_label(day: Column | str) -> Column:
    """Format the date's ISO week, e.g. 2025-W01."""
    return F.format_string("%04d-W%02d", iso_year(day), F.weekofyear(day))


def calendar_fields(day: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes. ``weekyear`` is the ISO week number."""
    return {
        "year": F.year(day),
        "month": F.month(day),
        "weekyear": F.weekofyear(day),
        "weekday": F.dayname(day),
        "day": F.dayofmonth(day),
    }
