"""Strict date parsing, independent of the session's time zone and parser settings."""

from routepulse.schemas import WEEKDAYS

_MICROS_PER_DAY = 86_400_000_000


def parse_iso_date(text: str) -> str:
    """Parse a strict `YYYY-MM-DD` string; null for any other format or an invalid date."""
    pattern = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS DATE) END"


def parse_feed_date(text: str) -> str:
    """Parse a strict `YYYYMMDD` string; null for any other format or an invalid date."""
    return parse_iso_date(
        f"concat(substr({text}, 1, 4), '-', substr({text}, 5, 2), '-', substr({text}, 7))"
    )


def format_date_key(date: str) -> str:
    """Format a date in the GTFS `YYYYMMDD` format."""
    return f"replace(CAST({date} AS STRING), '-', '')"


def weekday_name(date: str) -> str:
    """Return the lowercase English weekday name of a date."""
    return f"elt(weekday({date}) + 1, {', '.join(map(repr, WEEKDAYS))})"


def to_utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp})"
    days = f"({micros} - pmod({micros}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY}"
    return f"date_from_unix_date(CAST({days} AS INT))"
