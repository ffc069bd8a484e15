"""Expressions for GTFS clock times, which are offsets into a service day: `25:10:00` is valid."""

HOUR_S = 3600
DAY_S = 24 * HOUR_S

CLOCK_PATTERN = "[0-9]{1,3}:[0-5][0-9]:[0-5][0-9]"


def clock_seconds(text: str) -> str:
    """Parse `H:MM:SS` into seconds, ignoring surrounding spaces; null if blank or malformed."""
    return rf"""CASE WHEN {text} RLIKE r'^ *{CLOCK_PATTERN} *\z' THEN
        CAST(substring_index({text}, ':', 1) AS BIGINT) * {HOUR_S}
        + CAST(substring(rtrim({text}), -5, 2) AS BIGINT) * 60
        + CAST(substring_index({text}, ':', -1) AS BIGINT) END"""


def format_clock_time(seconds: str) -> str:
    """Format seconds as `H:MM:SS`."""
    parts = f"{seconds} DIV {HOUR_S}, {seconds} DIV 60 % 60, {seconds} % 60"
    return f"format_string('%d:%02d:%02d', {parts})"


def is_malformed_time(text: str) -> str:
    """Check whether a string is neither a valid clock time nor blank. The result is never null."""
    return rf"coalesce({text} NOT RLIKE r'^ *+(?:{CLOCK_PATTERN} *)?\z', false)"


def wrap_midnight(seconds: str) -> str:
    """Subtract one day from times at or after 24:00:00. Wraps once, so 48:00:00 gives 24:00:00."""
    return f"IF({seconds} >= {DAY_S}, {seconds} - {DAY_S}, {seconds})"


def hour_of_day(seconds: str) -> str:
    """Return the wall-clock hour, from 0 to 23."""
    return f"CAST({seconds} DIV {HOUR_S} % 24 AS INT)"


def window_label(start_s: str, end_s: str) -> str:
    """Format a window as `6:30-9:00`. Bounds after 24:00 wrap to the next day: `24:00-2:00`."""

    def format_bound(seconds: str) -> str:
        wrapped = f"IF({seconds} > {DAY_S}, {seconds} - {DAY_S}, {seconds})"
        return f"{wrapped} DIV {HOUR_S}, ':', lpad({seconds} DIV 60 % 60, 2, '0')"

    return f"concat({format_bound(start_s)}, '-', {format_bound(end_s)})"


def headway(ntrips: str, window_s: str | int = DAY_S) -> str:
    """Return the window's average headway in whole minutes, not an actual gap between trips."""
    return f"({window_s}) DIV (60 * {ntrips})"


def frequency(ntrips: str, window_s: str | int = DAY_S) -> str:
    """Return the frequency in vehicles per hour."""
    return f"{ntrips} / (({window_s}) / {HOUR_S})"
