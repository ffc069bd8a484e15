"""Resolve active services by date from weekly calendars and added or removed dates."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from routepulse.feed import Feed
from routepulse.functions.dates import (
    format_date_key,
    parse_feed_date,
    parse_iso_date,
    weekday_name,
)
from routepulse.relational import with_columns, running_sum, union_all, aggregate_by
from routepulse.schemas import WEEKDAYS

# GTFS exception types.
SERVICE_ADDED = 1
SERVICE_REMOVED = 2

Dates = date | str | Sequence[date | str] | DataFrame
"""A single date, a sequence of dates, or a DataFrame with a `service_date` column."""

SERVICE_KEY = ("feed_id", "service_id")
SERVICE_DAY_KEY = ("feed_id", "service_date", "service_id")


def parse_service_date(value: date | str) -> date:
    """Parse a date or a strict `YYYY-MM-DD` string. Raises ValueError for any other input."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if not isinstance(value, str) or not re.fullmatch(
        "[0-9]{4}-[0-9]{2}-[0-9]{2}", value
    ):
        raise ValueError(f"A service date must be written YYYY-MM-DD, not {value!r}")
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(f"The service date {value} does not exist") from error


def service_days(requests: DataFrame) -> DataFrame:
    """Parse `date_text` into distinct valid dates with feed date key, weekday and request count."""
    valid_dates = requests.selectExpr(
        f"{parse_iso_date('date_text')} AS service_date"
    ).dropna()
    return aggregate_by(valid_dates, ["service_date"], nrequests="count(*)").selectExpr(
        "service_date",
        f"{format_date_key('service_date')} AS date_key",
        f"{weekday_name('service_date')} AS weekday",
        "nrequests",
    )


def find_invalid_date_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with an invalid `date_text`, which `service_days` drops."""
    return requests.filter(f"{parse_iso_date('date_text')} IS NULL")


def get_single_date(dates: Dates) -> date | None:
    """Return the parsed date if `dates` is a single date or string, otherwise None."""
    return parse_service_date(dates) if isinstance(dates, date | str) else None


def _to_date_list(dates: Dates) -> list[date]:
    day = get_single_date(dates)
    return [day] if day else sorted(set(map(parse_service_date, dates)))


def _format_date_key(day: date) -> str:
    return day.isoformat().replace("-", "")


def _get_distinct_days(dates: DataFrame) -> DataFrame:
    # Safe to broadcast: feed dates have four-digit years, so at most 3.7 million four-byte values.
    days = (
        dates.select("service_date")
        .filter("year(service_date) BETWEEN 1 AND 9999")
        .distinct()
    )
    return broadcast(days)


def _parse_calendar(calendar: DataFrame) -> DataFrame:
    return with_columns(
        calendar.filter("service_id IS NOT NULL"),
        first_day=parse_feed_date("start_date"),
        last_day=parse_feed_date("end_date"),
        flags=f"array({', '.join(WEEKDAYS)})",
    )


def _parse_calendar_dates(calendar_dates: DataFrame) -> DataFrame:
    is_valid = f"service_id IS NOT NULL AND exception_type IN ({SERVICE_ADDED}, {SERVICE_REMOVED})"
    return with_columns(
        calendar_dates.filter(is_valid), service_date=parse_feed_date("date")
    )


def get_regular_services(calendar: DataFrame, dates: Dates) -> DataFrame:
    """Return one row per calendar entry and requested date that matches its range and weekdays."""
    parsed_calendar = _parse_calendar(calendar)
    if day := get_single_date(dates):
        # Predicate pushdown on the raw columns skips most rows before any date is parsed.
        pushdown_filter = f"{WEEKDAYS[day.weekday()]} AND '{_format_date_key(day)}' BETWEEN start_date AND end_date"
        candidates = with_columns(
            parsed_calendar.filter(pushdown_filter), service_date=f"DATE '{day}'"
        )
    elif isinstance(dates, DataFrame):
        by_weekday = parsed_calendar.selectExpr(
            "*", "posexplode(flags) AS (day_no, runs)"
        ).filter("runs")
        candidates = by_weekday.join(
            _get_distinct_days(dates), expr("day_no = weekday(service_date)")
        )
    else:
        date_literals = ", ".join(f"'{day}'" for day in _to_date_list(dates))
        candidates = with_columns(
            parsed_calendar,
            service_date=f"explode(CAST(array({date_literals}) AS ARRAY<DATE>))",
        )
    is_active = (
        "service_date BETWEEN first_day AND last_day AND flags[weekday(service_date)]"
    )
    return candidates.filter(is_active).select(*SERVICE_DAY_KEY)


def get_service_exceptions(calendar_dates: DataFrame, dates: Dates) -> DataFrame:
    """Return additions and removals on `dates` with their `exception_type`. Supports streaming."""
    exceptions = _parse_calendar_dates(calendar_dates)
    if isinstance(dates, DataFrame):
        exceptions = exceptions.join(_get_distinct_days(dates), "service_date")
    else:
        exceptions = exceptions.filter(
            col("date").isin([_format_date_key(day) for day in _to_date_list(dates)])
        )
    return exceptions.select(*SERVICE_DAY_KEY, "exception_type")


def get_active_services(feed: Feed, dates: Dates) -> DataFrame:
    """Return one row per service and active date.

    Removals take precedence over both the weekly calendar and additions. `regular` is false for a
    service that runs only because the date was added.
    """
    service_rules = get_regular_services(feed.calendar, dates).unionByName(
        get_service_exceptions(feed.calendar_dates, dates), allowMissingColumns=True
    )
    resolved = aggregate_by(
        service_rules,
        SERVICE_DAY_KEY,
        regular="bool_or(exception_type IS NULL)",
        removed=f"bool_or(exception_type <=> {SERVICE_REMOVED})",
    )
    return resolved.filter("NOT removed").drop("removed")


def get_service_transitions(feed: Feed) -> DataFrame:
    """Return the days each service starts (`switch` 1) or stops (-1) running weekly on a `weekday`.

    `day` is the number of days since 1970-01-01. The row count scales with the number of calendar
    rules, regardless of the length of their date ranges.
    """

    def next_on_weekday(date_expr: str) -> str:
        return f"unix_date({date_expr}) + pmod(weekday - weekday({date_expr}), 7)"

    valid_calendar = _parse_calendar(feed.calendar).filter("first_day <= last_day")
    weekly_rules = valid_calendar.selectExpr(
        "*", "posexplode(flags) AS (weekday, runs)"
    ).filter("runs")
    weekly_rules = weekly_rules.selectExpr(
        *SERVICE_KEY,
        "weekday",
        f"{next_on_weekday('first_day')} AS since",
        f"{next_on_weekday('last_day + 1')} AS until",
        "false AS removes",
    )
    exceptions = _parse_calendar_dates(feed.calendar_dates).filter(
        "service_date IS NOT NULL"
    )
    exceptions = exceptions.selectExpr(
        *SERVICE_KEY,
        "weekday(service_date) AS weekday",
        "unix_date(service_date) AS since",
        "unix_date(service_date) + 7 AS until",
        f"exception_type = {SERVICE_REMOVED} AS removes",
    )
    partition_keys = [*SERVICE_KEY, "weekday"]
    deltas = aggregate_by(
        union_all([weekly_rules, exceptions]).selectExpr(
            "*", "stack(2, since, 1, until, -1) AS (day, step)"
        ),
        [*partition_keys, "day"],
        granted="sum(IF(removes, 0, step))",
        removed="sum(IF(removes, step, 0))",
    )
    active_rule_counts = with_columns(
        deltas,
        grants=running_sum("granted", partition_keys, ["day"]),
        removals=running_sum("removed", partition_keys, ["day"]),
    )
    transition_expr = "INT(grants > 0 AND removals = 0) - INT(grants > granted AND removals = removed)"
    return active_rule_counts.selectExpr(
        *partition_keys, "day", f"{transition_expr} AS switch"
    ).filter("switch <> 0")
