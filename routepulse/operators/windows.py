"""Time windows: half-open intervals of the service day between consecutive cutoff hours.

When the last cutoff is at most 24, departures at or after 24:00:00 wrap into the early hours of
the same service date. Otherwise departure times are used unchanged.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routepulse.functions.clock import DAY_S, HOUR_S, window_label, wrap_midnight
from routepulse.functions.expressions import map_adjacent_pairs
from routepulse.relational import with_columns

# Upper bound that keeps seconds within 64 bits. The same range check rejects infinity and NaN.
_MAX_MINUTES = float(2**63 // 60)
_LAST_CLOCK_HOUR = 999


def _normalize_cutoff_sets(cutoff_sets: DataFrame) -> DataFrame:
    in_range_expr = f"hours * 60 BETWEEN 0 AND {_MAX_MINUTES}D"
    bounds_expr = f"transform(cutoffs, hours -> IF({in_range_expr}, floor(hours * 60 + 0.5D) * 60, NULL))"
    increasing_expr = map_adjacent_pairs(
        "bounds", "(earlier, later) -> earlier < later"
    )
    problem_expr = f"""CASE
        WHEN cutoffs IS NULL OR size(cutoffs) < 2 THEN 'too_few_cutoffs'
        WHEN exists(bounds, bound -> bound IS NULL) THEN 'unusable_cutoff'
        WHEN array_contains({increasing_expr}, false) THEN 'not_increasing' END"""
    return with_columns(
        with_columns(cutoff_sets, bounds=bounds_expr), problem=problem_expr
    )


def find_invalid_cutoff_sets(cutoff_sets: DataFrame) -> DataFrame:
    """Return the cutoff sets that `build_time_windows` rejects, with the reason in `problem`."""
    return (
        _normalize_cutoff_sets(cutoff_sets).filter("problem IS NOT NULL").drop("bounds")
    )


def build_time_windows(cutoff_sets: DataFrame) -> DataFrame:
    """Return one labelled row per window of each valid set, rounding cutoffs to whole minutes."""
    intervals_expr = map_adjacent_pairs(
        "bounds", "(a, b) -> named_struct('start_s', a, 'end_s', b)"
    )
    return (
        _normalize_cutoff_sets(cutoff_sets)
        .filter("problem IS NULL")
        .selectExpr(
            "cutoff_set",
            "bounds",
            f"posexplode({intervals_expr}) AS (window_idx, span)",
        )
        .selectExpr(
            "cutoff_set",
            "window_idx",
            f"{window_label('span.start_s', 'span.end_s')} AS window",
            "span.*",
            f"array_max(bounds) <= {DAY_S} AS wraps",
        )
    )


class Cutoffs:
    """Time windows defined by a list of cutoff hours, such as `Cutoffs([0, 6.5, 9, 24])`."""

    set_keys = ()
    keys = ("window_idx",)
    nsets = 1

    def __init__(self, hours: Sequence[float]):
        if len(hours) < 2 or not all(
            h is not None and 0 <= h * 60 <= _MAX_MINUTES for h in hours
        ):
            raise ValueError(
                f"Cutoffs must be two or more hours from 0 up, not {hours!r}"
            )
        self._bounds = [math.floor(h * 60 + 0.5) * 60 for h in hours]
        if any(earlier >= later for earlier, later in pairwise(self._bounds)):
            raise ValueError(
                f"Cutoffs must increase by a minute or more, unlike {hours!r}"
            )
        self.is_single = len(hours) == 2
        self.nwindows = len(hours) - 1

    def assign(self, calls: DataFrame, keep_outside: bool = False) -> DataFrame:
        """Add the `keys` of the window containing `departure_s`.

        Calls outside every window are dropped, or kept with null keys if `keep_outside` is set.
        """
        time_expr = (
            wrap_midnight("departure_s") if self._bounds[-1] <= DAY_S else "departure_s"
        )
        first_start, *ends = self._bounds
        when_clauses = " ".join(
            f"WHEN {time_expr} < {end} THEN array({i})" for i, end in enumerate(ends)
        )
        window_idx_expr = (
            f"CASE WHEN {time_expr} < {first_start} THEN NULL {when_clauses} END"
        )
        # A filter would be pushed down to the scan and reparse each time string per comparison.
        explode_fn = "explode_outer" if keep_outside else "explode"
        return with_columns(calls, window_idx=f"{explode_fn}({window_idx_expr})")

    def describe(self, counts: DataFrame) -> DataFrame:
        """Add each window's label as `window` and its duration as `window_s`."""
        intervals = [(f"{start}L", f"{end}L") for start, end in pairwise(self._bounds)]
        labels = ", ".join(window_label(start, end) for start, end in intervals)
        durations = ", ".join(f"{end} - {start}" for start, end in intervals)
        return with_columns(
            counts,
            window=f"array({labels})[window_idx]",
            window_s=f"array({durations})[window_idx]",
        )


class CutoffSets:
    """Time windows defined by a table of named cutoff lists, all evaluated in one pass."""

    set_keys = ("cutoff_set",)
    keys = ("cutoff_set", "window_idx")
    is_single = False

    def __init__(self, cutoff_sets: DataFrame):
        self._windows = build_time_windows(cutoff_sets)

    @cached_property
    def nsets(self) -> int:
        """The number of valid sets, which is also the maximum number of windows per call."""
        return self._windows.filter("window_idx = 0").count()

    @cached_property
    def nwindows(self) -> int:
        """The total number of windows across all valid sets."""
        return self._windows.count()

    def assign(self, calls: DataFrame, keep_outside: bool = False) -> DataFrame:
        """Match each call to its window in every set, using a range join bucketed by hour."""
        shifted = with_columns(
            self._windows, shift=f"explode(IF(wraps, array(0, {DAY_S}), array(0)))"
        )
        intervals = shifted.selectExpr(
            *self.keys, "start_s + shift AS _from_s", "end_s + shift - 1 AS _to_s"
        ).filter(f"_from_s DIV {HOUR_S} <= {_LAST_CLOCK_HOUR}")
        hours_expr = f"sequence(_from_s DIV {HOUR_S}, least(_to_s DIV {HOUR_S}, {_LAST_CLOCK_HOUR}))"
        join_condition = expr(
            f"_time_s DIV {HOUR_S} = _hour AND _time_s BETWEEN _from_s AND _to_s"
        )
        # Coalesce the join key so Spark infers no null filter that would reparse the time strings.
        keyed_calls = with_columns(calls, _time_s="coalesce(departure_s, -1)")
        intervals_by_hour = with_columns(intervals, _hour=f"explode({hours_expr})")
        joined = keyed_calls.join(
            intervals_by_hour, join_condition, "left" if keep_outside else "inner"
        )
        return joined.drop("_time_s", "_hour", "_from_s", "_to_s")

    def describe(self, counts: DataFrame) -> DataFrame:
        """Add each window's label as `window` and its duration as `window_s`."""
        labels = self._windows.selectExpr(
            *self.keys, "window", "end_s - start_s AS window_s"
        )
        return counts.join(labels, list(self.keys))


Windows = Cutoffs | CutoffSets

WHOLE_DAY = Cutoffs([0, 24])
HOURLY = Cutoffs(range(25))
