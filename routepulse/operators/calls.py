"""Operators for calls (a trip's visits to stops) and hops (pairs of consecutive calls).

`stop_times` is by far the largest table. It is joined to trips once, and all operations here are
keyed by trip so that they can reuse the partitioning of that join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from routepulse.buckets import (
    get_bucket_count,
    read_bucketed_table,
    write_bucketed_table,
)
from routepulse.functions.clock import (
    clock_seconds,
    format_clock_time,
    is_malformed_time,
)
from routepulse.operators.trips import ROUTE_KEY, TRIP_KEY
from routepulse.operators.windows import Windows
from routepulse.packs import pack, unpack
from routepulse.relational import (
    with_columns,
    compute_key_stats,
    lookup_join,
    over,
    bloom_prefilter,
    is_skew_join_enabled,
    aggregate_by,
)
from routepulse.schemas import to_ddl
from routepulse.workspace import (
    observe_metrics,
    new_scratch_path,
    scratch_table,
    spread,
    estimate_partition_count,
)

CALL_ORDER = ("stop_sequence", "stop_id", "arrival_s", "departure_s")

# Skew thresholds: the maximum rows per trip and trips per route assigned to a single task.
TRIP_ROWS = 65_536
ROUTE_TRIPS = 16_384

# Typical number of calls per trip, used to size a shuffle when only the trip count is known.
_ESTIMATED_CALLS_PER_TRIP = 24

# Most calls have equal arrival and departure times, so the string only needs to be parsed once.
_HAS_NO_DWELL = "(arrival_time <=> departure_time)"
_HAS_MALFORMED_TIME = f"({is_malformed_time('departure_time')} OR NOT {_HAS_NO_DWELL} AND {is_malformed_time('arrival_time')})"
_TRIP_WINDOW = over(TRIP_KEY, CALL_ORDER)


def with_seconds(stop_times: DataFrame) -> DataFrame:
    """Add `arrival_s` and `departure_s` (null if blank or malformed) and a `malformed` flag."""
    parsed = with_columns(stop_times, departure_s=clock_seconds("departure_time"))
    parsed = with_columns(
        parsed,
        arrival_s=f"IF({_HAS_NO_DWELL}, departure_s, {clock_seconds('arrival_time')})",
    )
    has_null_time = "(arrival_s IS NULL OR departure_s IS NULL)"
    return with_columns(parsed, malformed=f"{has_null_time} AND {_HAS_MALFORMED_TIME}")


def malformed_times(stop_times: DataFrame) -> DataFrame:
    """Return the rows with an unparseable time, which frequency calculations therefore miss."""
    return stop_times.filter(_HAS_MALFORMED_TIME).select(
        *TRIP_KEY, "stop_sequence", "stop_id", "arrival_time", "departure_time"
    )


class MalformedTimeValidator:
    """Detects malformed times using observed metrics while a job scans the `watched` DataFrame.

    `stop_times` must be read directly from files. Only files with malformed times are rescanned.
    """

    def __init__(self, stop_times: DataFrame):
        self._stop_times = stop_times
        flagged = with_columns(
            stop_times, flawed=f"IF({_HAS_MALFORMED_TIME}, _metadata.file_path, NULL)"
        )
        observed, self._found = observe_metrics(flagged, files="collect_set(flawed)")
        self.watched = observed.drop("flawed")

    def malformed_times(self) -> DataFrame:
        """Return all rows with malformed times. Call only after the job's first action completes."""
        if (metrics := self._found()) is None:
            return malformed_times(self._stop_times)
        in_flagged_file = col("_metadata.file_path").isin(metrics["files"])
        return malformed_times(self._stop_times.filter(in_flagged_file))


def _parse_call_times(stop_times: DataFrame) -> DataFrame:
    """Select the call columns, replacing time strings with seconds to reduce shuffle size."""
    return with_seconds(stop_times).select(*TRIP_KEY, *CALL_ORDER)


def _join_trips(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    # Materialize trips so Spark knows their size and can broadcast them if small, avoiding a shuffle.
    if not (num_buckets := get_bucket_count(stop_times)):
        return lookup_join(stop_times, scratch_table(trips), TRIP_KEY)
    write_bucketed_table(
        trips, path := new_scratch_path(trips.sparkSession), num_buckets
    )
    bucketed_trips = read_bucketed_table(
        trips.sparkSession, path, to_ddl(dict(trips.dtypes))
    )
    return stop_times.join(bucketed_trips, list(TRIP_KEY))


def _choose_trip_partition_count(stop_times: DataFrame, packed: bool) -> int | None:
    """Return the partition count for a shuffle by trip, or None if `_join_trips` is preferable."""
    spark = stop_times.sparkSession
    if get_bucket_count(stop_times) or (is_skew_join_enabled(spark) and not packed):
        return None
    key_stats = compute_key_stats(stop_times.filter("trip_id IS NOT NULL"), TRIP_KEY)
    return (
        None
        if key_stats.largest > TRIP_ROWS
        else estimate_partition_count(spark, key_stats.rows)
    )


def _join_packed_calls_with_trips(
    stop_times: DataFrame, trips: DataFrame, width: int
) -> DataFrame:
    """Join calls to trips, packing calls into arrays and range-partitioning by feed and trip.

    Times are shuffled as offsets from the start of their pack, so similar trips have equal arrays.
    """
    trips = scratch_table(trips)
    keyed_rows = stop_times.filter("feed_id IS NOT NULL AND trip_id IS NOT NULL")
    calls = with_columns(
        _parse_call_times(bloom_prefilter(keyed_rows, trips, TRIP_KEY)),
        arrival_s="INT(arrival_s - coalesce(departure_s, 0))",
        departure_s="INT(departure_s)",
    )
    packs = with_columns(pack(calls, CALL_ORDER), _start_s="array_min(departure_s)")
    packs = with_columns(
        packs, departure_s="transform(departure_s, second -> second - _start_s)"
    )
    non_key_columns = [name for name in trips.columns if name not in TRIP_KEY]
    trip_structs = trips.select(
        *TRIP_KEY, struct(lit(True), *non_key_columns).alias("_trip")
    )
    unioned = packs.unionByName(
        trip_structs, allowMissingColumns=True
    ).repartitionByRange(width, *TRIP_KEY)
    joined = with_columns(
        unioned, _trips=f"collect_list(_trip) {over(TRIP_KEY)}"
    ).filter("_trip IS NULL")
    joined = joined.selectExpr(*packs.columns, "inline(_trips)")
    calls = with_columns(
        unpack(joined, CALL_ORDER), departure_s="BIGINT(_start_s + departure_s)"
    )
    return with_columns(calls, arrival_s="arrival_s + coalesce(departure_s, 0)")


def get_trip_calls(
    stop_times: DataFrame, trips: DataFrame, by_trip: bool = False, packed: bool = False
) -> DataFrame:
    """Join each call to its row in `trips`, keeping duplicates. Supports streaming input.

    This is the cheaper input for metrics unaffected by duplicates, such as distinct trip counts.
    Bucketed calls are not shuffled, regardless of the number of trips. Set `by_trip` if downstream
    steps are keyed by trip, so that they share one shuffle even when trips are broadcast. With
    `packed`, that shuffle is much smaller and can be reused by aggregations and window functions
    keyed by trip, but not by joins.
    """
    stop_times = stop_times.filter("stop_id IS NOT NULL")
    columns = (*trips.columns, *CALL_ORDER)
    if stop_times.isStreaming:
        # Force a sort-merge join: Spark may underestimate a micro-batch of any size and broadcast it.
        stored_trips = scratch_table(trips).hint("merge")
        return (
            _parse_call_times(stop_times)
            .join(stored_trips, list(TRIP_KEY))
            .select(*columns)
        )
    if not (width := _choose_trip_partition_count(stop_times, packed)):
        return with_seconds(_join_trips(stop_times, trips)).select(*columns)
    if packed:
        return _join_packed_calls_with_trips(stop_times, trips, width).select(*columns)
    # Fix the partition count: calls compress so well that partitions coalesced by size would spill.
    stored_trips = spread(scratch_table(trips), *TRIP_KEY, width=width)
    calls = (
        _parse_call_times(stop_times)
        .join(stored_trips, list(TRIP_KEY))
        .select(*columns)
    )
    return spread(calls, *TRIP_KEY, width=width) if by_trip else calls


def stop_events(
    stop_times: DataFrame, trips: DataFrame, packed: bool = False
) -> DataFrame:
    """Deduplicate `get_trip_calls`. Rows that differ in sequence, stop or time remain distinct."""
    return get_trip_calls(stop_times, trips, by_trip=True, packed=packed).distinct()


def partition_by_route(
    calls: DataFrame,
    trips: DataFrame,
    route_key: Sequence[str] = ROUTE_KEY,
    repeats: int = 1,
    packed: Sequence[str] = (),
    summed: Sequence[str] = (),
) -> DataFrame:
    """Repartition calls or hops by route so that aggregating them needs no further shuffle.

    A route's trips are scattered across partitions, so partial aggregation barely reduces the data.
    It is effective if the materialized `trips` are skewed towards one route, in which case the
    calls are returned unchanged.

    Partitions are sized for each call to be replicated `repeats` times. The `packed` columns are
    shuffled as arrays, and the `summed` columns are pre-aggregated within each pack.
    """
    key_stats = compute_key_stats(trips, route_key)
    if key_stats.largest > ROUTE_TRIPS:
        return calls
    width = estimate_partition_count(
        calls.sparkSession, key_stats.rows * _ESTIMATED_CALLS_PER_TRIP * repeats
    )
    if not packed:
        return spread(calls, *route_key, width=width)
    return unpack(spread(pack(calls, packed, summed), *route_key, width=width), packed)


def sum_by_time_window(
    calls: DataFrame,
    trips: DataFrame,
    windows: Windows,
    keys: Sequence[str],
    **sum_exprs: str,
) -> DataFrame:
    """Sum each named integer SQL expression over calls or hops, per key and time window.

    Rows are shuffled with `partition_by_route`. Calls outside all windows have null window keys.
    With a single window, the trips of a pattern contribute to the same few sums, so partial sums
    are shuffled. With multiple windows, the calls themselves are shuffled.
    """
    keys = [*keys, *windows.keys]

    def assign_windows(df: DataFrame) -> DataFrame:
        value_exprs = (f"BIGINT({sql}) AS {name}" for name, sql in sum_exprs.items())
        return windows.assign(df, keep_outside=True).selectExpr(*keys, *value_exprs)

    def shuffle_by_route(df: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
        call_columns = [name for name in df.columns if name not in trips.columns]
        return partition_by_route(
            df, trips, repeats=windows.nsets, packed=call_columns, summed=summed
        )

    if windows.is_single:
        partitioned = shuffle_by_route(assign_windows(calls), list(sum_exprs))
    else:
        partitioned = assign_windows(shuffle_by_route(calls))
    return aggregate_by(
        partitioned, keys, **{name: f"sum({name})" for name in sum_exprs}
    )


def _number_calls(
    stop_times: DataFrame, trips: DataFrame, packed: bool = False
) -> DataFrame:
    calls = stop_events(stop_times.filter("stop_sequence IS NOT NULL"), trips, packed)
    return with_columns(calls, call_no=f"row_number() {_TRIP_WINDOW}")


def trip_hops(
    stop_times: DataFrame,
    trips: DataFrame,
    keep_last: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Pair each call with the next call of its trip and add the running time `run_s` between them.

    Calls without a sequence number are skipped. With `keep_last`, each trip's last call also
    produces a row, with a null `end_stop_id`.
    """
    hops = _number_calls(stop_times, trips, packed).selectExpr(
        *trips.columns,
        "call_no AS hop_no",
        "stop_sequence",
        "stop_id AS start_stop_id",
        f"lead(stop_id) {_TRIP_WINDOW} AS end_stop_id",
        "departure_s",
        f"lead(arrival_s) {_TRIP_WINDOW} AS arrival_s",
    )
    hops = with_columns(hops, run_s="arrival_s - departure_s")
    return hops if keep_last else hops.filter("end_stop_id IS NOT NULL")


def fill_blank_times(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Linearly interpolate `estimated_s` for each untimed call from the surrounding timed calls.

    The estimate is null at either end of a trip and where the surrounding times decrease.
    """
    timed_call = "IF(departure_s IS NULL, NULL, struct(call_no, departure_s))"
    with_neighbours = with_columns(
        _number_calls(stop_times, trips),
        earlier=f"last({timed_call}) IGNORE NULLS {over(TRIP_KEY, CALL_ORDER, 'ROWS UNBOUNDED PRECEDING')}",
        later=f"lead({timed_call}) IGNORE NULLS {_TRIP_WINDOW}",
    )
    elapsed = "(later.departure_s - earlier.departure_s)"
    offset = (
        f"{elapsed} * (call_no - earlier.call_no) DIV (later.call_no - earlier.call_no)"
    )
    return with_neighbours.filter("departure_s IS NULL").selectExpr(
        *TRIP_KEY,
        "call_no",
        "stop_sequence",
        "stop_id",
        f"IF({elapsed} >= 0, earlier.departure_s + {offset}, NULL) AS estimated_s",
    )


def with_estimated_times(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Append a timed row to `stop_times` for each call `fill_blank_times` can estimate."""
    estimates = fill_blank_times(stop_times, trips).filter("estimated_s IS NOT NULL")
    estimated_rows = estimates.selectExpr(
        *TRIP_KEY,
        "stop_sequence",
        "stop_id",
        f"{format_clock_time('estimated_s')} AS departure_time",
    )
    # Materialize the estimates so that later scans of the calls do not recompute them.
    return stop_times.unionByName(
        scratch_table(estimated_rows), allowMissingColumns=True
    )
