"""Order-preserving snapping of stops to lines stored as pieces in an `EdgeIndex`.

Bounding boxes determine the candidate stops for each piece. Costs are computed for the pieces in
parallel, each pattern's minimum-cost assignment of runs (consecutive stops) to pieces is selected,
and each run is projected onto its piece. The total snapping distance equals that of a fit on the
whole line.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, inline_outer

from routepulse.kernels.arrays import flatten_lines
from routepulse.kernels.ordered_fit import (
    select_min_cost_runs,
    find_candidate_runs,
    run_prices,
)
from routepulse.operators.edge_index import (
    BBOX_EXPRS,
    PIECE_KEY,
    SNAPPED_STOP_STRUCT,
    EdgeIndex,
    to_line_positions,
)
from routepulse.operators.patterns import project_onto_line
from routepulse.operators.shapes import SHAPE_KEY
from routepulse.relational import (
    with_columns,
    lookup_join,
    over,
    union_all,
    aggregate_by,
)
from routepulse.workspace import materialize, pickle_by_value, spread

_PROBES_PER_PIECE = 16
_RUNS_TYPE = "array<struct<piece_no:int,first:int,count:int>>"


def _split_point_arrays(lines: pa.ListArray) -> list[np.ndarray]:
    points, offsets = flatten_lines(lines)
    return np.split(points, offsets[1:-1])


def _find_candidate_runs(
    stops: pa.Array, probes: pa.Array, lows: pa.Array, highs: pa.Array
) -> pa.Array:
    patterns = zip(*map(_split_point_arrays, (stops, probes, lows, highs)))
    return _runs_to_arrow([find_candidate_runs(*pattern) for pattern in patterns])


def _compute_run_costs(lines: pa.Array, stops: pa.Array) -> pa.Array:
    return pa.array(
        map(run_prices, _split_point_arrays(lines), _split_point_arrays(stops)),
        pa.list_(pa.float64()),
    )


def _select_min_cost_runs(offers: pa.Array) -> pa.Array:
    def parse_candidate(candidate: pa.StructScalar) -> tuple[int, int, np.ndarray]:
        return (
            candidate["piece_no"].as_py(),
            candidate["first"].as_py(),
            candidate["prices"].values.to_numpy(),
        )

    return _runs_to_arrow(
        [
            select_min_cost_runs(list(map(parse_candidate, candidates.values)))
            for candidates in offers
        ]
    )


def _runs_to_arrow(runs: list[list[tuple[int, int, int]]]) -> pa.Array:
    run_type = pa.struct(
        [(name, pa.int32()) for name in ("piece_no", "first", "count")]
    )
    return pa.array(runs, pa.list_(run_type))


def _summarize_piece_bounds(index: EdgeIndex) -> DataFrame:
    """Collect each shape's piece bounding `boxes` in order, with sampled vertices as `probes`."""
    probes_expr = f"filter(line, (v, i) -> i % ceil(size(line) / {_PROBES_PER_PIECE}) = 0) AS probes"
    boxes_expr = "sort_array(collect_list(struct(piece_no, low, high, probes)))"
    return aggregate_by(
        index.pieces.selectExpr(*PIECE_KEY, *BBOX_EXPRS, probes_expr),
        SHAPE_KEY,
        boxes=boxes_expr,
    )


def _join_runs_to_pieces(index: EdgeIndex, runs: DataFrame) -> DataFrame:
    """Slice `calls` to each run's range and join the run to its piece."""
    run_calls = runs.selectExpr(
        *PIECE_KEY, "fit", "first", "slice(calls, first + 1, count) AS calls"
    )
    return lookup_join(run_calls, index.pieces, PIECE_KEY)


def _find_best_runs(index: EdgeIndex, patterns: DataFrame) -> DataFrame:
    """Return the runs that make up each pattern's minimum-cost fit."""
    udf_args = map(
        expr, ("calls.point", "flatten(boxes.probes)", "boxes.low", "boxes.high")
    )
    candidate_runs = lookup_join(
        patterns, _summarize_piece_bounds(index), SHAPE_KEY
    ).select(
        *patterns.columns,
        col("boxes.piece_no").alias("numbers"),
        inline_outer(
            arrow_udf(pickle_by_value(_find_candidate_runs), _RUNS_TYPE)(*udf_args)
        ),
    )
    runs_with_pieces = _join_runs_to_pieces(
        index, with_columns(candidate_runs, piece_no="numbers[piece_no]")
    )
    costs = arrow_udf(pickle_by_value(_compute_run_costs), "array<double>")(
        "line", "calls.point"
    )
    runs_with_costs = spread(runs_with_pieces, "fit", "piece_no").withColumn(
        "prices", costs
    )
    candidates_expr = "sort_array(collect_list(struct(piece_no, first, prices)))"
    best_runs = inline_outer(
        arrow_udf(pickle_by_value(_select_min_cost_runs), _RUNS_TYPE)("offers")
    )
    return (
        aggregate_by(runs_with_costs, ["fit"], offers=candidates_expr)
        .select("fit", best_runs)
        .join(patterns, "fit")
    )


def fit_in_order(index: EdgeIndex, located_patterns: DataFrame) -> DataFrame:
    """Re-snap the patterns from `EdgeIndex.locate` whose `stops` are not in stop sequence order."""
    call_struct = "struct(s.stop_sequence, s.stop_id, s.stop_name, s.point, s.fraction)"
    calls_expr = f"sort_array(transform(stops, s -> {call_struct}))"
    patterns = materialize(
        with_columns(
            located_patterns, calls=calls_expr, fit="monotonically_increasing_id()"
        )
    )
    is_ordered = expr("calls.fraction = stops.fraction")

    runs = _find_best_runs(
        index, patterns.filter(~is_ordered).select(*SHAPE_KEY, "fit", "calls")
    )
    projections = project_onto_line("line", "calls.point", in_order=True)
    projected = _join_runs_to_pieces(index, runs).withColumn("places", projections)
    projected = projected.selectExpr(
        "*", "inline_outer(arrays_zip(calls, places)) AS (call, place)"
    )
    call_fields = ("call.stop_sequence", "call.stop_id", "call.stop_name", "call.point")
    # Use a running max: the end of one piece and the start of the next can differ by float error.
    running_window = over(
        ["fit"], ["stop_sequence", "stop_id"], "ROWS UNBOUNDED PRECEDING"
    )
    snapped_calls = with_columns(
        to_line_positions(projected, "fit", *call_fields),
        fraction=f"max(fraction) {running_window}",
    )
    refitted_stops = aggregate_by(
        snapped_calls, ["fit"], stops=f"sort_array(collect_list({SNAPPED_STOP_STRUCT}))"
    )
    result_dfs = [
        patterns.filter(is_ordered),
        patterns.drop("stops").join(refitted_stops, "fit"),
    ]
    return union_all(result_dfs).select(*located_patterns.columns)
