"""Graph search and PageRank over each feed's network.

Transit networks have a large diameter, so advancing one link per shuffle would take hundreds of
shuffles. Instead, routes are partitioned into blocks of about `block_rows` rows, each task iterates
its block to a fixed point, and blocks exchange updated labels until convergence. An extra iteration
is then needed only for a transfer between routes in different blocks, rather than for every link.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame

from routepulse.kernels.graphs import compute_stop_pagerank
from routepulse.operators.stops import STOP_KEY
from routepulse.operators.trips import ROUTE_KEY
from routepulse.relational import (
    with_columns,
    lookup_join,
    running_sum,
    union_all,
    aggregate_by,
)
from routepulse.workspace import materialize, scratch_table, pickle_by_value, spread

ROWS_PER_BLOCK = 250_000
# Maximum number of links in a network whose PageRank is computed in a single task.
MAX_LINKS_PER_TASK = 1_000_000

Relaxation = Callable[[pa.Table, pa.Table], pa.Table]

_BLOCK_KEY = ("feed_id", "block")


def assign_blocks(rows: DataFrame, unit: str, block_rows: int) -> DataFrame:
    """Add a `block` id. Small routes share a block; large ones are hash-partitioned by `unit`."""
    block_size = int(block_rows)
    row_offset = f"{running_sum('nrows', ['feed_id'], ['route_id'])} - nrows"
    route_blocks = aggregate_by(rows, ROUTE_KEY, nrows="count(*)").selectExpr(
        *ROUTE_KEY,
        f"({row_offset}) DIV {block_size} AS first_block",
        f"ceil(nrows / {block_size}) AS nblocks",
    )
    block_expr = f"first_block + pmod(xxhash64({unit}), nblocks)"
    joined = lookup_join(rows, scratch_table(route_blocks), ROUTE_KEY)
    return with_columns(joined, block=block_expr).drop("first_block", "nblocks")


@contextmanager
def _cache_partitioned(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Repartition and cache materialized rows for all iterations. Lost partitions are recomputed."""
    cached = rows.repartition(*keys).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def propagate_min_labels(
    rows: DataFrame,
    seeds: DataFrame,
    relax: Relaxation,
    stop_columns: Sequence[str],
    unit: str,
    block_rows: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return the minimum `label` of each stop reachable from `seeds` by applying `relax` to `rows`.

    `rows` must have a `route_id`, and a route's rows with the same `unit` stay in the same block.
    `seeds` must have `feed_id`, `stop_id` and a `label` of type double.
    """

    def relax_block(key: tuple, block: pa.Table, messages: pa.Table) -> pa.Table:
        relaxed = relax(block, messages.select(["stop_id", "label"]))
        relaxed = relaxed.add_column(0, "feed_id", pa.repeat(key[0], len(relaxed)))
        return relaxed.append_column("found_in", pa.repeat(key[1], len(relaxed)))

    # Each iteration stores only the labels it lowered, with their source block in `found_in`.
    deltas = [scratch_table(with_columns(seeds, found_in="-1L"))]
    schema = "feed_id string, stop_id string, label double, found_in long"
    with _cache_partitioned(
        assign_blocks(scratch_table(rows), unit, block_rows), *_BLOCK_KEY
    ) as blocks:
        stops_expr = f"explode(array({', '.join(stop_columns)})) AS stop_id"
        block_stops = scratch_table(
            blocks.selectExpr(*_BLOCK_KEY, stops_expr).distinct()
        )
        while True:
            messages = scratch_table(
                deltas[-1].join(block_stops, list(STOP_KEY)).filter("block <> found_in")
            )
            if messages.isEmpty():
                return aggregate_by(union_all(deltas), STOP_KEY, label="min(label)")
            # Re-alias the columns so that Spark can disambiguate the two sides of the cogroup.
            active_blocks = blocks.join(
                messages.toDF(*messages.columns), list(_BLOCK_KEY), "semi"
            )
            cogrouped = active_blocks.groupBy(*_BLOCK_KEY).cogroup(
                messages.groupBy(*_BLOCK_KEY)
            )
            relaxed = cogrouped.applyInArrow(pickle_by_value(relax_block), schema)
            active_feeds = messages.select("feed_id").distinct()
            existing = with_columns(
                lookup_join(union_all(deltas), active_feeds, ["feed_id"]),
                found_in="bigint(NULL)",
            )
            min_labels = aggregate_by(
                union_all([existing, relaxed]),
                STOP_KEY,
                best="min(struct(label, found_in))",
            )
            deltas.append(
                scratch_table(
                    min_labels.select(*STOP_KEY, "best.*").filter(
                        "found_in IS NOT NULL"
                    )
                )
            )


def _distributed_page_rank(
    links: DataFrame, damping: float, iterations: int
) -> DataFrame:
    def add_teleport_mass(inflows: DataFrame) -> DataFrame:
        # Scores sum to 1, so the mass not propagated along links is split evenly across all stops.
        teleport = aggregate_by(
            inflows, ["feed_id"], shared="(1 - sum(inflow)) / count(*)"
        )
        return lookup_join(inflows, teleport, ["feed_id"]).selectExpr(
            *STOP_KEY, "inflow + shared AS score"
        )

    links = scratch_table(links)
    out_weights = aggregate_by(links, ["feed_id", "start"], outgoing="sum(weight)")
    transitions = scratch_table(
        lookup_join(links, out_weights, ["feed_id", "start"]).selectExpr(
            "feed_id",
            "start AS stop_id",
            "end",
            f"{damping}D * weight / outgoing AS share",
        )
    )
    stops = links.selectExpr(
        "feed_id", "explode(array(start, end)) AS stop_id", "0D AS inflow"
    )
    inflows = stops = materialize(stops.distinct())
    for _ in range(iterations):
        contributions = lookup_join(
            transitions, add_teleport_mass(inflows), STOP_KEY
        ).selectExpr("feed_id", "end AS stop_id", "score * share AS inflow")
        inflows = scratch_table(
            aggregate_by(
                union_all([contributions, stops]), STOP_KEY, inflow="sum(inflow)"
            )
        )
    return add_teleport_mass(inflows)


def page_rank(
    links: DataFrame,
    damping: float,
    iterations: int,
    task_links: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Compute a weighted PageRank `score` per feed and stop from links with `start`, `end`, `weight`.

    A network with at most `task_links` links is shuffled once to a single task that runs all
    iterations. Larger networks are distributed across all tasks and shuffled in each iteration.
    """

    def rank_network(key: tuple, network: pa.Table) -> pa.Table:
        scores = compute_stop_pagerank(network, damping, iterations)
        return scores.add_column(0, "feed_id", pa.repeat(key[0], len(scores)))

    links = scratch_table(links)
    link_counts = aggregate_by(links, ["feed_id"], nlinks="count(*)")
    large_feeds = scratch_table(link_counts.filter(f"nlinks > {int(task_links)}"))
    small_feed_links = spread(links.join(large_feeds, "feed_id", "anti"), "feed_id")
    schema = links.selectExpr(
        "feed_id", "start AS stop_id", "DOUBLE(NULL) AS score"
    ).schema
    small_feed_scores = small_feed_links.groupBy("feed_id").applyInArrow(
        pickle_by_value(rank_network), schema
    )
    if large_feeds.isEmpty():
        return small_feed_scores
    large_feed_scores = _distributed_page_rank(
        links.join(large_feeds, "feed_id", "semi"), damping, iterations
    )
    return union_all([small_feed_scores, large_feed_scores])
