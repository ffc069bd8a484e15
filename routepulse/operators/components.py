"""Distributed connected components using repeated local contraction.

Links are partitioned by their higher-ranked endpoint into blocks of bounded size, with the links of
a high-degree node (hub) salted across as many blocks as needed. Each block contracts its links into
stars. Stars that share a node are linked in a smaller graph, which is solved recursively (based on
Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local contractions", 2018).
Ranks are rehashed at each level, so chains of ascending ids contract as fast as any others.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routepulse.kernels.components import find_component_roots
from routepulse.relational import with_columns, aggregate_by
from routepulse.workspace import scratch_table, pickle_by_value, spread

LINKS_PER_BLOCK = 50_000

_MAX_LEVELS = 200


def assign_link_blocks(
    links: DataFrame, scope: list[str], level: int, block_links: int
) -> DataFrame:
    """Add both endpoint ranks and a `block` id, with about `block_links` links per scope and block."""
    num_blocks = f"ceil(count(*) / {int(block_links)})"
    ranked = with_columns(
        links, rank_a=f"xxhash64(a, {level})", rank_b=f"xxhash64(b, {level})"
    )
    ranked = with_columns(ranked, high="greatest(rank_a, rank_b)")
    hubs = scratch_table(
        aggregate_by(ranked, [*scope, "high"], parts=num_blocks).filter("parts > 1")
    )
    block_counts = aggregate_by(links, scope, blocks=num_blocks)
    with_counts = (
        ranked.join(block_counts, scope)
        if scope
        else ranked.withColumn("blocks", block_counts.scalar())
    )
    salt = "pmod(least(rank_a, rank_b), coalesce(parts, 1))"
    with_hubs = with_counts.join(hubs, [*scope, "high"], "left")
    return with_columns(
        with_hubs, block=f"(pmod(high, blocks) + {salt}) % blocks"
    ).select(*scope, "block", "a", "b", "rank_a", "rank_b")


def connected_components(
    links: DataFrame, scope: Sequence[str] = (), block_links: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Label each `node` of the links `a`-`b` with a `root` that identifies its connected component.

    Endpoints must be non-null numbers or strings. Equal ids refer to the same node only when the
    `scope` columns also match.
    """
    scope = list(scope)

    def contract_block(key: tuple, block: pa.Table) -> pa.Table:
        node_ids = pa.concat_arrays([*block["a"].chunks, *block["b"].chunks])
        ranks = np.append(block["rank_a"], block["rank_b"])
        nodes, roots = find_component_roots(
            node_ids.dictionary_encode().indices.to_numpy(), ranks
        )
        scope_columns = {
            column: pa.repeat(value, len(nodes)) for column, value in zip(scope, key)
        }
        return pa.table(
            scope_columns | {"node": node_ids.take(nodes), "root": node_ids.take(roots)}
        )

    def find_components(links: DataFrame, level: int) -> DataFrame:
        if level == _MAX_LEVELS:
            raise RuntimeError("The graph no longer shrinks; raise block_links")
        links = scratch_table(links)
        blocks = spread(
            assign_link_blocks(links, scope, level, block_links), *scope, "block"
        )
        schema = links.selectExpr(*scope, "a AS node", "a AS root").schema
        local_roots = blocks.groupBy(*scope, "block").applyInArrow(
            pickle_by_value(contract_block), schema
        )

        # A node has at most one root per block. The lowest-ranked root becomes its leader.
        sorted_roots = (
            f"sort_array(collect_set(struct(xxhash64(root, {level}), root))).root"
        )
        nodes = scratch_table(
            aggregate_by(local_roots, [*scope, "node"], roots=sorted_roots)
        )
        root_links = nodes.selectExpr(
            *scope, "roots[0] AS a", "explode(roots) AS b"
        ).filter("a <> b")
        node_leaders = nodes.selectExpr(*scope, "node", "roots[0] AS leader")
        if root_links.isEmpty():
            return node_leaders.withColumnRenamed("leader", "root")
        leader_roots = scratch_table(
            find_components(root_links.distinct(), level + 1)
        ).toDF(*scope, "leader", "root")
        merged = node_leaders.join(leader_roots, [*scope, "leader"], "left")
        return merged.selectExpr(*scope, "node", "coalesce(root, leader) AS root")

    return find_components(links.select(*scope, "a", "b"), 0)
