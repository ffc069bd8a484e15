"""Mix data sources to target weights with token-level precision.

Each source is repeated for as many full epochs as its token target allows. Filling the remainder is
a subset-sum problem over the source's document lengths. It is solved on a histogram of exact
lengths, so no task has to load a source's documents: a source of `n` tokens has fewer than
`sqrt(2n)` distinct lengths.

Each document gets a seeded hash (`draw`). The solution is expressed as one hash cutoff per source
and length, so selecting a document is a row-local comparison and texts are never sorted.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from routepulse.llm.knapsack import select_for_budget
from routepulse.llm.rows import unwrap_columns, wrap_columns
from routepulse.llm.texts import word_count
from routepulse.relational import (
    with_columns,
    materialize_range_partitions,
    number_rows,
    running_sum,
    aggregate_by,
)
from routepulse.workspace import (
    materialize,
    scratch_table,
    pickle_by_value,
    get_shuffle_partitions,
)

_PARTS_PER_TASK = 4
_LENGTH_KEY = ["origin", "size"]
_CELL_KEY = [*_LENGTH_KEY, "stripe"]


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by repeating `cycle` in code point order, nulls last."""
    sources = materialize_range_partitions(
        scratch_table(docs.select("source").distinct()), ["source"]
    )
    ranked = number_rows(sources, [], ["_range"], ["source"], "rank")
    weights = lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(col("rank") - 1) % len(cycle)].alias("weight")
    )


def _allocate_token_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Split the token budget by `weight`, redistributing the excess from capped sources."""
    sources = scratch_table(sources)
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    token_cap = col("source_size") * float(max_epochs)
    is_capped, prev_num_capped = lit(False), -1
    while True:
        num_capped, capped_tokens, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, token_cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        allocation = (
            col("weight") * (budget - (capped_tokens or 0)) / (uncapped_weight or 1)
        )
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = when(is_capped, token_cap).otherwise(least(allocation, token_cap))
            return sources.withColumn("target", target)
        is_capped = allocation > token_cap
        prev_num_capped = num_capped


def _allocate_epochs(histogram: DataFrame, seed: int) -> DataFrame:
    """Add each source's full `epochs` and the number of `extra` copies per document length."""

    def allocate_source(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        source_tokens = group["source_size"][0].as_py()
        target = round(group["target"][0].as_py())
        epochs, remainder = divmod(target, max(source_tokens, 1))
        extra = select_for_budget(
            group["size"].to_numpy(), group["available"].to_numpy(), remainder, seed
        )
        group = group.append_column("epochs", pa.repeat(epochs, len(group)))
        return group.append_column("extra", pa.array(extra))

    schema = histogram.selectExpr(
        "*", "available AS epochs", "available AS extra"
    ).schema
    return histogram.groupBy("origin").applyInArrow(
        pickle_by_value(allocate_source), schema
    )


def _compute_draw_cutoffs(
    allocations: DataFrame, stripe_counts: DataFrame, draw_counts: DataFrame
) -> DataFrame:
    """Return the hash cutoff (`last_draw`) for extra copies, per source and length.

    `tied_quota` is set if only some of the rows at the cutoff get an extra copy. Only the hash
    range (`stripe`) that contains the cutoff is sorted.
    """

    def find_cutoff(
        counts: DataFrame, quotas: DataFrame, keys: list[str], order_col: str
    ) -> DataFrame:
        remaining_quota = (
            f"quota - {running_sum('documents', keys, [order_col])} + documents"
        )
        with_quota = with_columns(
            counts.join(quotas.select(*keys, "quota"), keys), quota=remaining_quota
        )
        return with_quota.filter("quota BETWEEN 1 AND documents")

    cutoff_stripes = find_cutoff(
        stripe_counts, with_columns(allocations, quota="extra"), _LENGTH_KEY, "stripe"
    )
    return find_cutoff(draw_counts, cutoff_stripes, _CELL_KEY, "draw").selectExpr(
        *_LENGTH_KEY, "draw AS last_draw", "nullif(quota, documents) AS tied_quota"
    )


def _join_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join rows to the plan on source and length, salting skewed keys with a `part` column."""
    total_docs = plan.agg(F.sum("available")).first()[0] or 1
    num_buckets = _PARTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    plan = with_columns(plan, parts=f"ceil(available / {total_docs} * {num_buckets})")
    # Safe to broadcast: each skewed key holds more than 1 / `num_buckets` of all documents, so
    # there are fewer than `num_buckets` of them.
    skewed_keys = broadcast(plan.filter("parts > 1").select(*_LENGTH_KEY, "parts"))
    salt = "coalesce(pmod(draw % parts + spark_partition_id(), parts), 0)"
    salted = with_columns(rows.join(skewed_keys, _LENGTH_KEY, "left"), part=salt).drop(
        "parts"
    )
    return salted.join(
        with_columns(plan, part="explode(sequence(0, parts - 1))"),
        [*_LENGTH_KEY, "part"],
    )


def _mark_extra_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add a `chosen` flag for the rows that get an extra copy."""
    joined = _join_plan(rows, plan)
    is_tied = expr("tied_quota IS NOT NULL AND draw = last_draw")
    untied = with_columns(
        joined.filter(~is_tied), chosen="coalesce(draw <= last_draw, false)"
    )
    if plan.filter("tied_quota IS NOT NULL").isEmpty():
        return untied
    # Duplicate rows have the same hash, so break ties at the cutoff by row number.
    ranked = number_rows(
        materialize(joined.filter(is_tied)), _LENGTH_KEY, ["part"], ["draw"], "rank"
    )
    return untied.union(with_columns(ranked, chosen="rank <= tied_quota").drop("rank"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each row (`doc_id`, `text`, `source`) the mix contains.

    The budget is `share` times the total token count. It is split across sources by `weights`, a
    mapping or a DataFrame of `source` and `weight`. Each target is capped at `max_epochs` times the
    source's size, and the excess is redistributed to the other sources. Adds the columns `size`
    (word count by default), `source_size`, `target`, `copies` and `taken` (`copies * size`). Within
    a source, copy counts differ by at most one, and `seed` breaks ties between documents of equal
    size. The result does not depend on row order or partitioning.

    A null source is treated as a regular source. Sources without a positive weight and rows of size
    0, such as those with null text, get no copies. Duplicate rows count as separate documents.
    Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    if not isinstance(weights, DataFrame):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = spark.createDataFrame(weight_rows, "source string, weight double")
    weights = weights.selectExpr("struct(string(source) AS name) AS origin", "weight")
    weights = aggregate_by(weights, ["origin"], weight="double(max(weight))")

    rows = wrap_columns(
        docs,
        origin=struct(col("source").cast("string").alias("name")),
        size=greatest(word_count() if size is None else size, lit(0)).cast("long"),
        draw=xxhash64(lit(seed), "doc_id", "text"),
    )
    # Documents of equal length are ranked by hash, using one hash range per shuffle partition.
    rows = with_columns(
        rows, stripe=f"floor(draw / pow(2, 64) * {get_shuffle_partitions(spark)})"
    )
    draw_counts = scratch_table(
        aggregate_by(rows, [*_CELL_KEY, "draw"], documents="count(*)")
    )
    stripe_counts = scratch_table(
        aggregate_by(draw_counts, _CELL_KEY, documents="sum(documents)")
    )

    sources = aggregate_by(
        stripe_counts, ["origin"], source_size="sum(size * documents)"
    )
    sources = with_columns(
        sources.join(weights, "origin", "left"), weight="greatest(weight, 0D)"
    )
    sources = _allocate_token_targets(sources, share, max_epochs).drop("weight")
    histogram = aggregate_by(
        stripe_counts, _LENGTH_KEY, available="sum(documents)"
    ).join(sources, "origin")
    allocations = scratch_table(_allocate_epochs(histogram, seed))
    # Materialize the plan so Spark knows its size. A small plan is then broadcast, which avoids
    # shuffling the documents.
    plan = scratch_table(
        allocations.join(
            _compute_draw_cutoffs(allocations, stripe_counts, draw_counts),
            _LENGTH_KEY,
            "left",
        )
    )

    planned = with_columns(
        _mark_extra_copies(rows, plan),
        copies="int(if(size = 0, 0, epochs + int(chosen)))",
    )
    planned = with_columns(planned, taken="copies * size")
    return unwrap_columns(planned, "size", "source_size", "target", "copies", "taken")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    size: Column | None = None,
    **options,
) -> DataFrame:
    """Return the rows of `docs` unchanged, each repeated as many times as `plan_mix` specifies."""
    required_columns = {name: col(name) for name in ("doc_id", "text", "source")}
    rows = wrap_columns(
        docs, size=word_count() if size is None else size, **required_columns
    )
    planned = plan_mix(rows, weights, size=col("size"), **options)
    return unwrap_columns(planned.selectExpr("*", "explode(array_repeat(0, copies))"))
