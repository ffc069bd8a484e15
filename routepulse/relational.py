"""Join, aggregation and window helpers that tolerate skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from routepulse.functions.expressions import min_row_by
from routepulse.workspace import scratch_table, get_shuffle_partitions, spread

# Force skew join optimization even if the next aggregation then needs an extra shuffle.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_RANGE_CHUNK_SIZE = 4096

# Maximum Bloom filter size in 64-bit words. Below it, use one word per `_KEYS_PER_BLOOM_WORD` keys.
SCREEN_WORDS = 1_000_000
_KEYS_PER_BLOOM_WORD = 6


def aggregate_by(df: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by `keys` and compute a column for each named SQL aggregate."""
    columns = (expr(f"{sql} AS `{name}`") for name, sql in aggregates.items())
    return df.groupBy(*(expr(f"`{key}`") for key in keys)).agg(*columns)


def with_columns(df: DataFrame, **exprs: str) -> DataFrame:
    """Add or replace a column for each named SQL expression."""
    return df.withColumns({name: expr(sql) for name, sql in exprs.items()})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by `order_by`, nulls last. Duplicates are combined map-side."""
    min_rows = aggregate_by(df, keys, kept=min_row_by(order_by))
    return min_rows.select(*keys, *(f"kept.{column}" for column in order_by))


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether `SKEW_JOIN_SETTINGS` are applied to the session."""
    return all(
        spark.conf.get(name) == value for name, value in SKEW_JOIN_SETTINGS.items()
    )


class KeyStats(NamedTuple):
    """A table's total row count (`rows`) and the row count of its most frequent key (`largest`)."""

    rows: int
    largest: int


def compute_key_stats(df: DataFrame, keys: Sequence[str]) -> KeyStats:
    """Compute row counts ahead of a shuffle by `keys`. Only the key columns are read."""
    key_counts = aggregate_by(df, keys, _rows="count(*)")
    return KeyStats(
        *(
            count or 0
            for count in key_counts.selectExpr("sum(_rows)", "max(_rows)").first()
        )
    )


def has_hot_key(df: DataFrame, keys: Sequence[str], max_rows: int) -> bool:
    """Return whether any key has more than `max_rows` rows. Only the key columns are read."""
    return compute_key_stats(df, keys).largest > max_rows


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup `table` with one row per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle, and a table that
    was just grouped by the join key is not shuffled again. Recomputing the last key, which must be
    a string, forces that shuffle.

    Without `SKEW_JOIN_SETTINGS`, Spark also skips the split if a downstream step would reuse the
    join's partitioning. In that case the key is recomputed again after the join to prevent reuse.
    """
    recomputed_key = {keys[-1]: f"concat(`{keys[-1]}`, '')"}
    joined = df.join(with_columns(table, **recomputed_key), list(keys), how)
    return (
        joined
        if is_skew_join_enabled(df.sparkSession)
        else with_columns(joined, **recomputed_key)
    )


def bloom_prefilter(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop most rows of `df` whose key is not in a materialized `table`, without shuffling `df`.

    Use this ahead of a join. There are no false negatives, and only a Bloom filter of bounded size
    is broadcast, however large the table is.
    """
    num_words = min(table.count() // _KEYS_PER_BLOOM_WORD + 1, SCREEN_WORDS)
    hash_expr = f"xxhash64({', '.join(f'STRING(`{key}`)' for key in keys)}) AS _hash"
    word_index = f"pmod(shiftright(_hash, 24), {num_words})"
    bit_mask = " | ".join(
        f"shiftleft(1L, INT(shiftright(_hash, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )
    key_masks = table.selectExpr(hash_expr).selectExpr(
        f"{word_index} AS _word", f"{bit_mask} AS _bits"
    )
    bloom_filter = broadcast(aggregate_by(key_masks, ["_word"], _bits="bit_or(_bits)"))
    might_contain = expr(f"{word_index} = _word AND (({bit_mask}) & ~_bits) = 0")
    return (
        df.selectExpr("*", hash_expr)
        .join(bloom_filter, might_contain, "semi")
        .drop("_hash")
    )


def salted_lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join like `lookup_join`, but salt each key by `salt_by` to spread its rows over all tasks.

    This works with any session settings. Each row of `table` is replicated only for the salt values
    that occur with its key, which requires reading `df` twice.
    """
    salted_df = with_columns(
        df,
        _salt=f"pmod(xxhash64({salt_by}), {get_shuffle_partitions(df.sparkSession)})",
    )
    salted_lookup = salted_df.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted_df.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def salted_many_to_many_join(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = 1000,
) -> DataFrame:
    """Run a many-to-many join with at most about `rows_per_salt` build rows per key and salt value.

    Build rows of a hot key are salted, and its probe rows are replicated for every salt value.
    `build_df` is materialized.
    """
    keys, build_df = list(keys), scratch_table(build_df)
    salt_counts = aggregate_by(
        build_df, keys, _parts=f"ceil(count(*) / {int(rows_per_salt)})"
    )
    hot_keys = scratch_table(salt_counts.filter("_parts > 1"))
    num_salts = "coalesce(_parts, 1)"
    probe_df = with_columns(
        probe_df.join(hot_keys, keys, "left"),
        _part=f"explode(sequence(0, {num_salts} - 1))",
    )
    build_df = with_columns(
        build_df.join(hot_keys, keys, "left"), _part=f"pmod(xxhash64(*), {num_salts})"
    )
    probe_df, build_df = (
        spread(side.drop("_parts"), *keys, "_part") for side in (probe_df, build_df)
    )
    return probe_df.join(build_df, [*keys, "_part"]).drop("_part")


def expand_range(df: DataFrame, first: str, last: str, output_col: str) -> DataFrame:
    """Explode to one row per integer from `first` to `last`, in chunks to avoid large arrays."""
    chunks = with_columns(
        df.filter(f"{first} <= {last}"),
        _from=f"explode(sequence(bigint({first}), bigint({last}), {_RANGE_CHUNK_SIZE}L))",
    )
    explode_expr = (
        f"explode(sequence(_from, least(_from + {_RANGE_CHUNK_SIZE - 1}, {last})))"
    )
    return with_columns(chunks, **{output_col: explode_expr}).drop("_from")


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    nullable_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on same-named columns, using null-safe equality for `nullable_keys`."""
    right_aliases = {key: f"_right_{key}" for key in (*keys, *nullable_keys)}
    condition = " AND ".join(
        f"{key} {'<=>' if key in nullable_keys else '='} {alias}"
        for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def join_copartitioned(
    df: DataFrame, table: DataFrame, keys: Sequence[str], extra_keys: Sequence[str]
) -> DataFrame:
    """Inner join on `keys` and `extra_keys` when both sides are already partitioned by `keys`.

    A regular join would reshuffle both sides by the full join key. This unions them and sorts
    within the existing partitions instead. Each row's matches are collected into one array, so
    there must be few of them. Keys are compared null-safely.
    """
    join_keys = [*keys, *extra_keys]
    value_cols = ", ".join(
        f"`{name}`" for name in table.columns if name not in join_keys
    )
    entries_by_key = aggregate_by(
        table, join_keys, _entries=f"collect_list(struct({value_cols}))"
    )
    unioned = df.unionByName(entries_by_key, allowMissingColumns=True)
    with_matches = with_columns(
        unioned, _found=f"first(_entries, true) {over(join_keys)}"
    ).filter("_entries IS NULL")
    return with_matches.selectExpr(
        *(f"`{name}`" for name in df.columns), "inline(_found)"
    )


def deduplicate_within_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by `order_by`, for a `df` partitioned by a subset of `keys`."""
    return (
        with_columns(df, _place=f"row_number() {over(keys, order_by)}")
        .filter("_place = 1")
        .drop("_place")
    )


def over(keys: Sequence[str], order_by: Sequence[str] = (), frame: str = "") -> str:
    """Build a SQL `OVER` clause that sorts nulls last."""
    order_sql = ", ".join(f"{column} NULLS LAST" for column in order_by)
    partition_sql = ", ".join(keys)
    clauses = [
        partition_sql and f"PARTITION BY {partition_sql}",
        order_sql and f"ORDER BY {order_sql}",
        frame,
    ]
    return f"OVER ({' '.join(clauses)})"


def running_sum(value: str, keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Build SQL for the cumulative sum of `value` within a group, including the current row."""
    return f"sum({value}) {over(keys, order_by, 'ROWS UNBOUNDED PRECEDING')}"


def materialize_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition `df` evenly by `order_by`; materialize it with the partition ID as `_range`."""
    sort_cols = [expr(key).asc_nulls_last() for key in order_by]
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_cols
    )
    return scratch_table(with_columns(partitioned, _range="spark_partition_id()"))


def with_running_total(
    df: DataFrame,
    value: str,
    group_keys: Sequence[str],
    coarse_order: Sequence[str],
    fine_order: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a running total of `value` per group, without sorting a whole group in one task.

    Rows are ordered by `coarse_order`, then `fine_order`. They are summed within each
    `coarse_order` bucket, and only the bucket totals are combined per group. Rows are shuffled only
    once if `coarse_order` is the `_range` column from `materialize_range_partitions` with a sort
    order that starts with `group_keys`.
    """
    bucket_keys = [*group_keys, *coarse_order]
    offsets = aggregate_by(df, bucket_keys, _total=f"sum({value})").selectExpr(
        *bucket_keys,
        f"{running_sum('_total', group_keys, coarse_order)} - _total AS _offset",
    )
    offsets = offsets.filter("_offset <> 0")
    if list(coarse_order) == ["_range"]:
        # Safe to broadcast: at most one group carries over into each range partition, so there are
        # fewer non-zero offsets than partitions.
        local_sums = with_columns(
            df, _within=running_sum(value, bucket_keys, fine_order)
        )
        with_offsets = join_null_safe(
            local_sums, broadcast(offsets), [], bucket_keys, "left"
        )
    else:
        # A struct key is null-safe and lets the join reuse the window's shuffle.
        struct_key = f"struct({', '.join(bucket_keys)}) AS _part_key"
        local_sums = with_columns(
            df.selectExpr("*", struct_key),
            _within=running_sum(value, ["_part_key"], fine_order),
        )
        offsets = offsets.selectExpr(struct_key, "_offset")
        with_offsets = local_sums.join(offsets, "_part_key", "left").drop("_part_key")
    return with_columns(
        with_offsets, **{output_col: "coalesce(_offset, 0) + _within"}
    ).drop("_offset", "_within")


def number_rows(
    df: DataFrame,
    group_keys: Sequence[str],
    coarse_order: Sequence[str],
    fine_order: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, using `with_running_total`."""
    return with_running_total(df, "1", group_keys, coarse_order, fine_order, output_col)
