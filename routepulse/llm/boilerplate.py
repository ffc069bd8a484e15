"""Remove lines that many different sites share, such as cookie notices and licence footers.

A line is boilerplate if it appears on many sites; repetition within one site does not count.
HyperLogLog sketches estimate each line's distinct site count in constant space. Only lines whose
estimate is within the error margin of the threshold are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    length,
    lit,
    split,
    transform,
    when,
    xxhash64,
)

from routepulse.llm.rows import carried, document_key, unwrap_columns, wrap_columns
from routepulse.llm.texts import WHITESPACE
from routepulse.relational import (
    with_columns,
    salted_lookup_join,
    union_all,
    aggregate_by,
)
from routepulse.workspace import scratch_table

MIN_SITES = 5
SKETCH_BITS = 12

_MARGIN_STANDARD_ERRORS = 6


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each `line_hash` that occurs with at least `min_sites` distinct `site_hash` values.

    `n_sites` is the distinct site count, and `exact` is false if that count is an estimate. Each
    sketch has `2**sketch_bits` registers. `lines` is scanned more than once.
    """
    estimate_expr = (
        f"hll_sketch_estimate(hll_sketch_agg(site_hash, {int(sketch_bits)}))"
    )
    standard_error = 1.04 / math.sqrt(1 << sketch_bits)
    margin = math.ceil(_MARGIN_STANDARD_ERRORS * standard_error * min_sites)
    estimates = aggregate_by(lines, ["line_hash"], n_sites=estimate_expr)
    estimates = scratch_table(estimates.filter(col("n_sites") >= min_sites - margin))

    above_margin = col("n_sites") > min_sites + margin
    borderline_hashes = estimates.filter(~above_margin).select("line_hash")
    line_sites = salted_lookup_join(
        lines.select("line_hash", "site_hash").distinct(),
        borderline_hashes,
        ["line_hash"],
        "site_hash",
    )
    exact_counts = aggregate_by(line_sites, ["line_hash"], n_sites="count(*)")
    return union_all(
        [
            with_columns(estimates.filter(above_margin), exact="false"),
            with_columns(
                exact_counts.filter(col("n_sites") >= min_sites), exact="true"
            ),
        ]
    )


def _explode_line_hashes(wrapped_docs: DataFrame) -> DataFrame:
    """Return each non-blank line's index (`place`), hash and its text's non-blank line count."""
    trimmed = transform(
        split(carried("text"), "\n"), lambda line: btrim(line, lit(WHITESPACE))
    )
    split_docs = with_columns(
        wrapped_docs.withColumn("lines", trimmed),
        n_filled="size(array_remove(lines, ''))",
    )
    explode_expr = "posexplode_outer(lines) AS (place, line)"
    lines = split_docs.selectExpr("key", "site_hash", "n_filled", explode_expr)
    return scratch_table(
        with_columns(lines.filter("line <> ''"), line_hash="xxhash64(line)").drop(
            "line"
        )
    )


def _find_lines_to_remove(lines: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Return each text's `removed` line indices and whether the text is `emptied` as a result."""
    hashes = boilerplate.select("line_hash")
    matched_lines = salted_lookup_join(
        lines, hashes, ["line_hash"], "key, place", "semi"
    )
    removals = aggregate_by(
        matched_lines, ["key"], removed="collect_set(place)", n_filled="max(n_filled)"
    )
    # Materialize so a small result is broadcast and a large one is reshuffled, which lets Spark
    # split skewed keys.
    return scratch_table(
        with_columns(removals, emptied="size(removed) = n_filled").drop("n_filled")
    )


def _apply_line_removals(wrapped_docs: DataFrame, removals: DataFrame) -> DataFrame:
    text = carried("text")
    joined = with_columns(
        wrapped_docs.join(removals, "key", "left"), lines=rf"split({text}, '\n')"
    )
    remaining_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    return with_columns(
        joined,
        text=rf"if(removed IS NULL, {text}, array_join({remaining_lines}, '\n'))",
        n_lines="bigint(coalesce(array_size(lines), 0))",
        n_removed="bigint(coalesce(array_size(removed), 0))",
    )


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines shared by at least `min_sites` sites from `text`, keeping every row.

    Adds `n_lines` (before removal) and `n_removed`. Lines are split on `\\n`, trimmed and compared
    by a 64-bit hash. Blank lines are never removed, and remaining lines keep their order and exact
    content. All null sites count as one site. A null text stays null and has zero lines; a text
    that loses all its lines becomes empty. Duplicate rows are preserved and do not increase site
    counts. Null or duplicate `doc_id` values are allowed, and empty input produces empty output.
    """
    wrapped_docs = wrap_columns(docs, key=document_key(), site_hash=xxhash64(site))
    lines = _explode_line_hashes(wrapped_docs)
    removals = _find_lines_to_remove(
        lines, find_boilerplate_lines(lines, min_sites, sketch_bits)
    )
    return unwrap_columns(
        _apply_line_removals(wrapped_docs, removals), "text", "n_lines", "n_removed"
    )


def remove_boilerplate_preserving_content(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove boilerplate from a corpus that still has duplicates, without losing any text entirely.

    An article republished by many sites is not boilerplate, so all duplicates of a text count as
    one site. If every line of a text is still boilerplate, the duplicate with the smallest id is
    kept unchanged and the others are dropped. Null and empty texts are kept. No columns are added,
    and `n_chars` is recomputed where the text changed.
    """
    wrapped_docs = wrap_columns(docs, key=document_key(), site_hash=xxhash64(site))
    lines = _explode_line_hashes(wrapped_docs)
    line_sites = aggregate_by(
        with_columns(lines, text_hash="key.text_hash"),
        ["text_hash", "line_hash"],
        site_hash="min(site_hash)",
    )
    line_sites = scratch_table(line_sites.drop("text_hash"))
    removals = _find_lines_to_remove(
        lines, find_boilerplate_lines(line_sites, min_sites, sketch_bits)
    )
    emptied = removals.filter("emptied").selectExpr("key", "key.text_hash")
    preserved_keys = aggregate_by(emptied, ["text_hash"], key="min(key)")
    cleaned = _apply_line_removals(
        wrapped_docs, scratch_table(removals.join(preserved_keys, "key", "anti"))
    )

    retained_docs = cleaned.filter("emptied IS NOT TRUE")
    is_changed = col("n_removed") > 0
    if "n_chars" not in docs.columns:
        return unwrap_columns(retained_docs, "text")
    n_chars = when(is_changed, length("text")).otherwise(col(carried("n_chars")))
    return unwrap_columns(
        retained_docs.withColumn("n_chars", n_chars), "text", "n_chars"
    )
