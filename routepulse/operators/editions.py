"""Track changes between consecutive editions of a feed.

`editions` is a table with `delivery_id`, `feed_id` and the `edition` number.
"""

from pyspark.sql import DataFrame

from routepulse.functions.dates import to_utc_date
from routepulse.operators.stops import STOP_KEY
from routepulse.relational import with_columns, number_rows, over, aggregate_by

# Sort key for the editions of a feed. Null timestamps sort first.
EDITION_ORDER = "struct(published_at, delivery_id)"

STOP_STATE_COLUMNS = ("stop_id", "stop_name", "geometry")


def number_editions(deliveries: DataFrame) -> DataFrame:
    """Add each accepted delivery's 1-based `edition` number within its feed."""
    with_dates = with_columns(
        deliveries,
        is_stamped="published_at IS NOT NULL",
        published_day=to_utc_date("published_at"),
    )
    coarse_order = ["is_stamped", "published_day"]
    numbered = number_rows(
        with_dates, ["feed_id"], coarse_order, [EDITION_ORDER], "edition"
    )
    return with_columns(numbered.drop(*coarse_order), edition="CAST(edition AS INT)")


def _with_latest_edition(editions: DataFrame) -> DataFrame:
    latest = aggregate_by(editions, ["feed_id"], last_edition="max(edition)")
    return editions.select("delivery_id", "feed_id", "edition").join(latest, "feed_id")


def build_stop_history(snapshots: DataFrame, editions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 stop history from per-delivery snapshots of `STOP_STATE_COLUMNS`.

    Each output row covers a range of consecutive editions in which the stop is unchanged.
    """
    state_key = ["feed_id", *STOP_STATE_COLUMNS]
    # Gaps and islands: edition minus row number is constant across consecutive editions of a state.
    ranked = with_columns(
        snapshots.join(_with_latest_edition(editions), "delivery_id"),
        run=f"edition - row_number() {over(state_key, ['edition'])}",
    )
    history = aggregate_by(
        ranked,
        [*state_key, "run"],
        from_edition="min(edition)",
        to_edition="max(edition)",
        is_current="bool_or(edition = last_edition)",
    )
    return history.select(
        *STOP_KEY, "from_edition", "to_edition", "stop_name", "geometry", "is_current"
    )


def expand_stop_history(history: DataFrame, editions: DataFrame) -> DataFrame:
    """Invert `build_stop_history`, returning per-delivery snapshots for the feeds in `editions`."""
    feed_history = history.join(editions, "feed_id", "semi")
    snapshots = with_columns(
        feed_history, edition="explode(sequence(from_edition, to_edition))"
    )
    return snapshots.join(editions, ["feed_id", "edition"]).select(
        "delivery_id", *STOP_STATE_COLUMNS
    )


def find_frequency_changes(frequencies: DataFrame, editions: DataFrame) -> DataFrame:
    """Return the stops whose `ntrips` or `lines` changed from the previous edition."""
    # Emit each row twice: as the new value for its own edition and the old value for the next.
    stacked = frequencies.join(
        _with_latest_edition(editions), "delivery_id"
    ).selectExpr(
        *STOP_KEY,
        "ntrips",
        "lines",
        "last_edition",
        "stack(2, edition, true, edition + 1, false) AS (edition, is_new)",
    )
    compared = aggregate_by(
        stacked.filter("edition BETWEEN 2 AND last_edition"),
        ["feed_id", "edition", "stop_id"],
        change="""CASE WHEN bool_and(is_new) THEN 'added'
            WHEN bool_or(is_new) THEN 'changed' ELSE 'removed' END""",
        old_ntrips="sum(IF(is_new, 0, ntrips))",
        new_ntrips="sum(IF(is_new, ntrips, 0))",
        old_lines="max(IF(is_new, NULL, lines))",
        new_lines="max(IF(is_new, lines, NULL))",
    )
    return compared.filter("old_ntrips <> new_ntrips OR NOT old_lines <=> new_lines")
