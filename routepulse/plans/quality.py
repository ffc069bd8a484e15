"""Data quality jobs for the stored feed tables."""

from pyspark.sql import DataFrame, SparkSession

from routepulse.operators import quality
from routepulse.operators.patterns import measure_shape_fit
from routepulse.operators.segments import locate_patterns
from routepulse.plans.common import DEFAULT_DATE, resolve_output_dir, load_feed_and_date
from routepulse.relational import aggregate_by
from routepulse.sources.tables import load_feed
from routepulse.versions import save_tables
from routepulse.workspace import scratch_table


def feed_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, duplicate rows and conflicting rows per feed and table."""
    return quality.build_key_report(load_feed(spark, data_dir))


def feed_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dangling foreign keys, which cause rows to be dropped from the layers."""
    return quality.find_dangling_references(load_feed(spark, data_dir))


def stop_times_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split `stop_times` into valid and quarantine tables, and return the distinct invalid rows.

    Validation reads only the columns it needs. Full rows are then joined to the small set of
    invalid keys.
    """
    feed = load_feed(spark, data_dir)
    key_cols = [
        "feed_id",
        "trip_id",
        "stop_sequence",
        "stop_id",
        "arrival_time",
        "departure_time",
    ]
    invalid_rows = quality.flag_stop_times(feed).filter("reason IS NOT NULL")
    invalid_counts = scratch_table(
        aggregate_by(invalid_rows, [*key_cols, "reason"], ncopies="count(*)")
    )
    join_key_expr = f"struct({', '.join(key_cols)}) AS call"
    keyed_rows = feed.stop_times.selectExpr("*", join_key_expr)
    invalid_keys = invalid_counts.selectExpr(join_key_expr, "reason")
    save_tables(
        resolve_output_dir(spark, output_dir, "stop_times_quarantine"),
        sound=keyed_rows.join(invalid_keys, "call", "anti").drop("call"),
        quarantine=keyed_rows.join(invalid_keys, "call").drop("call"),
    )
    return invalid_counts


def uncounted_call_report(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Count the day's bus calls included in the stop layer, and the excluded ones by reason."""
    return quality.count_calls_by_outcome(
        *load_feed_and_date(spark, data_dir, service_date)
    )


def shape_fit_report(
    spark: SparkSession, data_dir: str, service_date: str = DEFAULT_DATE
) -> DataFrame:
    """Report how well each bus pattern fits its shape, including distant and out-of-order stops."""
    return measure_shape_fit(
        locate_patterns(*load_feed_and_date(spark, data_dir, service_date))
    )
