"""Helpers for loading and resolving arguments shared across jobs."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from routepulse.feed import Feed
from routepulse.operators.services import parse_service_date, service_days
from routepulse.operators.windows import CutoffSets
from routepulse.sources.tables import load_feed, load_table
from routepulse.workspace import new_output_path

DEFAULT_DATE = "2023-11-27"

log = logging.getLogger(__name__)


def load_feed_and_date(
    spark: SparkSession, data_dir: str, service_date: str
) -> tuple[Feed, date]:
    """Load the stored feed tables and parse and validate the service date."""
    return load_feed(spark, data_dir), parse_service_date(service_date)


def load_requested_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid dates from the `date_requests` table."""
    return service_days(load_table(spark, data_dir, "date_requests"))


def load_requested_windows(spark: SparkSession, data_dir: str) -> CutoffSets:
    """Load the time windows defined in the `cutoff_sets` table."""
    return CutoffSets(load_table(spark, data_dir, "cutoff_sets"))


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if given, otherwise a new path under the shared directory."""
    resolved_dir = output_dir or new_output_path(spark, job_name)
    log.info("%s writes to %s", job_name, resolved_dir)
    return resolved_dir
