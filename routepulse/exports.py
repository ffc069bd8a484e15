"""Export map layers from zipped feeds for a service date.

`archives` is a DataFrame of deliveries, or paths to zip files or to directories containing them.
The highest accepted edition of each feed is used. Rejected deliveries are reported in
`<output_dir>/rejected_deliveries` and do not block the others. Each layer is published to
`<output_dir>/<layer name>` and is overwritten on a rerun.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routepulse.feed import Feed
from routepulse.operators import layouts
from routepulse.operators.services import parse_service_date
from routepulse.operators.windows import Cutoffs
from routepulse.relational import union_all, aggregate_by
from routepulse.schemas import POINT_TYPE
from routepulse.sources.archives import Deliveries, archives_from_files
from routepulse.sources.layers import read_layer_source, read_layer, write_layer
from routepulse.versions import report
from routepulse.workspace import run_concurrently, materialize

Archives = DataFrame | str | Sequence[str]


class _ExportJob:
    """A single export run over a set of archives. Arguments are validated before any I/O."""

    def __init__(
        self,
        spark: SparkSession,
        archives: Archives,
        service_date: date | str,
        output_dir: str,
        cutoffs: Sequence[float],
    ):
        parsed_date = parse_service_date(service_date)
        windows = Cutoffs(cutoffs)
        if not isinstance(archives, DataFrame):
            archives = archives_from_files(spark, archives)
        deliveries = Deliveries(archives)
        self.sources = deliveries.current.select("feed_id", "delivery_id")
        self.inputs = (deliveries.feed(self.sources), parsed_date, windows)
        self.report = partial(
            report, deliveries.rejected(), output_dir, "rejected_deliveries"
        )
        self._spark, self._output_dir = spark, output_dir

    def root(self, name: str) -> str:
        return f"{self._output_dir}/{name}"

    def with_sources(self, df: DataFrame) -> DataFrame:
        return df.join(self.sources, "feed_id").select(
            *self.sources.columns, *df.columns[1:]
        )

    def write_one(
        self, name: str, build: Callable[[Feed, date, Cutoffs], DataFrame]
    ) -> DataFrame:
        def build_and_write() -> DataFrame:
            layer_df = materialize(self.with_sources(build(*self.inputs)))
            write_layer(layer_df, self.root(name))
            return layer_df

        return run_concurrently(self._spark, [build_and_write, self.report])[0]


def export_stop_layer(
    spark: SparkSession,
    archives: Archives,
    service_date: date | str,
    output_dir: str,
    cutoffs: Sequence[float] = (0, 24),
) -> DataFrame:
    """Write the point layer `bus_stop_frequency` and return its rows."""
    job = _ExportJob(spark, archives, service_date, output_dir, cutoffs)
    return job.write_one("bus_stop_frequency", layouts.bus_stop_layer)


def export_line_layer(
    spark: SparkSession,
    archives: Archives,
    service_date: date | str,
    output_dir: str,
    cutoffs: Sequence[float] = (0, 24),
) -> DataFrame:
    """Write the line layer `segment_frequency` and return its rows."""
    job = _ExportJob(spark, archives, service_date, output_dir, cutoffs)
    return job.write_one("segment_frequency", layouts.segment_frequency_layer)


def _compute_extents(name: str, df: DataFrame) -> DataFrame:
    points_expr = (
        "array(geometry)" if dict(df.dtypes)["geometry"] == POINT_TYPE else "geometry"
    )
    return df.selectExpr(
        "feed_id",
        f"'{name}' AS layer",
        "delivery AS delivery_id",
        "ntrips" if "ntrips" in df.columns else "CAST(NULL AS BIGINT) AS ntrips",
        f"{points_expr} AS points",
    )


def export_all_layers(
    spark: SparkSession,
    archives: Archives,
    service_date: date | str,
    output_dir: str,
    cutoffs: Sequence[float] = (0, 24),
) -> DataFrame:
    """Write both stop layers and both segment layers, and return a summary per feed and layer.

    Layers already completed for the same date, cutoffs and deliveries are skipped, so an
    interrupted run resumes where it left off.
    """
    job = _ExportJob(spark, archives, service_date, output_dir, cutoffs)
    digest = job.sources.selectExpr("bit_xor(xxhash64(feed_id, delivery_id))").first()[
        0
    ]
    fingerprint = f"date {service_date}, cutoffs {[float(h) for h in cutoffs]}, deliveries {digest}"

    paths = {name: job.root(name) for name in layouts.DAY_LAYERS}
    pending = [
        name
        for name, path in paths.items()
        if read_layer_source(spark, path) != fingerprint
    ]
    layers = layouts.build_day_layers(*job.inputs) if pending else {}

    def write(name: str) -> None:
        write_layer(job.with_sources(layers[name]), paths[name], fingerprint)

    run_concurrently(spark, [job.report, *(partial(write, name) for name in pending)])
    return aggregate_by(
        union_all(
            _compute_extents(name, read_layer(spark, path))
            for name, path in paths.items()
        ),
        ["feed_id", "layer", "delivery_id"],
        nrecords="count(*)",
        total_trips="sum(ntrips)",
        min_lon="min(array_min(points.lon))",
        min_lat="min(array_min(points.lat))",
        max_lon="max(array_max(points.lon))",
        max_lat="max(array_max(points.lat))",
    )
