"""Cluster utilities for shared storage, partitioning and shipping code to executors."""

import math
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from routepulse.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Target rows per task. Sorting or grouping this many narrow rows takes a few hundred MB.
TASK_ROWS = 750_000

# Keep row groups small: the Parquet reader decodes thousands of rows at once, regardless of width.
_ROW_GROUP_BYTES = 4 * 1024 * 1024

_Function = TypeVar("_Function", bound=Callable)
_RUN_FOLDER = f"routepulse-{uuid.uuid4().hex}"
_SCRATCH_SUBFOLDER = ContextVar("scratch", default="scratch")
_SETUP_LOCK = threading.Lock()
_SETTINGS_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    with _SETUP_LOCK:
        sc = spark.sparkContext
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not folder and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        if not checkpoint_dir:
            sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="routepulse-"))
        return (folder or sc.getCheckpointDir()).rstrip("/")


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` as defaults, without overriding values set on the session."""
    with _SETTINGS_LOCK:
        unset_names = [name for name in settings if spark.conf.get(name, None) is None]
        try:
            for name in unset_names:
                spark.conf.set(name, settings[name])
            yield
        finally:
            for name in unset_names:
                spark.conf.unset(name)


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for jobs with no explicit output folder."""
    return (
        f"{shared_folder(spark)}/{_RUN_FOLDER}/output/{purpose}-{uuid.uuid4().hex[:12]}"
    )


def _get_scratch_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/{_RUN_FOLDER}/{_SCRATCH_SUBFOLDER.get()}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch folder."""
    return f"{_get_scratch_folder(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` for reuse. The result survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def run_shuffle_stages(df: DataFrame) -> DataFrame:
    """Run all but the final stage of `df`. The result can be discarded or passed to `materialize`."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=False)


def scratch_table(df: DataFrame, bulky: bool = False) -> DataFrame:
    """Materialize `df` as Parquet, which costs more than `materialize` but gives accurate size stats.

    This lets Spark broadcast a small result before shuffling the other side of a join.
    Set `bulky` to use stronger compression for large data such as line geometries.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(path, compression="zstd" if bulky else None)
    return spark.read.schema(df.schema).parquet(path)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch tables. Unevaluated DataFrames may still depend on them."""
    folder = _get_scratch_folder(spark)
    HadoopFileSystem(spark, folder).discard(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables written in this block on exit. Use for each step of a long job."""
    token = _SCRATCH_SUBFOLDER.set(f"{_SCRATCH_SUBFOLDER.get()}/{uuid.uuid4().hex}")
    folder = _get_scratch_folder(spark)
    try:
        yield
    finally:
        _SCRATCH_SUBFOLDER.reset(token)
        HadoopFileSystem(spark, folder).discard(folder)


def observe_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, Callable[[], dict | None]]:
    """Return `df` with SQL aggregates attached as observed metrics, and a function to fetch them.

    The first action on the DataFrame collects the metrics without an extra pass. The function
    returns None if that action processed none of its rows.
    """
    observation = Observation()
    metric_exprs = (
        expr(sql).alias(name)
        for name, sql in {"rows": "count(*)", **aggregates}.items()
    )
    observed_df = df.observe(observation, *metric_exprs)

    def get_metrics() -> dict | None:
        # If the optimizer pruned the observed subplan, the metrics row has no columns.
        metrics = observation.get if observation._jo.getRow().length() else {}
        return metrics if metrics.get("rows") else None

    return observed_df, get_metrics


def create_empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    fields = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {fields} WHERE false")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, or the number of cores if it is unset in local mode."""
    sc = spark.sparkContext
    if sc.master.startswith("local") and not spark.conf.get(PARTITIONS_SETTING, None):
        return sc.defaultParallelism
    return int(spark.conf.get(PARTITIONS_SETTING))


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Return `get_shuffle_partitions`, or more if this many narrow rows would make tasks spill."""
    default = get_shuffle_partitions(spark)
    required = math.ceil(rows / TASK_ROWS)
    # A join reshuffles inputs that have fewer partitions than the configured shuffle partitions.
    return (
        default
        if required <= default
        else max(required, int(spark.conf.get(PARTITIONS_SETTING)))
    )


def spread(df: DataFrame, *keys: str, width: int | None = None) -> DataFrame:
    """Repartition by `keys` with an explicit count, before compute-heavy work on small data.

    Adaptive query execution would otherwise coalesce the small partitions into a few slow tasks.
    """
    return df.repartition(width or get_shuffle_partitions(df.sparkSession), *keys)


def widen(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by `keys` only if it has too few input splits to keep all cores busy."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if df.rdd.getNumPartitions() < 2 * num_cores
        else df
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(copy_context().run, job) for job in jobs]
        return [future.result() for future in futures]


def pickle_by_value(func: _Function) -> _Function:
    """Have `func` and its helpers pickled by value, so executors need not install this package."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return func


def for_each_batch(df: DataFrame, action: Callable[[pa.RecordBatch], None]) -> None:
    """Run `action` on each Arrow batch of `df` on the executors. It must be idempotent."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            action(batch)
        return iter(())

    df.mapInArrow(pickle_by_value(process_batches), "done boolean").write.format(
        "noop"
    ).mode("append").save()
