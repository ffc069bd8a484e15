"""Tables bucketed by trip, so that they can be joined to each other without a shuffle."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from routepulse.files import HadoopFileSystem

BUCKET_KEY = ("feed_id", "trip_id")

_BUCKET_COUNT_FILE = "_BUCKETS"


def _catalog_table_name(path: str) -> str:
    return f"routepulse_{hashlib.sha256(path.encode()).hexdigest()[:24]}"


def write_bucketed_table(df: DataFrame, path: str, num_buckets: int) -> None:
    """Write a new Parquet table with one sorted file per bucket, and record the bucket count."""
    if num_buckets < 1:
        raise ValueError("There must be at least one bucket")
    fs = HadoopFileSystem(df.sparkSession, path)
    if fs.exists(fs.root):
        raise FileExistsError(fs.root)
    writer = df.repartition(num_buckets, *BUCKET_KEY).write.bucketBy(
        num_buckets, *BUCKET_KEY
    )
    writer = writer.sortBy(*BUCKET_KEY).option("path", fs.root)
    writer.saveAsTable(_catalog_table_name(fs.root), "parquet")
    fs.write_text(f"{fs.root}/{_BUCKET_COUNT_FILE}", str(num_buckets))


def read_bucketed_table(
    spark: SparkSession, path: str, schema_ddl: str
) -> DataFrame | None:
    """Read a table written by `write_bucketed_table` in any session; return None for other paths.

    Spark only gets bucketing metadata from its catalog, so the directory is registered as an
    external table.
    """
    fs = HadoopFileSystem(spark, path)
    if not fs.exists(count_path := f"{fs.root}/{_BUCKET_COUNT_FILE}"):
        return None
    table_name = _catalog_table_name(fs.root)
    bucket_cols = ", ".join(BUCKET_KEY)
    num_buckets = int(fs.read_text(count_path))
    location = fs.root.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet
        CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {num_buckets} BUCKETS LOCATION '{location}'"""
    )
    trip_id_with_metadata = col("trip_id").alias(
        "trip_id", metadata={"buckets": num_buckets}
    )
    return spark.table(table_name).withColumn("trip_id", trip_id_with_metadata)


def get_bucket_count(df: DataFrame) -> int | None:
    """Return the source table's bucket count if `df` derives from `read_bucketed_table`."""
    return df.schema["trip_id"].metadata.get("buckets")
