"""Predefined jobs that run on a directory of stored tables.

Each job is a function of `(spark, data_dir)` that returns a DataFrame. Single-day jobs also take a
`service_date`. Jobs that write output also take an `output_dir`, which defaults to a new directory
under `spark.checkpoint.dir`.
"""
