"""Readers and writers for Parquet tables, zipped and unzipped CSV feeds, and Shapefile layers."""
