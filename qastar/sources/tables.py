"""Reading source tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    """Path of a source table: ``<dir>/<name>.parquet`` (a file or a folder)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a whole source table; its schema comes from the Parquet files."""
    return spark.read.parquet(table_path(source_dir, name))
