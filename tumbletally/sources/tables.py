"""Readers for the input tables.

Each table is read with its own Parquet schema; jobs project the columns they
need, so the scan reads only those and receives pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` in its natural splits."""
    return spark.read.parquet(table_path(tables_dir, name))
