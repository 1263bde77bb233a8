"""Helpers shared by the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tumbletally.operators.messages import valid_messages
from tumbletally.sources.tables import read_table


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing an earlier run, and read it back.

    Returning the written table cuts the lineage: later actions read the files
    instead of recomputing the job.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hub_messages")


def hub_valid(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Valid hub messages with the delivery columns in ``keep`` (default all)."""
    return valid_messages(hub(spark, tables_dir), keep)


def send_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "send_log")


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_log")


def result_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "result_docs")
