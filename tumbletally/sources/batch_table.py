"""Tables that a stream both writes and looks up, one part for each hour and micro-batch.

A micro-batch may run again after a failure. What it wrote lies in parts of its
own, which the second run replaces, and it looks up earlier batches only, so the
second run comes to the same rows. Lookups name the hours they need, and only
the folders of these are listed and read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tumbletally.functions.timecols import floor_div

HOUR_MS = 3600000
#: With more hours than this a lookup reads all of them instead of naming each.
MOST_HOURS = 1000


def hour_of(ms: Column | str) -> Column:
    """Hours since the epoch."""
    return floor_div(ms, HOUR_MS)


def hours_in(df: DataFrame, ms: Column | str) -> list[int] | None:
    """The hours of ``ms`` that occur, or None if they are too many to name."""
    found = df.select(hour_of(ms).alias("hour")).distinct().limit(MOST_HOURS + 1).collect()
    return [r["hour"] for r in found] if len(found) <= MOST_HOURS else None


def hours_between(first_ms: int, last_ms: int) -> Iterable[int] | None:
    hours = range(first_ms // HOUR_MS, last_ms // HOUR_MS + 1)
    return hours if len(hours) <= MOST_HOURS else None


class BatchTable:
    """Rows of ``schema`` (a DDL string) with the micro-batch that added them, by the hour of ``time_ms``."""

    def __init__(self, spark: SparkSession, root: str, schema: str, time_ms: Column | str):
        self.spark, self.root, self.time_ms = spark, root.rstrip("/"), time_ms
        self.schema = T.StructType.fromDDL(f"{schema}, hour long, batch long")

    def put(self, rows: DataFrame, batch: int) -> DataFrame:
        """Store the rows of a micro-batch in place of an earlier attempt's, and return them as stored."""
        hour = hour_of(self.time_ms)
        stored = rows.select(*self.schema.names[:-2], hour.alias("hour"), F.lit(batch).cast("long").alias("batch"))
        stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(self.root)
        return self.read().where(F.col("batch") == batch)

    def read(self, hours: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The rows of the given hours (default all) that batches earlier than ``before`` added (default all)."""
        names = None if hours is None else ",".join(str(h) for h in hours)
        path = self.root if names is None else f"{self.root}/hour={{{names}}}"
        try:
            if names == "":
                raise AnalysisException("no hours")
            rows = self.spark.read.schema(self.schema).option("basePath", self.root).parquet(path)
        except AnalysisException:  # nothing stored for these hours yet
            rows = self.spark.createDataFrame([], self.schema)
        return rows if before is None else rows.where(F.col("batch") < before)
