"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

from tumbletally.session import checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint folder and read it back.

    Later steps read the files, which all executors share, so a lost executor
    costs a reread and not a recomputation. The shuffle files of the write are
    deleted at its end, as nothing reads them again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


class WordCodes(dict):
    """32-bit checksum of each word, remembered for up to ``limit`` words."""

    limit = 500_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return code
