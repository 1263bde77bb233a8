"""The sides of the reconciliation report as tables bucketed by its key.

Tables with the same buckets are joined where they lie. A report that is made
often over large collections then shuffles its documents once, when they are
stored, and not for each join of each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tumbletally.operators.reconcile import (REPORT_COLUMNS, devicetime_side, downstream_side, measure_deltas,
                                             sendtime_side)
from tumbletally.schemas import REPORT_KEY

SIDES = {"devicetime": devicetime_side, "sendtime": sendtime_side, "downstream": downstream_side}


def store_sides(docs: DataFrame, name: str, buckets: int) -> None:
    """Store the three kinds of ``docs`` as the tables ``<name>_<kind>``, in place of earlier ones.

    ``buckets`` should let a bucket of the largest kind fit in a task, and
    stay the same for all three. Rows are dealt to their bucket before they are written,
    so that each bucket is one file.
    """
    for kind, side in SIDES.items():
        (side(docs).repartition(buckets, *REPORT_KEY).write.mode("overwrite").bucketBy(buckets, *REPORT_KEY)
         .sortBy(*REPORT_KEY).saveAsTable(f"{name}_{kind}"))


def bucketed_report(spark: SparkSession, name: str) -> DataFrame:
    """The reconciliation report over tables that :func:`store_sides` wrote."""
    truth, sent, summed = (spark.table(f"{name}_{kind}") for kind in SIDES)
    joined = truth.join(sent, REPORT_KEY, "left").join(summed, REPORT_KEY, "left")
    return measure_deltas(joined).select(*REPORT_COLUMNS)
