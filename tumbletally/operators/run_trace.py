"""Stored window sums traced to the transmissions of their runs, and repaired from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbletally.functions.timecols import epoch_ms_to_timestamp, normalize_window_time, window_end_ms
from tumbletally.operators.documents import downstream_documents, union_documents
from tumbletally.operators.reconcile import (
    CAUSE_BOUNDARY,
    CAUSE_LATE_DROP,
    CAUSE_LOST,
    CAUSE_OTHER,
    CAUSE_REPEAT,
    devicetime_side,
    downstream_side,
)
from tumbletally.operators.windows import LATE_TOLERANCE_MS, window_sums
from tumbletally.schemas import DOC_COLUMNS, PAYLOAD, REPORT_KEY

ACCEPTED = 204
TRUTH_SUMS = ("sm1_inject_devicetime", "sm2_inject_devicetime", "sm1_inject_sendtime", "sm2_inject_sendtime")


def window_variants(log: DataFrame) -> DataFrame:
    """The m1 sum of each window's accepted transmissions under four rules; null where none counts.

    ``once`` counts each payload once, ``on_time`` does so without late
    transmissions, ``every`` counts all transmissions, and ``shifted`` counts
    payloads once with boundary instants in the window that ends there.
    ``logged`` tells whether the window has transmissions at all.
    """
    accepted = F.col("status") == ACCEPTED
    payloads = log.groupBy(*PAYLOAD).agg(
        F.count_if(accepted).alias("n"),
        F.count_if(accepted & (F.col("st") - F.col("dt") <= LATE_TOLERANCE_MS)).alias("prompt"))
    windows = F.array(F.struct(window_end_ms("dt").alias("end"), F.lit(True).alias("own")),
                      F.struct(window_end_ms("dt", closed="right").alias("end"), F.lit(False).alias("own")))
    own, m1 = F.col("w.own"), F.col("m1")
    return (payloads.withColumn("w", F.explode(windows)).groupBy("w.end", "di", "c").agg(
        F.max(own).alias("logged"),
        F.sum(F.when(own & (F.col("n") > 0), m1)).alias("once"),
        F.sum(F.when(own & (F.col("prompt") > 0), m1)).alias("on_time"),
        F.sum(F.when(own & (F.col("n") > 0), m1 * F.col("n"))).alias("every"),
        F.sum(F.when(~own & (F.col("n") > 0), m1)).alias("shifted"))
        .select(epoch_ms_to_timestamp("end").alias("window_time"), F.col("di").alias("device_id"),
                F.col("c").alias("category"), "logged", "once", "on_time", "every", "shifted"))


def traced_causes(docs: DataFrame, log: DataFrame) -> DataFrame:
    """Why each stored downstream sum departs from device-time truth.

    The cause is the first rule of :func:`window_variants` that gives the
    stored sum, or that counts nothing where no sum is stored.
    """
    sums = ["m1_sum_inject_devicetime", "m1_sum_downstream"]
    exceptions = (devicetime_side(docs).join(downstream_side(docs), REPORT_KEY, "left")
                  .where(~F.col(sums[0]).eqNullSafe(F.col(sums[1]))).select(*REPORT_KEY, *sums).distinct())
    stored = F.col("m1_sum_downstream")
    cause = F.when(~F.coalesce("logged", F.lit(False)), CAUSE_OTHER)
    for rule, name in (("once", CAUSE_LOST), ("on_time", CAUSE_LATE_DROP), ("every", CAUSE_REPEAT),
                       ("shifted", CAUSE_BOUNDARY)):
        cause = cause.when(F.col(rule).eqNullSafe(stored), name)
    return exceptions.join(window_variants(log), REPORT_KEY, "left").select(
        *REPORT_KEY, *sums, cause.otherwise(CAUSE_OTHER).alias("cause"))


def repair_downstream(docs: DataFrame, log: DataFrame, relative_tolerance: float = 1e-6) -> DataFrame:
    """The collection with the downstream documents of logged devices made right.

    Wrong documents go, right ones stay as they are, and windows left without
    one get a new document. Documents of other kinds and devices stay.
    """
    right = window_sums(log).select(F.col("wt").alias("_wt"), "di", "c", F.col("sm1").alias("_sm1"),
                                    F.col("sm2").alias("_sm2"), F.col("nbevents").alias("_n"))
    downstream = F.col("sm1").isNotNull() & F.coalesce(*(F.col(c).cast("double") for c in TRUTH_SUMS)).isNull()
    logged = log.select("di").distinct().withColumn("_logged", F.lit(True))
    judged = (docs.where(downstream).withColumn("_wt", normalize_window_time("wt")).join(logged, "di", "left")
              .join(right, ["_wt", "di", "c"], "left"))
    equal = F.coalesce((F.col("sm1") == F.col("_sm1")) & (F.col("nbevents") == F.col("_n"))
                       & (F.abs(F.col("sm2") - F.col("_sm2")) <= relative_tolerance * F.abs("_sm2")), F.lit(False))
    kept = judged.where(F.col("_logged").isNull() | equal)
    lacking = right.join(kept.select("_wt", "di", "c"), ["_wt", "di", "c"], "left_anti").select(
        F.col("_wt").alias("wt"), "di", "c", F.col("_sm1").alias("sm1"), F.col("_sm2").alias("sm2"),
        F.col("_n").alias("nbevents"))
    return union_documents(docs.where(~downstream), kept.select(*DOC_COLUMNS), downstream_documents(lacking))
