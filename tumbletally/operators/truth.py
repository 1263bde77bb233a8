"""The sender's expected sums, computed from its own send log.

Resends are left out; every other transmission counts, late ones included.
The sums are made on two bases: by device time (what an event-time pipeline
should report) and by send time (where the sender's clock put each message).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbletally.functions.timecols import utc_text, window_end_ms
from tumbletally.operators.disorder import exclude_resends
from tumbletally.operators.windows import WINDOW_MS

BASES = ("devicetime", "sendtime")
_BASIS_TIME = {"devicetime": "dt", "sendtime": "st"}


def truth_sums(log: DataFrame, bases: tuple[str, ...] = BASES, length_ms: int = WINDOW_MS) -> DataFrame:
    """Sums per ``(basis, window end in epoch ms, di, c)`` over the originals.

    Both bases come from one scan and one aggregation: each original is
    emitted once per basis by a generator. Most windows hold a message or
    two, so rows go to the task of their window before they are summed: sums
    made beforehand would fill a reading task's memory and save nothing.
    Output: ``basis, wt_ms, di, c, sm1, sm2``.
    """
    originals = exclude_resends(log)
    per_basis = F.array(*[F.struct(F.lit(b).alias("basis"), F.col(_BASIS_TIME[b]).alias("t")) for b in bases])
    rows = originals.select("di", "c", "m1", "m2", F.explode(per_basis).alias("_b"))
    keyed = rows.select(F.col("_b.basis").alias("basis"), window_end_ms(F.col("_b.t"), length_ms).alias("wt_ms"),
                        "di", "c", "m1", "m2")
    key = ["basis", "wt_ms", "di", "c"]
    return (keyed.repartition(*key).groupBy(*key)
            .agg(F.sum("m1").alias("sm1"), F.sum("m2").alias("sm2")))


def truth_by_device_time(log: DataFrame, length_ms: int = WINDOW_MS) -> DataFrame:
    """Expected sums by device-time window: ``wt`` (text), ``di, c, sm1, sm2``."""
    return _with_text(truth_sums(log, ("devicetime",), length_ms)).drop("basis")


def truth_by_send_time(log: DataFrame, length_ms: int = WINDOW_MS) -> DataFrame:
    """Expected sums by send-time window: ``wt`` (text), ``di, c, sm1, sm2``."""
    return _with_text(truth_sums(log, ("sendtime",), length_ms)).drop("basis")


def sender_truth(log: DataFrame, length_ms: int = WINDOW_MS) -> DataFrame:
    """Both bases: ``basis, wt, di, c, sm1, sm2`` with ``wt`` as ``yyyy-MM-dd HH:mm:ss`` UTC."""
    return _with_text(truth_sums(log, BASES, length_ms))


def _with_text(sums: DataFrame) -> DataFrame:
    return sums.select("basis", utc_text("wt_ms").alias("wt"), "di", "c",
                       F.col("sm1").cast("long").alias("sm1"), F.col("sm2").cast("double").alias("sm2"))
