"""Deduplication and tumbling-window sums, with the late-data policies.

The downstream computation removes repeated
messages (equal in all six payload fields) and sums both measures per device,
category and 5-second event-time window. The functions here express it as two
aggregations: a distinct-payload aggregation, whose partial form drops copies
inside each map task before the shuffle, then a window aggregation, whose
partial form sums each window inside each task before the second shuffle. A
device or a payload holding a large share of the rows is therefore spread over
many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbletally.functions.timecols import epoch_ms_to_timestamp, window_end_ms
from tumbletally.schemas import PAYLOAD

WINDOW_MS = 5000
LATE_TOLERANCE_MS = 60000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dedup_messages(messages: DataFrame, arrival: Column | str | None = None) -> DataFrame:
    """Collapse rows equal in ``id, di, dt, c, m1, m2`` into one message.

    Adds ``copies`` (the rows merged) and, when ``arrival`` (epoch ms) is
    given, ``first_arrival`` (the earliest) and ``last_arrival``.
    """
    aggs = [F.count(F.lit(1)).alias("copies")]
    if arrival is not None:
        a = _col(arrival)
        aggs += [F.min(a).alias("first_arrival"), F.max(a).alias("last_arrival")]
    return messages.groupBy(*PAYLOAD).agg(*aggs)


def sum_windows(messages: DataFrame, time_ms: Column | str = "dt", length_ms: int = WINDOW_MS,
                closed: str = "left", label: str = "wt", weight: Column | str | None = None) -> DataFrame:
    """Sum ``m1`` and ``m2`` and count rows per window, device and category.

    The window holding ``time_ms`` (epoch ms) is labelled by its end, a
    timestamp. ``weight`` counts each row that many times (the default is
    once). Output: ``<label>, di, c, sm1, sm2, nbevents``.
    """
    end = window_end_ms(_col(time_ms), length_ms, closed)
    keyed = messages.select(end.alias("_end"), "di", "c", "m1", "m2",
                            (_col(weight) if weight is not None else F.lit(1).cast("long")).alias("_w"))
    if weight is None:
        aggs = [F.sum("m1").alias("sm1"), F.sum("m2").alias("sm2"), F.count(F.lit(1)).alias("nbevents")]
    else:
        aggs = [F.sum(F.col("m1") * F.col("_w")).alias("sm1"),
                F.sum(F.col("m2") * F.col("_w")).alias("sm2"),
                F.sum("_w").alias("nbevents")]
    summed = keyed.groupBy("_end", "di", "c").agg(*aggs)
    return summed.select(epoch_ms_to_timestamp("_end").alias(label), "di", "c",
                         F.col("sm1").cast("long").alias("sm1"), F.col("sm2").cast("double").alias("sm2"),
                         F.col("nbevents").cast("long").alias("nbevents"))


def window_sums(messages: DataFrame, length_ms: int = WINDOW_MS, closed: str = "left",
                dedup: bool = True) -> DataFrame:
    """The downstream result: distinct messages summed per device-time window.

    With ``dedup=False`` every row counts, repeats included.
    """
    rows = messages.select(*PAYLOAD)
    if dedup:
        rows = rows.dropDuplicates(PAYLOAD)
    return sum_windows(rows, "dt", length_ms, closed)


def window_sums_drop_late(messages: DataFrame, arrival: Column | str,
                          tolerance_ms: int = LATE_TOLERANCE_MS, length_ms: int = WINDOW_MS) -> DataFrame:
    """Drop policy: rows arriving more than ``tolerance_ms`` after ``dt`` are removed
    before deduplication, so a payload counts when any copy arrived in time."""
    kept = messages.where(_col(arrival) - F.col("dt") <= F.lit(tolerance_ms))
    return window_sums(kept, length_ms)


def window_sums_clamp_late(messages: DataFrame, arrival: Column | str,
                           tolerance_ms: int = LATE_TOLERANCE_MS, length_ms: int = WINDOW_MS) -> DataFrame:
    """Clamp policy: each message is windowed on ``max(dt, first arrival - tolerance)``.

    No message is lost; one that arrived too late moves to the window of its
    first arrival minus the tolerance.
    """
    distinct = dedup_messages(messages, arrival)
    t = F.greatest(F.col("dt"), F.col("first_arrival") - F.lit(tolerance_ms))
    return sum_windows(distinct, t, length_ms)


def arrival_window_sums(messages: DataFrame, arrival_us: Column | str,
                        length_ms: int = WINDOW_MS) -> DataFrame:
    """Window sums by hub arrival: each message in the window of its earliest arrival.

    ``arrival_us`` is the arrival in epoch microseconds; windows are
    ``[start, start + length)`` at microsecond precision.
    """
    distinct = dedup_messages(messages, arrival_us)
    length_us = length_ms * 1000
    a = F.col("first_arrival")
    keyed = distinct.select((a - F.pmod(a, F.lit(length_us)) + F.lit(length_us)).alias("_end"),
                            "di", "c", "m1", "m2")
    summed = keyed.groupBy("_end", "di", "c").agg(
        F.sum("m1").alias("sm1"), F.sum("m2").alias("sm2"), F.count(F.lit(1)).alias("nbevents"))
    return summed.select(F.timestamp_micros("_end").alias("wt"), "di", "c", "sm1", "sm2", "nbevents")


def hourly_sums(messages: DataFrame) -> DataFrame:
    """Distinct messages summed per device, category and epoch-aligned hour of ``dt``."""
    distinct = messages.select(*PAYLOAD).dropDuplicates(PAYLOAD)
    start = F.col("dt") - F.pmod(F.col("dt"), F.lit(3600000))
    summed = distinct.groupBy(start.alias("_start"), "di", "c").agg(
        F.sum("m1").alias("sm1"), F.sum("m2").alias("sm2"), F.count(F.lit(1)).alias("nbevents"))
    return summed.select(epoch_ms_to_timestamp("_start").alias("hour_start"), "di", "c",
                         "sm1", "sm2", "nbevents")


def late_message_windows(messages: DataFrame, arrival: Column | str,
                         tolerance_ms: int = LATE_TOLERANCE_MS, length_ms: int = WINDOW_MS) -> DataFrame:
    """Windows that received rows more than ``tolerance_ms`` after their device time.

    ``late_rows`` counts those rows, repeats included; ``late_messages``
    counts their distinct ``(id, dt, m1, m2)``.
    """
    late = messages.where(_col(arrival) - F.col("dt") > F.lit(tolerance_ms))
    per_msg = (late.groupBy(window_end_ms(F.col("dt"), length_ms).alias("_end"), "di", "c",
                            "id", "dt", "m1", "m2")
               .agg(F.count(F.lit(1)).alias("_rows")))
    summed = per_msg.groupBy("_end", "di", "c").agg(
        F.sum("_rows").alias("late_rows"), F.count(F.lit(1)).alias("late_messages"))
    return summed.select(epoch_ms_to_timestamp("_end").alias("wt"), "di", "c",
                         F.col("late_rows").cast("long").alias("late_rows"), "late_messages")


LATE_POLICIES = ("accept", "drop", "clamp")


def apply_late_policy(messages: DataFrame, policy: str = "accept", arrival: Column | str | None = None,
                      tolerance_ms: int = LATE_TOLERANCE_MS, length_ms: int = WINDOW_MS) -> DataFrame:
    """Window sums under a late-data policy.

    ``accept`` keeps every message however late; ``drop`` removes rows that
    arrived more than ``tolerance_ms`` after their device time before
    deduplicating; ``clamp`` counts a too-late message in the window of its
    first arrival minus the tolerance. ``drop`` and ``clamp`` need the
    arrival time in epoch ms.
    """
    if policy == "accept":
        return window_sums(messages, length_ms)
    if arrival is None:
        raise ValueError(f"the {policy!r} policy needs an arrival time")
    if policy == "drop":
        return window_sums_drop_late(messages, arrival, tolerance_ms, length_ms)
    if policy == "clamp":
        return window_sums_clamp_late(messages, arrival, tolerance_ms, length_ms)
    raise ValueError(f"policy must be one of {LATE_POLICIES}, not {policy!r}")
