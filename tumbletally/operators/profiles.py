"""Profiles of the hub stream and the send logs, to size and tune the stream job.

Per-device and per-partition statistics, arrival delays and the lateness of
messages relative to the device-time front of the stream, plus the messages
that one side has and the other lacks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbletally.functions.timecols import floor_div
from tumbletally.schemas import PAYLOAD
from tumbletally.session import checkpoint_root


def device_message_summary(messages: DataFrame) -> DataFrame:
    """Per device: rows, distinct messages, distinct categories, first and last device time.

    Rows are first collapsed per payload (with a partial step in each map
    task), then summarised per device.
    """
    per_payload = messages.groupBy(*PAYLOAD).agg(F.count(F.lit(1)).alias("_rows"))
    return per_payload.groupBy("di").agg(
        F.sum("_rows").cast("long").alias("hub_rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("c").alias("categories"),
        F.timestamp_millis(F.min("dt")).alias("first_event"),
        F.timestamp_millis(F.max("dt")).alias("last_event"))


def partition_load(hub: DataFrame) -> DataFrame:
    """Per hub partition: rows, distinct connected devices and the busiest device's rows."""
    per_device = hub.groupBy("partition_id", "conn_device").agg(F.count(F.lit(1)).alias("_rows"))
    return per_device.groupBy("partition_id").agg(
        F.sum("_rows").cast("long").alias("hub_rows"),
        F.count("conn_device").alias("devices"),
        F.max("_rows").alias("top_device_rows"))


def arrival_delay_quantiles(messages: DataFrame, arrival_us: str = "_arrival_us",
                            accuracy: int = 1000) -> DataFrame:
    """Per device: approximate 50th, 95th and 99th percentiles and the exact maximum
    of the delay in seconds from device time to hub arrival.

    Percentiles come from mergeable sketches with a relative rank error of
    ``1 / accuracy`` (0.1% by default, ten times tighter than a rank error of
    1% of the device's rows), so a device with a very large share of the rows
    is summarised in every map task and merged, never sorted in one place,
    and each device's sketch stays small.
    """
    delay = (F.col(arrival_us) / F.lit(1000.0) - F.col("dt")) / F.lit(1000.0)
    rows = messages.select("di", delay.alias("delay_s"))
    q = F.percentile_approx("delay_s", [0.5, 0.95, 0.99], accuracy)
    out = rows.groupBy("di").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("delay_s").alias("max_delay_s"))
    return out.select("di", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"), "max_delay_s")


_ORDER = ["enqueued_at", "partition_id", "seq_no"]


_FRONT_SCHEMA = T.StructType([
    T.StructField("chunk", T.IntegerType()),
    T.StructField("di", T.StringType()),
    T.StructField("dt", T.LongType()),
    T.StructField("local_front", T.LongType()),
])


def event_time_lateness(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per device: how far its messages fall behind the device-time front.

    Rows are taken in arrival order ``(enqueued_at, partition_id, seq_no)``.
    A row's front is the largest ``dt`` among all earlier rows and its
    lateness ``max(0, front - dt)``. The running maximum is computed without
    a single-task window: rows are range-partitioned on the arrival order
    (balanced by sampling, so a busy second is split too), each partition
    computes its own running maximum over Arrow batches, and the largest
    ``dt`` of all earlier partitions (a table of one row per partition) is
    joined back. The range-partitioned rows (arrival order, device and
    device time only) are checkpointed to the session's checkpoint folder so
    both uses see the same partitions. Output: ``di, messages, behind,
    max_lateness_ms``.
    """
    # Defined here so that it is shipped to the Python workers by value.
    def _running_front(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Within one range partition, sorted by arrival order: the largest ``dt``
        among the rows strictly before each row (null for the first row).

        Batches are streamed: only the running maximum is carried between them.
        """
        front = None
        for pdf in batches:
            if pdf.empty:
                continue
            dt = pdf["dt"].to_numpy(dtype=np.int64)
            running = np.maximum.accumulate(dt)
            before = np.zeros(len(dt), dtype=np.int64)
            unknown = np.zeros(len(dt), dtype=bool)
            if front is None:
                unknown[0] = True
            else:
                before[0] = front
            if len(dt) > 1:
                before[1:] = running[:-1] if front is None else np.maximum(running[:-1], front)
            front = int(running[-1]) if front is None else max(front, int(running[-1]))
            yield pd.DataFrame({"chunk": pdf["chunk"].to_numpy(), "di": pdf["di"].to_numpy(),
                                "dt": dt, "local_front": pd.arrays.IntegerArray(before, unknown)})

    spark = messages.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Sampling for the range bounds reads its input once more, so parsed rows are saved first.
    # The ranges are saved too: the running maxima and the per-chunk maxima must see
    # the same chunks, and range bounds are sampled anew by every execution.
    ranged = (messages.select(*_ORDER, "di", "dt").checkpoint(eager=True).repartitionByRange(n, *_ORDER)
              .sortWithinPartitions(*_ORDER)
              .withColumn("chunk", F.spark_partition_id())
              .checkpoint(eager=True))
    local = ranged.select("chunk", "di", "dt").mapInPandas(_running_front, _FRONT_SCHEMA)
    chunk_max = ranged.groupBy("chunk").agg(F.max("dt").alias("chunk_max"))
    before = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = chunk_max.select("chunk", F.max("chunk_max").over(before).alias("earlier_front"))
    joined = local.join(F.broadcast(earlier), "chunk", "left")
    front = F.greatest(F.col("local_front"), F.col("earlier_front"))
    lateness = F.greatest(F.coalesce(front - F.col("dt"), F.lit(0)), F.lit(0))
    rows = joined.select("di", lateness.alias("lateness_ms"))
    return rows.groupBy("di").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("lateness_ms") > 0).alias("behind"),
        F.max("lateness_ms").cast("long").alias("max_lateness_ms"))


def lateness_profile(log: DataFrame) -> DataFrame:
    """Per device of a send log: transmissions, late ones, resends and the largest
    delay in seconds of a non-resend (0 when every one was on time)."""
    lag = (F.col("st") - F.col("dt")) / F.lit(1000.0)
    return log.groupBy("di").agg(
        F.count(F.lit(1)).alias("transmissions"),
        F.count_if(F.col("pattern") == "late").alias("late"),
        F.count_if(F.col("pattern") == "re").alias("resends"),
        F.coalesce(F.max(F.when(~F.col("pattern").eqNullSafe("re"), lag)), F.lit(0.0)).alias("max_lag_s"))


def lost_messages(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Send-log rows whose payload no valid hub row carries.

    The hub side is reduced to distinct payloads before the anti join; a
    payload resent many times in the log is split across tasks by adaptive
    skew handling.
    """
    arrived = messages.select(*PAYLOAD).dropDuplicates(PAYLOAD)
    return log.join(arrived, PAYLOAD, "left_anti").select(*log.columns)


def unlogged_messages(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct valid hub payloads that no send-log row records, with their copies."""
    copies = messages.groupBy(*PAYLOAD).agg(F.count(F.lit(1)).alias("copies"))
    logged = log.select(*PAYLOAD).dropDuplicates(PAYLOAD)
    return copies.join(logged, PAYLOAD, "left_anti").select(*PAYLOAD, "copies")


def device_sequence_gaps(messages: DataFrame) -> DataFrame:
    """Per device: gaps in the sequence numbers of its message ids.

    A message id is ``<device>-<n>`` with ``n`` counting the device's
    readings from 0, so numbers missing between the first and the last seen
    show lost transmissions even for devices that keep no send log. Ids that
    do not follow the pattern for their device are counted as ``unnumbered``.
    Output: ``di, numbered, unnumbered, first_seq, last_seq, missing``.
    Numbers are first made distinct per device (with a partial step in each
    map task), then summarised per device.
    """
    seq = F.regexp_extract(F.col("id"), r"-([0-9]{1,18})$", 1)
    prefix_ok = F.col("id") == F.concat(F.col("di"), F.lit("-"), seq)
    n = F.when((seq != "") & prefix_ok, seq.cast("long"))
    per_number = messages.select("di", n.alias("n")).groupBy("di", "n").agg(F.count(F.lit(1)).alias("_rows"))
    per_device = per_number.groupBy("di").agg(
        F.count("n").alias("numbered"),
        F.sum(F.when(F.col("n").isNull(), F.col("_rows")).otherwise(0)).cast("long").alias("unnumbered"),
        F.min("n").alias("first_seq"), F.max("n").alias("last_seq"))
    missing = F.col("last_seq") - F.col("first_seq") + 1 - F.col("numbered")
    return per_device.select("di", "numbered", "unnumbered", "first_seq", "last_seq",
                             F.coalesce(missing, F.lit(0)).cast("long").alias("missing"))


def device_outages(messages: DataFrame, silence_ms: int = 420000) -> DataFrame:
    """Spans of device time longer than ``silence_ms`` in which a device sent nothing.

    Output: ``di, silent_from, silent_to``; ``silent_to`` is null while the
    device is silent still, judged against the latest hub arrival. Messages are
    first reduced to the first and last of each slice of ``silence_ms``. No
    outage fits into a slice, so only slices are put in order, however busy a
    device is.
    """
    slices = messages.groupBy("di", floor_div("dt", silence_ms).alias("_slice")).agg(
        F.min("dt").alias("_first"), F.max("dt").alias("_last"), F.max(F.unix_micros("enqueued_at")).alias("_arrival"))
    latest = slices.agg(F.max("_arrival").alias("_latest"))
    following = F.lead("_first").over(Window.partitionBy("di").orderBy("_slice"))
    spans = slices.select("di", "_last", following.alias("_next")).crossJoin(F.broadcast(latest))
    ongoing = F.col("_next").isNull() & (F.col("_last") * 1000 < F.col("_latest") - silence_ms * 1000)
    return spans.where(ongoing | (F.col("_next") - F.col("_last") > silence_ms)).select(
        "di", F.timestamp_millis("_last").alias("silent_from"), F.timestamp_millis("_next").alias("silent_to"))


#: Size of a delay sketch; ranks are within about 0.2% of the exact ones.
SKETCH_SIZE = 1600


def hourly_delays(messages: DataFrame, delay_ms: Column) -> DataFrame:
    """One summary per UTC hour of arrival: ``hour, n, max_ms, sketch``.

    The sketch holds the distribution of the delays. Sketches are made in each
    task and merged, so a busy hour is no burden to a single one.
    """
    return messages.groupBy(floor_div(F.unix_millis("enqueued_at"), 3600000).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.max(delay_ms).alias("max_ms"),
        F.kll_sketch_agg_bigint(delay_ms, SKETCH_SIZE).alias("sketch"))


def delays_by_span(history: DataFrame, hours: int = 3) -> DataFrame:
    """Delay quantiles of each hour with messages and the ``hours - 1`` before it, from their summaries alone.

    Output: ``hour_start, n, span_n, p50_ms, p95_ms, p99_ms, max_ms``.
    """
    spread = history.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(hours - 1)))).withColumn(
        "hour", F.col("hour") + F.col("back"))
    span = spread.groupBy("hour").agg(
        F.sum(F.when(F.col("back") == 0, F.col("n"))).alias("n"), F.sum("n").alias("span_n"),
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"), F.max("max_ms").alias("max_ms"))
    ranks = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return span.where("n is not null").select(
        F.timestamp_millis(F.col("hour") * 3600000).alias("hour_start"), "n", "span_n",
        *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(r)).alias(name) for name, r in ranks.items()], "max_ms")
