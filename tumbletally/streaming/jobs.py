"""Structured Streaming jobs over hub messages.

The hub delivers rows ``seq_no, partition_id, enqueued_at, conn_device, body``
into a landing folder (any folder or file pattern Spark's file source can
watch). The jobs reuse the batch operators, so a stream and a batch replay of
the same rows compute the same thing:

- ``start_ingest``: every row parsed into typed columns, written partitioned by
  hour of arrival, with bad bodies and the reason set aside beside them.
- ``start_window_sums_from_ingest``: the window sums fed by that table's
  committed files.
- ``start_collection_sink``: closed windows written into a document
  collection as downstream documents.
- ``start_dedup``: each distinct payload emitted once, with its event time.
- ``start_window_sums``: distinct payloads summed per device, category and
  5-second device-time window, each window appended once when it closes.

Every job keeps its progress in a checkpoint folder; a restart resumes from it
and writes nothing twice. State is bounded by an event-time watermark: a
message more than the watermark delay behind the largest device time already
seen may be dropped, anything less late is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tumbletally.functions.timecols import floor_div, utc_text
from tumbletally.operators.messages import DELIVERY, arrival_ms, parse_messages
from tumbletally.operators.windows import LATE_TOLERANCE_MS
from tumbletally.schemas import HUB_MESSAGES, MESSAGE, PAYLOAD, QUARANTINE, SEND_LOG

WATERMARK = "30 minutes"
WINDOW = "5 seconds"


def read_hub_stream(spark: SparkSession, source: str, file_format: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch ``source`` for hub message files, with the hub's fixed schema."""
    reader = spark.readStream.schema(HUB_MESSAGES).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def read_hub_streams(spark: SparkSession, sources: list[str], file_format: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Several watched sources as one stream (for example live data and replay markers)."""
    streams = [read_hub_stream(spark, s, file_format, max_files_per_trigger) for s in sources]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def read_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch ``source`` for send-log files."""
    reader = spark.readStream.schema(SEND_LOG).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def valid_stream(hub: DataFrame) -> DataFrame:
    """Valid messages of a hub stream: delivery columns, the six fields and ``event_time``."""
    parsed = parse_messages(hub)
    return parsed.where(F.col("reason").isNull()).select(*DELIVERY, *PAYLOAD, "event_time")


def with_event_time(messages: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Make device time the stream's clock: ``event_time`` from ``dt``, with a
    watermark that trails the largest event time seen by ``watermark``."""
    if "event_time" not in messages.columns:
        messages = messages.withColumn("event_time", F.timestamp_millis("dt"))
    return messages.withWatermark("event_time", watermark)


def dedup_stream(messages: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Each distinct payload once. The event time is part of the key (it is a
    function of ``dt``), so the watermark evicts old keys from the state."""
    return with_event_time(messages, watermark).dropDuplicates([*PAYLOAD, "event_time"])


def window_sums_stream(messages: DataFrame, watermark: str = WATERMARK, window: str = WINDOW) -> DataFrame:
    """Distinct payloads summed per device, category and tumbling device-time window.

    Windows are aligned to the epoch and include their start; ``wt`` is the
    window end. In append mode a window is emitted once, after the watermark
    passes its end.
    """
    deduped = dedup_stream(messages, watermark)
    sums = deduped.groupBy(F.window("event_time", window), "di", "c").agg(
        F.sum("m1").alias("sm1"), F.sum("m2").alias("sm2"), F.count(F.lit(1)).alias("nbevents"))
    return sums.select(F.col("window.end").alias("wt"), "di", "c", "sm1", "sm2", "nbevents")


def drop_late_arrivals(messages: DataFrame, tolerance_ms: int = LATE_TOLERANCE_MS) -> DataFrame:
    """Remove rows that reached the hub more than ``tolerance_ms`` after their device time."""
    return messages.where(arrival_ms("enqueued_at") - F.col("dt") <= F.lit(tolerance_ms))


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool, file_format: str = "parquet",
           partition_by: list[str] | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode("append").format(file_format)
              .option("checkpointLocation", checkpoint).option("path", sink))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_dedup(hub: DataFrame, sink: str, checkpoint: str, watermark: str = WATERMARK,
                available_now: bool = False) -> StreamingQuery:
    """Append each distinct valid payload, with ``event_time``, to a Parquet sink."""
    out = dedup_stream(valid_stream(hub), watermark).select(*PAYLOAD, "event_time")
    return _start(out, sink, checkpoint, available_now)


def start_window_sums(hub: DataFrame, sink: str, checkpoint: str, watermark: str = WATERMARK,
                      drop_late_ms: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Append each closed window's sums to a Parquet sink.

    With ``drop_late_ms``, rows arriving more than that many milliseconds
    after their device time are dropped before deduplication.
    """
    messages = valid_stream(hub)
    if drop_late_ms is not None:
        messages = drop_late_arrivals(messages, drop_late_ms)
    return _start(window_sums_stream(messages, watermark), sink, checkpoint, available_now)


INGEST_PARTITIONS = ["outcome", "enqueued_hour"]


def ingest_rows(parsed: DataFrame) -> DataFrame:
    """Rows of the ingest table: typed messages and quarantined rows side by side.

    ``outcome`` is ``valid`` or ``quarantine``; valid rows carry the typed
    fields, quarantined ones the body as given and the reason.
    ``enqueued_hour`` is the UTC hour of arrival.
    """
    valid = F.col("reason").isNull()
    hour = utc_text(floor_div(F.unix_millis("enqueued_at"), 3600000) * F.lit(3600000), "yyyy-MM-dd-HH")
    return parsed.select(
        *DELIVERY, *PAYLOAD, "event_time",
        F.when(~valid, F.col("body")).alias("body"), "reason",
        F.when(valid, F.lit("valid")).otherwise(F.lit("quarantine")).alias("outcome"),
        hour.alias("enqueued_hour"))


def write_ingest(parsed: DataFrame, out_dir: str) -> None:
    """Write a batch ingest in a single pass, replacing an earlier run."""
    ingest_rows(parsed).write.mode("overwrite").partitionBy(*INGEST_PARTITIONS).parquet(out_dir)


def start_ingest(hub: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Parse every hub row once; write typed messages with quarantined rows beside them.

    The table under ``out_dir`` is partitioned by ``outcome`` (``valid`` or
    ``quarantine``) and by the UTC hour of arrival. It is a file sink: each
    micro-batch is committed once in the sink's log, so a restart never
    duplicates output and readers (batch or stream) see only committed
    files.
    """
    return _start(ingest_rows(parse_messages(hub)), out_dir, checkpoint, available_now,
                  partition_by=INGEST_PARTITIONS)


def start_quarantine(hub: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Set unreadable rows aside with the reason, beside a job that reads only the valid ones."""
    rows = parse_messages(hub).where(F.col("reason").isNotNull()).select(*[f.name for f in QUARANTINE.fields])
    return _start(rows, out_dir, checkpoint, available_now)


INGESTED = T.StructType(
    MESSAGE.fields
    + [T.StructField("body", T.StringType()), T.StructField("reason", T.StringType()),
       T.StructField("outcome", T.StringType()), T.StructField("enqueued_hour", T.StringType())])


def read_ingest_stream(spark: SparkSession, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed valid messages of an ingest table, as a stream of its committed files."""
    reader = spark.readStream.schema(INGESTED).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.load(out_dir).where(F.col("outcome") == "valid")
            .select(*DELIVERY, *PAYLOAD, "event_time"))


def start_window_sums_from_ingest(spark: SparkSession, ingest_dir: str, sink: str, checkpoint: str,
                                  watermark: str = WATERMARK, drop_late_ms: int | None = None,
                                  available_now: bool = False,
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Window sums fed by an ingest table, so bad bodies stay in its quarantine.

    With ``drop_late_ms``, rows that reached the hub more than that many
    milliseconds after their device time are dropped before deduplication.
    """
    messages = read_ingest_stream(spark, ingest_dir, max_files_per_trigger)
    if drop_late_ms is not None:
        messages = drop_late_arrivals(messages, drop_late_ms)
    return _start(window_sums_stream(messages, watermark), sink, checkpoint, available_now)


def _read_ingest(spark: SparkSession, out_dir: str) -> DataFrame:
    try:
        df = spark.read.schema(INGESTED).parquet(out_dir)
        df.schema
        return df
    except AnalysisException:
        return spark.createDataFrame([], INGESTED)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed messages of an ingest table (empty if none yet)."""
    return (_read_ingest(spark, out_dir).where(F.col("outcome") == "valid")
            .select(*[f.name for f in MESSAGE.fields]))


def read_quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined rows of an ingest table, with the reason."""
    return (_read_ingest(spark, out_dir).where(F.col("outcome") == "quarantine")
            .select(*[f.name for f in QUARANTINE.fields]))


def start_collection_sink(sums: DataFrame, collection, name: str = "window_sums",
                          available_now: bool = False) -> StreamingQuery:
    """Write each closed window of a window-sum stream into a document
    collection as a downstream document.

    Every micro-batch is one insert named after the query and batch, so a
    retried batch replaces its own documents. The checkpoint belongs to the
    collection's current generation: after a truncate the stream starts over
    with a new one.
    """
    from tumbletally.operators.documents import downstream_documents

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or name
        collection.insert(downstream_documents(batch), write_id=f"{name}-{query_id[:8]}-{batch_id:012d}")

    writer = (sums.writeStream.outputMode("append").foreachBatch(write_batch)
              .option("checkpointLocation", collection.stream_checkpoint(name)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an ``availableNow`` query has processed all input, then
    re-raise any failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error
