"""Streaming jobs over the hub table.

The hub table is watched as a stream source: a folder of files as it is, a
single file by a pattern. Each job reads what is new with an ``availableNow``
trigger and returns its sink. Its folder belongs to the job and the source, so
the next run resumes from the checkpoint. ``max_files_per_trigger`` bounds a
micro-batch.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tumbletally.functions.messages import encode_message
from tumbletally.functions.timecols import DAY_MS, MAX_EPOCH_MS
from tumbletally.operators.messages import arrival_ms
from tumbletally.operators.documents import truth_documents
from tumbletally.operators.reconcile import reconciliation_report
from tumbletally.operators.truth import sender_truth
from tumbletally.plans.common import hub_valid, send_log
from tumbletally.schemas import HUB_MESSAGES, PAYLOAD, QUARANTINE, WINDOW_SUMS
from tumbletally.session import job_dir, run_dir
from tumbletally.sources.collection import DocumentCollection
from tumbletally.sources.tables import read_table, table_path
from tumbletally.streaming import jobs, remembered


def watched(path: str) -> str:
    """A pattern that matches ``path``, as the file stream source watches folders and patterns but no single file."""
    return path[:-1] + "[" + path[-1] + "]"


def hub_stream_source(tables_dir: str) -> str:
    """The hub table as a stream source."""
    return watched(table_path(tables_dir, "hub_messages"))


def stream_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Folder of a streaming job over one source, the same in every run."""
    return f"{job_dir(spark, name)}/{zlib.crc32(tables_dir.rstrip('/').encode()):08x}"


def ingest_hub_messages(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every hub row into typed messages partitioned by arrival hour,
    with unreadable rows set aside; return the typed messages."""
    run = stream_dir(spark, "ingest_hub_messages", tables_dir)
    hub = jobs.read_hub_stream(spark, hub_stream_source(tables_dir), max_files_per_trigger=max_files_per_trigger)
    jobs.run_to_end(jobs.start_ingest(hub, f"{run}/out", f"{run}/checkpoint", available_now=True))
    return jobs.read_ingested(spark, f"{run}/out")


def stream_dedup_messages(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the hub and emit each distinct valid payload once, with its event time."""
    return run_dedup(spark, [hub_stream_source(tables_dir)], stream_dir(spark, "stream_dedup_messages", tables_dir),
                     max_files_per_trigger=max_files_per_trigger)


def open_run(spark: SparkSession, source: str, out: str) -> tuple[str, str]:
    """The folder in which to run a stream that is to be closed, and the checksum of the source's files.

    A closed stream can take no more data. If its source has other files than
    when it was closed, a new run reads all of them from the start, so that
    no later message is lost.
    """
    files = zlib.crc32("\n".join(sorted(spark.read.schema(HUB_MESSAGES).parquet(source).inputFiles())).encode())
    try:
        closed = spark.read.schema(_CLOSED).parquet(f"{out}/closed").orderBy("run").collect()
    except AnalysisException:
        closed = []
    last = closed[-1] if closed else None
    number = 0 if last is None else last["run"] + (last["files"] != f"{files:08x}")
    return f"{out}/run-{number}", f"{files:08x}"


_CLOSED = "run int, files string"


def run_closed(spark: SparkSession, source: str, out: str, run: Callable[[list[str], str], None]) -> str:
    """Run a stream over a source that has ended, then close its last windows; return the run's folder.

    ``run`` reads a list of sources to their end and resumes from its own
    checkpoint in the given folder. A window is emitted once a later message
    moves the watermark past it. So after the data a message dated near the
    end of time goes into a second source, and the stream resumes to read it.
    Its own window never closes.
    """
    folder, files = open_run(spark, source, out)
    closing = f"{folder}/closing"
    spark.createDataFrame([], HUB_MESSAGES).write.mode("ignore").parquet(closing)
    sources = [source, closing]
    run(sources, folder)
    if spark.read.schema(HUB_MESSAGES).parquet(closing).isEmpty():
        last = spark.range(1).select(
            F.lit(-1).cast("long").alias("seq_no"), F.lit(-1).alias("partition_id"),
            F.timestamp_millis(F.lit(MAX_EPOCH_MS - DAY_MS)).alias("enqueued_at"), F.lit("").alias("conn_device"),
            encode_message(F.lit("end-0"), F.lit("end"), F.lit(MAX_EPOCH_MS - DAY_MS), F.lit(""), F.lit(0), F.lit(0.0))
            .alias("body"))
        # Named before the closing message is there: after a crash in between, the run is not closed yet but resumes.
        number = int(folder.rpartition("-")[2])
        spark.createDataFrame([(number, files)], _CLOSED).coalesce(1).write.mode("append").parquet(f"{out}/closed")
        last.write.mode("append").parquet(closing)
    run(sources, folder)
    return folder


def run_closed_window_sums(spark: SparkSession, source: str, out: str, drop_late_ms: int | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Sum a stream that has ended into a Parquet sink and return all its windows."""
    folder = run_closed(spark, source, out, lambda sources, folder: run_window_sums(
        spark, sources, folder, drop_late_ms=drop_late_ms, max_files_per_trigger=max_files_per_trigger))
    return spark.read.schema(WINDOW_SUMS).parquet(f"{folder}/sink")


def stream_exception_report(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live reconciliation: the stream's closed windows and the sender's truth meet in
    one document collection, and the report is computed from that collection alone.

    Every micro-batch adds its windows as documents, so the report over the
    collection is current at any time. A run that stopped resumes from the
    stream's checkpoint and writes no document twice.
    """
    def collection(folder: str) -> DocumentCollection:
        return DocumentCollection(spark, f"{folder}/collection").create()

    def fill(sources: list[str], folder: str) -> None:
        filled = collection(folder)
        filled.insert(truth_documents(sender_truth(send_log(spark, tables_dir))), write_id="truth")
        hub = jobs.read_hub_streams(spark, sources, max_files_per_trigger=max_files_per_trigger)
        jobs.run_to_end(jobs.start_collection_sink(jobs.window_sums_stream(jobs.valid_stream(hub)), filled,
                                                   available_now=True))

    folder = run_closed(spark, hub_stream_source(tables_dir), stream_dir(spark, "stream_exception_report", tables_dir), fill)
    return reconciliation_report(collection(folder).read())


def stream_window_sums(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the hub into sums per device, category and 5-second window, every window closed.

    Unreadable rows are set aside with the reason, see :func:`set_aside`.
    """
    run = stream_dir(spark, "stream_window_sums", tables_dir)
    hub = jobs.read_hub_stream(spark, hub_stream_source(tables_dir), max_files_per_trigger=max_files_per_trigger)
    jobs.run_to_end(jobs.start_quarantine(hub, f"{run}/quarantine", f"{run}/quarantine-checkpoint", available_now=True))
    return run_closed_window_sums(spark, hub_stream_source(tables_dir), run, max_files_per_trigger=max_files_per_trigger)


def set_aside(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unreadable rows that :func:`stream_window_sums` met, with the reason."""
    return spark.read.schema(QUARANTINE).parquet(f"{stream_dir(spark, 'stream_window_sums', tables_dir)}/quarantine")


def stream_close(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """End a stream of window sums whose hub has ended, and return the windows that closing it emits:
    those that end less than the watermark's delay before the latest device time."""
    sums = run_closed_window_sums(spark, hub_stream_source(tables_dir), stream_dir(spark, "stream_close", tables_dir),
                                  max_files_per_trigger=max_files_per_trigger)
    latest = hub_valid(spark, tables_dir, keep=[]).agg(F.max("event_time").alias("latest"))
    return sums.join(F.broadcast(latest), F.col("wt") > F.col("latest") - F.expr(f"INTERVAL {jobs.WATERMARK}")).drop("latest")


def stream_window_sums_drop_late(spark: SparkSession, tables_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The streamed window sums without messages that arrived over 60 seconds after their device time."""
    return run_closed_window_sums(spark, hub_stream_source(tables_dir),
                                  stream_dir(spark, "stream_window_sums_drop_late", tables_dir), drop_late_ms=60000,
                                  max_files_per_trigger=max_files_per_trigger)


def stream_watermark_drops(spark: SparkSession, tables_dir: str, watermark: str = "30 seconds", slices: int = 12) -> DataFrame:
    """Replay the hub in order of arrival through a dedup stream and report the payloads it discarded.

    A row is dropped when it is behind the watermark that the previous
    micro-batch left. So the hub is cut into ``slices`` spans of arrival, and
    each is a micro-batch.
    """
    out = run_dir(spark, "stream_watermark_drops")
    hub = read_table(spark, tables_dir, "hub_messages")
    first, last = hub.agg(F.coalesce(F.min(arrival_ms()), F.lit(0)), F.coalesce(F.max(arrival_ms()), F.lit(0))).first()
    bounds = [F.timestamp_millis(F.lit(first + k * ((last - first) // slices + 1))) for k in range(slices + 1)]
    for k in range(slices):
        part = hub.where((F.col("enqueued_at") >= bounds[k]) & (F.col("enqueued_at") < bounds[k + 1]))
        part.write.parquet(f"{out}/hub/{k:04d}")
        emitted = run_dedup(spark, [f"{out}/hub/*"], out, watermark)
    return watermark_drops(spark, tables_dir, emitted)


def run_window_sums(spark: SparkSession, sources: list[str], out: str, watermark: str = jobs.WATERMARK,
                    drop_late_ms: int | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the window-sum stream over ``sources`` until their end and return the sink.

    Windows are emitted once the watermark passes their end, so a finite
    replay shows the last windows only when a later message (for example an
    end-of-input marker among ``sources``) moves the watermark past them.
    """
    hub = jobs.read_hub_streams(spark, sources, max_files_per_trigger=max_files_per_trigger)
    query = jobs.start_window_sums(hub, f"{out}/sink", f"{out}/checkpoint", watermark, drop_late_ms,
                                   available_now=True)
    jobs.run_to_end(query)
    return spark.read.schema(WINDOW_SUMS).parquet(f"{out}/sink")


def run_window_sums_via_ingest(spark: SparkSession, sources: list[str], out: str, watermark: str = jobs.WATERMARK,
                               drop_late_ms: int | None = None) -> DataFrame:
    """Run the two-stage stream over ``sources`` until their end: ingest into a
    table of typed messages with bad rows set aside (``<out>/ingest``), then
    window sums from its committed files (``<out>/sink``). Returns the sums."""
    hub = jobs.read_hub_streams(spark, sources)
    jobs.run_to_end(jobs.start_ingest(hub, f"{out}/ingest", f"{out}/ingest-checkpoint", available_now=True))
    query = jobs.start_window_sums_from_ingest(spark, f"{out}/ingest", f"{out}/sink", f"{out}/checkpoint", watermark,
                                               drop_late_ms, available_now=True)
    jobs.run_to_end(query)
    return spark.read.schema(WINDOW_SUMS).parquet(f"{out}/sink")


def run_dedup(spark: SparkSession, sources: list[str], out: str, watermark: str = jobs.WATERMARK,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the dedup stream over ``sources`` until their end and return what it emitted."""
    hub = jobs.read_hub_streams(spark, sources, max_files_per_trigger=max_files_per_trigger)
    jobs.run_to_end(jobs.start_dedup(hub, f"{out}/sink", f"{out}/checkpoint", watermark, available_now=True))
    return spark.read.parquet(f"{out}/sink").select(*PAYLOAD, "event_time")


def watermark_drops(spark: SparkSession, tables_dir: str, emitted: DataFrame) -> DataFrame:
    """Distinct valid payloads of the hub that a dedup stream never emitted.

    Every copy of such a payload arrived behind the stream's watermark.
    Output: the payload, its event time, its first and last hub arrival and
    its copies.
    """
    valid = hub_valid(spark, tables_dir, keep=["enqueued_at"])
    per_payload = valid.groupBy(*PAYLOAD).agg(
        F.min("event_time").alias("event_time"), F.count(F.lit(1)).alias("copies"),
        F.min("enqueued_at").alias("first_arrival"), F.max("enqueued_at").alias("last_arrival"),
        F.min(arrival_ms("enqueued_at") - F.col("dt")).alias("min_delay_ms"))
    return per_payload.join(emitted.select(*PAYLOAD), PAYLOAD, "left_anti")


def live_window_sums(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the hub into window sums that show with a window's first message and are corrected by later ones."""
    run = stream_dir(spark, "live_window_sums", tables_dir)
    hub = jobs.read_hub_stream(spark, hub_stream_source(tables_dir), max_files_per_trigger=max_files_per_trigger)
    jobs.run_to_end(remembered.start_live_sums(hub, f"{run}/tables", f"{run}/checkpoint", available_now=True))
    return remembered.read_live_sums(spark, f"{run}/tables")


def stream_window_sums_clamp_late(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the hub into window sums that close after a minute; a later message counts in the
    window of its arrival minus that minute."""
    run = stream_dir(spark, "stream_window_sums_clamp_late", tables_dir)
    hub = jobs.read_hub_stream(spark, hub_stream_source(tables_dir), max_files_per_trigger=max_files_per_trigger)
    jobs.run_to_end(remembered.start_clamped_sums(hub, f"{run}/tables", f"{run}/checkpoint", available_now=True))
    return remembered.read_clamped_sums(spark, f"{run}/tables")


def stream_lost_messages(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the send log and the hub side by side and report the logged messages that did not
    reach the hub within 30 minutes of being sent."""
    run = stream_dir(spark, "stream_lost_messages", tables_dir)
    hub = jobs.read_hub_stream(spark, hub_stream_source(tables_dir), max_files_per_trigger=max_files_per_trigger)
    log = jobs.read_log_stream(spark, watched(table_path(tables_dir, "send_log")), max_files_per_trigger)
    jobs.run_to_end(remembered.start_loss_alerts(log, hub, f"{run}/tables", f"{run}/checkpoint", available_now=True))
    return remembered.read_loss_alerts(spark, f"{run}/tables", ended=True)
