"""Jobs over the hub messages alone: window sums and their policies, profiles.

Every function takes the session and the folder holding the tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbletally.operators import messages as msg
from tumbletally.operators import profiles, windows
from tumbletally.operators.messages import arrival_ms
from tumbletally.plans.common import hub, hub_valid, save_table
from tumbletally.session import job_dir
from tumbletally.streaming.jobs import read_ingested, read_quarantined, write_ingest


def batch_window_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch replay of the stream job: distinct payloads summed per device,
    category and 5-second device-time window, saved as a table that replaces
    the previous run's."""
    sums = windows.window_sums(hub_valid(spark, tables_dir, keep=[]))
    return save_table(sums, f"{job_dir(spark, 'batch_window_sums')}/window_sums")


def window_sums_drop_late(spark: SparkSession, tables_dir: str,
                          tolerance_ms: int = windows.LATE_TOLERANCE_MS) -> DataFrame:
    """Window sums after dropping rows that reached the hub more than the
    tolerance after their device time."""
    messages = hub_valid(spark, tables_dir, keep=["enqueued_at"])
    return windows.window_sums_drop_late(messages, arrival_ms("enqueued_at"), tolerance_ms)


def window_sums_clamp_late(spark: SparkSession, tables_dir: str,
                           tolerance_ms: int = windows.LATE_TOLERANCE_MS) -> DataFrame:
    """Window sums where a too-late message counts in the window of its first
    arrival minus the tolerance."""
    messages = hub_valid(spark, tables_dir, keep=["enqueued_at"])
    return windows.window_sums_clamp_late(messages, arrival_ms("enqueued_at"), tolerance_ms)


def window_sums_right_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window sums where an instant on a boundary closes the window ending there."""
    return windows.window_sums(hub_valid(spark, tables_dir, keep=[]), closed="right")


def window_sums_without_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window sums over every valid row, repeats included."""
    return windows.window_sums(hub_valid(spark, tables_dir, keep=[]), dedup=False)


def hourly_device_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages summed per device, category and hour of device time."""
    return windows.hourly_sums(hub_valid(spark, tables_dir, keep=[]))


def arrival_time_window_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages summed per window of their first hub arrival."""
    messages = hub_valid(spark, tables_dir, keep=["enqueued_at"])
    return windows.arrival_window_sums(messages, F.unix_micros("enqueued_at"))


def late_message_windows(spark: SparkSession, tables_dir: str,
                         tolerance_ms: int = windows.LATE_TOLERANCE_MS) -> DataFrame:
    """Windows that received rows more than the tolerance after their device time."""
    messages = hub_valid(spark, tables_dir, keep=["enqueued_at"])
    return windows.late_message_windows(messages, arrival_ms("enqueued_at"), tolerance_ms)


def device_message_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: valid rows, distinct messages, categories and device-time span."""
    return profiles.device_message_summary(hub_valid(spark, tables_dir, keep=[]))


def partition_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hub partition: rows, devices and the busiest device's rows."""
    return profiles.partition_load(hub(spark, tables_dir))


def conn_device_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows whose body names a device other than the delivering connection."""
    return msg.conn_device_mismatch(hub_valid(spark, tables_dir))


def message_copy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many valid rows carried each distinct payload."""
    return msg.message_copy_counts(hub_valid(spark, tables_dir, keep=[]))


def payload_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids that arrived with more than one payload."""
    return msg.payload_conflicts(hub_valid(spark, tables_dir, keep=[]))


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: approximate percentiles and the maximum of the delay from
    device time to hub arrival, to size the watermark."""
    messages = hub_valid(spark, tables_dir, keep=["enqueued_at"]).withColumn(
        "_arrival_us", F.unix_micros("enqueued_at"))
    return profiles.arrival_delay_quantiles(messages, "_arrival_us")


def delay_history(spark: SparkSession, tables_dir: str, hours: int = 3) -> DataFrame:
    """Store a summary of the message delays of each hour of arrival, and answer from the
    summaries how long the delays were in each hour and the two before it."""
    messages = hub_valid(spark, tables_dir, keep=["enqueued_at"])
    summaries = profiles.hourly_delays(messages, arrival_ms("enqueued_at") - F.col("dt"))
    history = save_table(summaries, f"{job_dir(spark, 'delay_history')}/hours")
    return profiles.delays_by_span(history, hours)


def event_time_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: how far its messages fall behind the device-time front of the stream."""
    messages = hub_valid(spark, tables_dir, keep=["enqueued_at", "partition_id", "seq_no"])
    return profiles.event_time_lateness(messages)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every hub row once and write typed messages with the unreadable
    rows (and the reason) beside them; return the quarantined rows."""
    out = f"{job_dir(spark, 'quarantine_bad_messages')}/ingest"
    write_ingest(msg.parse_messages(hub(spark, tables_dir)), out)
    return read_quarantined(spark, out)


def ingested_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed messages of the last batch ingest written by :func:`quarantine_bad_messages`."""
    return read_ingested(spark, f"{job_dir(spark, 'quarantine_bad_messages')}/ingest")


def device_sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: message sequence numbers missing between the first and last seen."""
    return profiles.device_sequence_gaps(hub_valid(spark, tables_dir, keep=[]))


def device_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans in which a device fell silent for longer than the longest delay of a late message."""
    return profiles.device_outages(hub_valid(spark, tables_dir, keep=["enqueued_at"]))
