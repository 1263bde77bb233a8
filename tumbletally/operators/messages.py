"""Hub messages: typed decoding, validity and the quarantine of bad bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbletally.functions.messages import decode_body, decode_reason, decoded_dt, decoded_values
from tumbletally.functions.timecols import epoch_ms_to_timestamp, floor_div
from tumbletally.schemas import PAYLOAD

DELIVERY = ["seq_no", "partition_id", "enqueued_at", "conn_device"]


def parse_messages(hub: DataFrame, body: str = "body") -> DataFrame:
    """Add the typed fields ``id, di, dt, c, m1, m2``, ``event_time`` and ``reason``.

    Every input row is kept. ``reason`` is null for a valid body; the typed
    fields are null for an invalid one. ``event_time`` is the instant ``dt``
    milliseconds after the epoch.

    Each body is parsed once. The parse is produced by a one-row generator,
    which filters on the result cannot be pushed below; otherwise the
    optimizer would push a filter such as ``reason IS NULL`` into the scan
    side and repeat the parse for every field the filter tests.
    """
    parsed = hub.select("*", F.explode_outer(decode_body(body)).alias("_raw"))
    parsed = parsed.withColumn("_dt", decoded_dt(F.col("_raw")))
    parsed = parsed.withColumn("reason", decode_reason(F.col(body), F.col("_raw"), F.col("_dt")))
    values = decoded_values(F.col("_raw"), F.col("_dt"), F.col("reason").isNull())
    # A second one-row generator holds the typed result, so that a filter on
    # the reason reads one field instead of repeating the type checks.
    result = F.struct(*[v.alias(k) for k, v in values.items()], F.col("reason"))
    typed = parsed.select(*hub.columns, F.explode(F.array(result)).alias("_typed"))
    return typed.select(*hub.columns, *[F.col("_typed")[k].alias(k) for k in (*values, "reason")],
                        epoch_ms_to_timestamp(F.col("_typed")["dt"]).alias("event_time"))


def valid_messages(hub: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows with a valid body: the delivery columns in ``keep`` plus the six fields.

    ``keep`` defaults to the hub's delivery columns (``seq_no``,
    ``partition_id``, ``enqueued_at``, ``conn_device``) that are present.
    """
    if keep is None:
        keep = [c for c in DELIVERY if c in hub.columns]
    parsed = parse_messages(hub.select(*keep, "body"))
    return parsed.where(F.col("reason").isNull()).select(*keep, *PAYLOAD, "event_time")


def quarantined_messages(hub: DataFrame) -> DataFrame:
    """Rows whose body cannot be read as a measurement, with the reason.

    Together with :func:`valid_messages` they partition the input.
    """
    parsed = parse_messages(hub.select(*DELIVERY, "body"))
    return parsed.where(F.col("reason").isNotNull()).select(*DELIVERY, "body", "reason")


def arrival_ms(enqueued_at: Column | str = "enqueued_at") -> Column:
    """Hub arrival in epoch ms: the arrival microseconds divided by 1000, rounded down."""
    c = F.col(enqueued_at) if isinstance(enqueued_at, str) else enqueued_at
    return floor_div(F.unix_micros(c), 1000)


def message_copy_counts(messages: DataFrame) -> DataFrame:
    """One row per distinct payload with ``copies``, the number of rows carrying it.

    Copies of one payload are counted in each map task before the shuffle, so
    a payload repeated very many times does not load a single task.
    """
    return messages.groupBy(*PAYLOAD).agg(F.count(F.lit(1)).alias("copies"))


def payload_conflicts(messages: DataFrame) -> DataFrame:
    """Message ids that arrived with more than one distinct payload."""
    per_payload = message_copy_counts(messages)
    return (per_payload.groupBy("id")
            .agg(F.count(F.lit(1)).alias("payloads"), F.sum("copies").alias("copies"))
            .where(F.col("payloads") > 1))


def conn_device_mismatch(messages: DataFrame) -> DataFrame:
    """Rows whose body names a device other than the delivering connection."""
    return (messages.where(F.col("di") != F.col("conn_device"))
            .select("seq_no", "partition_id", "enqueued_at", "conn_device", "id", "di"))
