"""Jobs on the sender side: send logs, their truth, disorder injection and publishing.

Every function takes the session and the folder holding the tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbletally.functions.messages import encode_message
from tumbletally.operators import disorder, profiles, reconcile, truth, windows
from tumbletally.operators.documents import truth_documents, truth_rows
from tumbletally.plans.common import run_log, save_table, send_log
from tumbletally.schemas import PAYLOAD
from tumbletally.session import job_dir, run_dir
from tumbletally.sources.collection import DocumentCollection
from tumbletally.sources.tables import read_table

#: Status with which the hub accepts a transmission.
ACCEPTED = 204

WIRE = T.StructType([
    T.StructField("di", T.StringType()),
    T.StructField("st", T.LongType()),
    T.StructField("value", T.StringType()),
])


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from device time to send time for every logged transmission."""
    return disorder.arrival_lag(send_log(spark, tables_dir))


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: transmissions, late ones, resends and the largest delay."""
    return profiles.lateness_profile(send_log(spark, tables_dir))


def publish(log: DataFrame, path: str) -> DataFrame:
    """Write each transmission as the JSON message its device sends.

    Output rows are ``di, st, value`` as JSON lines, sorted by device and
    send time: a range partitioning on ``(di, st)`` keeps each device's
    messages together and in order while splitting a device with a very
    long log over several files.
    """
    wire = log.select("di", "st", encode_message().alias("value"))
    wire.orderBy("di", "st").write.mode("overwrite").json(path)
    return log.sparkSession.read.schema(WIRE).json(path)


def publish_wire_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every logged transmission as its wire message and publish them by device."""
    return publish(send_log(spark, tables_dir), f"{job_dir(spark, 'publish_wire_messages')}/messages")


def follow_up_refused_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that the hub refused at least once, with its attempts and when it got
    through; those that never did are published again, once each."""
    log = run_log(spark, tables_dir)
    accepted = F.col("status") == ACCEPTED
    followed = log.groupBy(*PAYLOAD).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(~accepted).alias("refused"),
        F.min(F.when(accepted, F.col("st"))).alias("delivered_st"), F.max("st").alias("st")).where("refused > 0")
    out = job_dir(spark, "follow_up_refused_messages")
    followed = save_table(followed, f"{out}/followed")
    publish(followed.where("delivered_st is null"), f"{out}/messages")
    return followed.drop("st")


def sender_truth_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sender's expected sums by device time and by send time, appended to
    the document collection as truth documents; returns the appended sums."""
    sums = truth.sender_truth(send_log(spark, tables_dir))
    collection = DocumentCollection(spark, f"{job_dir(spark, 'sender_truth_documents')}/collection").create()
    write_id = collection.insert(truth_documents(sums))
    return truth_rows(collection.read_write(write_id))


def inject_disorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn measurement draws into the sender's send log, save it, and publish
    each transmission as a wire message grouped by device."""
    readings = read_table(spark, tables_dir, "readings")
    out = job_dir(spark, "inject_disorder")
    log = save_table(disorder.readings_to_send_log(readings), f"{out}/send_log")
    publish(log, f"{out}/messages")
    return log


def simulated_run_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented run at scale: simulate disorder from the readings, store
    the send log and its truth documents in a fresh collection, and count per
    device the truth windows that the deduplicated downstream sums disagree with."""
    readings = read_table(spark, tables_dir, "readings")
    run = run_dir(spark, "simulated_run_check")
    log = save_table(disorder.readings_to_send_log(readings), f"{run}/send_log")
    collection = DocumentCollection(spark, f"{run}/collection").create()
    collection.insert(truth_documents(truth.sender_truth(log)))
    return reconcile.per_device_check(log)


def events_disorder_send_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A send log with late messages and resends derived from the shared event table."""
    return disorder.events_to_send_log(read_table(spark, tables_dir, "events"))


def events_window_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payloads of the event-derived send log summed per device, category and window."""
    return windows.window_sums(events_disorder_send_log(spark, tables_dir))


def events_reconciliation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five late-data and dedup policies scored against device-time truth on
    the event-derived send log, with the send time as arrival."""
    log = events_disorder_send_log(spark, tables_dir)
    return reconcile.score_policies(log, log, F.col("st"))


def inject_table_disorder(spark: SparkSession, tables_dir: str, table: str = "events", key: str = "event_id",
                          time: str = "ts", seed: int = 34) -> DataFrame:
    """Late rows and resends for any table with a key and a time column, to test a pipeline against disorder."""
    return disorder.disorder_table(spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet"), key, time, seed)
