"""Relations that must hold between the jobs, checked on the dirty copy of the tables."""

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tumbletally.operators.messages import parse_messages
from tumbletally.plans import hub, sender, streams
from tumbletally.plans.common import hub as hub_table


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def _totals(df):
    row = df.agg(F.sum("sm1").alias("m1"), F.sum("nbevents").alias("n")).first()
    return row["m1"], row["n"]


def test_arrival_and_clamp_sums_keep_every_message(spark, folder):
    base = _totals(hub.batch_window_sums(spark, folder))
    assert _totals(hub.arrival_time_window_sums(spark, folder)) == base
    assert _totals(hub.window_sums_clamp_late(spark, folder)) == base


def test_hourly_rows_total_their_windows(spark, folder):
    windows = hub.batch_window_sums(spark, folder).select(
        (F.unix_millis("wt") - 1 - F.pmod(F.unix_millis("wt") - 1, F.lit(3600000))).alias("h"), "di", "c", "sm1",
        "nbevents").groupBy("h", "di", "c").agg(F.sum("sm1").alias("sm1"), F.sum("nbevents").alias("n"))
    hourly = hub.hourly_device_sums(spark, folder).select(F.unix_millis("hour_start").alias("h"), "di", "c",
                                                          "sm1", F.col("nbevents").alias("n"))
    assert windows.exceptAll(hourly).count() == 0 and hourly.exceptAll(windows).count() == 0


def test_counting_repeats_never_lowers_a_window(spark, folder):
    base = hub.batch_window_sums(spark, folder).alias("b")
    every = hub.window_sums_without_dedup(spark, folder).alias("e")
    joined = base.join(every, ["wt", "di", "c"], "full")
    assert joined.where(F.col("e.nbevents").isNull() | F.col("b.nbevents").isNull()).count() == 0
    assert joined.where((F.col("e.nbevents") < F.col("b.nbevents")) | (F.col("e.sm1") < F.col("b.sm1"))).count() == 0


def test_copies_and_partition_rows_add_up(spark, folder):
    rows = hub_table(spark, folder).count()
    assert hub.partition_load(spark, folder).agg(F.sum("hub_rows")).first()[0] == rows
    valid = parse_messages(hub_table(spark, folder)).where(F.col("reason").isNull()).count()
    assert hub.message_copy_counts(spark, folder).agg(F.sum("copies")).first()[0] == valid
    assert hub.quarantine_bad_messages(spark, folder).count() + valid == rows
    assert streams.ingest_hub_messages(spark, folder).count() == valid


def test_both_truth_bases_have_the_same_totals(spark, folder):
    totals = {r["basis"]: (r["m1"], round(r["m2"], 6)) for r in sender.sender_truth_documents(spark, folder)
              .groupBy("basis").agg(F.sum("sm1").alias("m1"), F.sum("sm2").alias("m2")).collect()}
    assert totals["devicetime"] == totals["sendtime"]


def test_simulated_run_has_no_exceptions(spark, folder):
    rows = sender.simulated_run_check(spark, folder).collect()
    assert rows and all(r["exceptions"] == 0 and r["only_downstream"] == 0 for r in rows)


def test_batch_ingest_keeps_valid_rows_beside_the_quarantine(spark, folder):
    bad = hub.quarantine_bad_messages(spark, folder).count()
    good = hub.ingested_messages(spark, folder).count()
    assert good + bad == hub_table(spark, folder).count()
