"""Repair of stored window sums, silent devices and disorder for any table."""

from datetime import UTC, datetime

from conftest import data_dir
from pyspark.sql import functions as F

from tumbletally.functions.timecols import normalize_window_time
from tumbletally.operators import profiles, run_trace
from tumbletally.plans import documents, sender
from tumbletally.plans.common import result_docs, run_log


def test_repair_makes_sums_right_and_a_second_one_changes_nothing(spark):
    folder = data_dir("odd")
    before, log = result_docs(spark, folder), run_log(spark, folder)
    repaired = documents.backfill_downstream_documents(spark, folder)
    truth = before.where("sm1 is null")
    assert truth.exceptAll(repaired).isEmpty()
    assert repaired.where("sm1 is null").count() == truth.count()
    assert repaired.select("doc_id").distinct().count() == repaired.count()
    again = run_trace.repair_downstream(repaired, log)
    assert again.exceptAll(repaired).isEmpty() and repaired.exceptAll(again).isEmpty()
    stored = repaired.where("sm1 is not null").join(log.select("di").distinct(), "di", "left_semi")
    payloads = log.select("id", "di", "dt", "c", "m1", "m2").distinct()
    windows = stored.select(normalize_window_time("wt"), "di", "c", "sm1", "nbevents").distinct()
    assert windows.agg(F.sum("sm1"), F.sum("nbevents")).first() == payloads.agg(F.sum("m1"), F.count("*")).first()


def test_outages_within_and_at_the_end(spark):
    # Made-up messages: a is silent for 421 s, then to the end; b for 420 s only, which is no outage.
    arrival = datetime(1970, 1, 1, 0, 20, tzinfo=UTC)
    rows = [("a", 0), ("a", 421000), ("a", 421000), ("b", 400000), ("b", 820000)]
    messages = spark.createDataFrame([(d, t, arrival) for d, t in rows], "di string, dt long, enqueued_at timestamp")
    out = profiles.device_outages(messages).select("di", F.unix_millis("silent_from"), F.unix_millis("silent_to"))
    assert sorted(map(tuple, out.collect()), key=str) == [("a", 0, 421000), ("a", 421000, None)]


def test_disorder_depends_on_the_key_alone(spark):
    folder = data_dir("sf0.01")
    out = sender.inject_table_disorder(spark, folder)
    events = spark.read.parquet(f"{folder}/events.parquet").where("ts is not null")
    assert out.where("pattern != 're'").select(*events.columns).exceptAll(events).isEmpty()
    n = events.select("event_id").distinct().count()
    late = out.where("pattern = 'late'").select("event_id").distinct().count()
    resent = out.where("pattern = 're'").select("event_id").distinct().count()
    assert abs(late - 0.01 * n) <= 5 * (0.01 * n) ** 0.5
    assert abs(resent - 0.05 * n) <= 5 * (0.05 * n) ** 0.5
    delay = F.unix_millis("send_time") - F.unix_millis("device_time")
    assert out.where("pattern = 'late'").where((delay < 120000) | (delay >= 420000)).isEmpty()
    assert out.where("pattern = ''").where("send_time != device_time").isEmpty()
    again = sender.inject_table_disorder(spark, folder).repartition(7)
    assert again.exceptAll(out).isEmpty()
