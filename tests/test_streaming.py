"""Streaming jobs: replays over several micro-batches equal the batch result,
the watermark drops only what is far behind, and restarts write nothing twice."""

import time

from golden import BASE_MS, GOLDEN_LOG, GOLDEN_SUMS, HUB_DDL, hub_rows, ts
from pyspark.sql import functions as F

from tumbletally.operators import windows
from tumbletally.operators.messages import valid_messages
from tumbletally.plans import streams as stream_plans
from tumbletally.schemas import WINDOW_SUMS
from tumbletally.streaming import jobs

DAY_MS = 86400000
# Made-up end-of-input marker: a valid message a day after the replay.
MARKER = ("end-0", "end", DAY_MS, "cat-0", 0, 0.0, DAY_MS, "")


def _land(spark, landing, batches):
    """Write each batch of golden rows as its own file, in order."""
    seq = 0
    for rows in batches:
        spark.createDataFrame(hub_rows(rows, seq), HUB_DDL).coalesce(1).write.mode("append").parquet(landing)
        seq += len(rows)
        time.sleep(0.05)


def _replay(spark, scratch, batches, watermark, marker=True):
    if marker:
        batches = batches + [[MARKER]]
    _land(spark, f"{scratch}/landing", batches)
    return stream_plans.run_window_sums(spark, [f"{scratch}/landing"], f"{scratch}/run", watermark,
                                        max_files_per_trigger=1)


def _sums(df):
    return sorted((int(r["wt"].timestamp() * 1000) - BASE_MS, r["di"], r["c"], r["sm1"], r["sm2"], r["nbevents"])
                  for r in df.collect())


B = GOLDEN_LOG
SPLIT = [B[0:4], B[4:6], B[6:7], B[7:9]]


def test_replay_with_marker_emits_every_window(spark, scratch):
    assert _sums(_replay(spark, scratch, SPLIT, "7 minutes")) == sorted(GOLDEN_SUMS)


def test_replay_without_marker_holds_back_open_windows(spark, scratch):
    assert _sums(_replay(spark, scratch, SPLIT, "7 minutes", marker=False)) == []


def test_short_watermark_drops_the_late_message_in_a_later_batch(spark, scratch):
    got = _sums(_replay(spark, scratch, SPLIT, "10 seconds"))
    assert got == sorted(s for s in GOLDEN_SUMS if s[0] != -115000)


def test_short_watermark_keeps_late_rows_of_the_same_batch(spark, scratch):
    assert _sums(_replay(spark, scratch, [B[0:7], B[7:9]], "10 seconds")) == sorted(GOLDEN_SUMS)
    assert _sums(_replay(spark, f"{scratch}/one", [B], "10 seconds")) == sorted(GOLDEN_SUMS)


def test_restart_from_checkpoint_writes_nothing_twice(spark, scratch):
    first = _replay(spark, scratch, SPLIT, "7 minutes")
    assert _sums(first) == sorted(GOLDEN_SUMS)
    again = stream_plans.run_window_sums(spark, [f"{scratch}/landing"], f"{scratch}/run", "7 minutes",
                                         max_files_per_trigger=1)
    assert _sums(again) == sorted(GOLDEN_SUMS)
    # A new file after the restart adds only its own windows.
    later = [("a-9", "a", DAY_MS + 60000, "cat-1", 1, 1.0, DAY_MS + 60000, ""),
             ("end-1", "end", 2 * DAY_MS, "cat-0", 0, 0.0, 2 * DAY_MS, "")]
    spark.createDataFrame(hub_rows(later, 100), HUB_DDL).coalesce(1).write.mode("append").parquet(
        f"{scratch}/landing")
    resumed = _sums(stream_plans.run_window_sums(spark, [f"{scratch}/landing"], f"{scratch}/run", "7 minutes",
                                                 max_files_per_trigger=1))
    assert resumed == sorted(GOLDEN_SUMS + [(DAY_MS + 65000, "a", "cat-1", 1, 1.0, 1),
                                           (DAY_MS + 5000, "end", "cat-0", 0, 0.0, 1)])


def test_stream_equals_batch_on_hub_rows(spark, scratch):
    hub = spark.createDataFrame(hub_rows(B), HUB_DDL)
    batch = windows.window_sums(valid_messages(hub, keep=[]))
    streamed = _replay(spark, scratch, [B[0:3], B[3:6], B[6:9]], "30 minutes")
    assert _sums(streamed) == _sums(batch)


def test_dedup_stream_emits_each_payload_once_across_batches(spark, scratch):
    _land(spark, f"{scratch}/landing", [B[0:5], B[4:9], B[0:2]])
    emitted = stream_plans.run_dedup(spark, [f"{scratch}/landing"], f"{scratch}/run", max_files_per_trigger=1)
    rows = emitted.collect()
    assert len(rows) == 7
    assert len({(r["id"], r["dt"], r["m1"]) for r in rows}) == 7


def test_ingest_writes_messages_by_hour_with_quarantine_beside(spark, scratch):
    # Made-up bad rows: a heartbeat text instead of JSON and a null body.
    bad = [(900, 1, None, "x", "heartbeat x"), (901, 1, None, "x", None)]
    rows = hub_rows(B) + [(s, p, hub_rows(B[:1])[0][2], d, b) for s, p, _, d, b in bad]
    spark.createDataFrame(rows, HUB_DDL).write.parquet(f"{scratch}/landing")
    hub = jobs.read_hub_stream(spark, f"{scratch}/landing")
    jobs.run_to_end(jobs.start_ingest(hub, f"{scratch}/out", f"{scratch}/ck", available_now=True))
    good = jobs.read_ingested(spark, f"{scratch}/out")
    assert good.count() == len(B)
    reasons = sorted(r["reason"] for r in jobs.read_quarantined(spark, f"{scratch}/out").collect())
    assert reasons == ["empty", "malformed"]
    hours = {r[0] for r in spark.read.parquet(f"{scratch}/out").select("enqueued_hour").distinct().collect()}
    assert hours == {"2017-02-21-10"}
    # Restarting the finished query adds nothing.
    jobs.run_to_end(jobs.start_ingest(jobs.read_hub_stream(spark, f"{scratch}/landing"), f"{scratch}/out",
                                      f"{scratch}/ck", available_now=True))
    assert jobs.read_ingested(spark, f"{scratch}/out").count() == len(B)


def test_sink_schema(spark, scratch):
    out = _replay(spark, scratch, SPLIT, "7 minutes")
    assert out.schema == WINDOW_SUMS
    assert out.where(F.col("nbevents") < 1).count() == 0


def test_window_sums_fed_by_the_ingest_table(spark, scratch):
    # Made-up bad row among the golden messages: it must land in the quarantine.
    _land(spark, f"{scratch}/landing", [B[0:4], B[4:9], [MARKER]])
    spark.createDataFrame([(999, 0, hub_rows(B[:1])[0][2], "a", '{"id": 1}')], HUB_DDL).coalesce(1).write.mode(
        "append").parquet(f"{scratch}/landing")
    sums = stream_plans.run_window_sums_via_ingest(spark, [f"{scratch}/landing"], f"{scratch}/run", "7 minutes")
    assert _sums(sums) == sorted(GOLDEN_SUMS)
    bad = jobs.read_quarantined(spark, f"{scratch}/run/ingest").collect()
    assert [(r["seq_no"], r["reason"]) for r in bad] == [(999, "missing")]
    again = stream_plans.run_window_sums_via_ingest(spark, [f"{scratch}/landing"], f"{scratch}/run", "7 minutes")
    assert _sums(again) == sorted(GOLDEN_SUMS)


def test_stream_writes_windows_into_a_collection_and_restarts_after_truncate(spark, scratch):
    from tumbletally.sources.collection import DocumentCollection
    _land(spark, f"{scratch}/landing", [B[0:5], B[5:9], [MARKER]])
    collection = DocumentCollection(spark, f"{scratch}/c").create()

    def run():
        sums = jobs.window_sums_stream(jobs.valid_stream(jobs.read_hub_stream(spark, f"{scratch}/landing")),
                                       "7 minutes")
        jobs.run_to_end(jobs.start_collection_sink(sums, collection, available_now=True))

    def downstream():
        return sorted((r["wt"], r["di"], r["c"], r["sm1"], r["nbevents"]) for r in collection.read().collect())

    expected = sorted((ts(e).strftime("%Y-%m-%dT%H:%M:%SZ"), di, c, m1, n) for e, di, c, m1, _, n in GOLDEN_SUMS)
    run()
    assert downstream() == expected
    run()
    assert downstream() == expected
    collection.truncate()
    run()
    assert downstream() == expected
