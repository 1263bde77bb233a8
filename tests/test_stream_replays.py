"""The registered streams over a landing folder of many files."""

import pytest
from compare import assert_same_rows, duck_query
from conftest import data_dir
from golden import HUB_DDL, hub_rows
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tumbletally.plans import hub, reference_sql, streams
from tumbletally.sources.collection import DocumentCollection


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """The hub table of sf0.001 as twelve files in order of arrival, in a folder of tables."""
    root = str(tmp_path_factory.mktemp("landing"))
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/hub_messages.parquet").repartitionByRange(12, "enqueued_at")
    rows.cache()
    for k in range(12):
        rows.where(F.spark_partition_id() == k).coalesce(1).write.mode("append").parquet(f"{root}/hub_messages.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/send_log.parquet").write.parquet(f"{root}/send_log.parquet")
    return root


@pytest.mark.parametrize("job, batch", [(streams.stream_window_sums, hub.batch_window_sums),
                                        (streams.stream_window_sums_drop_late, hub.window_sums_drop_late)])
def test_bounded_micro_batches_give_the_batch_sums(spark, landing, job, batch):
    got = job(spark, landing, max_files_per_trigger=2)
    assert_same_rows(got.toPandas(), batch(spark, landing).toPandas())
    assert job(spark, landing).count() == got.count()


def test_streams_over_one_file_equal_the_reference(spark):
    folder = data_dir("odd")
    assert_same_rows(streams.stream_window_sums(spark, folder).toPandas(),
                     duck_query(folder, reference_sql.HUB_WINDOW_SUMS))


@pytest.mark.parametrize("job", [streams.ingest_hub_messages, streams.stream_dedup_messages])
def test_a_later_run_adds_only_new_files(spark, tmp_path, landing, job):
    folder = str(tmp_path)
    rows = spark.read.parquet(f"{landing}/hub_messages.parquet")
    early = rows.where("seq_no % 2 = 0")
    early.write.parquet(f"{folder}/hub_messages.parquet")
    first = job(spark, folder).count()
    rows.where("seq_no % 2 = 1").write.mode("append").parquet(f"{folder}/hub_messages.parquet")
    again = job(spark, folder)
    assert again.count() > first
    assert again.count() == job(spark, folder).count()


def test_a_replay_reports_exactly_the_messages_behind_the_watermark(spark, tmp_path):
    """Messages made up for the test: device time and arrival in seconds."""
    sent = {"first": (0, 0), "front": (100, 100), "too late": (50, 130), "late": (90, 140), "last": (150, 150)}
    rows = [(name, "d", dt * 1000, "c", 1, 1.0, at * 1000, "") for name, (dt, at) in sent.items()]
    rows.append((*rows[2][:6], 145_000, "re"))
    spark.createDataFrame(hub_rows(rows), HUB_DDL).write.parquet(f"{tmp_path}/hub_messages.parquet")
    drops = streams.stream_watermark_drops(spark, str(tmp_path)).collect()
    assert [(r["id"], r["copies"], r["min_delay_ms"]) for r in drops] == [("too late", 2, 80_000)]


def test_unreadable_rows_are_set_aside_with_the_reason(spark, landing):
    streams.stream_window_sums(spark, landing)
    assert_same_rows(streams.set_aside(spark, landing).toPandas(), duck_query(data_dir("sf0.001"), reference_sql.HUB_QUARANTINE))


def test_messages_added_after_the_close_are_counted(spark, tmp_path, landing):
    rows, folder = spark.read.parquet(f"{landing}/hub_messages.parquet"), str(tmp_path)
    for k in range(2):
        rows.where(f"seq_no % 2 = {k}").write.mode("append").parquet(f"{folder}/hub_messages.parquet")
        for _ in range(2):
            assert_same_rows(streams.stream_window_sums_drop_late(spark, folder).toPandas(),
                             hub.window_sums_drop_late(spark, folder).toPandas())


def test_live_report_resumes_after_a_failed_batch(spark, landing, monkeypatch):
    insert, calls = DocumentCollection.insert, []

    def fail_once(self, docs, write_id=None):
        written = insert(self, docs, write_id)
        calls.append(write_id)
        if len(calls) == 4:
            raise OSError("made-up failure after the write and before its commit")
        return written

    monkeypatch.setattr(DocumentCollection, "insert", fail_once)
    with pytest.raises(StreamingQueryException):
        streams.stream_exception_report(spark, landing, max_files_per_trigger=2)
    report = streams.stream_exception_report(spark, landing, max_files_per_trigger=2)
    log = spark.read.parquet(f"{data_dir('sf0.001')}/send_log.parquet")
    assert report.count() == log.where("pattern != 're'").selectExpr("floor(dt / 5000)", "di", "c").distinct().count()
    assert_same_rows(report.toPandas(), duck_query(data_dir("sf0.001"), reference_sql.LIVE_RECONCILIATION))
