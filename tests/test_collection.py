"""The document collection and the reports over it."""

import uuid
from datetime import datetime, timedelta

import pytest
from golden import send_log
from pyspark.sql import functions as F

from tumbletally.operators import documents, reconcile, truth
from tumbletally.schemas import RESULT_DOCS
from tumbletally.sources.bucketed import bucketed_report, store_sides
from tumbletally.sources.collection import DocumentCollection
from tumbletally.sources.stored_report import StoredReport

W = datetime(2026, 3, 2, 8, 0, 0)


def doc(doc_id, wt, di="d", c="cat-1", dev=None, send=None, down=None, written=W):
    dev_m1, dev_m2 = dev or (None, None)
    send_m1, send_m2 = send or (None, None)
    down_m1, down_m2, n = down or (None, None, None)
    return (doc_id, wt, di, c, dev_m1, dev_m2, send_m1, send_m2, down_m1, down_m2, n, written)


# Made-up documents: the two forms of wt, a duplicated device-time document, a
# missing downstream window, equal m1 with another m2, and a window only
# downstream.
DOCS = [
    doc("1", "2026-03-02 08:00:05", dev=(10, 1.5)),
    doc("2", "2026-03-02T08:00:05Z", down=(10, 1.5, 1)),
    doc("3", "2026-03-02 08:00:05", send=(10, 1.5)),
    doc("4", "2026-03-02 08:00:10", dev=(5, 2.0)),
    doc("5", "2026-03-02 08:00:10", dev=(5, 2.0), written=datetime(2026, 3, 2, 9)),
    doc("6", "2026-03-02T08:00:10.0000000Z", down=(5, 2.5, 2)),
    doc("7", "2026-03-02 08:00:15", dev=(3, 1.0)),
    doc("8", "2026-03-02T08:00:20.0000000Z", down=(4, 1.0, 1)),
    doc("9", "not a time", dev=(1, 1.0)),
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(DOCS, RESULT_DOCS)


def test_report_left_joins_and_multiplies_duplicates(spark, docs):
    rows = reconcile.reconciliation_report(docs).collect()
    assert len(rows) == 5
    by_doc = sorted((str(r["window_time"]), r["m1_sum_downstream"], r["delta_m1_sum_injectdevice_downstream"])
                    for r in rows)
    assert by_doc[0] == ("2026-03-02 08:00:05", 10, 0)
    assert by_doc.count(("2026-03-02 08:00:10", 5, 0)) == 2


def test_exception_summary_counts_missing_as_exceptions(spark, docs):
    row = reconcile.exception_summary(reconcile.reconciliation_report(docs)).first()
    assert (row["exceptions"], row["windows"]) == (2, 5)


def test_empty_collection_gives_zero_of_zero(spark):
    empty = spark.createDataFrame([], RESULT_DOCS)
    row = reconcile.exception_summary(reconcile.reconciliation_report(empty)).first()
    assert (row["exceptions"], row["windows"]) == (0, 0)


def test_m2_exceptions_flag_different_m2_and_missing(spark, docs):
    rows = reconcile.m2_exceptions(docs).collect()
    assert sorted((str(r["window_time"]), r["m2_downstream"]) for r in rows if r["window_time"]) == [
        ("2026-03-02 08:00:10", 2.5), ("2026-03-02 08:00:10", 2.5), ("2026-03-02 08:00:15", None)]


def test_full_join_shows_windows_only_downstream(spark, docs):
    rows = reconcile.full_join_report(docs).collect()
    only_down = [r for r in rows if r["m1_sum_inject_devicetime"] is None and r["m1_sum_inject_sendtime"] is None]
    assert [(str(r["window_time"]), r["m1_sum_downstream"]) for r in only_down] == [("2026-03-02 08:00:20", 4)]


def test_latest_per_key_keeps_the_newest_document(spark, docs):
    ids = sorted(r["doc_id"] for r in documents.latest_per_key(docs).collect())
    assert ids == ["1", "2", "3", "5", "6", "7", "8"]


def test_duplicate_keys(spark, docs):
    rows = documents.duplicate_keys(docs).collect()
    assert [(r["kind"], r["documents"], r["versions"]) for r in rows] == [("devicetime", 2, 1)]


def test_truncate_keeps_the_collection_readable(spark, scratch, docs):
    collection = DocumentCollection(spark, f"{scratch}/c")
    collection.overwrite(docs)
    assert collection.read().count() == len(DOCS)
    generation = collection.generation()
    collection.truncate()
    empty = collection.read()
    assert empty.count() == 0 and empty.schema == RESULT_DOCS
    assert collection.generation() != generation
    collection.insert(docs.where(F.col("doc_id") == "4"))
    assert [r["doc_id"] for r in collection.read().collect()] == ["4"]


def test_insert_with_the_same_write_id_replaces_it(spark, scratch, docs):
    collection = DocumentCollection(spark, f"{scratch}/c").create()
    collection.insert(docs, write_id="w1")
    collection.insert(docs, write_id="w1")
    assert collection.read().count() == len(DOCS)
    collection.insert(docs, write_id="w2")
    assert collection.read().count() == 2 * len(DOCS)


def test_upsert_truth_replaces_matching_truth_only(spark, scratch, docs):
    collection = DocumentCollection(spark, f"{scratch}/c")
    collection.overwrite(docs)
    fresh = documents.truth_documents(truth.sender_truth(send_log(spark)))
    def content(df):
        return sorted(repr(tuple(r)[1:11]) for r in df.collect())

    collection.upsert_truth(fresh)
    once = content(collection.read())
    collection.upsert_truth(fresh)
    twice = collection.read()
    assert once == content(twice)
    assert twice.where(F.col("sm1").isNotNull()).count() == 3
    assert twice.count() == len(DOCS) + fresh.count()


def test_scan_runs_caller_sql(spark, scratch, docs):
    collection = DocumentCollection(spark, f"{scratch}/c")
    collection.overwrite(docs)
    rows = collection.scan("SELECT c.doc_id FROM c WHERE c.sm1 IS NOT NULL ORDER BY c.doc_id").collect()
    assert [r[0] for r in rows] == ["2", "6", "8"]


def test_rewriting_documents_keeps_the_checkpoint_generation(spark, scratch, docs):
    collection = DocumentCollection(spark, f"{scratch}/c")
    collection.overwrite(docs)
    collection.truncate()
    generation = collection.generation()
    checkpoint = collection.stream_checkpoint("sums")
    collection.overwrite(docs)
    collection.compact_latest()
    assert collection.generation() == generation and collection.stream_checkpoint("sums") == checkpoint


def test_upsert_replaces_truth_of_documents_that_hold_two_kinds(spark, scratch):
    both = spark.createDataFrame([doc("old", "2026-03-02 08:00:05", dev=(1, 1.0), down=(2, 2.0, 1))], RESULT_DOCS)
    collection = DocumentCollection(spark, f"{scratch}/c")
    collection.overwrite(both)
    collection.upsert_truth(spark.createDataFrame([doc("new", "2026-03-02 08:00:05", dev=(3, 3.0))], RESULT_DOCS))
    assert [r["doc_id"] for r in collection.read().collect()] == ["new"]


def test_a_failed_replacement_leaves_the_collection_as_it_was(spark, scratch, docs):
    collection = DocumentCollection(spark, f"{scratch}/c")
    collection.overwrite(docs)
    before = collection.read()
    broken = docs.withColumn("di", F.when(F.col("doc_id") == "9", F.raise_error(F.lit("made-up failure"))).otherwise(F.col("di")))
    for replace in (collection.overwrite, collection.upsert_truth):
        with pytest.raises(Exception, match="made-up failure"):
            replace(broken)
        assert collection.read().count() == len(DOCS)
    collection.compact_latest()
    assert collection.read().count() == 7 and before.count() == len(DOCS)


def test_first_document_is_one_of_the_collection(docs):
    assert documents.first_document(docs).count() == 1
    assert documents.first_document(docs.limit(0)).count() == 0


def test_report_order_is_device_category_window(spark):
    rows = [doc(str(n), f"2026-03-02 08:00:{s:02d}", di, c, dev=(1, 1.0))
            for n, (s, di, c) in enumerate([(10, "b", "x"), (5, "b", "x"), (20, "a", "y"), (30, "a", "x")])]
    report = reconcile.sort_report(reconcile.reconciliation_report(spark.createDataFrame(rows, RESULT_DOCS))).collect()
    assert [(r["device_id"], r["category"], r["window_time"].second) for r in report] == [
        ("a", "x", 30), ("a", "y", 20), ("b", "x", 5), ("b", "x", 10)]


def test_cleaning_merges_small_files_and_keeps_readers_going(spark, scratch, docs):
    collection = DocumentCollection(spark, f"{scratch}/c").create()
    for n in range(len(DOCS)):
        collection.insert(docs.where(F.col("doc_id") == str(n + 1)), write_id=f"w{n}")
    began_before = collection.read()
    files = len(began_before.inputFiles())
    collection.clean()
    assert len(collection.read().inputFiles()) > files  # merged ones are still there for earlier readers
    assert sorted(began_before.collect()) == sorted(collection.read().collect()) == sorted(docs.collect())
    assert collection.remove_replaced() == 0  # replaced too recently
    assert collection.remove_replaced(keep=timedelta(0)) == files - 1  # the only send-time document had nothing to merge with
    assert len(collection.read().inputFiles()) == 3  # one for each kind of document
    turn = collection._current()[0]
    collection.clean()
    assert collection._current()[0] == turn
    collection.insert(docs.where("doc_id = '1'"), write_id="w0")  # a late retry of a merged insert
    collection.insert(docs.where("doc_id = '2'"), write_id="after")
    assert sorted(r["doc_id"] for r in collection.read().collect()) == ["1", "2", "2", *"3456789"]
    DocumentCollection(spark, f"{scratch}/c").overwrite(docs.limit(0))
    assert collection.read().count() == 0
    assert DocumentCollection(spark, f"{scratch}/c").remove_replaced(keep=timedelta(0)) == 0  # others' files stay


def test_a_reader_of_one_device_skips_most_of_a_cleaned_collection(spark, scratch):
    rows = [doc(f"{n}-{k}", f"2026-03-02 08:{n % 60:02d}:05", f"dev-{k:02d}", dev=(n, 1.0)) for n in range(60) for k in range(20)]
    collection = DocumentCollection(spark, f"{scratch}/c").create()
    for n in range(4):
        collection.insert(spark.createDataFrame(rows[n::4], RESULT_DOCS))

    def files_with(device):
        read = collection._rows("devicetime").where(F.col("di") == device)
        return read.select("_metadata.file_path").distinct().count(), read.count()

    assert files_with("dev-07")[1] == 60
    collection.clean(file_bytes=20_000)
    held, found = files_with("dev-07")
    everything = collection._rows("devicetime").select("_metadata.file_path").distinct().count()
    assert found == 60 and everything >= 3 and held <= 2


def test_a_refreshed_report_equals_a_new_one(spark, scratch, docs):
    report, old = StoredReport(spark, scratch), docs.where("doc_id in ('1', '3', '4', '6', '8', '9')")
    report.store(old)
    changes = report.refresh(docs, docs.where("doc_id in ('2', '5', '7')")).collect()
    assert sorted((r["window_time"].second, r["outcome_before"], r["outcome_after"]) for r in changes) == [
        (5, "missing", "match"), (10, "match", "match"), (15, None, "missing")]

    def content(df):
        return sorted(map(repr, df.collect()))

    assert content(report.read()) == content(reconcile.reconciliation_report(docs))
    assert report.refresh(docs, docs.limit(0)).count() == 0
    worse = spark.createDataFrame([doc("10", "2026-03-02T08:00:05Z", down=(11, 1.5, 1))], RESULT_DOCS)
    assert [r["outcome_after"] for r in report.refresh(docs.union(worse), worse).collect()] == ["mismatch"]
    assert content(report.read()) == content(reconcile.reconciliation_report(docs.union(worse)))


def test_report_over_bucketed_tables_needs_no_shuffle(spark, docs):
    name = f"report_{uuid.uuid4().hex}"
    store_sides(docs, name, buckets=4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report, shuffled = bucketed_report(spark, name), reconcile.reconciliation_report(docs)
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (report, shuffled)]
        assert [("SortMergeJoin" in p, "Exchange" in p) for p in plans] == [(True, False), (True, True)]
        assert sorted(map(repr, report.collect())) == sorted(map(repr, shuffled.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_write_keeps_a_file_open_for_each_kind_instead_of_sorting(spark, scratch, monkeypatch):
    collection = DocumentCollection(spark, f"{scratch}/c").create()
    open_files, write = [], type(spark.range(1).write).parquet

    def watched(writer, *args, **kwargs):
        open_files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0")))
        return write(writer, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(1).write), "parquet", watched)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0")
    rows = [("devicetime", "2026-01-01 00:00:05", "d", "c", 1, 1.0), ("sendtime", "2026-01-01 00:00:05", "d", "c", 2, 2.0)]
    collection.insert(documents.truth_documents(spark.createDataFrame(rows, "basis string, wt string, di string, c string, sm1 long, sm2 double")))
    assert open_files == [5] and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0") == before
    assert sorted(r["basis"] for r in documents.truth_rows(collection.read()).collect()) == ["devicetime", "sendtime"]
