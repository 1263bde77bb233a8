"""Jobs over a document collection: reports, checks and maintenance.

The collection is read from the ``result_docs`` table of the tables folder.
Maintenance jobs write their result (a merged or compacted collection, or an
emptied copy) into the job's own folder, never over the input table. Every function takes the session
and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbletally.functions.timecols import utc_instant
from tumbletally.operators import documents, reconcile, run_trace, truth
from tumbletally.plans.common import result_docs, run_log, send_log
from tumbletally.session import job_dir, run_dir
from tumbletally.sources.batch_table import hour_of
from tumbletally.sources.collection import DocumentCollection
from tumbletally.sources.stored_report import StoredReport

# The first refresh of the day's report covers what was written after this time.
SHIFT_END = datetime(2026, 3, 2, 11, tzinfo=timezone.utc)

# A caller's query over the collection, registered as the view ``c``: what each day holds.
DOCUMENTS_PER_DAY = """
    SELECT substr(wt, 1, 10) AS day, count(sm1_inject_devicetime) AS devicetime,
           count(sm1_inject_sendtime) AS sendtime, count(sm1) AS downstream, count(DISTINCT di) AS devices
    FROM c GROUP BY 1"""


def reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downstream sums against device-time and send-time truth, with the
    deltas, ordered by device, category and window."""
    return reconcile.sort_report(reconcile.reconciliation_report(result_docs(spark, tables_dir)))


def exception_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many device-time truth windows have a differing or missing downstream m1 sum."""
    return reconcile.exception_summary(reconcile.reconciliation_report(result_docs(spark, tables_dir)))


def exception_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windows whose downstream m1 sum differs from device-time truth or is missing."""
    return reconcile.exception_list(reconcile.reconciliation_report(result_docs(spark, tables_dir)))


def exceptions_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: truth windows, exceptions and windows missing downstream."""
    return reconcile.exceptions_by_device(reconcile.reconciliation_report(result_docs(spark, tables_dir)))


def m2_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose downstream m2 sum departs from device-time truth beyond rounding."""
    return reconcile.m2_exceptions(result_docs(spark, tables_dir))


def reconciliation_full_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over every window found in any kind of document."""
    return reconcile.full_join_report(result_docs(spark, tables_dir))


def truth_basis_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows where device-time and send-time truth disagree."""
    return reconcile.truth_basis_shift(result_docs(spark, tables_dir))


def duplicate_document_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding more than one document of a kind."""
    return documents.duplicate_keys(result_docs(spark, tables_dir))


def device_documents(spark: SparkSession, tables_dir: str, device_id: str | None = None) -> DataFrame:
    """Every document of one device; by default the device of the document
    with the smallest ``doc_id``."""
    docs = result_docs(spark, tables_dir)
    if device_id is not None:
        return documents.filter_by_device(docs, device_id)
    return documents.documents_of_first_device(docs)


def first_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document of the collection, as a connectivity check."""
    return documents.first_document(result_docs(spark, tables_dir))


def scan_documents(spark: SparkSession, tables_dir: str, query: str = DOCUMENTS_PER_DAY) -> DataFrame:
    """Run a caller-supplied SQL query over the collection, registered as ``c``."""
    return documents.scan_documents(result_docs(spark, tables_dir), query)


def truncate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty a copy of the collection in place; return it read again (no rows,
    all twelve columns)."""
    collection = _copy(spark, tables_dir, "truncate_documents")
    collection.truncate()
    return collection.read()


def upsert_truth_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge fresh truth from the send log into the collection, replacing
    matching truth documents and leaving downstream ones untouched; return the
    collection."""
    fresh = documents.truth_documents(truth.sender_truth(send_log(spark, tables_dir)))
    collection = _copy(spark, tables_dir, "upsert_truth_documents")
    collection.upsert_truth(fresh)
    return collection.read()


def latest_document_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the collection to the latest document per kind, window, device
    and category, written over the job's compacted collection; return it."""
    collection = DocumentCollection(spark, f"{job_dir(spark, 'latest_document_per_key')}/collection")
    collection.overwrite(documents.latest_per_key(result_docs(spark, tables_dir)))
    return collection.read()


def exception_causes_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each stored downstream sum departs from the truth, traced message by message in the run log."""
    return run_trace.traced_causes(result_docs(spark, tables_dir), run_log(spark, tables_dir))


def backfill_downstream_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace wrong and missing downstream documents of the collection by
    sums from the run log; truth documents are not rewritten."""
    collection = _copy(spark, tables_dir, "backfill_downstream_documents")
    collection.replace_kind("downstream", run_trace.repair_downstream(collection.read(), run_log(spark, tables_dir)))
    return collection.read()


def refresh_reconciliation_report(spark: SparkSession, tables_dir: str, since: datetime = SHIFT_END) -> DataFrame:
    """Bring the report over the documents written until ``since`` up to date
    with the later ones, and tell how the outcome of each window they touch changed."""
    docs = result_docs(spark, tables_dir)
    new = utc_instant("written_at", docs.schema["written_at"].dataType) > F.timestamp_millis(F.lit(int(since.timestamp() * 1000)))
    run = run_dir(spark, "refresh_reconciliation_report")
    collection, report = DocumentCollection(spark, f"{run}/collection").create(), StoredReport(spark, f"{run}/report")
    collection.insert(docs.where(~new))
    report.store(collection.read())
    write_id = collection.insert(docs.where(new))
    return report.refresh(collection.read(), collection.read_write(write_id))


def clean_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill a collection with one insert for each hour of writing, merge the small files
    that these leave, delete what was merged, and return the documents."""
    docs = result_docs(spark, tables_dir)
    collection = DocumentCollection(spark, f"{run_dir(spark, 'clean_collection')}/collection").create()
    hour = hour_of(F.unix_millis("written_at"))
    for row in docs.select(hour.alias("hour")).distinct().orderBy("hour").collect():
        collection.insert(docs.where(hour.eqNullSafe(row["hour"])))
    collection.clean()
    collection.remove_replaced(keep=timedelta(0))  # nobody else has read this collection yet
    return collection.read()


def _copy(spark: SparkSession, tables_dir: str, job: str) -> DocumentCollection:
    """A writable collection in a new folder of the job, loaded with the input documents."""
    collection = DocumentCollection(spark, f"{run_dir(spark, job)}/collection")
    collection.overwrite(result_docs(spark, tables_dir))
    return collection
