"""Jobs that set the sender's log against the hub messages.

Every function takes the session and the folder holding the tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tumbletally.operators import profiles, reconcile, truth, windows
from tumbletally.operators.documents import downstream_documents, truth_documents, union_documents
from tumbletally.operators.messages import arrival_ms
from tumbletally.plans.common import hub_valid, result_docs, send_log
from tumbletally.session import job_dir
from tumbletally.sources.collection import DocumentCollection


def lost_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged transmissions whose payload never reached the hub in a readable message."""
    return profiles.lost_messages(send_log(spark, tables_dir), hub_valid(spark, tables_dir, keep=[]))


def unlogged_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable hub payloads that no send log records, with their copies."""
    return profiles.unlogged_messages(send_log(spark, tables_dir), hub_valid(spark, tables_dir, keep=[]))


def end_to_end_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send-log truth against window sums rebuilt from the hub, for every window on either side."""
    return reconcile.end_to_end(send_log(spark, tables_dir), hub_valid(spark, tables_dir, keep=[]))


def end_to_end_exception_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows of the end-to-end comparison counted by outcome."""
    return reconcile.status_counts(end_to_end_reconciliation(spark, tables_dir))


def late_policy_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five late-data and dedup policies for the hub window sums scored against
    the sender's device-time truth."""
    messages = hub_valid(spark, tables_dir, keep=["enqueued_at"])
    return reconcile.score_policies(send_log(spark, tables_dir), messages,
                                   arrival_ms("enqueued_at"))


def build_result_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole collection of a run: sender truth from the send log and
    downstream window sums from the hub, each kind in its own folder,
    replacing the previous run; read the kinds back as one collection (the
    documents without their write time)."""
    truth_docs = truth_documents(truth.sender_truth(send_log(spark, tables_dir)))
    down_docs = downstream_documents(windows.window_sums(hub_valid(spark, tables_dir, keep=[])))
    collection = DocumentCollection(spark, f"{job_dir(spark, 'build_result_collection')}/collection")
    collection.overwrite(union_documents(truth_docs, down_docs))
    return collection.read().drop("written_at")


def exception_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explain each disagreeing window, both of the stored report (from the
    documents' sums) and of the send log against the hub (from the payloads):
    late drop, lost message, counted repeat, boundary rule or other."""
    stored = reconcile.explain_report(result_docs(spark, tables_dir))
    flow = reconcile.explain_end_to_end(send_log(spark, tables_dir), hub_valid(spark, tables_dir, keep=[]))
    return stored.unionByName(flow).select(*reconcile.CAUSE_COLUMNS)
