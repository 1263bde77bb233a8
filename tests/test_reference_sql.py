"""Every job with a reference statement returns the same rows as DuckDB does."""

import pytest
from compare import assert_same_rows, duck_query
from conftest import data_dir

from tumbletally.plans import documents, hub, reconciliation, sender, streams
from tumbletally.plans import reference_sql as R

CASES = {
    "batch_window_sums": (hub.batch_window_sums, R.HUB_WINDOW_SUMS),
    "window_sums_without_dedup": (hub.window_sums_without_dedup, R.HUB_WINDOW_SUMS_WITHOUT_DEDUP),
    "window_sums_drop_late": (hub.window_sums_drop_late, R.HUB_WINDOW_SUMS_DROP_LATE),
    "window_sums_clamp_late": (hub.window_sums_clamp_late, R.HUB_WINDOW_SUMS_CLAMP_LATE),
    "window_sums_right_closed": (hub.window_sums_right_closed, R.HUB_WINDOW_SUMS_RIGHT_CLOSED),
    "hourly_device_sums": (hub.hourly_device_sums, R.HUB_HOURLY_SUMS),
    "arrival_time_window_sums": (hub.arrival_time_window_sums, R.HUB_ARRIVAL_WINDOW_SUMS),
    "late_message_windows": (hub.late_message_windows, R.HUB_LATE_MESSAGE_WINDOWS),
    "device_message_summary": (hub.device_message_summary, R.HUB_DEVICE_SUMMARY),
    "partition_load": (hub.partition_load, R.HUB_PARTITION_LOAD),
    "conn_device_mismatch": (hub.conn_device_mismatch, R.HUB_CONN_DEVICE_MISMATCH),
    "message_copy_counts": (hub.message_copy_counts, R.HUB_MESSAGE_COPIES),
    "payload_conflicts": (hub.payload_conflicts, R.HUB_PAYLOAD_CONFLICTS),
    "event_time_lateness": (hub.event_time_lateness, R.HUB_EVENT_TIME_LATENESS),
    "quarantine_bad_messages": (hub.quarantine_bad_messages, R.HUB_QUARANTINE),
    "device_sequence_gaps": (hub.device_sequence_gaps, R.HUB_SEQUENCE_GAPS),
    "device_outages": (hub.device_outages, R.HUB_OUTAGES),
    "exception_causes_fixed": (documents.exception_causes_fixed, R.DOCS_TRACED_CAUSES),
    "arrival_lag": (sender.arrival_lag, R.SEND_LOG_ARRIVAL_LAG),
    "lateness_profile": (sender.lateness_profile, R.SEND_LOG_LATENESS_PROFILE),
    "sender_truth_documents": (sender.sender_truth_documents, R.SENDER_TRUTH),
    "inject_disorder": (sender.inject_disorder, R.READINGS_SEND_LOG),
    "simulated_run_check": (sender.simulated_run_check, R.READINGS_RUN_CHECK),
    "events_disorder_send_log": (sender.events_disorder_send_log, R.EVENTS_SEND_LOG),
    "events_window_sums": (sender.events_window_sums, R.EVENTS_WINDOW_SUMS),
    "events_reconciliation_counts": (sender.events_reconciliation_counts, R.EVENTS_POLICY_SCORES),
    "lost_messages": (reconciliation.lost_messages, R.SEND_LOG_LOST),
    "unlogged_messages": (reconciliation.unlogged_messages, R.HUB_UNLOGGED),
    "end_to_end_reconciliation": (reconciliation.end_to_end_reconciliation, R.END_TO_END_RECONCILIATION),
    "end_to_end_exception_summary": (reconciliation.end_to_end_exception_summary, R.END_TO_END_STATUS_COUNTS),
    "late_policy_comparison": (reconciliation.late_policy_comparison, R.HUB_POLICY_SCORES),
    "reconciliation_report": (documents.reconciliation_report, R.DOCS_REPORT),
    "exception_summary": (documents.exception_summary, R.DOCS_EXCEPTION_SUMMARY),
    "exception_list": (documents.exception_list, R.DOCS_EXCEPTION_LIST),
    "exceptions_by_device": (documents.exceptions_by_device, R.DOCS_EXCEPTIONS_BY_DEVICE),
    "m2_exceptions": (documents.m2_exceptions, R.DOCS_M2_EXCEPTIONS),
    "reconciliation_full_join": (documents.reconciliation_full_join, R.DOCS_FULL_JOIN),
    "truth_basis_shift": (documents.truth_basis_shift, R.DOCS_TRUTH_BASIS_SHIFT),
    "duplicate_document_keys": (documents.duplicate_document_keys, R.DOCS_DUPLICATE_KEYS),
    "latest_document_per_key": (documents.latest_document_per_key, R.DOCS_LATEST_PER_KEY),
    "device_documents": (documents.device_documents, R.DOCS_OF_FIRST_DEVICE),
    "stream_dedup_messages": (streams.stream_dedup_messages, R.HUB_DISTINCT_PAYLOADS),
    "stream_exception_report": (streams.stream_exception_report, R.LIVE_RECONCILIATION),
    "stream_close": (streams.stream_close, R.HUB_LAST_WINDOW_SUMS),
    "live_window_sums": (streams.live_window_sums, R.HUB_WINDOW_SUMS),
    "stream_window_sums_clamp_late": (streams.stream_window_sums_clamp_late, R.HUB_WINDOW_SUMS_CLAMP_LATE),
    "stream_lost_messages": (streams.stream_lost_messages, R.SEND_LOG_LOST_IN_TIME),
    "refresh_reconciliation_report": (documents.refresh_reconciliation_report, R.DOCS_CHANGED_OUTCOMES),
    "clean_collection": (documents.clean_collection, R.ALL_DOCS),
    "follow_up_refused_messages": (sender.follow_up_refused_messages, R.RUN_LOG_REFUSED),
    "ingest_hub_messages": (streams.ingest_hub_messages, R.HUB_VALID_MESSAGES),
}

# The dirty copy exercises every odd row; sf0.001 is a clean run; sf0.01 adds
# the boundary and late-resend cases that only appear at that size.
LARGER = {"device_outages", "exception_causes_fixed", "batch_window_sums", "events_window_sums", "events_reconciliation_counts", "late_policy_comparison",
          "end_to_end_reconciliation", "event_time_lateness", "reconciliation_report", "window_sums_right_closed"}
PARAMS = ([(name, "odd") for name in CASES] + [(name, "sf0.001") for name in CASES]
          + [(name, "sf0.01") for name in sorted(LARGER)])


@pytest.mark.parametrize("name,tables", PARAMS)
def test_job_matches_reference_sql(spark, name, tables):
    job, sql = CASES[name]
    folder = data_dir(tables)
    assert_same_rows(job(spark, folder).toPandas(), duck_query(folder, sql))


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_upsert_matches_reference_sql_apart_from_fresh_ids(spark, tables):
    from tumbletally.plans import documents as document_jobs
    folder = data_dir(tables)
    merged = document_jobs.upsert_truth_documents(spark, folder).drop("doc_id", "written_at")
    assert_same_rows(merged.toPandas(), duck_query(folder, R.DOCS_UPSERT_TRUTH))
