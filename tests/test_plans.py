"""Physical plans keep the properties that matter at scale.

Scans read only the needed columns; every shuffle of an aggregation is fed by
a partial aggregation, so a hot key is collapsed in each map task first; no
plan pairs all rows (cartesian or nested-loop joins of the data); raw-row
comparisons are aggregations rather than full outer joins.
"""

import re

import pytest
from conftest import data_dir

from tumbletally.operators import reconcile, windows
from tumbletally.plans import documents, hub, reconciliation, sender
from tumbletally.plans.common import hub_valid


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_sums_aggregate_partially_before_each_shuffle(spark):
    text = plan(windows.window_sums(hub_valid(spark, data_dir("sf0.001"), keep=[])))
    lines = [line.strip(" +-:") for line in text.splitlines()]
    exchanges = [i for i, line in enumerate(lines) if line.startswith("Exchange") and "ENSURE_REQUIREMENTS" in line]
    assert len(exchanges) == 2
    for i in exchanges:
        assert lines[i + 1].startswith("HashAggregate"), lines[i + 1]


def test_scans_read_only_needed_columns(spark):
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", spark_explain(hub.partition_load(spark, data_dir("sf0.001"))))
    assert schemas and all("body" not in s for s in schemas)
    log_only = spark_explain(sender.lateness_profile(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<di:string,dt:bigint,st:bigint,pattern:string>" in log_only


@pytest.mark.parametrize("job", [
    reconciliation.end_to_end_reconciliation, reconciliation.late_policy_comparison,
    sender.events_reconciliation_counts, sender.simulated_run_check,
])
def test_raw_row_comparisons_use_no_outer_join(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    assert "FullOuter" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize("job", [
    hub.batch_window_sums, hub.window_sums_clamp_late, hub.event_time_lateness, hub.arrival_delay_quantiles,
    reconciliation.lost_messages, reconciliation.unlogged_messages, reconciliation.exception_causes,
    documents.reconciliation_report, documents.reconciliation_full_join, documents.latest_document_per_key,
    documents.duplicate_document_keys, documents.device_documents, sender.inject_disorder,
])
def test_no_plan_pairs_all_rows(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_policy_scores_share_one_distinct_aggregation(spark):
    log = sender.events_disorder_send_log(spark, data_dir("sf0.001"))
    from pyspark.sql import functions as F
    text = plan(reconcile.score_policies(log, log, F.col("st")))
    assert text.count("Generate explode") >= 2
    assert "Join" not in text


def spark_explain(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
