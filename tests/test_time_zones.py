"""Results do not depend on the session time zone."""

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tumbletally.plans import documents, hub, sender


def _instants(df):
    cols = [F.unix_micros(c).alias(c) if dict(df.dtypes)[c] == "timestamp" else F.col(c) for c in df.columns]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("job", [hub.window_sums_clamp_late, hub.arrival_time_window_sums,
                                 sender.events_window_sums, sender.sender_truth_documents,
                                 documents.reconciliation_report])
def test_same_results_in_any_session_zone(spark, job):
    folder = data_dir("sf0.001")
    utc = _instants(job(spark, folder))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = _instants(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
