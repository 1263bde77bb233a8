"""Known figures of the send log built from the shared event table."""

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tumbletally.plans import sender

# Scale, log rows, late rows, resends, late and resent, E1 rows, total sm1, largest nbevents.
FIGURES = [
    ("sf0.001", 1053, 10, 53, 1, 779, 48876, 4),
    ("sf0.01", 10527, 100, 527, 6, 2113, 498223, 15),
    ("sf0.1", 105263, 1000, 5263, 53, 2522, 4928458, 70),
]


@pytest.mark.parametrize("tables,rows,late,resends,late_resent,windows,total_m1,largest", FIGURES)
def test_send_log_and_window_sums(spark, tables, rows, late, resends, late_resent, windows, total_m1, largest):
    folder = data_dir(tables)
    log = sender.events_disorder_send_log(spark, folder)
    counts = {r["pattern"]: r["n"] for r in log.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sum(counts.values()) == rows and counts["late"] == late and counts["re"] == resends
    late_ids = log.where(F.col("pattern") == "late").select("id")
    assert log.where(F.col("pattern") == "re").join(late_ids, "id", "left_semi").count() == late_resent
    sums = sender.events_window_sums(spark, folder)
    row = sums.agg(F.count(F.lit(1)).alias("n"), F.sum("sm1").alias("m1"), F.max("nbevents").alias("top")).first()
    assert (row["n"], row["m1"], row["top"]) == (windows, total_m1, largest)


def test_policy_scores_at_sf0_01(spark):
    got = {r["policy"]: (r["exceptions"], r["missing"], r["only_downstream"])
           for r in sender.events_reconciliation_counts(spark, data_dir("sf0.01")).collect()}
    assert got == {"accept": (0, 0, 0), "no_dedup": (478, 0, 0), "drop_60s": (100, 52, 0),
                   "clamp_60s": (185, 50, 11), "right_closed": (2, 0, 0)}
