"""Deduplicated window sums, truth sums and late-data policies on the golden log."""

from golden import BASE_MS, GOLDEN_LOG, GOLDEN_SUMS, send_log, ts
from pyspark.sql import functions as F

from tumbletally.functions.timecols import utc_text, window_end_ms
from tumbletally.operators import disorder, reconcile, truth, windows


def _sums(df):
    return sorted((int(r["wt"].timestamp() * 1000) - BASE_MS, r["di"], r["c"], r["sm1"], r["sm2"], r["nbevents"])
                  for r in df.collect())


def test_window_sums_deduplicate_and_label_by_window_end(spark):
    assert _sums(windows.window_sums(send_log(spark))) == sorted(GOLDEN_SUMS)


def test_device_time_truth_equals_the_deduplicated_sums(spark):
    got = truth.truth_by_device_time(send_log(spark)).collect()
    expected = {(utc_text_py(e), di, c, m1, m2) for e, di, c, m1, m2, _ in GOLDEN_SUMS}
    assert {(r["wt"], r["di"], r["c"], r["sm1"], r["sm2"]) for r in got} == expected


def test_send_time_truth_moves_the_late_message(spark):
    got = {(r["wt"], r["di"], r["c"]): r["sm1"] for r in truth.truth_by_send_time(send_log(spark)).collect()}
    assert got[(utc_text_py(35000), "a", "cat-1")] == 7
    assert (utc_text_py(-115000), "a", "cat-1") not in got


def test_both_truths_have_the_same_grand_totals(spark):
    sums = truth.sender_truth(send_log(spark)).groupBy("basis").agg(F.sum("sm1").alias("s"), F.sum("sm2").alias("t"))
    totals = {r["basis"]: (r["s"], r["t"]) for r in sums.collect()}
    assert totals["devicetime"] == totals["sendtime"] == (78, 64.25)


def test_adding_resends_or_repartitioning_never_changes_the_sums(spark):
    log = send_log(spark)
    more = disorder.inject_resends(log, F.col("m1") > 5, 777)
    assert _sums(windows.window_sums(more)) == sorted(GOLDEN_SUMS)
    assert _sums(windows.window_sums(log.repartition(7, "id"))) == sorted(GOLDEN_SUMS)


def test_one_id_with_two_payloads_counts_twice(spark):
    # Made-up restart case: the same id sent again with another measure.
    rows = GOLDEN_LOG + [("a-0", "a", 1000, "cat-1", 99, 1.5, 7000, "")]
    got = {(e, di, c): (m1, n) for e, di, c, m1, _, n in _sums(windows.window_sums(send_log(spark, rows)))}
    assert got[(5000, "a", "cat-1")] == (129, 3)


def test_right_closed_windows_move_only_boundary_instants(spark):
    got = {(e, di, c): m1 for e, di, c, m1, _, _ in _sums(windows.window_sums(send_log(spark), closed="right"))}
    assert got[(5000, "a", "cat-1")] == 60
    assert (10000, "a", "cat-1") not in got


def test_windows_are_aligned_to_the_epoch_for_any_length(spark):
    df = spark.createDataFrame([(0,), (6999,), (7000,), (-1,), (-7000,), (-7001,)], "ms long")
    got = [r[0] for r in df.select(window_end_ms("ms", 7000)).collect()]
    assert got == [7000, 7000, 14000, 0, 0, -7000]


def test_policy_scores_on_the_golden_log(spark):
    log = send_log(spark)
    scores = {r["policy"]: (r["exceptions"], r["missing"], r["only_downstream"])
              for r in reconcile.score_policies(log, log, F.col("st")).collect()}
    assert scores == {"accept": (0, 0, 0), "no_dedup": (2, 0, 0), "drop_60s": (1, 1, 0),
                      "clamp_60s": (1, 1, 1), "right_closed": (2, 1, 0)}


def test_drop_and_clamp_policies(spark):
    log = send_log(spark)
    dropped = _sums(windows.window_sums_drop_late(log, F.col("st")))
    assert all(e != -115000 for e, *_ in dropped) and len(dropped) == 5
    clamped = {(e, di, c): m1 for e, di, c, m1, _, _ in _sums(windows.window_sums_clamp_late(log, F.col("st")))}
    assert clamped[(-25000, "a", "cat-1")] == 7


def test_utc_text_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.range(1).select(utc_text(F.lit(BASE_MS + 5000))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2017-02-21 10:00:05"


def utc_text_py(offset_ms: int) -> str:
    return ts(offset_ms).strftime("%Y-%m-%d %H:%M:%S")


def test_late_policy_dispatch(spark):
    log = send_log(spark)
    assert _sums(windows.apply_late_policy(log)) == sorted(GOLDEN_SUMS)
    assert _sums(windows.apply_late_policy(log, "drop", F.col("st"))) == \
        _sums(windows.window_sums_drop_late(log, F.col("st")))
    assert _sums(windows.apply_late_policy(log, "clamp", F.col("st"))) == \
        _sums(windows.window_sums_clamp_late(log, F.col("st")))
    import pytest
    with pytest.raises(ValueError):
        windows.apply_late_policy(log, "drop")


def test_truth_is_summed_only_where_its_window_is(spark, capsys):
    """Sums made before rows are dealt to their window would hold nearly every row in memory."""
    log = spark.createDataFrame([("a", "d", 1000, "c", 1, 1.0, "", 7000)],
                                "id string, di string, dt long, c string, m1 long, m2 double, pattern string, st long")
    truth.truth_sums(log).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan[:plan.index("Exchange")] and "Aggregate" not in plan[plan.index("Exchange"):]
