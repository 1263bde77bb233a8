"""Send logs built from readings and from a generic event table."""

from conftest import data_dir
from pyspark.sql import functions as F

from tumbletally.operators import disorder, reconcile

READINGS_DDL = ("di string, msgid long, sendtime long, catr int, measure1 long, m2r double, "
                "r1 double, r2 double, r3 double")


def test_readings_follow_the_sender_rules(spark):
    # Made-up draws: readings 1 and 3 are late; readings 2 and 3 trigger resends
    # of readings floor(2 * 0.6) = 1 and floor(3 * 0.0) = 0.
    rows = [("d", 0, 1000, 1, 5, 0.5, 0.5, 0.5, 0.1),
            ("d", 1, 2000, 2, 6, 0.25, 0.005, 0.5, 0.1),
            ("d", 2, 3000, 3, 7, 0.0, 0.6, 0.01, 0.1),
            ("d", 3, 4000, 4, 8, 0.1, 0.0, 0.01, 0.1)]
    log = disorder.readings_to_send_log(spark.createDataFrame(rows, READINGS_DDL))
    got = sorted(tuple(r) for r in log.collect())
    assert got == sorted([
        ("d-0", "d", 1000, "cat-1", 5, 250.0, 1000, ""),
        ("d-1", "d", 2000 - 120000 - 150000, "cat-2", 6, 125.0, 2000, "late"),
        ("d-2", "d", 3000, "cat-3", 7, 0.0, 3000, ""),
        ("d-1", "d", 2000 - 120000 - 150000, "cat-2", 6, 125.0, 3000, "re"),
        ("d-3", "d", 4000 - 120000 - 3000, "cat-4", 8, 50.0, 4000, "late"),
        ("d-0", "d", 1000, "cat-1", 5, 250.0, 4000, "re"),
    ])


def test_resends_copy_earlier_originals_exactly(spark):
    readings = spark.read.parquet(f"{data_dir('sf0.01')}/readings.parquet")
    log = disorder.readings_to_send_log(readings)
    resends = log.where(F.col("pattern") == "re")
    originals = log.where(F.col("pattern") != "re")
    payload = ["id", "di", "dt", "c", "m1", "m2"]
    assert resends.join(originals, payload, "left_anti").count() == 0
    late = originals.where(F.col("pattern") == "late").select((F.col("st") - F.col("dt")).alias("lag"))
    lo, hi = late.agg(F.min("lag"), F.max("lag")).first()
    assert 120000 <= lo and hi < 420000
    checks = reconcile.per_device_check(log).collect()
    assert all(r["exceptions"] == 0 and r["only_downstream"] == 0 for r in checks)


def test_events_rules(spark):
    # Made-up events: one late, one resent, one whose k is not an integer and
    # one without a time.
    rows = [(7, "2024-01-01 00:00:10.0", 5, "view", 1.25, '{"k": 3}'),
            (22, "2024-01-01 00:00:20.0", 6, "click", 2.5, '{"k": 4}'),
            (8, "2024-01-01 00:00:30.0", 7, "view", 1.0, '{"k": "x"}'),
            (9, None, 7, "view", 1.0, '{"k": 1}')]
    events = spark.createDataFrame(rows, "event_id long, ts string, user_id long, event_type string, "
                                         "value double, props string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    got = sorted(tuple(r) for r in disorder.events_to_send_log(events).collect())
    st7, st22 = 1704067200000 + 2, 1704067200000 + 4
    assert got == sorted([
        ("dev-1-7", "dev-1", st7 - 120000 - 7 * 7919 % 300000, "view", 3, 1.25, st7, "late"),
        ("dev-2-22", "dev-2", st22, "click", 4, 2.5, st22, ""),
        ("dev-2-22", "dev-2", st22, "click", 4, 2.5, st22 + 1 + 22 * 104729 % 15000, "re"),
    ])


def test_events_send_log_sizes(spark):
    log = disorder.events_to_send_log(spark.read.parquet(f"{data_dir('sf0.01')}/events.parquet"))
    counts = {r["pattern"]: r["count"] for r in log.groupBy("pattern").count().collect()}
    assert counts == {"": 9900, "late": 100, "re": 527}


def test_table_to_messages(spark):
    # A made-up measurement table with its own column names.
    table = spark.createDataFrame([("d", 3, 1000, 2, 7, 0.5)],
                                  "dev string, n long, t long, cat int, a long, b double")
    row = disorder.table_to_messages(table, "dev", "n", "cat", "a", "b", "t", m2_scale=500).first()
    assert tuple(row) == ("d-3", "d", 1000, "cat-2", 7, 250.0, 1000, "")


def test_inject_late_moves_only_selected_rows(spark):
    # Made-up log of three on-time rows; the second is made 150 s late.
    log = spark.createDataFrame([(f"d-{n}", "d", 1000 * n, "cat-1", n, 1.0, 1000 * n, "") for n in range(3)],
                                "id string, di string, dt long, c string, m1 long, m2 double, st long, pattern string")
    late = disorder.inject_late(log, F.col("m1") == 1, 150000).orderBy("id").collect()
    assert [(r["dt"], r["pattern"]) for r in late] == [(0, ""), (1000 - 150000, "late"), (2000, "")]
    assert [r["lag_s"] for r in disorder.arrival_lag(disorder.inject_late(log, F.col("m1") == 1, 150000))
            .orderBy("id").collect()] == [0.0, 150.0, 0.0]


def test_events_rules_read_instant_and_wall_clock_times_alike(spark):
    # Made-up events; the same UTC times as wall-clock (NTZ) and as instants.
    rows = [(7, "2024-01-01 00:00:10.0", 5, "view", 1.25, '{"k": 3}'),
            (22, "2024-01-02 13:45:20.999", 6, "click", 2.5, '{"k": 4}')]
    base = spark.createDataFrame(rows, "event_id long, ts string, user_id long, event_type string, value double, "
                                       "props string")
    ntz = disorder.events_to_send_log(base.withColumn("ts", F.col("ts").cast("timestamp_ntz")))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        utc_text = F.concat(F.col("ts"), F.lit("Z"))
        instants = base.withColumn("ts", F.to_timestamp(utc_text, "yyyy-MM-dd HH:mm:ss.SSSX"))
        ltz = sorted(tuple(r) for r in disorder.events_to_send_log(instants).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ltz == sorted(tuple(r) for r in ntz.collect())
