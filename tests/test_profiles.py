"""Profiles checked against brute-force computations on rows built here."""

import bisect
import random
from datetime import datetime, timedelta, timezone

import numpy as np
from conftest import data_dir
from golden import GOLDEN_LOG, HUB_DDL, body, hub, send_log
from pyspark.sql import functions as F

from tumbletally.operators import profiles
from tumbletally.operators.messages import valid_messages

T0 = datetime(2026, 3, 2, 8, 0, tzinfo=timezone.utc)


def _random_hub(n=3000, seed=7):
    """Made-up hub rows: a busy device, repeated rows, ties in arrival time and late device times."""
    rnd = random.Random(seed)
    rows = []
    for s in range(n):
        di = "busy" if rnd.random() < 0.4 else f"d{rnd.randrange(8)}"
        arrival = T0 + timedelta(milliseconds=rnd.randrange(0, 600000))
        late = rnd.random() < 0.05
        dt = int(arrival.timestamp() * 1000) - (rnd.randrange(120000, 420000) if late else rnd.randrange(0, 50))
        row = (s, rnd.randrange(4), arrival, di, body(f"{di}-{s}", di, dt, "cat-1", 1, 1.0))
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(row)
    return rows


def test_event_time_lateness_matches_a_sequential_scan(spark):
    rows = _random_hub()
    got = {r["di"]: (r["messages"], r["behind"], r["max_lateness_ms"])
           for r in profiles.event_time_lateness(valid_messages(spark.createDataFrame(rows, HUB_DDL)), 5).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[1], r[0]))
    front, expected = None, {}
    for _, _, _, di, b in ordered:
        dt = int(b.split('"dt": "')[1].split('"')[0])
        lateness = max(0, front - dt) if front is not None else 0
        m, k, mx = expected.get(di, (0, 0, 0))
        expected[di] = (m + 1, k + (lateness > 0), max(mx, lateness))
        front = dt if front is None else max(front, dt)
    assert got == expected


def test_delay_quantiles_lie_within_the_rank_error(spark):
    rows = _random_hub()
    messages = valid_messages(spark.createDataFrame(rows, HUB_DDL), keep=["enqueued_at"])
    from pyspark.sql import functions as F
    got = profiles.arrival_delay_quantiles(messages.withColumn("_arrival_us", F.unix_micros("enqueued_at")))
    delays = {}
    for r in messages.select("di", "dt", F.unix_micros("enqueued_at").alias("us")).collect():
        delays.setdefault(r["di"], []).append((r["us"] / 1000 - r["dt"]) / 1000)
    for r in got.collect():
        d = np.sort(np.array(delays[r["di"]]))
        n = len(d)
        assert r["n"] == n and r["max_delay_s"] == d[-1]
        for q, value in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            ranks = np.nonzero(np.isclose(d, value, rtol=0, atol=1e-9))[0] + 1
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_lost_and_unlogged_messages(spark):
    log = send_log(spark)
    # The hub misses a-3 and carries a made-up message the log does not know.
    arrived = [r for r in GOLDEN_LOG if r[0] != "a-3"] + [("z-1", "z", 0, "cat-9", 1, 1.0, 0, "")]
    messages = valid_messages(hub(spark, arrived), keep=[])
    assert [r["id"] for r in profiles.lost_messages(log, messages).collect()] == ["a-3"]
    unlogged = profiles.unlogged_messages(log, messages).collect()
    assert [(r["id"], r["copies"]) for r in unlogged] == [("z-1", 1)]


def test_partition_load(spark):
    rows = _random_hub(500)
    got = {r["partition_id"]: (r["hub_rows"], r["devices"], r["top_device_rows"])
           for r in profiles.partition_load(spark.createDataFrame(rows, HUB_DDL)).collect()}
    assert sum(v[0] for v in got.values()) == len(rows)
    for p, (n, devices, top) in got.items():
        part = [r[3] for r in rows if r[1] == p]
        assert (n, devices, top) == (len(part), len(set(part)), max(part.count(d) for d in set(part)))


def test_delay_quantiles_on_the_hub_table(spark):
    from compare import duck_query
    from conftest import data_dir

    from tumbletally.plans import hub as hub_jobs
    from tumbletally.plans import reference_sql as R
    folder = data_dir("sf0.01")
    delays = duck_query(folder, R.HUB_VALID_MESSAGES.replace(
        "SELECT seq_no, partition_id, enqueued_at, conn_device, id, di, dt, c, m1, m2,\n       make_timestamp(dt * 1000) AS event_time FROM hub_valid",
        "SELECT di, (epoch_us(enqueued_at) / 1000 - dt) / 1000 AS delay FROM hub_valid"))
    exact = {d: np.sort(g["delay"].to_numpy()) for d, g in delays.groupby("di")}
    for r in hub_jobs.arrival_delay_quantiles(spark, folder).collect():
        d = exact[r["di"]]
        n = len(d)
        assert r["n"] == n and abs(r["max_delay_s"] - d[-1]) < 1e-9
        for q, value in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            ranks = np.nonzero(np.isclose(d, value, rtol=0, atol=1e-6))[0] + 1
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r["di"], q)


def test_delay_history_answers_for_spans_within_its_error(spark):
    from tumbletally.plans.common import hub_valid
    from tumbletally.plans.hub import delay_history

    folder, hour = data_dir("sf0.01"), 3600000
    rows = hub_valid(spark, folder, keep=["enqueued_at"]).select(F.expr("unix_millis(enqueued_at) as at"), "dt").toPandas()
    rows = rows[(rows["at"] // hour) % 5 != 3]  # an hour without messages
    made = spark.createDataFrame(rows).selectExpr("timestamp_millis(at) as enqueued_at", "at - dt as delay")
    own = profiles.delays_by_span(profiles.hourly_delays(made, F.col("delay"))).toPandas()
    whole = delay_history(spark, folder).toPandas()
    assert len(own) == (rows["at"] // hour).nunique() and whole["n"].sum() > own["n"].sum()
    for r in own.itertuples():
        h = int(r.hour_start.timestamp()) * 1000 // hour
        span = sorted((rows["at"] - rows["dt"])[(rows["at"] // hour).between(h - 2, h)])
        assert (r.n, r.span_n, r.max_ms) == ((rows["at"] // hour == h).sum(), len(span), span[-1])
        for q, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            low, high = bisect.bisect_left(span, value), bisect.bisect_right(span, value)
            assert low < high and low - 0.01 * len(span) - 1 <= q * len(span) <= high + 0.01 * len(span) + 1
