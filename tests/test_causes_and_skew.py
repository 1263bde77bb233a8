"""Jobs without reference SQL, checked by hand-built cases or brute force, and
results under heavy skew."""

from collections import Counter
from datetime import datetime

import pandas as pd
from compare import duck_query
from conftest import data_dir
from golden import BASE_MS, GOLDEN_LOG, hub, send_log
from pyspark.sql import functions as F

from tumbletally.operators import reconcile, windows
from tumbletally.operators.messages import valid_messages
from tumbletally.plans import reconciliation
from tumbletally.plans import reference_sql as R
from tumbletally.schemas import RESULT_DOCS


def test_end_to_end_causes_from_payloads(spark):
    # Made-up flow: a-3 never arrives, a-4 is logged twice as an original,
    # and z-1 arrives without being logged.
    logged = GOLDEN_LOG + [("a-4", "a", 31000, "cat-2", 6, 16.0, 31500, "")]
    arrived = [r for r in GOLDEN_LOG if r[0] != "a-3"] + [("z-1", "z", 0, "cat-9", 1, 1.0, 0, "")]
    causes = reconcile.explain_end_to_end(send_log(spark, logged), valid_messages(hub(spark, arrived), keep=[]))
    got = {(int(r["window_time"].timestamp() * 1000) - BASE_MS, r["device_id"]): (r["cause"], r["delta"])
           for r in causes.collect()}
    assert got == {(25000, "a"): ("lost message", None), (35000, "a"): ("counted repeat", 6),
                   (5000, "z"): ("other", None)}


def doc(doc_id, wt, dev=None, send=None, down=None):
    dev_m1 = dev
    send_m1 = send
    down_m1, n = down if down else (None, None)
    return (doc_id, wt, "d", "cat-1", dev_m1, None if dev is None else 1.0, send_m1,
            None if send is None else 1.0, down_m1, None if down is None else 1.0, n, datetime(2026, 3, 2, 9))


def test_report_causes_from_sums(spark):
    # Made-up documents: a boundary message counted one window early (05 and
    # 10), a window with late messages missing downstream (20), a plain loss
    # (30) and a repeat counted twice (40).
    docs = [
        doc("1", "2026-03-02 08:00:05", dev=10, send=10), doc("2", "2026-03-02T08:00:05Z", down=(13, 2)),
        doc("3", "2026-03-02 08:00:10", dev=7, send=7), doc("4", "2026-03-02T08:00:10Z", down=(4, 1)),
        doc("5", "2026-03-02 08:00:20", dev=9, send=2),
        doc("6", "2026-03-02 08:00:30", dev=5, send=5), doc("7", "2026-03-02T08:00:30Z", down=(2, 1)),
        doc("8", "2026-03-02 08:00:40", dev=5, send=5), doc("9", "2026-03-02T08:00:40Z", down=(10, 2)),
    ]
    causes = reconcile.explain_report(spark.createDataFrame(docs, RESULT_DOCS))
    got = {r["window_time"].strftime("%S"): r["cause"] for r in causes.collect()}
    assert got == {"05": "boundary rule", "10": "boundary rule", "20": "late drop", "30": "lost message",
                   "40": "counted repeat"}


def test_exception_causes_cover_every_disagreeing_window(spark):
    folder = data_dir("sf0.01")
    causes = reconciliation.exception_causes(spark, folder).toPandas()
    flow = duck_query(folder, R.END_TO_END_RECONCILIATION)
    disagreeing = flow[flow["status"] != "match"]
    assert (causes["source"] == "end_to_end").sum() == len(disagreeing)
    report = duck_query(folder, R.DOCS_EXCEPTION_LIST)
    assert (causes["source"] == "collection").sum() == len(report)
    assert set(causes["cause"]) <= {"late drop", "lost message", "counted repeat", "boundary rule", "other"}


def test_build_result_collection_holds_both_truths_and_downstream(spark):
    folder = data_dir("odd")
    docs = reconciliation.build_result_collection(spark, folder).toPandas()
    assert docs["doc_id"].is_unique
    truth = duck_query(folder, R.SENDER_TRUTH)
    down = duck_query(folder, R.HUB_WINDOW_SUMS)
    dev = docs[docs["sm1_inject_devicetime"].notna()]
    send = docs[docs["sm1_inject_sendtime"].notna()]
    ds = docs[docs["sm1"].notna()]
    assert len(dev) == (truth["basis"] == "devicetime").sum() and len(send) == (truth["basis"] == "sendtime").sum()
    assert len(ds) == len(down) and len(docs) == len(dev) + len(send) + len(ds)
    assert set(zip(dev["wt"], dev["di"], dev["c"], dev["sm1_inject_devicetime"])) == {
        (w, d, c, m) for b, w, d, c, m in zip(truth["basis"], truth["wt"], truth["di"], truth["c"], truth["sm1"])
        if b == "devicetime"}
    expected_down = {(w.strftime("%Y-%m-%dT%H:%M:%SZ"), d, c, m, n)
                     for w, d, c, m, n in zip(down["wt"], down["di"], down["c"], down["sm1"], down["nbevents"])}
    assert set(zip(ds["wt"], ds["di"], ds["c"], ds["sm1"], ds["nbevents"])) == expected_down


def test_window_sums_under_heavy_skew(spark):
    # Made-up skewed input: one payload repeated 20,000 times and one device
    # sending most of the other rows.
    rows = [("hot-0", "hot", BASE_MS, "cat-1", 3, 0.5, BASE_MS, "")] * 20000
    rows += [(f"hot-{n}", "hot", BASE_MS + n * 7, "cat-1", n % 10, 0.25, BASE_MS + n * 7, "") for n in range(1, 6000)]
    rows += [(f"cold-{n}", f"c{n % 5}", BASE_MS + n * 11, "cat-2", 1, 1.0, BASE_MS + n * 11, "") for n in range(2000)]
    log = spark.createDataFrame(rows, "id string, di string, dt long, c string, m1 long, m2 double, st long, "
                                      "pattern string").repartition(8)
    got = {(int(r["wt"].timestamp() * 1000), r["di"], r["c"]): (r["sm1"], r["nbevents"])
           for r in windows.window_sums(log).collect()}
    expected = Counter()
    counts = Counter()
    for i, di, dt, c, m1, m2, st, p in set(rows):
        key = (dt - dt % 5000 + 5000, di, c)
        expected[key] += m1
        counts[key] += 1
    assert got == {k: (expected[k], counts[k]) for k in expected}
    copies = {r["id"]: r["copies"] for r in windows.dedup_messages(log).where(F.col("id") == "hot-0").collect()}
    assert copies == {"hot-0": 20000}


def test_lost_messages_with_a_hot_resend_group(spark):
    # Made-up log: one message resent 4,999 times that never arrives.
    rows = [("a-1", "a", 1, "cat-1", 1, 1.0, 1 + n, "re" if n else "") for n in range(5000)]
    rows += [("a-2", "a", 2, "cat-1", 2, 2.0, 2, "")]
    log = spark.createDataFrame(rows, "id string, di string, dt long, c string, m1 long, m2 double, st long, "
                                      "pattern string")
    arrived = valid_messages(hub(spark, [("a-2", "a", 2 - BASE_MS, "cat-1", 2, 2.0, 2 - BASE_MS, "")]), keep=[])
    from tumbletally.operators import profiles
    lost = profiles.lost_messages(log, arrived).toPandas()
    assert len(lost) == 5000 and set(lost["id"]) == {"a-1"}
    assert isinstance(lost, pd.DataFrame)
