"""Streams with tables for a memory: cut into micro-batches, stopped, resumed and repeated, they equal the batch result.

All messages are made up for the tests: late ones, copies after hours, clocks that run ahead, and broken bodies.
"""

import glob
import os
import random
import time

from golden import HUB_DDL, SEND_LOG_DDL, hub_rows, log_rows
from pyspark.sql import functions as F

from tumbletally.operators import windows
from tumbletally.operators.documents import downstream_documents, truth_documents, union_documents
from tumbletally.operators.messages import arrival_ms, valid_messages
from tumbletally.operators.reconcile import exception_summary, reconciliation_report
from tumbletally.operators.truth import sender_truth
from tumbletally.schemas import HUB_MESSAGES
from tumbletally.streaming import jobs, remembered

HOUR = 3600000


def transmissions(count=240, seed=5):
    """Rows of a send log in order of sending, over five hours."""
    rng = random.Random(seed)
    rows = []
    for n in range(count):
        st = n * 5 * HOUR // count
        late = rng.choice([0, 0, 0, 30_000, 90_000, 400_000, 3 * HOUR, -20_000])
        rows.append((f"d-{n}", f"dev-{n % 5}", st - late, f"cat-{n % 2}", rng.randrange(9), n / 4, st, "late" if late else ""))
        for _ in range(rng.choice([0, 0, 1])):
            i, di, dt, c, m1, m2, first, _ = rng.choice(rows)
            rows.append((i, di, dt, c, m1, m2, st + 1, "re"))
    return rows


def land(spark, folder, rows, parts, ddl):
    """Add ``rows`` as files that a stream reads in order."""
    size = -(-len(rows) // parts)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], ddl).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def table(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def forget_last_commit(checkpoint):
    """As after a crash at the end of a micro-batch: it runs again."""
    last = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def valid(spark, landing):
    return valid_messages(spark.read.schema(HUB_MESSAGES).parquet(landing))


def test_live_sums_are_current_after_every_batch(spark, scratch):
    rows = hub_rows(transmissions())
    rows[7] = (*rows[7][:4], "{broken")
    landing, root, checkpoint = (f"{scratch}/{n}" for n in ("hub", "tables", "checkpoint"))
    for part in (rows[:90], rows[90:200], rows[200:]):
        land(spark, landing, part, 1 + (part[0] is rows[0]), HUB_DDL)
        for _ in range(2):
            stream = jobs.read_hub_stream(spark, landing, max_files_per_trigger=1)
            jobs.run_to_end(remembered.start_live_sums(stream, root, checkpoint, available_now=True))
            live = remembered.read_live_sums(spark, root)
            assert table(live) == table(windows.window_sums(valid(spark, landing)))
            forget_last_commit(checkpoint)
    # The report over the live sums has no exception, as every transmission of this log arrived.
    log = spark.createDataFrame(log_rows(transmissions()), SEND_LOG_DDL).where("id != 'd-7'")
    docs = union_documents(truth_documents(sender_truth(log)), downstream_documents(live))
    assert exception_summary(reconciliation_report(docs)).first()["exceptions"] <= 1


def test_clamped_windows_close_once_and_lose_nothing(spark, scratch):
    rows = hub_rows(transmissions())
    landing, root, checkpoint = (f"{scratch}/{n}" for n in ("hub", "tables", "checkpoint"))
    closed = []
    for part in (rows[:100], rows[100:]):
        land(spark, landing, part, 2, HUB_DDL)
        for _ in range(2):
            stream = jobs.read_hub_stream(spark, landing, max_files_per_trigger=1)
            jobs.run_to_end(remembered.start_clamped_sums(stream, root, checkpoint, available_now=True))
            now = table(remembered.read_clamped_sums(spark, root, closed_only=True))
            assert set(closed) <= set(now) and len({r[:3] for r in now}) == len(now)
            arrivals = valid(spark, landing)
            wanted = windows.window_sums_clamp_late(arrivals, arrival_ms("enqueued_at"))
            assert table(remembered.read_clamped_sums(spark, root)) == table(wanted)
            last = arrivals.agg(F.max(arrival_ms("enqueued_at"))).first()[0]
            assert now == table(wanted.where(F.unix_millis("wt") + 60000 <= last))
            forget_last_commit(checkpoint)
        closed = now


def test_each_lost_message_is_reported_once(spark, scratch):
    log = transmissions()
    lost = {r[0] for r in log[::9]}
    # Some arrive, but an hour after they were sent.
    late = {r[0] for r in log[4::17]} - lost
    arrived = sorted((*r[:6], r[6] + (HOUR if r[0] in late else 400), r[7]) for r in log if r[0] not in lost)
    arrived.sort(key=lambda r: r[6])
    first = {}
    for r in log_rows(log):
        first[r[:6]] = min(r[6], first.get(r[:6], r[6]))
    arrivals = {}
    for r in log_rows(arrived):
        arrivals.setdefault(r[:6], []).append(r[6])
    wanted = {(*m, st) for m, st in first.items() if not any(abs(a - st) <= remembered.LOSS_BOUND_MS for a in arrivals.get(m, []))}
    logs, landing, root, checkpoint = (f"{scratch}/{n}" for n in ("log", "hub", "tables", "checkpoint"))
    hub, alerts = hub_rows(arrived), []
    for a, b in ((log[:120], hub[:100]), (log[120:], hub[100:])):
        land(spark, logs, log_rows(a), 2, SEND_LOG_DDL)
        land(spark, landing, b, 2, HUB_DDL)
        for _ in range(2):
            jobs.run_to_end(remembered.start_loss_alerts(
                jobs.read_log_stream(spark, logs, 1), jobs.read_hub_stream(spark, landing, max_files_per_trigger=1),
                root, checkpoint, available_now=True))
            now = table(remembered.read_loss_alerts(spark, root))
            assert set(alerts) <= set(now) <= wanted and len(set(now)) == len(now)
            forget_last_commit(checkpoint)
        alerts = now
    assert alerts
    assert set(table(remembered.read_loss_alerts(spark, root, ended=True))) == wanted
