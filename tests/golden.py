"""A small hand-made send log covering the edge cases of window sums.

Times are offsets in milliseconds from 2017-02-21 10:00:00 UTC. The rows are
made up for the tests: an ordinary message, a second device with a zero sum,
the last millisecond of a window, an instant exactly on a boundary, a resend
in a later window, a second category, a late message and its resend.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

BASE_MS = 1487671200000

# id, di, dt, c, m1, m2, st, pattern
GOLDEN_LOG = [
    ("a-0", "a", 1000, "cat-1", 10, 1.5, 1000, ""),
    ("b-0", "b", 2000, "cat-1", 0, 0.5, 2000, ""),
    ("a-1", "a", 4999, "cat-1", 20, 2.25, 4999, ""),
    ("a-2", "a", 5000, "cat-1", 30, 4.0, 5000, ""),
    ("a-0", "a", 1000, "cat-1", 10, 1.5, 6000, "re"),
    ("a-3", "a", 21000, "cat-2", 5, 8.0, 21000, ""),
    ("a-4", "a", 31000, "cat-2", 6, 16.0, 31000, ""),
    ("a-5", "a", -118000, "cat-1", 7, 32.0, 32000, "late"),
    ("a-5", "a", -118000, "cat-1", 7, 32.0, 33000, "re"),
]

SEND_LOG_DDL = "id string, di string, dt long, c string, m1 long, m2 double, st long, pattern string"
HUB_DDL = "seq_no long, partition_id int, enqueued_at timestamp, conn_device string, body string"

# Expected deduplicated window sums: window end (offset), device, category, sm1, sm2, nbevents.
GOLDEN_SUMS = [
    (-115000, "a", "cat-1", 7, 32.0, 1),
    (5000, "a", "cat-1", 30, 3.75, 2),
    (5000, "b", "cat-1", 0, 0.5, 1),
    (10000, "a", "cat-1", 30, 4.0, 1),
    (25000, "a", "cat-2", 5, 8.0, 1),
    (35000, "a", "cat-2", 6, 16.0, 1),
]


def log_rows(rows=GOLDEN_LOG):
    return [(i, di, dt + BASE_MS, c, m1, m2, st + BASE_MS, p) for i, di, dt, c, m1, m2, st, p in rows]


def ts(offset_ms: int) -> datetime:
    return datetime.fromtimestamp((BASE_MS + offset_ms) / 1000, tz=timezone.utc).replace(tzinfo=None)


def body(i, di, dt, c, m1, m2) -> str:
    return json.dumps({"id": i, "di": di, "dt": str(dt), "c": c, "m1": m1, "m2": m2})


def hub_rows(rows=GOLDEN_LOG, first_seq: int = 0):
    """The log's transmissions as hub rows, arriving at their send time."""
    out = []
    for n, (i, di, dt, c, m1, m2, st, _) in enumerate(rows):
        out.append((first_seq + n, 0, datetime.fromtimestamp((BASE_MS + st) / 1000, tz=timezone.utc),
                    di, body(i, di, BASE_MS + dt, c, m1, m2)))
    return out


def send_log(spark, rows=GOLDEN_LOG):
    return spark.createDataFrame(log_rows(rows), SEND_LOG_DDL)


def hub(spark, rows=GOLDEN_LOG):
    return spark.createDataFrame(hub_rows(rows), HUB_DDL)
