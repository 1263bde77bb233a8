"""Streams that keep what they know in tables instead of in state bounded by a watermark.

Each job handles a micro-batch with batch operators over its messages and over
tables of what earlier batches brought (see :mod:`tumbletally.sources.batch_table`).
So a repeat is known however late it comes, nothing is dropped for being late,
and a stopped job goes on from its checkpoint without counting anything twice.

- ``start_live_sums``: a window shows with its first message and is corrected by later ones.
- ``start_clamped_sums``: windows close a minute after their end, and a later
  message counts in the window of its arrival minus that minute.
- ``start_loss_alerts``: logged messages that did not reach the hub in time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tumbletally.operators.messages import arrival_ms
from tumbletally.operators.windows import LATE_TOLERANCE_MS, sum_windows
from tumbletally.schemas import PAYLOAD
from tumbletally.sources.batch_table import BatchTable, hours_between, hours_in
from tumbletally.streaming.jobs import valid_stream

MESSAGE = "id string, di string, dt long, c string, m1 long, m2 double"
SUMS = "wt timestamp, di string, c string, sm1 long, sm2 double, nbevents long"
SUM_COLUMNS = ["wt", "di", "c", "sm1", "sm2", "nbevents"]
LOSS_BOUND_MS = 1800000


def _start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def first_copies(rows: DataFrame, at: Column | str) -> DataFrame:
    """Each distinct message of ``rows`` with ``first``, its earliest time, and ``last``, its latest."""
    return rows.groupBy(*PAYLOAD).agg(F.min(at).alias("first"), F.max(at).alias("last"))


def not_seen_before(copies: DataFrame, seen: BatchTable, batch: int) -> DataFrame:
    """Messages that no earlier batch brought, added to ``seen``.

    Copies of a message have the same device time, so only the hours of this
    batch are looked up.
    """
    earlier = seen.read(hours_in(copies, "dt"), before=batch)
    return seen.put(copies.join(earlier, PAYLOAD, "left_anti"), batch)


def seen_messages(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root}/seen", f"{MESSAGE}, first long", "dt")


def _wt_ms() -> Column:
    return F.unix_millis("wt") - 1


def _add_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy("wt", "di", "c").agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS[3:]])


# --- window sums that show at once


def _live_table(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root}/sums", SUMS, _wt_ms())


def _newest(rows: DataFrame) -> DataFrame:
    """The row of each window that the latest batch stored."""
    newest = rows.groupBy("wt", "di", "c").agg(F.max(F.struct("batch", *SUM_COLUMNS[3:])).alias("row"))
    return newest.select("wt", "di", "c", *[F.col("row")[c].alias(c) for c in SUM_COLUMNS[3:]])


def read_live_sums(spark: SparkSession, root: str) -> DataFrame:
    """One row for each window with a message so far: ``wt, di, c, sm1, sm2, nbevents``."""
    return _newest(_live_table(spark, root).read())


def start_live_sums(hub: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the sums of all windows current, to be read with :func:`read_live_sums` at any time.

    A micro-batch stores a new row for each window that it changes, in place
    of the window's earlier one. Every distinct message counts once, however
    late it or its copies arrive.
    """
    def handle(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        copies = first_copies(batch, arrival_ms("enqueued_at")).persist()
        added = sum_windows(not_seen_before(copies, seen_messages(spark, root), number), "dt")
        table = _live_table(spark, root)
        known = _newest(table.read(hours_in(added, _wt_ms()), before=number))
        table.put(_add_up(added.unionByName(known.join(added, ["wt", "di", "c"], "left_semi"))), number)
        copies.unpersist()

    return _start(valid_stream(hub), handle, checkpoint, available_now)


# --- window sums that close early and lose nothing


def _latest(clock: BatchTable, before: int | None = None) -> int | None:
    """The latest arrival that batches have seen."""
    return clock.read(before=before).agg(F.max("at")).first()[0]


def _clock(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root}/clock", "at long", F.lit(0))


def _set_clock(clock: BatchTable, number: int, *times: int | None) -> int | None:
    now = max([t for t in times if t is not None], default=None)
    clock.put(clock.spark.range(1).select(F.lit(now).cast("long").alias("at")), number)
    return now


def _clamped_tables(spark: SparkSession, root: str) -> tuple[BatchTable, BatchTable]:
    return BatchTable(spark, f"{root}/open", SUMS, _wt_ms()), BatchTable(spark, f"{root}/closed", SUMS, _wt_ms())


def read_clamped_sums(spark: SparkSession, root: str, tolerance_ms: int = LATE_TOLERANCE_MS, closed_only: bool = False) -> DataFrame:
    """The closed windows and, unless ``closed_only``, the sums so far of those still open."""
    parts, closed = _clamped_tables(spark, root)
    done = closed.read().select(*SUM_COLUMNS)
    if closed_only:
        return done
    now = _latest(_clock(spark, root))
    still_open = F.unix_millis("wt") + tolerance_ms > F.lit(now if now is not None else 0)
    return done.unionByName(_add_up(parts.read().where(still_open)))


def start_clamped_sums(hub: DataFrame, root: str, checkpoint: str, tolerance_ms: int = LATE_TOLERANCE_MS,
                       available_now: bool = False) -> StreamingQuery:
    """Append each window to the closed ones once arrivals are ``tolerance_ms`` past its end.

    A message counts at its device time or, if that is more than the tolerance
    before its first arrival, at that arrival minus the tolerance. Messages
    should arrive in order of arrival. One that comes after its window has
    closed counts in the earliest window still open, so that none is lost.
    """
    def handle(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        parts, closed = _clamped_tables(spark, root)
        clock = _clock(spark, root)
        copies = first_copies(batch, arrival_ms("enqueued_at")).persist()
        before = _latest(clock, before=number)
        now = _set_clock(clock, number, before, copies.agg(F.max("last")).first()[0])
        fresh = not_seen_before(copies, seen_messages(spark, root), number)
        counted = F.greatest(F.col("dt"), F.col("first") - tolerance_ms, F.lit(before - tolerance_ms if before else None).cast("long"))
        parts.put(sum_windows(fresh, counted), number)
        if now is not None:
            end = F.unix_millis("wt") + tolerance_ms
            hours = hours_between(before - tolerance_ms - 1, now - tolerance_ms) if before else None
            ready = parts.read(hours, before=number + 1).where((end <= now) & (end > F.lit(before if before else -2**62)))
            closed.put(_add_up(ready), number)
        copies.unpersist()

    return _start(valid_stream(hub), handle, checkpoint, available_now)


# --- messages that do not arrive


def _loss_tables(spark: SparkSession, root: str) -> tuple[BatchTable, BatchTable, BatchTable]:
    return (BatchTable(spark, f"{root}/sent", f"{MESSAGE}, first long", "first"),
            BatchTable(spark, f"{root}/arrived", f"{MESSAGE}, at long", "at"),
            BatchTable(spark, f"{root}/lost", f"{MESSAGE}, first_st long", "first_st"))


def _not_arrived(sent: DataFrame, arrived: BatchTable, bound_ms: int, before: int | None) -> DataFrame:
    """Messages of ``sent`` without an arrival within the bound of their first transmission."""
    hours = hours_in(sent, "first")
    around = -(-bound_ms // 3600000)
    near = None if hours is None else sorted({h + k for h in hours for k in range(-around, around + 1)})
    found = arrived.read(near, before).select(*PAYLOAD, "at")
    first = sent.select(*PAYLOAD, F.col("first").alias("first_st"))
    same = [first[c] == found[c] for c in PAYLOAD]
    in_time = found["at"].between(first["first_st"] - bound_ms, first["first_st"] + bound_ms)
    return first.join(found, [*same, in_time], "left_anti")


def read_loss_alerts(spark: SparkSession, root: str, bound_ms: int = LOSS_BOUND_MS, ended: bool = False) -> DataFrame:
    """The alerts so far: the lost messages with ``first_st``, their first transmission.

    With ``ended``, when both streams are over, the messages whose time had
    not passed are judged as well.
    """
    sent, arrived, lost = _loss_tables(spark, root)
    alerts = lost.read().select(*PAYLOAD, "first_st")
    if not ended:
        return alerts
    now = _latest(_clock(spark, root))
    waiting = sent.read().where(F.col("first") + bound_ms >= F.lit(now if now is not None else -2**62))
    return alerts.unionByName(_not_arrived(waiting, arrived, bound_ms, None))


def start_loss_alerts(log: DataFrame, hub: DataFrame, root: str, checkpoint: str, bound_ms: int = LOSS_BOUND_MS,
                      available_now: bool = False) -> StreamingQuery:
    """Report each logged message that has no arrival within ``bound_ms`` of its first transmission.

    A message is judged once, as soon as arrivals have passed its bound, and
    then stays reported. Resends and repeated rows of either stream change nothing.
    """
    both = log.select(*PAYLOAD, F.lit(True).alias("logged"), F.col("st").alias("at")).unionByName(
        valid_stream(hub).select(*PAYLOAD, F.lit(False).alias("logged"), arrival_ms("enqueued_at").alias("at")))

    def handle(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        sent, arrived, lost = _loss_tables(spark, root)
        clock = _clock(spark, root)
        batch = batch.distinct().persist()
        before = _latest(clock, before=number)
        now = _set_clock(clock, number, before, batch.where("not logged").agg(F.max("at")).first()[0])
        arrived.put(batch.where("not logged"), number)
        fresh = sent.put(not_seen_before(first_copies(batch.where("logged"), "at"), seen_messages(spark, root), number), number)
        if now is not None:
            due = F.col("first") + bound_ms
            passed = fresh.where(due < now)
            if before is not None:
                hours = hours_between(before - bound_ms, now - bound_ms)
                passed = passed.unionByName(sent.read(hours, before=number).where((due >= before) & (due < now)))
            else:
                passed = passed.unionByName(sent.read(before=number).where(due < now))
            lost.put(_not_arrived(passed, arrived, bound_ms, number + 1), number)
        batch.unpersist()

    return _start(both, handle, checkpoint, available_now)
