"""Send logs with late messages and resends, built from event tables.

A pipeline has to be tested against disorder. These transforms turn any table
of measurements into a send log, one row per transmission, in which some
originals are late (their device time lies minutes before the send time) and
some are sent again later with the same payload. The result has the send log
columns ``id, di, dt, c, m1, m2, st, pattern`` with ``pattern`` one of ``''``,
``'late'`` and ``'re'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbletally.functions.timecols import epoch_millis, floor_div, utc_instant

SEND_LOG_COLUMNS = ["id", "di", "dt", "c", "m1", "m2", "st", "pattern"]

# The sender's settings: measure 2 is a fraction of this maximum; a late
# message's device time lies the base delay plus up to the extra delay before
# its send time; readings with r1 below the late rate are late, readings with
# r2 below the resend rate trigger a resend.
M2_MAX = 500
LATE_BASE_DELAY_MS = 120000
LATE_EXTRA_DELAY_MS = 300000
LATE_RATE = 0.01
RESEND_RATE = 0.05


def table_to_messages(table: DataFrame, device: str, sequence: str, category: str, measure1: str,
                      measure2: str, send_time: str, device_time: str | None = None,
                      m2_scale: float | None = None) -> DataFrame:
    """Project any table of measurements onto the message fields.

    ``id`` is ``<device>-<sequence>``, ``c`` is ``cat-<category>`` when the
    category column is numeric and the value itself otherwise, ``m2`` is
    scaled by ``m2_scale`` when given, and ``dt`` is the device time column
    (the send time when none). Output: the send log columns with pattern ``''``.
    """
    cat = F.col(category)
    is_number = isinstance(table.schema[category].dataType, T.NumericType)
    m2 = F.col(measure2).cast("double") * F.lit(float(m2_scale)) if m2_scale is not None else F.col(measure2).cast("double")
    return table.select(
        F.concat(F.col(device).cast("string"), F.lit("-"), F.col(sequence).cast("string")).alias("id"),
        F.col(device).cast("string").alias("di"),
        F.col(device_time or send_time).cast("long").alias("dt"),
        (F.concat(F.lit("cat-"), cat.cast("string")) if is_number else cat.cast("string")).alias("c"),
        F.col(measure1).cast("long").alias("m1"), m2.alias("m2"),
        F.col(send_time).cast("long").alias("st"), F.lit("").alias("pattern"))


def readings_to_send_log(readings: DataFrame) -> DataFrame:
    """The transmissions a sender makes from its measurement draws.

    Reading ``msgid`` of device ``di`` gives one original: id
    ``<di>-<msgid>``, category ``cat-<catr>``, ``m1 = measure1``,
    ``m2 = m2r * 500`` and ``st = sendtime``. When ``r1 < 0.01`` it is late:
    ``dt = st - 120000 - floor(r2 * 300000)``; otherwise ``dt = st``. When
    ``r2 < 0.05`` the device's original at ``floor(msgid * r1)`` is sent again
    with this reading's send time and pattern ``'re'``.

    The resent original is found with an equi-join on ``(di, msgid)``, so a
    device with a very long run is spread over many tasks by ``msgid``.
    """
    late = F.col("r1") < F.lit(LATE_RATE)
    originals = readings.select(
        "di", "msgid", "r1", "r2",
        F.concat(F.col("di"), F.lit("-"), F.col("msgid").cast("string")).alias("id"),
        F.when(late, F.col("sendtime") - F.lit(LATE_BASE_DELAY_MS)
               - F.floor(F.col("r2") * F.lit(LATE_EXTRA_DELAY_MS)).cast("long"))
        .otherwise(F.col("sendtime")).alias("dt"),
        F.concat(F.lit("cat-"), F.col("catr").cast("string")).alias("c"),
        F.col("measure1").cast("long").alias("m1"),
        (F.col("m2r") * F.lit(M2_MAX)).alias("m2"),
        F.col("sendtime").cast("long").alias("st"),
        F.when(late, F.lit("late")).otherwise(F.lit("")).alias("pattern"),
    )
    triggers = readings.where(F.col("r2") < F.lit(RESEND_RATE)).select(
        "di", F.floor(F.col("msgid") * F.col("r1")).cast("long").alias("msgid"),
        F.col("sendtime").cast("long").alias("resend_st"))
    resent = triggers.join(originals.select("di", "msgid", "id", "dt", "c", "m1", "m2"),
                           ["di", "msgid"], "inner")
    resends = resent.select("id", "di", "dt", "c", "m1", "m2", F.col("resend_st").alias("st"),
                            F.lit("re").alias("pattern"))
    return originals.select(*SEND_LOG_COLUMNS).unionByName(resends)


def events_to_send_log(events: DataFrame, devices: int = 4, time_compression: int = 5000,
                       base_ms: int = 1704067200000) -> DataFrame:
    """A stand-in send log from a generic event table, by integer rules only.

    Per event row (``event_id, ts, user_id, event_type, value, props``), with
    ``n = event_id``: device ``dev-<user_id % devices>``, category
    ``event_type``, ``m1`` the integer ``k`` of ``props``, ``m2 = value`` and
    a send time compressed ``time_compression``-fold after ``base_ms``. Events
    with ``n % 100 = 7`` are late by 120 s plus ``n * 7919 % 300000`` ms;
    events with ``n % 19 = 3`` are sent again ``1 + n * 104729 % 15000`` ms
    later. Rows missing a needed field, or whose ``k`` is not an integer, are
    left out. Each event gives its one or two transmissions through a
    generator, so the table is scanned once.
    """
    ts_type = events.schema["ts"].dataType
    k = F.from_json(F.col("props"), T.StructType([T.StructField("k", T.LongType())]))["k"]
    n = F.col("event_id")
    ms = epoch_millis("ts", ts_type)
    base = events.select(
        n.alias("n"),
        F.concat(F.lit("dev-"), (F.col("user_id") % F.lit(devices)).cast("string")).alias("di"),
        F.col("event_type").alias("c"),
        k.alias("m1"),
        F.col("value").cast("double").alias("m2"),
        (F.lit(base_ms) + floor_div(ms - F.lit(base_ms), time_compression)).alias("st"),
    ).where(F.col("n").isNotNull() & F.col("di").isNotNull() & F.col("c").isNotNull()
            & F.col("m1").isNotNull() & F.col("m2").isNotNull() & F.col("st").isNotNull())
    late = (F.col("n") % 100) == 7
    originals = base.select(
        "n", F.concat(F.col("di"), F.lit("-"), F.col("n").cast("string")).alias("id"), "di",
        F.when(late, F.col("st") - F.lit(LATE_BASE_DELAY_MS) - (F.col("n") * 7919) % 300000)
        .otherwise(F.col("st")).alias("dt"),
        "c", "m1", "m2", "st",
        F.when(late, F.lit("late")).otherwise(F.lit("")).alias("pattern"),
    )
    resend = (F.col("n") % 19) == 3
    sends = F.when(resend, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    exploded = originals.select("*", F.explode(sends).alias("_copy"))
    is_copy = F.col("_copy") == 1
    return exploded.select(
        "id", "di", "dt", "c", "m1", "m2",
        F.when(is_copy, F.col("st") + 1 + (F.col("n") * 104729) % 15000).otherwise(F.col("st")).alias("st"),
        F.when(is_copy, F.lit("re")).otherwise(F.col("pattern")).alias("pattern"),
    )


def inject_late(log: DataFrame, selected, delay_ms) -> DataFrame:
    """Make the ``selected`` rows of a send log late by ``delay_ms`` and tag them ``late``.

    ``selected`` is a boolean column and ``delay_ms`` a column or number, both
    functions of the row, so the result does not depend on partitioning.
    """
    delay = delay_ms if not isinstance(delay_ms, (int, float)) else F.lit(int(delay_ms))
    return log.withColumns({
        "dt": F.when(selected, F.col("st") - delay).otherwise(F.col("dt")),
        "pattern": F.when(selected, F.lit("late")).otherwise(F.col("pattern")),
    })


def inject_resends(log: DataFrame, selected, lag_ms) -> DataFrame:
    """Add a resend of each ``selected`` row: same payload, ``st`` later by ``lag_ms``, tag ``re``."""
    lag = lag_ms if not isinstance(lag_ms, (int, float)) else F.lit(int(lag_ms))
    extra = log.where(selected).withColumns({"st": F.col("st") + lag, "pattern": F.lit("re")})
    return log.unionByName(extra)


def disorder_table(table: DataFrame, key: str, time: str, seed: int = 0, late_rate: float = LATE_RATE,
                   resend_rate: float = RESEND_RATE) -> DataFrame:
    """Any table as transmissions, some late and some sent twice.

    Adds ``device_time``, ``send_time`` and ``pattern``, replacing columns of
    these names. Which rows are late or sent again, and by how much, depends on
    the key and the seed alone, so repartitioning or a rerun changes nothing.
    Rows without a time are left out.
    """

    def draw(purpose: str, below: int):
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), F.col(key)), F.lit(below))

    def later(instant, ms):
        return F.timestamp_add("MILLISECOND", ms, instant)

    late = draw("late", 1_000_000) < int(late_rate * 1_000_000)
    again = draw("resend", 1_000_000) < int(resend_rate * 1_000_000)
    delay = F.when(late, LATE_BASE_DELAY_MS + draw("delay", LATE_EXTRA_DELAY_MS)).otherwise(0)
    sent = utc_instant(time, table.schema[time].dataType)
    own = [c for c in table.columns if c not in ("device_time", "send_time", "pattern")]
    copies = table.where(F.col(time).isNotNull()).select(
        *own, sent.alias("_sent"), late.alias("_late"), delay.alias("_delay"), (1 + draw("lag", 15000)).alias("_lag"),
        F.explode(F.when(again, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("_again"))
    return copies.select(
        *own, later(F.col("_sent"), -F.col("_delay")).alias("device_time"),
        F.when(F.col("_again"), later(F.col("_sent"), F.col("_lag"))).otherwise(F.col("_sent")).alias("send_time"),
        F.when(F.col("_again"), "re").when(F.col("_late"), "late").otherwise("").alias("pattern"))


def exclude_resends(log: DataFrame) -> DataFrame:
    """Keep originals, late ones included; drop rows tagged ``re``."""
    return log.where(~F.col("pattern").eqNullSafe("re"))


def arrival_lag(log: DataFrame) -> DataFrame:
    """Seconds from device time to send time for every transmission."""
    return log.select("id", "di", "pattern", "dt", "st",
                      ((F.col("st") - F.col("dt")) / F.lit(1000.0)).alias("lag_s"))
