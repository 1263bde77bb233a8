"""Reconciliation: compare downstream window sums with the sender's truth.

Two families of comparison:

- Over result documents (already aggregated, possibly duplicated): the kinds
  are joined on ``(window_time, device_id, category)``; several documents
  under one key give one row per combination, as a join does.
- Over raw rows (a send log and hub messages): both sides are summed in a
  single aggregation over their union, keyed by window, device and category.
  That replaces a full outer join by one shuffle whose map side already sums
  each window, so a busy key costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbletally.functions.timecols import epoch_ms_to_timestamp, normalize_window_time, window_end_ms
from tumbletally.operators.disorder import exclude_resends
from tumbletally.operators.documents import filter_document_kind
from tumbletally.operators.windows import LATE_TOLERANCE_MS, WINDOW_MS
from tumbletally.schemas import PAYLOAD, REPORT_KEY

# --- comparison over result documents -------------------------------------------------


def report_key() -> list[Column]:
    """The report's key of a document."""
    return [normalize_window_time("wt").alias("window_time"), F.col("di").alias("device_id"),
            F.col("c").alias("category")]


def devicetime_side(docs: DataFrame) -> DataFrame:
    return filter_document_kind(docs, "devicetime").select(
        *report_key(), F.col("sm1_inject_devicetime").alias("m1_sum_inject_devicetime"),
        F.col("sm2_inject_devicetime").alias("m2_sum_inject_devicetime"))


def sendtime_side(docs: DataFrame) -> DataFrame:
    return filter_document_kind(docs, "sendtime").select(
        *report_key(), F.col("sm1_inject_sendtime").alias("m1_sum_inject_sendtime"),
        F.col("sm2_inject_sendtime").alias("m2_sum_inject_sendtime"))


def downstream_side(docs: DataFrame) -> DataFrame:
    return filter_document_kind(docs, "downstream").select(
        *report_key(), F.col("sm1").alias("m1_sum_downstream"), F.col("sm2").alias("m2_sum_downstream"),
        F.col("nbevents").alias("nbevents_downstream"))


REPORT_COLUMNS = [
    "window_time", "device_id", "category",
    "m1_sum_inject_devicetime", "m2_sum_inject_devicetime",
    "m1_sum_inject_sendtime", "m2_sum_inject_sendtime",
    "m1_sum_downstream", "m2_sum_downstream", "nbevents_downstream",
    "delta_m1_sum_injectdevice_downstream", "delta_m2_sum_injectdevice_downstream",
]


def join_device_send_truth(docs: DataFrame) -> DataFrame:
    """Device-time truth left-joined to send-time truth on the report key."""
    return devicetime_side(docs).join(sendtime_side(docs), REPORT_KEY, "left")


def join_truth_downstream(truth: DataFrame, docs: DataFrame) -> DataFrame:
    """The joined truth left-joined to the downstream results on the report key."""
    return truth.join(downstream_side(docs), REPORT_KEY, "left")


def measure_deltas(df: DataFrame, left: str = "inject_devicetime", right: str = "downstream",
                   names: tuple[str, str] = ("delta_m1_sum_injectdevice_downstream",
                                             "delta_m2_sum_injectdevice_downstream")) -> DataFrame:
    """Truth minus downstream for both measures; null when a side is missing."""
    return df.withColumns({
        names[0]: F.col(f"m1_sum_{left}") - F.col(f"m1_sum_{right}"),
        names[1]: F.col(f"m2_sum_{left}") - F.col(f"m2_sum_{right}"),
    })


def reconciliation_report(docs: DataFrame) -> DataFrame:
    """Every device-time truth document against send-time truth and downstream.

    Windows found only downstream or only by send time do not appear; use
    :func:`full_join_report` for those.
    """
    joined = join_truth_downstream(join_device_send_truth(docs), docs)
    return measure_deltas(joined).select(*REPORT_COLUMNS)


def sort_report(report: DataFrame) -> DataFrame:
    """Order a report by device, category and window, ascending."""
    return report.orderBy("device_id", "category", "window_time")


def is_exception(delta: Column | str = "delta_m1_sum_injectdevice_downstream") -> Column:
    """A window is an exception when its m1 delta is non-zero or missing."""
    d = F.col(delta) if isinstance(delta, str) else delta
    return ~d.eqNullSafe(0)


def filter_exceptions(report: DataFrame) -> DataFrame:
    """Report rows whose m1 delta is non-zero or missing."""
    return report.where(is_exception())


def exception_list(report: DataFrame) -> DataFrame:
    return filter_exceptions(report).select(
        "window_time", "device_id", "category", "m1_sum_inject_devicetime", "m1_sum_downstream",
        F.col("delta_m1_sum_injectdevice_downstream").alias("delta"))


def exception_summary(report: DataFrame) -> DataFrame:
    """One row: ``exceptions`` out of ``windows`` (0 and 0 for an empty report)."""
    return report.agg(F.count_if(is_exception()).alias("exceptions"), F.count(F.lit(1)).alias("windows"))


def exceptions_by_device(report: DataFrame) -> DataFrame:
    return report.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("windows"), F.count_if(is_exception()).alias("exceptions"),
        F.count_if(F.col("m1_sum_downstream").isNull()).alias("missing"))


def m2_exceptions(docs: DataFrame, relative_tolerance: float = 1e-6) -> DataFrame:
    """Windows whose downstream m2 sum is missing or departs from device-time truth.

    A departure is ``|truth - downstream| > tolerance * max(1, |truth|)``.
    """
    joined = devicetime_side(docs).join(downstream_side(docs), REPORT_KEY, "left")
    delta = F.col("m2_sum_inject_devicetime") - F.col("m2_sum_downstream")
    bound = F.lit(relative_tolerance) * F.greatest(F.lit(1.0), F.abs(F.col("m2_sum_inject_devicetime")))
    flagged = joined.where(F.col("m2_sum_downstream").isNull() | (F.abs(delta) > bound))
    return flagged.select("window_time", "device_id", "category",
                          F.col("m2_sum_inject_devicetime").alias("m2_truth"),
                          F.col("m2_sum_downstream").alias("m2_downstream"), delta.alias("delta_m2"))


def keep_both(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join on the report's key, as a left join and the unmatched rows of the right.

    Adaptive execution splits a hot key in these two joins, but not in a full one.
    """
    return left.join(right, REPORT_KEY, "left").unionByName(
        right.join(left, REPORT_KEY, "left_anti"), allowMissingColumns=True)


def full_join_report(docs: DataFrame) -> DataFrame:
    """Every window found in any of the three kinds."""
    joined = keep_both(keep_both(devicetime_side(docs), sendtime_side(docs)), downstream_side(docs))
    return measure_deltas(joined, names=("delta_m1", "delta_m2")).select(
        *REPORT_COLUMNS[:10], "delta_m1", "delta_m2")


def truth_basis_shift(docs: DataFrame) -> DataFrame:
    """Windows where device-time and send-time truth disagree or only one exists."""
    joined = keep_both(devicetime_side(docs), sendtime_side(docs))
    differs = (F.col("m1_sum_inject_devicetime").isNull() | F.col("m1_sum_inject_sendtime").isNull()
               | (F.col("m1_sum_inject_devicetime") != F.col("m1_sum_inject_sendtime")))
    return joined.where(differs).select(
        "window_time", "device_id", "category",
        F.col("m1_sum_inject_devicetime").alias("m1_devicetime"),
        F.col("m2_sum_inject_devicetime").alias("m2_devicetime"),
        F.col("m1_sum_inject_sendtime").alias("m1_sendtime"),
        F.col("m2_sum_inject_sendtime").alias("m2_sendtime"))


# --- comparison over raw rows ---------------------------------------------------------

STATUS_MATCH = "match"
STATUS_MISMATCH = "mismatch"
STATUS_MISSING = "missing_downstream"
STATUS_ONLY_DOWNSTREAM = "only_downstream"


def _side(rows: DataFrame, keys: list[str], truth: bool) -> DataFrame:
    zero_l = F.lit(None).cast("long")
    zero_d = F.lit(None).cast("double")
    if truth:
        cols = [F.col("m1").alias("t_m1"), F.col("m2").alias("t_m2"), F.lit(1).cast("long").alias("t_n"),
                zero_l.alias("d_m1"), zero_d.alias("d_m2"), F.lit(0).cast("long").alias("d_n")]
    else:
        cols = [zero_l.alias("t_m1"), zero_d.alias("t_m2"), F.lit(0).cast("long").alias("t_n"),
                F.col("m1").alias("d_m1"), F.col("m2").alias("d_m2"), F.lit(1).cast("long").alias("d_n")]
    return rows.select(*[F.col(k) for k in keys], *cols)


def compare_rows(truth_rows: DataFrame, downstream_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sum both sides per key in one aggregation over their union.

    ``truth_rows`` and ``downstream_rows`` carry the key columns plus ``m1``
    and ``m2``. Output: the keys,
    ``m1_truth, m2_truth, truth_rows, m1_downstream, m2_downstream,
    nbevents_downstream`` (sums null on a side with no row) and ``status``.
    """
    union = _side(truth_rows, keys, True).unionByName(_side(downstream_rows, keys, False))
    summed = union.groupBy(*keys).agg(
        F.sum("t_m1").alias("m1_truth"), F.sum("t_m2").alias("m2_truth"), F.sum("t_n").alias("truth_rows"),
        F.sum("d_m1").alias("m1_downstream"), F.sum("d_m2").alias("m2_downstream"),
        F.sum("d_n").alias("nbevents_downstream"))
    has_truth = F.col("truth_rows") > 0
    has_down = F.col("nbevents_downstream") > 0
    status = (F.when(has_truth & ~has_down, F.lit(STATUS_MISSING))
              .when(~has_truth, F.lit(STATUS_ONLY_DOWNSTREAM))
              .when(F.col("m1_truth") == F.col("m1_downstream"), F.lit(STATUS_MATCH))
              .otherwise(F.lit(STATUS_MISMATCH)))
    return summed.select(
        *keys,
        F.when(has_truth, F.col("m1_truth")).cast("long").alias("m1_truth"),
        F.when(has_truth, F.col("m2_truth")).cast("double").alias("m2_truth"),
        F.col("truth_rows").cast("long").alias("truth_rows"),
        F.when(has_down, F.col("m1_downstream")).cast("long").alias("m1_downstream"),
        F.when(has_down, F.col("m2_downstream")).cast("double").alias("m2_downstream"),
        F.when(has_down, F.col("nbevents_downstream")).cast("long").alias("nbevents_downstream"),
        status.alias("status"))


def end_to_end(log: DataFrame, messages: DataFrame, length_ms: int = WINDOW_MS) -> DataFrame:
    """Send-log truth against the distinct hub payloads, for every window on either side.

    Output: ``window_time, device_id, category, m1_truth, m2_truth,
    m1_downstream, m2_downstream, nbevents_downstream, status``.
    """
    truth_rows = exclude_resends(log).select(window_end_ms("dt", length_ms).alias("_end"), "di", "c", "m1", "m2")
    down_rows = (messages.select(*PAYLOAD).dropDuplicates(PAYLOAD)
                 .select(window_end_ms("dt", length_ms).alias("_end"), "di", "c", "m1", "m2"))
    compared = compare_rows(truth_rows, down_rows, ["_end", "di", "c"])
    return compared.select(
        epoch_ms_to_timestamp("_end").alias("window_time"), F.col("di").alias("device_id"),
        F.col("c").alias("category"), "m1_truth", "m2_truth", "m1_downstream", "m2_downstream",
        "nbevents_downstream", "status")


def status_counts(compared: DataFrame) -> DataFrame:
    """Number of keys per status."""
    return compared.groupBy("status").agg(F.count(F.lit(1)).alias("windows"))


# --- late-data policies scored against truth ------------------------------------------

POLICIES = ("accept", "no_dedup", "drop_60s", "clamp_60s", "right_closed")


def policy_weights(messages: DataFrame, arrival: Column | str, tolerance_ms: int = LATE_TOLERANCE_MS,
                   length_ms: int = WINDOW_MS) -> DataFrame:
    """How often each window counts each distinct payload, in one column per policy.

    ``accept`` counts each payload once in the window of its ``dt``,
    ``no_dedup`` counts every copy, and ``drop_60s`` only payloads with a copy
    that arrived within the tolerance. ``clamp_60s`` moves a payload to the
    window of ``max(dt, first arrival - tolerance)``, and ``right_closed``
    closes windows on the right. Most payloads stay in one window under all
    policies and give one row. Output: ``_end, di, c, m1`` and the policies.
    """
    a = F.col(arrival) if isinstance(arrival, str) else arrival
    distinct = messages.select(*PAYLOAD, a.alias("_a")).groupBy(*PAYLOAD).agg(
        F.count(F.lit(1)).alias("_copies"), F.min("_a").alias("_first"),
        F.max((F.col("_a") - F.col("dt") <= F.lit(tolerance_ms)).cast("long")).alias("_timely"))
    clamped = F.greatest(F.col("dt"), F.col("_first") - F.lit(tolerance_ms))
    placed = distinct.select(
        "di", "c", "m1", "_copies", F.coalesce("_timely", F.lit(0)).alias("_timely"),
        window_end_ms("dt", length_ms).alias("_own"), window_end_ms(clamped, length_ms).alias("_clamped"),
        window_end_ms("dt", length_ms, "right").alias("_right"))
    rows = placed.withColumn("_end", F.explode(F.array_distinct(F.array("_own", "_clamped", "_right"))))

    def counted(window: str, weight: str | None = None) -> Column:
        return F.when(F.col(window).eqNullSafe(F.col("_end")), F.col(weight) if weight else F.lit(1)).otherwise(0).cast("long")

    weights = [counted("_own"), counted("_own", "_copies"), counted("_own", "_timely"), counted("_clamped"), counted("_right")]
    return rows.select("_end", "di", "c", "m1", *[w.alias(p) for p, w in zip(POLICIES, weights, strict=True)])


def score_policies(truth_log: DataFrame, messages: DataFrame, arrival: Column | str,
                   tolerance_ms: int = LATE_TOLERANCE_MS, length_ms: int = WINDOW_MS) -> DataFrame:
    """Score the five policies against device-time truth.

    One row per policy: ``exceptions`` (truth windows whose downstream m1
    differs or is missing), ``missing`` (truth windows with no downstream
    window) and ``only_downstream`` (downstream windows absent from truth).
    One aggregation sums the truth and all policies side by side.
    """
    sides = ("truth", *POLICIES)
    truth_rows = exclude_resends(truth_log).select(
        window_end_ms("dt", length_ms).alias("_end"), "di", "c", "m1", F.lit(1).cast("long").alias("truth"))
    rows = truth_rows.unionByName(policy_weights(messages, arrival, tolerance_ms, length_ms), allowMissingColumns=True)
    summed = rows.groupBy("_end", "di", "c").agg(
        *[F.count_if(F.col(s) > 0).alias(f"n_{s}") for s in sides],
        *[F.sum(F.when(F.col(s) > 0, F.col("m1") * F.col(s))).alias(f"m1_{s}") for s in sides])
    known = F.col("n_truth") > 0

    def score(policy: str) -> Column:
        found = F.col(f"n_{policy}") > 0
        equal = found & F.coalesce(F.col("m1_truth") == F.col(f"m1_{policy}"), F.lit(False))
        return F.struct(F.lit(policy).alias("policy"), F.count_if(known & ~equal).alias("exceptions"),
                        F.count_if(known & ~found).alias("missing"), F.count_if(~known & found).alias("only_downstream"))

    return summed.agg(F.array(*[score(p) for p in POLICIES]).alias("scores")).select(F.inline("scores"))


def per_device_check(log: DataFrame, length_ms: int = WINDOW_MS) -> DataFrame:
    """Truth from a send log against its own distinct payloads, counted per device.

    Output: ``di, windows, exceptions, only_downstream``.
    """
    truth_rows = exclude_resends(log).select(window_end_ms("dt", length_ms).alias("_end"), "di", "c", "m1", "m2")
    down_rows = (log.select(*PAYLOAD).dropDuplicates(PAYLOAD)
                 .select(window_end_ms("dt", length_ms).alias("_end"), "di", "c", "m1", "m2"))
    compared = compare_rows(truth_rows, down_rows, ["_end", "di", "c"])
    return compared.groupBy("di").agg(
        F.count_if(F.col("truth_rows") > 0).alias("windows"),
        F.count_if(F.col("status").isin(STATUS_MISMATCH, STATUS_MISSING)).alias("exceptions"),
        F.count_if(F.col("status") == STATUS_ONLY_DOWNSTREAM).alias("only_downstream"))



# --- causes of disagreeing windows ----------------------------------------------------

CAUSE_LATE_DROP = "late drop"
CAUSE_LOST = "lost message"
CAUSE_REPEAT = "counted repeat"
CAUSE_BOUNDARY = "boundary rule"
CAUSE_OTHER = "other"

CAUSE_COLUMNS = ["source", "window_time", "device_id", "category", "m1_truth", "m1_downstream", "delta", "cause"]


def explain_end_to_end(log: DataFrame, messages: DataFrame, length_ms: int = WINDOW_MS) -> DataFrame:
    """Cause of each disagreeing window of the send log against the hub.

    Every distinct payload is classified by how often the log counts it
    (originals and resends) and whether a valid copy reached the hub: logged
    but never arrived (``lost message``), counted more than once by the log
    while the deduplicated stream counts it once (``counted repeat``), or
    arrived without a logged original (``other``). A window's cause is the
    class that moves most of its m1 difference.
    """
    log_rows = log.select(*PAYLOAD, F.when(F.col("pattern").eqNullSafe("re"), 0).otherwise(1).alias("k"),
                          F.lit(0).alias("h"))
    hub_rows = messages.select(*PAYLOAD).dropDuplicates(PAYLOAD).select(*PAYLOAD, F.lit(0).alias("k"),
                                                                        F.lit(1).alias("h"))
    per_payload = log_rows.unionByName(hub_rows).groupBy(*PAYLOAD).agg(
        F.sum("k").alias("k"), F.max("h").alias("h"))
    k, h, m1 = F.col("k"), F.col("h"), F.col("m1")
    keyed = per_payload.select(
        window_end_ms("dt", length_ms).alias("_end"), "di", "c",
        (k * m1).alias("t_m1"), (h * m1).alias("d_m1"), (k > 0).alias("in_truth"), (h > 0).alias("in_down"),
        F.when((k > 0) & (h == 0), k).otherwise(0).alias("lost"),
        F.when((k > 1) & (h == 1), k - 1).otherwise(0).alias("repeat"),
        F.when((k == 0) & (h == 1), 1).otherwise(0).alias("extra"))
    per_key = keyed.groupBy("_end", "di", "c").agg(
        F.sum("t_m1").alias("m1_truth"), F.sum("d_m1").alias("m1_downstream"),
        F.max(F.col("in_truth").cast("int")).alias("has_truth"), F.max(F.col("in_down").cast("int")).alias("has_down"),
        F.sum("lost").alias("lost"), F.sum("repeat").alias("repeat"), F.sum("extra").alias("extra"))
    truth_m1 = F.when(F.col("has_truth") == 1, F.col("m1_truth"))
    down_m1 = F.when(F.col("has_down") == 1, F.col("m1_downstream"))
    disagree = ~truth_m1.eqNullSafe(down_m1)
    biggest = F.greatest(F.col("lost"), F.col("repeat"), F.col("extra"))
    cause = (F.when((F.col("lost") > 0) & (F.col("lost") == biggest), F.lit(CAUSE_LOST))
             .when((F.col("repeat") > 0) & (F.col("repeat") == biggest), F.lit(CAUSE_REPEAT))
             .otherwise(F.lit(CAUSE_OTHER)))
    return per_key.where(disagree).select(
        F.lit("end_to_end").alias("source"), epoch_ms_to_timestamp("_end").alias("window_time"),
        F.col("di").alias("device_id"), F.col("c").alias("category"),
        truth_m1.cast("long").alias("m1_truth"), down_m1.cast("long").alias("m1_downstream"),
        (truth_m1 - down_m1).cast("long").alias("delta"), cause.alias("cause"))


def explain_report(docs: DataFrame, length_ms: int = WINDOW_MS) -> DataFrame:
    """Cause of each exception of the document report, from the sums alone.

    - ``boundary rule``: the neighbouring window of the same device and
      category has the opposite m1 delta, as when boundary messages move to
      the window on the other side.
    - ``late drop``: downstream counts less (or nothing) and the window's
      device-time and send-time truths differ, which shows it held late
      messages.
    - ``lost message``: downstream counts less (or nothing) without late
      messages in the window.
    - ``counted repeat``: downstream counts more than the truth.
    """
    report = reconciliation_report(docs)
    delta = F.col("delta_m1_sum_injectdevice_downstream")
    rows = report.select("window_time", "device_id", "category", "m1_sum_inject_devicetime",
                         "m1_sum_inject_sendtime", "m1_sum_downstream", delta.alias("delta"))
    shift = F.expr(f"INTERVAL {length_ms} MILLISECONDS")
    # Neighbouring exceptions, one row per (window, device, category, delta):
    # a window is explained by the boundary rule when a neighbour's delta is
    # its own with the sign turned.
    neighbours = rows.where(F.col("delta").isNotNull() & (F.col("delta") != 0)).select(
        "device_id", "category", F.col("window_time").alias("_w"), F.col("delta").alias("_d")).distinct()
    before = neighbours.select("device_id", "category", (F.col("_w") + shift).alias("window_time"),
                               (-F.col("_d")).alias("delta"), F.lit(True).alias("_before"))
    after = neighbours.select("device_id", "category", (F.col("_w") - shift).alias("window_time"),
                              (-F.col("_d")).alias("delta"), F.lit(True).alias("_after"))
    exceptions = rows.where(is_exception("delta"))
    joined = (exceptions.join(before, [*REPORT_KEY, "delta"], "left")
              .join(after, [*REPORT_KEY, "delta"], "left"))
    d = F.col("delta")
    boundary = F.coalesce(F.col("_before"), F.col("_after"), F.lit(False))
    late_window = ~F.col("m1_sum_inject_devicetime").eqNullSafe(F.col("m1_sum_inject_sendtime"))
    short = d.isNull() | (d > 0)
    cause = (F.when(boundary, F.lit(CAUSE_BOUNDARY))
             .when(short & late_window, F.lit(CAUSE_LATE_DROP))
             .when(short, F.lit(CAUSE_LOST))
             .when(d < 0, F.lit(CAUSE_REPEAT))
             .otherwise(F.lit(CAUSE_OTHER)))
    return joined.select(F.lit("collection").alias("source"), "window_time", "device_id", "category",
                         F.col("m1_sum_inject_devicetime").alias("m1_truth"),
                         F.col("m1_sum_downstream").alias("m1_downstream"), "delta", cause.alias("cause"))
