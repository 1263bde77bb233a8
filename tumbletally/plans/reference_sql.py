"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant computes one job's result over the tables registered as views
under their own names (``hub_messages``, ``send_log``, ``readings``,
``result_docs``, ``events``). The tests run them in DuckDB and compare with
the Spark jobs. They are written independently of the Spark code: JSON
validity, for example, is decided with DuckDB's own JSON functions.
"""

from __future__ import annotations

# --- hub messages: validity and typed fields ------------------------------------------

_HUB_PARSED = r"""
hub_json AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS j FROM hub_messages
),
hub_typed AS (
  SELECT *,
    json_type(j, '$.id') AS t_id, json_type(j, '$.di') AS t_di, json_type(j, '$.dt') AS t_dt,
    json_type(j, '$.c') AS t_c, json_type(j, '$.m1') AS t_m1, json_type(j, '$.m2') AS t_m2,
    CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.dt') AS BIGINT)
         WHEN json_type(j, '$.dt') = 'VARCHAR' AND regexp_full_match(j ->> '$.dt', '-?[0-9]+')
           THEN TRY_CAST(j ->> '$.dt' AS BIGINT) END AS dt_value
  FROM hub_json
),
hub_parsed AS (
  SELECT seq_no, partition_id, enqueued_at, conn_device, body,
    CASE
      WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty'
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
      WHEN coalesce(t_id, 'NULL') = 'NULL' OR coalesce(t_di, 'NULL') = 'NULL' OR coalesce(t_dt, 'NULL') = 'NULL'
        OR coalesce(t_c, 'NULL') = 'NULL' OR coalesce(t_m1, 'NULL') = 'NULL' OR coalesce(t_m2, 'NULL') = 'NULL'
        THEN 'missing'
      WHEN t_id <> 'VARCHAR' OR t_di <> 'VARCHAR' OR t_c <> 'VARCHAR'
        OR dt_value IS NULL OR dt_value NOT BETWEEN -9223372022400000 AND 9223372022399999
        OR t_m1 NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract(j, '$.m1') AS BIGINT) IS NULL
        OR t_m2 NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN 'bad_value'
    END AS reason,
    j, dt_value
  FROM hub_typed
),
hub_valid AS (
  SELECT seq_no, partition_id, enqueued_at, conn_device,
    j ->> '$.id' AS id, j ->> '$.di' AS di, dt_value AS dt, j ->> '$.c' AS c,
    CAST(json_extract(j, '$.m1') AS BIGINT) AS m1, CAST(json_extract(j, '$.m2') AS DOUBLE) AS m2,
    epoch_us(enqueued_at) AS arrival_us,
    CAST(floor(epoch_us(enqueued_at) / 1000) AS BIGINT) AS arrival_ms
  FROM hub_parsed WHERE reason IS NULL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


# Window end in epoch ms of an epoch-ms expression, windows [k*5000, k*5000+5000).
def _end(ms: str, length: int = 5000) -> str:
    return f"(CAST(floor(({ms}) / {length}.0) AS BIGINT) * {length} + {length})"


def _ts(ms: str) -> str:
    return f"make_timestamp(CAST({ms} AS BIGINT) * 1000)"


_DISTINCT = "hub_distinct AS (SELECT DISTINCT id, di, dt, c, m1, m2 FROM hub_valid)"


def _sums(source: str, time_ms: str, label: str = "wt") -> str:
    return (f"SELECT {_ts(_end(time_ms))} AS {label}, di, c, CAST(sum(m1) AS BIGINT) AS sm1, "
            f"sum(m2) AS sm2, count(*) AS nbevents FROM {source} GROUP BY ALL")


HUB_VALID_MESSAGES = _with(_HUB_PARSED) + """
SELECT seq_no, partition_id, enqueued_at, conn_device, id, di, dt, c, m1, m2,
       make_timestamp(dt * 1000) AS event_time FROM hub_valid"""

HUB_QUARANTINE = _with(_HUB_PARSED) + """
SELECT seq_no, partition_id, enqueued_at, conn_device, body, reason FROM hub_parsed WHERE reason IS NOT NULL"""

HUB_DISTINCT_PAYLOADS = _with(_HUB_PARSED, _DISTINCT) + """
SELECT id, di, dt, c, m1, m2, make_timestamp(dt * 1000) AS event_time FROM hub_distinct"""

HUB_WINDOW_SUMS = _with(_HUB_PARSED, _DISTINCT) + "\n" + _sums("hub_distinct", "dt")

HUB_WINDOW_SUMS_WITHOUT_DEDUP = _with(_HUB_PARSED) + "\n" + _sums("hub_valid", "dt")

HUB_WINDOW_SUMS_DROP_LATE = _with(
    _HUB_PARSED,
    "kept AS (SELECT DISTINCT id, di, dt, c, m1, m2 FROM hub_valid WHERE arrival_ms - dt <= 60000)",
) + "\n" + _sums("kept", "dt")

HUB_WINDOW_SUMS_CLAMP_LATE = _with(
    _HUB_PARSED,
    """clamped AS (SELECT id, di, dt, c, m1, m2, greatest(dt, min(arrival_ms) - 60000) AS t
                  FROM hub_valid GROUP BY id, di, dt, c, m1, m2)""",
) + "\n" + _sums("clamped", "t")

HUB_WINDOW_SUMS_RIGHT_CLOSED = _with(_HUB_PARSED, _DISTINCT) + f"""
SELECT {_ts(_end("dt - 1"))} AS wt, di, c, CAST(sum(m1) AS BIGINT) AS sm1, sum(m2) AS sm2, count(*) AS nbevents
FROM hub_distinct GROUP BY ALL"""

HUB_HOURLY_SUMS = _with(_HUB_PARSED, _DISTINCT) + """
SELECT make_timestamp(CAST(floor(dt / 3600000.0) AS BIGINT) * 3600000 * 1000) AS hour_start, di, c,
       CAST(sum(m1) AS BIGINT) AS sm1, sum(m2) AS sm2, count(*) AS nbevents
FROM hub_distinct GROUP BY ALL"""

HUB_ARRIVAL_WINDOW_SUMS = _with(
    _HUB_PARSED,
    """firsts AS (SELECT id, di, dt, c, m1, m2, min(arrival_us) AS a FROM hub_valid GROUP BY id, di, dt, c, m1, m2)""",
) + """
SELECT make_timestamp(CAST(floor(a / 5000000.0) AS BIGINT) * 5000000 + 5000000) AS wt, di, c,
       CAST(sum(m1) AS BIGINT) AS sm1, sum(m2) AS sm2, count(*) AS nbevents
FROM firsts GROUP BY ALL"""

HUB_LATE_MESSAGE_WINDOWS = _with(_HUB_PARSED) + f"""
SELECT {_ts(_end("dt"))} AS wt, di, c, count(*) AS late_rows,
       count(DISTINCT (id, dt, m1, m2)) AS late_messages
FROM hub_valid WHERE arrival_ms - dt > 60000 GROUP BY ALL"""

HUB_DEVICE_SUMMARY = _with(_HUB_PARSED) + """
SELECT di, count(*) AS hub_rows, count(DISTINCT (id, dt, c, m1, m2)) AS messages, count(DISTINCT c) AS categories,
       make_timestamp(min(dt) * 1000) AS first_event, make_timestamp(max(dt) * 1000) AS last_event
FROM hub_valid GROUP BY di"""

HUB_PARTITION_LOAD = """
WITH per_device AS (SELECT partition_id, conn_device, count(*) AS n FROM hub_messages GROUP BY ALL)
SELECT partition_id, sum(n)::BIGINT AS hub_rows, count(conn_device) AS devices, max(n) AS top_device_rows
FROM per_device GROUP BY partition_id"""

HUB_CONN_DEVICE_MISMATCH = _with(_HUB_PARSED) + """
SELECT seq_no, partition_id, enqueued_at, conn_device, id, di FROM hub_valid WHERE di <> conn_device"""

HUB_MESSAGE_COPIES = _with(_HUB_PARSED) + """
SELECT id, di, dt, c, m1, m2, count(*) AS copies FROM hub_valid GROUP BY ALL"""

HUB_PAYLOAD_CONFLICTS = _with(
    _HUB_PARSED,
    "copies AS (SELECT id, di, dt, c, m1, m2, count(*) AS n FROM hub_valid GROUP BY ALL)",
) + """
SELECT id, count(*) AS payloads, sum(n)::BIGINT AS copies FROM copies GROUP BY id HAVING count(*) > 1"""

HUB_EVENT_TIME_LATENESS = _with(
    _HUB_PARSED,
    """ordered AS (
      SELECT di, dt, max(dt) OVER (ORDER BY enqueued_at, partition_id, seq_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
      FROM hub_valid)""",
) + """
SELECT di, count(*) AS messages, count(*) FILTER (WHERE front - dt > 0) AS behind,
       CAST(max(greatest(coalesce(front - dt, 0), 0)) AS BIGINT) AS max_lateness_ms
FROM ordered GROUP BY di"""

# --- send log ---------------------------------------------------------------------------

SEND_LOG_ARRIVAL_LAG = """
SELECT id, di, pattern, dt, st, (st - dt) / 1000.0 AS lag_s FROM send_log"""

SEND_LOG_LATENESS_PROFILE = """
SELECT di, count(*) AS transmissions, count(*) FILTER (WHERE pattern = 'late') AS late,
       count(*) FILTER (WHERE pattern = 're') AS resends,
       coalesce(max((st - dt) / 1000.0) FILTER (WHERE pattern IS DISTINCT FROM 're'), 0.0) AS max_lag_s
FROM send_log GROUP BY di"""

_TRUTH_ROWS = """
truth_rows AS (
  SELECT 'devicetime' AS basis, dt AS t, di, c, m1, m2 FROM send_log WHERE pattern IS DISTINCT FROM 're'
  UNION ALL
  SELECT 'sendtime', st, di, c, m1, m2 FROM send_log WHERE pattern IS DISTINCT FROM 're')"""

SENDER_TRUTH = _with(_TRUTH_ROWS) + f"""
SELECT basis, strftime(make_timestamp({_end("t")} * 1000), '%Y-%m-%d %H:%M:%S') AS wt, di, c,
       CAST(sum(m1) AS BIGINT) AS sm1, sum(m2) AS sm2
FROM truth_rows GROUP BY ALL"""

LIVE_RECONCILIATION = f"""
WITH sums AS ({{hub_sums}}), truth AS (SELECT CAST(wt AS TIMESTAMP) AS e, * FROM ({SENDER_TRUTH}))
SELECT d.e AS window_time, d.di AS device_id, d.c AS category,
       d.sm1 AS m1_sum_inject_devicetime, d.sm2 AS m2_sum_inject_devicetime,
       s.sm1 AS m1_sum_inject_sendtime, s.sm2 AS m2_sum_inject_sendtime,
       h.sm1 AS m1_sum_downstream, h.sm2 AS m2_sum_downstream, h.nbevents AS nbevents_downstream,
       d.sm1 - h.sm1 AS delta_m1_sum_injectdevice_downstream, d.sm2 - h.sm2 AS delta_m2_sum_injectdevice_downstream
FROM truth d LEFT JOIN truth s ON s.basis = 'sendtime' AND s.e = d.e AND s.di = d.di AND s.c = d.c
LEFT JOIN sums h ON h.wt = d.e AND h.di = d.di AND h.c = d.c
WHERE d.basis = 'devicetime'""".format(hub_sums=HUB_WINDOW_SUMS)

SEND_LOG_LOST = _with(_HUB_PARSED) + """
SELECT s.* FROM send_log s
WHERE NOT EXISTS (SELECT 1 FROM hub_valid h WHERE h.id = s.id AND h.di = s.di AND h.dt = s.dt AND h.c = s.c
                  AND h.m1 = s.m1 AND h.m2 = s.m2)"""

#: Messages without an arrival within 30 minutes of their first transmission.
SEND_LOG_LOST_IN_TIME = _with(_HUB_PARSED, """
first_sent AS (SELECT id, di, dt, c, m1, m2, min(st) AS first_st FROM send_log GROUP BY ALL)""") + """
SELECT * FROM first_sent s
WHERE NOT EXISTS (SELECT 1 FROM hub_valid h WHERE h.id = s.id AND h.di = s.di AND h.dt = s.dt AND h.c = s.c
                  AND h.m1 = s.m1 AND h.m2 = s.m2 AND h.arrival_ms BETWEEN s.first_st - 1800000 AND s.first_st + 1800000)"""

#: Windows that a stream with a watermark of 30 minutes emits only when it is closed.
HUB_LAST_WINDOW_SUMS = _with(_HUB_PARSED, _DISTINCT, f"sums AS ({_sums('hub_distinct', 'dt')})") + """
SELECT * FROM sums WHERE epoch_ms(wt) > (SELECT max(dt) FROM hub_valid) - 1800000"""

RUN_LOG_REFUSED = """
SELECT id, di, dt, c, m1, m2, count(*) AS attempts, count(*) FILTER (WHERE status <> 204) AS refused,
       min(st) FILTER (WHERE status = 204) AS delivered_st
FROM run_log GROUP BY ALL HAVING refused > 0"""

HUB_UNLOGGED = _with(_HUB_PARSED) + """
SELECT id, di, dt, c, m1, m2, count(*) AS copies FROM hub_valid h
WHERE NOT EXISTS (SELECT 1 FROM send_log s WHERE h.id = s.id AND h.di = s.di AND h.dt = s.dt AND h.c = s.c
                  AND h.m1 = s.m1 AND h.m2 = s.m2)
GROUP BY ALL"""

_E2E = _with(
    _HUB_PARSED, _DISTINCT,
    f"""truth AS (SELECT {_end("dt")} AS e, di, c, CAST(sum(m1) AS BIGINT) AS m1_truth, sum(m2) AS m2_truth
                 FROM send_log WHERE pattern IS DISTINCT FROM 're' GROUP BY ALL)""",
    f"""down AS (SELECT {_end("dt")} AS e, di, c, CAST(sum(m1) AS BIGINT) AS m1_downstream, sum(m2) AS m2_downstream,
                        count(*) AS nbevents_downstream FROM hub_distinct GROUP BY ALL)""",
    """compared AS (
      SELECT make_timestamp(coalesce(t.e, d.e) * 1000) AS window_time, coalesce(t.di, d.di) AS device_id,
             coalesce(t.c, d.c) AS category, m1_truth, m2_truth, m1_downstream, m2_downstream, nbevents_downstream,
             CASE WHEN d.e IS NULL THEN 'missing_downstream' WHEN t.e IS NULL THEN 'only_downstream'
                  WHEN m1_truth = m1_downstream THEN 'match' ELSE 'mismatch' END AS status
      FROM truth t FULL OUTER JOIN down d ON t.e = d.e AND t.di = d.di AND t.c = d.c)""",
)

END_TO_END_RECONCILIATION = _E2E + "\nSELECT * FROM compared"

END_TO_END_STATUS_COUNTS = _E2E + "\nSELECT status, count(*) AS windows FROM compared GROUP BY status"


def _policy_scores(log_cte: str, messages: str, arrival: str) -> str:
    return _with(
        *log_cte,
        f"""truth AS (SELECT {_end("dt")} AS e, di, c, sum(m1) AS m1 FROM send_log_rows
                     WHERE pattern IS DISTINCT FROM 're' GROUP BY ALL)""",
        f"""payloads AS (SELECT id, di, dt, c, m1, m2, count(*) AS copies, min({arrival}) AS first_arrival,
                               count(*) FILTER (WHERE {arrival} - dt <= 60000) AS timely
                        FROM {messages} GROUP BY id, di, dt, c, m1, m2)""",
        f"""down AS (
          SELECT 'accept' AS policy, {_end("dt")} AS e, di, c, sum(m1) AS m1 FROM payloads GROUP BY ALL
          UNION ALL SELECT 'no_dedup', {_end("dt")}, di, c, sum(m1 * copies) FROM payloads GROUP BY ALL
          UNION ALL SELECT 'drop_60s', {_end("dt")}, di, c, sum(m1) FROM payloads WHERE timely > 0 GROUP BY ALL
          UNION ALL SELECT 'clamp_60s', {_end("greatest(dt, first_arrival - 60000)")}, di, c, sum(m1)
                    FROM payloads GROUP BY ALL
          UNION ALL SELECT 'right_closed', {_end("dt - 1")}, di, c, sum(m1) FROM payloads GROUP BY ALL)""",
        """policies AS (SELECT unnest(['accept', 'no_dedup', 'drop_60s', 'clamp_60s', 'right_closed']) AS policy)""",
        """truth_p AS (SELECT policy, e, di, c, m1 FROM truth, policies)""",
    ) + """
SELECT p.policy,
  (SELECT count(*) FROM truth_p t LEFT JOIN down d ON t.policy = d.policy AND t.e = d.e AND t.di = d.di AND t.c = d.c
   WHERE t.policy = p.policy AND d.m1 IS DISTINCT FROM t.m1) AS exceptions,
  (SELECT count(*) FROM truth_p t LEFT JOIN down d ON t.policy = d.policy AND t.e = d.e AND t.di = d.di AND t.c = d.c
   WHERE t.policy = p.policy AND d.e IS NULL) AS missing,
  (SELECT count(*) FROM down d LEFT JOIN truth t ON t.e = d.e AND t.di = d.di AND t.c = d.c
   WHERE d.policy = p.policy AND t.e IS NULL) AS only_downstream
FROM policies p"""


HUB_POLICY_SCORES = _policy_scores(
    [_HUB_PARSED, "send_log_rows AS (SELECT * FROM send_log)"], "hub_valid", "arrival_ms")

# --- send logs built from tables ----------------------------------------------------------

_EVENTS_SEND_LOG = """
base AS (
  SELECT event_id AS n, 'dev-' || CAST(user_id % 4 AS VARCHAR) AS di, event_type AS c,
         CASE WHEN json_type(props, '$.k') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(props, '$.k') AS BIGINT)
         END AS m1,
         value AS m2,
         1704067200000 + CAST(floor((floor(epoch_us(ts) / 1000) - 1704067200000) / 5000.0) AS BIGINT) AS st
  FROM events WHERE props IS NOT NULL AND json_valid(props)),
originals AS (
  SELECT n, di || '-' || CAST(n AS VARCHAR) AS id, di,
         CASE WHEN n % 100 = 7 THEN st - 120000 - (n * 7919) % 300000 ELSE st END AS dt,
         c, m1, m2, st, CASE WHEN n % 100 = 7 THEN 'late' ELSE '' END AS pattern
  FROM base WHERE n IS NOT NULL AND di IS NOT NULL AND c IS NOT NULL AND m1 IS NOT NULL AND m2 IS NOT NULL
    AND st IS NOT NULL),
send_log_rows AS (
  SELECT id, di, dt, c, m1, m2, st, pattern FROM originals
  UNION ALL
  SELECT id, di, dt, c, m1, m2, st + 1 + (n * 104729) % 15000, 're' FROM originals WHERE n % 19 = 3)"""

EVENTS_SEND_LOG = _with(_EVENTS_SEND_LOG) + "\nSELECT * FROM send_log_rows"

EVENTS_WINDOW_SUMS = _with(
    _EVENTS_SEND_LOG, "distinct_rows AS (SELECT DISTINCT id, di, dt, c, m1, m2 FROM send_log_rows)",
) + "\n" + _sums("distinct_rows", "dt")

EVENTS_POLICY_SCORES = _policy_scores([_EVENTS_SEND_LOG], "send_log_rows", "st")

_READINGS_SEND_LOG = """
originals AS (
  SELECT di, msgid, r1, r2, sendtime,
         di || '-' || CAST(msgid AS VARCHAR) AS id,
         CASE WHEN r1 < 0.01 THEN sendtime - 120000 - CAST(floor(r2 * 300000) AS BIGINT) ELSE sendtime END AS dt,
         'cat-' || CAST(catr AS VARCHAR) AS c, measure1 AS m1, m2r * 500 AS m2, sendtime AS st,
         CASE WHEN r1 < 0.01 THEN 'late' ELSE '' END AS pattern
  FROM readings),
send_log_rows AS (
  SELECT id, di, dt, c, m1, m2, st, pattern FROM originals
  UNION ALL
  SELECT o.id, o.di, o.dt, o.c, o.m1, o.m2, t.sendtime, 're'
  FROM originals t JOIN originals o ON o.di = t.di AND o.msgid = CAST(floor(t.msgid * t.r1) AS BIGINT)
  WHERE t.r2 < 0.05)"""

READINGS_SEND_LOG = _with(_READINGS_SEND_LOG) + "\nSELECT * FROM send_log_rows"

READINGS_RUN_CHECK = _with(
    _READINGS_SEND_LOG,
    f"""truth AS (SELECT {_end("dt")} AS e, di, c, sum(m1) AS m1 FROM send_log_rows
                 WHERE pattern IS DISTINCT FROM 're' GROUP BY ALL)""",
    f"""down AS (SELECT {_end("dt")} AS e, di, c, sum(m1) AS m1
                FROM (SELECT DISTINCT id, di, dt, c, m1, m2 FROM send_log_rows) GROUP BY ALL)""",
    """both_sides AS (SELECT coalesce(t.di, d.di) AS di, t.e IS NOT NULL AS has_truth, d.e IS NOT NULL AS has_down,
                        t.m1 AS tm, d.m1 AS dm
                 FROM truth t FULL OUTER JOIN down d ON t.e = d.e AND t.di = d.di AND t.c = d.c)""",
) + """
SELECT di, count(*) FILTER (WHERE has_truth) AS windows,
       count(*) FILTER (WHERE has_truth AND dm IS DISTINCT FROM tm) AS exceptions,
       count(*) FILTER (WHERE NOT has_truth) AS only_downstream
FROM both_sides GROUP BY di"""

# --- result documents -----------------------------------------------------------------------

_DOC_WT = r"""CASE
  WHEN regexp_full_match(wt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(wt AS TIMESTAMP)
  WHEN regexp_full_match(wt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
    THEN TRY_CAST(regexp_replace(replace(wt, 'T', ' '), '(\.\d{6})\d+', '\1')[:-1] AS TIMESTAMP)
END"""

_DOC_SIDES = f"""
dev AS (SELECT {_DOC_WT} AS window_time, di AS device_id, c AS category,
               sm1_inject_devicetime AS m1_sum_inject_devicetime, sm2_inject_devicetime AS m2_sum_inject_devicetime
        FROM result_docs WHERE sm1_inject_devicetime IS NOT NULL),
snd AS (SELECT {_DOC_WT} AS window_time, di AS device_id, c AS category,
               sm1_inject_sendtime AS m1_sum_inject_sendtime, sm2_inject_sendtime AS m2_sum_inject_sendtime
        FROM result_docs WHERE sm1_inject_sendtime IS NOT NULL),
down AS (SELECT {_DOC_WT} AS window_time, di AS device_id, c AS category,
                sm1 AS m1_sum_downstream, sm2 AS m2_sum_downstream, nbevents AS nbevents_downstream
         FROM result_docs WHERE sm1 IS NOT NULL)"""

_REPORT = _with(_DOC_SIDES, """report AS (
  SELECT dev.window_time, dev.device_id, dev.category, m1_sum_inject_devicetime, m2_sum_inject_devicetime,
         m1_sum_inject_sendtime, m2_sum_inject_sendtime, m1_sum_downstream, m2_sum_downstream, nbevents_downstream,
         m1_sum_inject_devicetime - m1_sum_downstream AS delta_m1_sum_injectdevice_downstream,
         m2_sum_inject_devicetime - m2_sum_downstream AS delta_m2_sum_injectdevice_downstream
  FROM dev
  LEFT JOIN snd ON dev.window_time = snd.window_time AND dev.device_id = snd.device_id AND dev.category = snd.category
  LEFT JOIN down ON dev.window_time = down.window_time AND dev.device_id = down.device_id
                AND dev.category = down.category)""")

DOCS_REPORT = _REPORT + "\nSELECT * FROM report ORDER BY device_id, category, window_time"

DOCS_EXCEPTION_SUMMARY = _REPORT + """
SELECT count(*) FILTER (WHERE delta_m1_sum_injectdevice_downstream IS DISTINCT FROM 0) AS exceptions,
       count(*) AS windows FROM report"""

DOCS_EXCEPTION_LIST = _REPORT + """
SELECT window_time, device_id, category, m1_sum_inject_devicetime, m1_sum_downstream,
       delta_m1_sum_injectdevice_downstream AS delta
FROM report WHERE delta_m1_sum_injectdevice_downstream IS DISTINCT FROM 0"""

DOCS_EXCEPTIONS_BY_DEVICE = _REPORT + """
SELECT device_id, count(*) AS windows,
       count(*) FILTER (WHERE delta_m1_sum_injectdevice_downstream IS DISTINCT FROM 0) AS exceptions,
       count(*) FILTER (WHERE m1_sum_downstream IS NULL) AS missing
FROM report GROUP BY device_id"""

DOCS_M2_EXCEPTIONS = _with(_DOC_SIDES) + """
SELECT dev.window_time, dev.device_id, dev.category, m2_sum_inject_devicetime AS m2_truth,
       m2_sum_downstream AS m2_downstream, m2_sum_inject_devicetime - m2_sum_downstream AS delta_m2
FROM dev LEFT JOIN down ON dev.window_time = down.window_time AND dev.device_id = down.device_id
                       AND dev.category = down.category
WHERE m2_sum_downstream IS NULL
   OR abs(m2_sum_inject_devicetime - m2_sum_downstream) > 1e-6 * greatest(1, abs(m2_sum_inject_devicetime))"""

DOCS_FULL_JOIN = _with(_DOC_SIDES, """ds AS (
  SELECT coalesce(dev.window_time, snd.window_time) AS window_time,
         coalesce(dev.device_id, snd.device_id) AS device_id, coalesce(dev.category, snd.category) AS category,
         m1_sum_inject_devicetime, m2_sum_inject_devicetime, m1_sum_inject_sendtime, m2_sum_inject_sendtime
  FROM dev FULL OUTER JOIN snd ON dev.window_time = snd.window_time AND dev.device_id = snd.device_id
                              AND dev.category = snd.category)""") + """
SELECT coalesce(ds.window_time, down.window_time) AS window_time,
       coalesce(ds.device_id, down.device_id) AS device_id, coalesce(ds.category, down.category) AS category,
       m1_sum_inject_devicetime, m2_sum_inject_devicetime, m1_sum_inject_sendtime, m2_sum_inject_sendtime,
       m1_sum_downstream, m2_sum_downstream, nbevents_downstream,
       m1_sum_inject_devicetime - m1_sum_downstream AS delta_m1, m2_sum_inject_devicetime - m2_sum_downstream AS delta_m2
FROM ds FULL OUTER JOIN down ON ds.window_time = down.window_time AND ds.device_id = down.device_id
                            AND ds.category = down.category"""

DOCS_TRUTH_BASIS_SHIFT = _with(_DOC_SIDES) + """
SELECT coalesce(dev.window_time, snd.window_time) AS window_time,
       coalesce(dev.device_id, snd.device_id) AS device_id, coalesce(dev.category, snd.category) AS category,
       m1_sum_inject_devicetime AS m1_devicetime, m2_sum_inject_devicetime AS m2_devicetime,
       m1_sum_inject_sendtime AS m1_sendtime, m2_sum_inject_sendtime AS m2_sendtime
FROM dev FULL OUTER JOIN snd ON dev.window_time = snd.window_time AND dev.device_id = snd.device_id
                            AND dev.category = snd.category
WHERE m1_sum_inject_devicetime IS NULL OR m1_sum_inject_sendtime IS NULL
   OR m1_sum_inject_devicetime <> m1_sum_inject_sendtime"""

DOCS_DUPLICATE_KEYS = f"""
WITH kinds AS (
  SELECT 'devicetime' AS kind, {_DOC_WT} AS window_time, di AS device_id, c AS category,
         (sm1_inject_devicetime, sm2_inject_devicetime, NULL::BIGINT) AS v
  FROM result_docs WHERE sm1_inject_devicetime IS NOT NULL
  UNION ALL
  SELECT 'sendtime', {_DOC_WT}, di, c, (sm1_inject_sendtime, sm2_inject_sendtime, NULL::BIGINT)
  FROM result_docs WHERE sm1_inject_sendtime IS NOT NULL
  UNION ALL
  SELECT 'downstream', {_DOC_WT}, di, c, (sm1, sm2, nbevents) FROM result_docs WHERE sm1 IS NOT NULL)
SELECT kind, window_time, device_id, category, count(*) AS documents, count(DISTINCT v) AS versions
FROM kinds GROUP BY ALL HAVING count(*) > 1"""

DOCS_LATEST_PER_KEY = f"""
WITH keyed AS (
  SELECT *, CASE WHEN sm1 IS NOT NULL THEN 'downstream'
                 WHEN sm1_inject_devicetime IS NOT NULL THEN 'devicetime'
                 WHEN sm1_inject_sendtime IS NOT NULL THEN 'sendtime' END AS kind,
         {_DOC_WT} AS instant
  FROM result_docs),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kind, instant, di, c ORDER BY written_at DESC, doc_id DESC) AS r
  FROM keyed WHERE kind IS NOT NULL AND instant IS NOT NULL)
SELECT doc_id, wt, di, c, sm1_inject_devicetime, sm2_inject_devicetime, sm1_inject_sendtime, sm2_inject_sendtime,
       sm1, sm2, nbevents, written_at
FROM ranked WHERE r = 1"""

DOCS_OF_FIRST_DEVICE = """
SELECT * FROM result_docs WHERE di = (SELECT di FROM result_docs ORDER BY doc_id LIMIT 1)"""

HUB_SEQUENCE_GAPS = _with(
    _HUB_PARSED,
    """numbered AS (
      SELECT di, CASE WHEN regexp_full_match(id, '.*-[0-9]{1,18}')
                       AND id = di || '-' || regexp_extract(id, '-([0-9]{1,18})$', 1)
                      THEN CAST(regexp_extract(id, '-([0-9]{1,18})$', 1) AS BIGINT) END AS n
      FROM hub_valid)""",
) + """
SELECT di, count(DISTINCT n) AS numbered, count(*) FILTER (WHERE n IS NULL) AS unnumbered,
       min(n) AS first_seq, max(n) AS last_seq,
       coalesce(max(n) - min(n) + 1 - count(DISTINCT n), 0) AS missing
FROM numbered GROUP BY di"""

DOCS_UPSERT_TRUTH = f"""
WITH fresh AS ({SENDER_TRUTH.strip()}),
fresh_keys AS (SELECT basis, CAST(wt AS TIMESTAMP) AS instant, di, c FROM fresh),
old AS (SELECT *, {_DOC_WT} AS instant FROM result_docs)
SELECT wt, di, c, sm1_inject_devicetime, sm2_inject_devicetime, sm1_inject_sendtime, sm2_inject_sendtime,
       sm1, sm2, nbevents
FROM old o
WHERE NOT (o.sm1_inject_devicetime IS NOT NULL AND EXISTS (
             SELECT 1 FROM fresh_keys k WHERE k.basis = 'devicetime' AND k.instant = o.instant AND k.di = o.di
             AND k.c = o.c))
  AND NOT (o.sm1_inject_sendtime IS NOT NULL AND EXISTS (
             SELECT 1 FROM fresh_keys k WHERE k.basis = 'sendtime' AND k.instant = o.instant AND k.di = o.di
             AND k.c = o.c))
UNION ALL
SELECT wt, di, c,
       CASE WHEN basis = 'devicetime' THEN sm1 END, CASE WHEN basis = 'devicetime' THEN sm2 END,
       CASE WHEN basis = 'sendtime' THEN sm1 END, CASE WHEN basis = 'sendtime' THEN sm2 END,
       NULL::BIGINT, NULL::DOUBLE, NULL::BIGINT
FROM fresh"""

HUB_OUTAGES = _with(
    _HUB_PARSED,
    """times AS (SELECT DISTINCT di, dt FROM hub_valid)""",
    """steps AS (SELECT di, dt, lead(dt) OVER (PARTITION BY di ORDER BY dt) AS following FROM times)""",
) + """
SELECT di, make_timestamp(dt * 1000) AS silent_from, make_timestamp(following * 1000) AS silent_to
FROM steps
WHERE following - dt > 420000
   OR (following IS NULL AND dt * 1000 < (SELECT max(arrival_us) FROM hub_valid) - 420000000)"""

DOCS_TRACED_CAUSES = f"""
WITH accepted AS (SELECT * FROM run_log WHERE status = 204),
once AS (SELECT {_end("dt")} AS w, di, c, sum(m1) AS m1
         FROM (SELECT DISTINCT id, di, dt, c, m1, m2 FROM accepted) GROUP BY ALL),
on_time AS (SELECT {_end("dt")} AS w, di, c, sum(m1) AS m1
            FROM (SELECT DISTINCT id, di, dt, c, m1, m2 FROM accepted WHERE st - dt <= 60000) GROUP BY ALL),
every AS (SELECT {_end("dt")} AS w, di, c, sum(m1) AS m1 FROM accepted GROUP BY ALL),
shifted AS (SELECT {_end("dt - 1")} AS w, di, c, sum(m1) AS m1
            FROM (SELECT DISTINCT id, di, dt, c, m1, m2 FROM accepted) GROUP BY ALL),
logged AS (SELECT DISTINCT {_end("dt")} AS w, di, c FROM run_log),
docs AS (SELECT *, {_DOC_WT} AS instant FROM result_docs),
wrong AS (
  SELECT DISTINCT t.instant, t.di, t.c, t.sm1_inject_devicetime AS truth, d.sm1 AS stored
  FROM docs t LEFT JOIN docs d ON d.sm1 IS NOT NULL AND d.instant = t.instant AND d.di = t.di AND d.c = t.c
  WHERE t.sm1_inject_devicetime IS NOT NULL AND t.sm1_inject_devicetime IS DISTINCT FROM d.sm1)
SELECT x.instant AS window_time, x.di AS device_id, x.c AS category, truth AS m1_sum_inject_devicetime,
       stored AS m1_sum_downstream,
       CASE WHEN l.w IS NULL THEN 'other'
            WHEN once.m1 IS NOT DISTINCT FROM stored THEN 'lost message'
            WHEN on_time.m1 IS NOT DISTINCT FROM stored THEN 'late drop'
            WHEN every.m1 IS NOT DISTINCT FROM stored THEN 'counted repeat'
            WHEN shifted.m1 IS NOT DISTINCT FROM stored THEN 'boundary rule' ELSE 'other' END AS cause
FROM wrong x
LEFT JOIN logged l ON l.w = epoch_ms(x.instant) AND l.di = x.di AND l.c = x.c
LEFT JOIN once ON once.w = epoch_ms(x.instant) AND once.di = x.di AND once.c = x.c
LEFT JOIN on_time ON on_time.w = epoch_ms(x.instant) AND on_time.di = x.di AND on_time.c = x.c
LEFT JOIN every ON every.w = epoch_ms(x.instant) AND every.di = x.di AND every.c = x.c
LEFT JOIN shifted ON shifted.w = epoch_ms(x.instant) AND shifted.di = x.di AND shifted.c = x.c"""

ALL_DOCS = "SELECT * FROM result_docs"

_NEW = "written_at > TIMESTAMP '2026-03-02 11:00:00'"


def _outcomes(name: str, old_only: bool) -> str:
    """Outcome of each key with device-time truth, over all documents or those that are not new."""
    rows = f"(SELECT * FROM keyed{f' WHERE NOT ({_NEW})' if old_only else ''})"
    return f"""{name} AS (
  SELECT d.w, d.di, d.c, CASE WHEN count(s.sm1) = 0 THEN 'missing'
         WHEN bool_or(d.sm1_inject_devicetime <> s.sm1) THEN 'mismatch' ELSE 'match' END AS outcome
  FROM {rows} d LEFT JOIN {rows} s ON d.w = s.w AND d.di = s.di AND d.c = s.c AND s.sm1 IS NOT NULL
  WHERE d.sm1_inject_devicetime IS NOT NULL GROUP BY ALL)"""


DOCS_CHANGED_OUTCOMES = _with(
    f"keyed AS (SELECT *, {_DOC_WT} AS w FROM result_docs)", _outcomes("now", False), _outcomes("earlier", True),
    f"touched AS (SELECT DISTINCT w, di, c FROM keyed WHERE {_NEW})") + """
SELECT now.w AS window_time, now.di AS device_id, now.c AS category, earlier.outcome AS outcome_before,
       now.outcome AS outcome_after
FROM now JOIN touched USING (w, di, c) LEFT JOIN earlier USING (w, di, c)"""
