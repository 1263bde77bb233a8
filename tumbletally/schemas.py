"""Schemas of the inputs, messages and result documents.

Schemas are explicit so that an empty input or an emptied collection keeps its
columns and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six fields of a message; two rows equal in all six are one message.
PAYLOAD = ["id", "di", "dt", "c", "m1", "m2"]

# Key of every windowed result: window end, device, category.
WINDOW_KEY = ["wt", "di", "c"]

# Key of the comparison tables.
REPORT_KEY = ["window_time", "device_id", "category"]

HUB_MESSAGES = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("conn_device", T.StringType()),
    T.StructField("body", T.StringType()),
])

SEND_LOG = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("di", T.StringType()),
    T.StructField("dt", T.LongType()),
    T.StructField("c", T.StringType()),
    T.StructField("m1", T.LongType()),
    T.StructField("m2", T.DoubleType()),
    T.StructField("st", T.LongType()),
    T.StructField("pattern", T.StringType()),
])

READINGS = T.StructType([
    T.StructField("di", T.StringType()),
    T.StructField("msgid", T.LongType()),
    T.StructField("sendtime", T.LongType()),
    T.StructField("catr", T.IntegerType()),
    T.StructField("measure1", T.LongType()),
    T.StructField("m2r", T.DoubleType()),
    T.StructField("r1", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("r3", T.DoubleType()),
])

# One table holds all three kinds of result document; a document carries only
# its own kind's measures and the others are null.
RESULT_DOCS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("wt", T.StringType()),
    T.StructField("di", T.StringType()),
    T.StructField("c", T.StringType()),
    T.StructField("sm1_inject_devicetime", T.LongType()),
    T.StructField("sm2_inject_devicetime", T.DoubleType()),
    T.StructField("sm1_inject_sendtime", T.LongType()),
    T.StructField("sm2_inject_sendtime", T.DoubleType()),
    T.StructField("sm1", T.LongType()),
    T.StructField("sm2", T.DoubleType()),
    T.StructField("nbevents", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

DOC_COLUMNS = [f.name for f in RESULT_DOCS.fields]

# Typed message as the ingest job writes it.
MESSAGE = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("conn_device", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("di", T.StringType()),
    T.StructField("dt", T.LongType()),
    T.StructField("c", T.StringType()),
    T.StructField("m1", T.LongType()),
    T.StructField("m2", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
])

QUARANTINE = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("conn_device", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("reason", T.StringType()),
])

WINDOW_SUMS = T.StructType([
    T.StructField("wt", T.TimestampType()),
    T.StructField("di", T.StringType()),
    T.StructField("c", T.StringType()),
    T.StructField("sm1", T.LongType()),
    T.StructField("sm2", T.DoubleType()),
    T.StructField("nbevents", T.LongType()),
])

RUN_LOG = T.StructType([*SEND_LOG.fields, T.StructField("status", T.IntegerType())])

TABLES = {
    "run_log": RUN_LOG,
    "hub_messages": HUB_MESSAGES,
    "send_log": SEND_LOG,
    "readings": READINGS,
    "result_docs": RESULT_DOCS,
}
