"""Decoding of message bodies, the quarantine reasons and the wire encoding."""

import json
import math

import pytest
from conftest import data_dir
from golden import HUB_DDL
from pyspark.sql import functions as F

from tumbletally.functions.messages import encode_message
from tumbletally.operators.messages import parse_messages, quarantined_messages, valid_messages
from tumbletally.plans import sender

GOOD = '{"id":"d-1", "di":"d", "dt":"1772440000000", "c":"cat-1", "m1":5, "m2":1.25}'

# Bodies made up for the test, each with the reason it must get (None: valid).
CASES = [
    (GOOD, None),
    ('{"di":"d","id":"d-1","c":"cat-1","dt":1772440000000,"m1":5,"m2":1.25,"diag":"größe Δt 重启"}', None),
    ('{"id":"d-1","di":"d","dt":"-5","c":"CAT-2","m1":0,"m2":3}', None),
    (None, "empty"),
    ("", "empty"),
    ("   \t\n", "empty"),
    ('{"id":"d-1", "di":"d", "dt":"17724', "malformed"),
    ("heartbeat d", "malformed"),
    ('[{"id":"d-1"}]', "malformed"),
    ('"just text"', "malformed"),
    ("42", "malformed"),
    ('{"id":"d-1","di":"d","dt":"1","c":"cat-1","m1":5,"m2":1} tail', "malformed"),
    ('{"id":"d-1","di":"d","dt":"1","c":"cat-1","m1":5,"m2":1}\n', None),
    ('{"id":"d-1","di":"d","dt":"1","c":"cat-1","m1":5}', "missing"),
    ('{"id":"d-1","di":"d","dt":"1","c":null,"m1":5,"m2":1}', "missing"),
    ("{}", "missing"),
    ('{"id":"d-1","di":"d","dt":"null","c":"cat-1","m1":5,"m2":1}', "bad_value"),
    ('{"id":"d-1","di":"d","dt":"12.5","c":"cat-1","m1":5,"m2":1}', "bad_value"),
    ('{"id":"d-1","di":"d","dt":"+12","c":"cat-1","m1":5,"m2":1}', "bad_value"),
    ('{"id":"d-1","di":"d","dt":1.5,"c":"cat-1","m1":5,"m2":1}', "bad_value"),
    ('{"id":"d-1","di":"d","dt":"1","c":"cat-1","m1":"5","m2":1}', "bad_value"),
    ('{"id":"d-1","di":"d","dt":"1","c":"cat-1","m1":5.0,"m2":1}', "bad_value"),
    ('{"id":"d-1","di":"d","dt":"1","c":"cat-1","m1":5,"m2":"1.5"}', "bad_value"),
    ('{"id":"d-1","di":"d","dt":"1","c":"cat-1","m1":5,"m2":true}', "bad_value"),
    ('{"id":7,"di":"d","dt":"1","c":"cat-1","m1":5,"m2":1}', "bad_value"),
    ('{"id":"d-1","di":"d","dt":"1","c":4,"m1":5,"m2":1}', "bad_value"),
    ('{"id":"d-1","di":"d","dt":"99999999999999999999","c":"cat-1","m1":5,"m2":1}', "bad_value"),
    ('{"id":"d-1","di":"d","dt":"1","c":"cat-1","m1":99999999999999999999,"m2":1}', "bad_value"),
    (GOOD + GOOD, "malformed"),
    (GOOD + "," + GOOD, "malformed"),
    (GOOD + "}", "malformed"),
    (GOOD + " tail }", "malformed"),
    (GOOD + "] [{ }", "malformed"),
    (GOOD.replace('"', "'"), "malformed"),
    (GOOD.replace("1.25", "NaN"), "malformed"),
    (GOOD.replace("1.25", "Infinity"), "malformed"),
    (GOOD.replace("1.25", "1e999"), "bad_value"),
    (GOOD.replace("1772440000000", "1772440000000\\n"), "bad_value"),
]


@pytest.fixture
def hub(spark):
    rows = [(n, 0, None, "d", b) for n, (b, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, HUB_DDL)


def test_reasons(spark, hub):
    got = {r["seq_no"]: r["reason"] for r in parse_messages(hub).collect()}
    assert [got[n] for n in range(len(CASES))] == [reason for _, reason in CASES]


def test_valid_and_quarantined_rows_partition_the_input(spark, hub):
    valid = {r["seq_no"] for r in valid_messages(hub).collect()}
    bad = {r["seq_no"] for r in quarantined_messages(hub).collect()}
    assert valid | bad == set(range(len(CASES))) and not valid & bad


def test_typed_values(spark, hub):
    rows = {r["seq_no"]: r for r in valid_messages(hub).collect()}
    assert (rows[0]["id"], rows[0]["di"], rows[0]["dt"], rows[0]["c"], rows[0]["m1"], rows[0]["m2"]) == \
        ("d-1", "d", 1772440000000, "cat-1", 5, 1.25)
    assert rows[1]["dt"] == 1772440000000
    assert (rows[2]["dt"], rows[2]["c"], rows[2]["m2"]) == (-5, "CAT-2", 3.0)
    assert rows[0]["event_time"].isoformat() == "2026-03-02T08:26:40"


def test_escapes_and_unicode_are_kept(spark):
    # Made-up body with escapes and non-ASCII text in the strings.
    body = json.dumps({"id": "xé-\"1\"", "di": "d一", "dt": "7", "c": " cat-1 ", "m1": 1, "m2": 0.1})
    df = spark.createDataFrame([(1, 0, None, "d", body)], HUB_DDL)
    row = valid_messages(df).first()
    assert (row["id"], row["di"], row["c"]) == ("xé-\"1\"", "d一", " cat-1 ")


def test_real_measure_reads_as_the_nearest_double(spark):
    values = [322.9083016125845, 11.857633080176678, 0.1, 1e-7, 5e-324, 1.7976931348623157e308, 123456789.12345679]
    bodies = [(n, 0, None, "d", json.dumps({"id": "i", "di": "d", "dt": "1", "c": "c", "m1": 1, "m2": v}))
              for n, v in enumerate(values)]
    got = {r["seq_no"]: r["m2"] for r in valid_messages(spark.createDataFrame(bodies, HUB_DDL)).collect()}
    assert [got[n] for n in range(len(values))] == values


def test_wire_message_round_trip(spark, scratch):
    log = spark.read.parquet(f"{data_dir('odd')}/send_log.parquet")
    published = sender.publish(log, f"{scratch}/wire")
    rows = published.collect()
    source = log.collect()
    assert len(rows) == len(source)
    decoded = sorted((json.loads(r["value"])["id"], r["st"], r["value"]) for r in rows)
    for _, _, value in decoded[:2000]:
        obj = json.loads(value)
        assert list(obj) == ["id", "di", "dt", "c", "m1", "m2"]
        assert isinstance(obj["dt"], str) and isinstance(obj["m1"], int)
    originals = sorted((r["id"], r["di"], str(r["dt"]), r["c"], r["m1"], r["m2"], r["st"]) for r in source)
    back = sorted((o["id"], o["di"], o["dt"], o["c"], o["m1"], o["m2"], st)
                  for o, st in ((json.loads(r["value"]), r["st"]) for r in rows))
    assert back == originals


def test_wire_messages_parse_back_to_the_same_fields(spark):
    df = spark.createDataFrame([("i-1", "dév", 12, "cat-1", 3, 0.30000000000000004)],
                               "id string, di string, dt long, c string, m1 long, m2 double")
    hub = df.select(F.lit(1).cast("long").alias("seq_no"), F.lit(0).alias("partition_id"),
                    F.current_timestamp().alias("enqueued_at"), F.lit("d").alias("conn_device"),
                    encode_message().alias("body"))
    row = valid_messages(hub).first()
    assert (row["id"], row["di"], row["dt"], row["c"], row["m1"]) == ("i-1", "dév", 12, "cat-1", 3)
    assert math.copysign(1, row["m2"]) == 1 and row["m2"] == 0.30000000000000004


def test_times_after_year_9999_are_kept(spark):
    body = GOOD.replace("1772440000000", "253402300800000")
    hub = spark.createDataFrame([(1, 0, None, "d", body)], HUB_DDL)
    assert valid_messages(hub).select(F.unix_micros("event_time")).first()[0] == 253402300800000000
