"""Properties over generated inputs: the wire encoding round-trips exactly and
window arithmetic agrees with integer maths."""

from datetime import datetime, timezone

from golden import HUB_DDL
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tumbletally.functions.messages import encode_message
from tumbletally.functions.timecols import MAX_EPOCH_MS, MIN_EPOCH_MS, window_end_ms
from tumbletally.operators.messages import valid_messages

# Generated payloads: any text (surrogates excluded, as UTF-8 cannot hold them),
# any device time Spark can hold, any long m1 and any finite double m2.
text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
payload = st.tuples(text, text, st.integers(MIN_EPOCH_MS, MAX_EPOCH_MS), text,
                    st.integers(-(2 ** 63), 2 ** 63 - 1), st.floats(allow_nan=False, allow_infinity=False))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(payload, min_size=1, max_size=40))
def test_encoded_messages_decode_to_the_same_payload(spark, rows):
    df = spark.createDataFrame(rows, "id string, di string, dt long, c string, m1 long, m2 double")
    hub = df.select(F.monotonically_increasing_id().alias("seq_no"), F.lit(0).alias("partition_id"),
                    F.lit(datetime(2026, 1, 1, tzinfo=timezone.utc)).alias("enqueued_at"),
                    F.lit("x").alias("conn_device"), encode_message().alias("body"))
    # Only the six fields are compared; event times near year 1 have no Python datetime.
    back = valid_messages(spark.createDataFrame(hub.collect(), HUB_DDL), keep=[]).select(
        "id", "di", "dt", "c", "m1", "m2").collect()
    got = sorted((r["id"], r["di"], r["dt"], r["c"], r["m1"], r["m2"]) for r in back)
    assert got == sorted((i, d, t, c, m1, 0.0 if m2 == 0 else m2) for i, d, t, c, m1, m2 in rows)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(-10 ** 15, 10 ** 15), min_size=1, max_size=50),
       length=st.integers(1, 3600000))
def test_window_ends_match_integer_maths(spark, values, length):
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    got = [tuple(r) for r in df.select(window_end_ms("ms", length), window_end_ms("ms", length, "right")).collect()]
    assert got == [(v // length * length + length, (v - 1) // length * length + length) for v in values]
