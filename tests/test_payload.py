"""Lenient payload decoding and canonical encoding."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from msgclock.functions.payload import decode_payload, encode_key, encode_payload, payload_fields

# (value, message_no, sent_ms, status); the payloads are made up for the test.
CASES = [
    ('{"message_no":0,"Time":1704067200000}', 0, 1704067200000, "ok"),
    ('{"Time":1000,"message_no":1,"x":2}', 1, 1000, "ok"),
    ('{"message_no":"1","Time":"1000"}', 1, 1000, "ok"),
    ('{"message_no":1,"Time":1000.9}', 1, 1000, "ok"),
    ('{"message_no":1,"Time":-1000.9}', 1, -1000, "ok"),
    ('{message_no:1,Time:1000}', 1, 1000, "ok"),
    ('{ "message_no" : 212, "Time" : 1773556120609 }', 212, 1773556120609, "ok"),
    ('{"message_no":2147483648,"Time":1000}', 2147483648, 1000, "ok"),
    ('{"message_no":1,"Time":1000,"pad":"Zürich → 東京 ✓"}', 1, 1000, "ok"),
    ('{"message_no":1,"time":1000}', 1, None, "bad_time"),
    ('{"message_no":1,"Time":"abc"}', 1, None, "bad_time"),
    ('{"message_no":1,"Time":"n/a"}', 1, None, "bad_time"),
    ('{"message_no":1,"Time":{"a":1}}', 1, None, "bad_time"),
    ('{"message_no":1}', 1, None, "bad_time"),
    ('{}', None, None, "bad_time"),
    ('{"Time":1000}', None, 1000, "bad_message_no"),
    ('{"id":36,"Time":1000}', None, 1000, "bad_message_no"),
    ('{"message_no":99999999999999999999999,"Time":1}', None, 1, "bad_message_no"),
    ('[{"message_no":1,"Time":1000}]', None, None, "malformed"),
    ('{"message_', None, None, "malformed"),
    ('', None, None, "malformed"),
    ('123', None, None, "malformed"),
    (None, None, None, "malformed"),
]


def test_decode_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, value string")
    got = {r.i: (r.d.message_no, r.d.sent_ms, r.d.status)
           for r in df.select("i", decode_payload("value").alias("d")).collect()}
    for i, (value, m, s, status) in enumerate(CASES):
        assert got[i] == (m, s, status), value


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-2**62, 2**62), st.integers(-2**52, 2**52)), min_size=1, max_size=20))
def test_encode_then_decode_round_trips(spark, rows):
    df = spark.createDataFrame(rows, "message_no long, sent_ms long")
    out = df.select("message_no", "sent_ms", encode_key().alias("key"),
                    encode_payload().alias("value"))
    out = out.select("*", decode_payload("value").alias("d")).collect()
    for r in out:
        assert r.value == f'{{"message_no":{r.message_no},"Time":{r.sent_ms}}}'
        assert r.key == str(r.message_no)
        assert (r.d.message_no, r.d.sent_ms, r.d.status) == (r.message_no, r.sent_ms, "ok")


def test_decoded_columns_parse_once(spark):
    df = spark.createDataFrame([('{"message_no":3,"Time":4}',)], "value string")
    from msgclock.functions.payload import with_decoded
    out = with_decoded(df)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert out.select(F.col("status")).first()[0] == "ok"


@pytest.mark.parametrize("value, fields", [
    ('{"message_no":1,"Time":2}', ["message_no", "Time"]), ("{}", []), ("[1]", None), (None, None),
    ('{a:null,"b":{"c":1,"a":2},"b":3,"x\\u0041\\n":[{"q":1}]," s ":"{\\"z\\":1}"}', ["a", "b", "xA\n", " s "]),
    ('{"Time":1,"time":2,"":3}', ["Time", "time", ""])])
def test_field_names_of_a_payload(spark, value, fields):
    df = spark.createDataFrame([(value,)], "value string")
    assert df.select(payload_fields("value")).first()[0] == fields
