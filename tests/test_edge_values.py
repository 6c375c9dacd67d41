"""Exact division, strict payloads, white space in names and clocks out of range."""

from __future__ import annotations

import time
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from msgclock.functions.payload import decode_payload, with_decoded
from msgclock.functions.timeutil import floor_div, utc_timestamp
from msgclock.operators.deliveries import with_latency, with_received
from msgclock.operators.samples import truncating_div
from msgclock.operators.scan import ordered_scan
from msgclock.plans.runs import solve_exactly
from msgclock.sources.stored_log import stamp


def one(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_division_is_exact_beyond_doubles(spark):
    big = F.lit(2774344800911658310)
    assert one(spark, truncating_div(big, F.lit(1780604)), truncating_div(F.lit(-7), F.lit(2)),
               truncating_div(F.lit(1), F.lit(0)), floor_div(F.lit(-1), 10), floor_div(big, 1780604)) == (
        1558091973797, -3, None, -1, 1558091973797)


@pytest.mark.parametrize("value, status", [
    ('{"message_no":1,"Time":2}', "ok"), ('{ "Time":"2", message_no:1.5 }', "ok"),
    ('{"message_no":1,"Time":2}garbage', "malformed"), ('{"message_no":1,"Time":2}{"x":1}', "malformed"),
    ('{"message_no":1,"Time":2},{"x":1}', "malformed"), ('[{"message_no":1,"Time":2}]', "malformed"),
    ("", "malformed"), (None, "malformed"), ('{"message_no":1', "malformed"), ('{"message_no":1}', "bad_time")])
def test_a_payload_is_one_object(spark, value, status):
    df = spark.createDataFrame([(value,)], "value string")
    assert with_decoded(df).first()["status"] == status
    assert df.select(decode_payload("value")["status"]).first()[0] == status


def test_clocks_out_of_range_give_null(spark):
    assert one(spark, utc_timestamp(F.lit(1772409600000000000)).isNull(), utc_timestamp(F.lit(0)).isNull()) == (True, False)
    rows = spark.createDataFrame([(5, -(1 << 63)), (5, 3)], "received_ms long, sent_ms long")
    assert [r.latency_ms for r in with_latency(rows).collect()] == [None, 2]


def test_each_message_gets_its_own_send_time(spark):
    slow = stamp(spark.range(0, 300_000, 1, 1), "id")
    assert slow.agg(F.countDistinct("sent_ms")).first()[0] > 1


def test_rows_without_a_group_key_are_scanned_as_a_group(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), (7, 3)], "g int, t long")
    got = ordered_scan(rows, ["g"], ["t"], "t", 10, row_number="n", previous={"before": "t"}).collect()
    assert sorted(map(tuple, got), key=str) == [(7, 3, 1, None), (None, 1, 1, None), (None, 2, 2, 1)]


def test_a_setting_of_one_run_in_a_hundred_million_has_a_coefficient():
    # runs, runs with the setting; the second system has the same column twice
    n = Fraction(10 ** 8)
    assert solve_exactly([[n, Fraction(1)], [Fraction(1), Fraction(1)]], [5 * n + 2, Fraction(7)]) == [5, 2]
    assert solve_exactly([[n, n], [n, n]], [n, n]) is None


def test_records_are_stamped_with_the_consumer_clock(spark):
    before = time.time() * 1000 - 1
    for clock in ("row", "batch"):
        rows = with_received(spark.range(4), clock, "at").collect()
        assert all(before <= r["at"] <= time.time() * 1000 + 1 for r in rows)
        assert clock == "row" or len({r["at"] for r in rows}) == 1
