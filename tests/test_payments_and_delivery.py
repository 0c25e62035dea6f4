"""Typed payments, delivery audits, delays and retention against answers worked out record by record."""

import datetime as dt
import json
import math

import pytest

from helpers import duck, json_k, rows, utf8
from ledgerflow.operators import delivery, segments
from ledgerflow.operators.log import range_join
from ledgerflow.plans import offset_reports

GTPO = "group_id string, topic string, partition int, offset long"


def members(value):
    """The top-level members of a payload that is one JSON object, else None."""
    text = utf8(value)
    return json.loads(text) if json_k(text)[0] else None


def test_delays_lie_between_their_neighbours(spark, tables):
    got = {(r[0], r[1]): r[2:] for r in rows(offset_reports.delivery_delay(spark, tables))}
    want = {(r[0], r[1]): r[2:] for r in duck(tables, offset_reports.DELAYS_SQL)}
    assert got.keys() == want.keys()
    for k, (delivered, waiting, delays) in want.items():
        assert got[k][:2] == (delivered, waiting)
        for q, value in zip((0.5, 0.99), got[k][2:]):
            if not delays:
                assert value is None
                continue
            at, spread = math.ceil(q * len(delays)), 0.01 * len(delays) + 1
            assert delays[max(int(at - spread), 1) - 1] <= value <= delays[min(int(at + spread), len(delays)) - 1]


def test_a_later_request_never_delays_a_record(spark):
    t = lambda s: dt.datetime(2026, 1, 1, 0, 0, s)
    asked = spark.createDataFrame([("g", "t", 0, 10, t(5)), ("g", "t", 0, 20, t(3)), ("g", "t", 0, 30, t(9)), ("g", "t", 0, 30, t(8))],
                                  "group_id string, topic string, partition int, until_offset long, requested_at timestamp")
    got = [(r.from_offset, r.until_offset, r.delivered_us % 60_000_000 // 1_000_000) for r in segments.delivery_times(asked).orderBy("from_offset").collect()]
    assert got == [(0, 10, 3), (10, 20, 3), (20, 30, 8)]


@pytest.mark.parametrize("lost", [[], [3], [3, 20_000, 39_999]])
def test_audit_finds_exactly_what_is_lost(spark, lost):
    log = spark.range(60_000).selectExpr("'t' as topic", "0 as partition", "id as offset")
    log = log.unionByName(log.where("offset < 10"))
    offsets = spark.createDataFrame([("g", "t", 0, 40_000), ("h", "t", 0, 0), ("h", "u", 5, 7)], "group_id string, topic string, partition int, committed_offset long")
    output = spark.range(40_020).selectExpr("'g' as group_id", "'t' as topic", "0 as partition", "id as offset")
    output = output.where(~output["offset"].isin(lost)) if lost else output
    output = output.unionByName(output.where("offset in (7, 40001)"))
    missing = delivery.missing_records(output, log, offsets)
    assert rows(missing) == [("g", "t", 0, o) for o in lost]
    got = rows(delivery.delivery_summary(output, log, offsets, missing))
    assert got == [("g", "t", 0, 40_000, len(lost), lost[0] if lost else None, 2, 20), ("h", "t", 0, 0, 0, None, 0, 0), ("h", "u", 5, 0, 0, None, 0, 0)]


def test_one_long_range_leaves_short_ones_their_narrow_buckets(spark):
    log = spark.range(0, 200_000, 50).selectExpr("'t' as topic", "0 as partition", "id as offset")
    ranges = [("t", 0, 0, 200_000)] + [("t", 0, a, a + 900) for a in range(500, 200_000, 20_000)]
    table = spark.createDataFrame(ranges, "topic string, partition int, from_offset long, until_offset long")
    want = sorted((o, a, b) for _, _, a, b in ranges for o in range(0, 200_000, 50) if a <= o < b)
    for options in ({}, {"broadcast_rows": 0}):
        joined = range_join(log, table, **options)
        assert sorted((r.offset, r.from_offset, r.until_offset) for r in joined.collect()) == want
        plan = joined._jdf.queryExecution().optimizedPlan().toString()
        assert "1024" in plan and "262144" in plan
