"""Resume-offset rules, range cutting examples and ledger laws on small frames built here."""

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from helpers import rows
from ledgerflow.operators import ledger as led
from ledgerflow.operators import offsets as offs
from ledgerflow.operators.log import range_join

BOUNDS = "topic string, partition int, earliest_offset bigint, end_offset bigint"
OFFS = "group_id string, topic string, partition int, committed_offset bigint"
LEDGER = "group_id string, topic string, partition int, from_offset bigint, until_offset bigint, status int"


def _split(spark, c, end, min_size=100, max_size=1000):
    starts = spark.createDataFrame([("g", "t", 0, c)], OFFS)
    bounds = spark.createDataFrame([("t", 0, 0, end)], BOUNDS)
    return [(r.from_offset, r.until_offset) for r in
            led.split_backlog(starts, bounds, min_size, max_size).orderBy("from_offset").collect()]


@pytest.mark.parametrize("c,end,want", [
    (0, 101, [(0, 101)]), (0, 100, []), (0, 1100, [(0, 1000)]),
    (0, 2500, [(0, 1000), (1000, 2000), (2000, 2500)]),
    (5000, 7050, [(5000, 6000), (6000, 7000)]), (900, 800, []), (900, 900, []),
    (2**31 + 5, 2**31 + 1205, [(2**31 + 5, 2**31 + 1005), (2**31 + 1005, 2**31 + 1205)]),
])
def test_split_examples(spark, c, end, want):
    assert _split(spark, c, end) == want


def test_split_rejects_bad_sizes(spark):
    with pytest.raises(ValueError):
        _split(spark, 0, 10, 1000, 1000)


@settings(max_examples=25, deadline=None)
@given(c=st.integers(0, 10_000), lag=st.integers(-50, 20_000), min_size=st.integers(0, 300),
       extra=st.integers(1, 2000))
def test_split_laws(spark, c, lag, min_size, extra):
    max_size = min_size + extra
    got = _split(spark, c, c + lag, min_size, max_size)
    if lag <= min_size:
        assert got == []
        return
    assert got[0][0] == c
    for (f, u), (f2, _) in zip(got, got[1:]):
        assert u == f2
    assert all(min_size < u - f <= max_size for f, u in got)
    assert c + lag - got[-1][1] <= min_size


def _resolve(spark, stored, policy):
    subs = spark.createDataFrame([("g", "t")], "group_id string, topic string")
    bounds = spark.createDataFrame([("t", 0, 10, 50), ("t", 1, 20, 60)], BOUNDS)
    offsets = spark.createDataFrame([("g", "t", p, c) for p, c in stored.items()], OFFS)
    groups = spark.createDataFrame([("g", policy, dt.datetime(2026, 1, 1))],
                                   "group_id string, auto_offset_reset string, created_at timestamp")
    res = offs.current_offsets_with_reset(subs, offsets, bounds, groups)
    return {r.partition: r.committed_offset for r in res.offsets.collect()}, res.rejected.collect()


@pytest.mark.parametrize("stored,policy,want", [
    ({0: 5}, "smallest", {0: 50, 1: 60}),          # a partition without offset: the whole topic goes to the end
    ({0: 5}, None, {0: 50, 1: 60}),
    ({0: 5, 1: 30}, "SMALLEST", {0: 10, 1: 20}),   # all present, earliest policy
    ({0: 5, 1: 30}, "Earliest", {0: 10, 1: 20}),
    ({0: 5, 1: 30}, "largest", {0: 50, 1: 60}),
    ({0: 5, 1: 30}, "latest", {0: 50, 1: 60}),
    ({0: 5, 1: 30}, None, {0: 10, 1: 30}),         # no policy: clamp to earliest
    ({0: 5, 1: 99}, None, {0: 10, 1: 99}),         # beyond the end is kept
])
def test_resume_rules(spark, stored, policy, want):
    got, rejected = _resolve(spark, stored, policy)
    assert got == want and not rejected


@pytest.mark.parametrize("policy", ["none", " latest ", "earliest "])
def test_unknown_policy_rejects_group(spark, policy):
    got, rejected = _resolve(spark, {0: 5, 1: 30}, policy)
    assert got == {} and [(r.group_id, r.policy) for r in rejected] == [("g", policy)]


def test_partition_earliest_rule(spark):
    subs = spark.createDataFrame([("g", "t"), ("g", "t")], "group_id string, topic string")
    bounds = spark.createDataFrame([("t", 0, 10, 50), ("t", 1, 20, 60)], BOUNDS)
    offsets = spark.createDataFrame([("g", "t", 0, 5)], OFFS)
    got = {r.partition: r.committed_offset
           for r in offs.current_offsets(subs, offsets, bounds, "partition_earliest").collect()}
    assert got == {0: 10, 1: 20}


def test_commits_only_move_forward(spark):
    offsets = spark.createDataFrame([("g", "t", 0, 100), ("g", "t", 1, 5)], OFFS)
    commits = spark.createDataFrame(
        [("g", "t", 0, 50), ("g", "t", 1, 70), ("g", "t", 1, 70), ("g", "t", 2, 9)],
        "group_id string, topic string, partition int, until_offset bigint")
    once = offs.commit_offsets(offsets, commits)
    assert {r.partition: r.committed_offset for r in once.collect()} == {0: 100, 1: 70, 2: 9}
    assert rows(offs.commit_offsets(once, commits)) == rows(once)


def _ledger(spark):
    data = [("g", "t", 0, 0, 100, 0), ("g", "t", 0, 0, 100, 0), ("g", "t", 0, 100, 200, 1),
            ("g", "t", 0, 200, 300, 2), ("g", "t", 0, 200, 300, 0), ("g", "t", 0, 900, -100, 1),
            ("g", "t", 0, 300, 400, 3), ("h", "t", 0, 0, 100, 1), ("g", "u", 0, 0, 10, 1)]
    return spark.createDataFrame(data, LEDGER)


def test_recover_is_idempotent_and_leaves_no_in_flight(spark):
    ledger = _ledger(spark)
    bounds = spark.createDataFrame([("t", 0, 150, 1000)], BOUNDS)
    once = led.recover_ledger(ledger, bounds)
    assert rows(led.recover_ledger(once, bounds)) == rows(once)
    assert once.where(F.col("status") == 1).count() == 0
    assert once.count() <= ledger.count()
    # Rows of a partition without bounds keep their offsets.
    assert ("g", "u", 0, 0, 10, 0) in rows(once)


def test_recover_for_some_groups_leaves_others(spark):
    ledger = _ledger(spark)
    bounds = spark.createDataFrame([("t", 0, 150, 1000)], BOUNDS)
    groups = spark.createDataFrame([("g",)], "group_id string")
    got = led.recover_ledger(ledger, bounds, groups)
    assert rows(got.where(F.col("group_id") == "h")) == rows(ledger.where(F.col("group_id") == "h"))


def test_claim_complete_delete(spark):
    ledger = _ledger(spark)
    keys = led.next_ranges(ledger, 2)
    claimed = led.claim_ranges(ledger, keys)
    assert rows(claimed) != rows(ledger.select(claimed.columns))
    assert rows(led.claim_ranges(claimed, keys)) == rows(claimed)
    assert claimed.count() == ledger.count()
    done = led.complete_ranges(claimed)
    changed = {r for r in rows(done)} - {r for r in rows(claimed)}
    assert all(r[5] == 2 for r in changed)
    left = led.delete_done_ranges(done)
    assert left.where(F.col("status") == 2).count() == 0


def test_range_join_bucket_path_matches_broadcast(spark):
    log = spark.createDataFrame([("t", 0, o) for o in range(0, 5000, 7)], "topic string, partition int, offset bigint")
    ranges = spark.createDataFrame([("t", 0, f, f + s) for f, s in [(0, 10), (5, 3000), (2990, 20), (4000, 1)]],
                                   "topic string, partition int, from_offset bigint, until_offset bigint")
    a = rows(range_join(log, ranges))
    b = rows(range_join(log, ranges, broadcast_rows=0))
    want = sorted((o, f, u) for (_, _, f, u) in ranges.collect() for o in range(0, 5000, 7) if f <= o < u)
    assert a == b
    assert sorted((r[2], r[3], r[4]) for r in a) == want


def test_a_long_backlog_is_cut_by_many_tasks(spark):
    starts = spark.createDataFrame([("g", "t", 0, 0)], "group_id string, topic string, partition int, committed_offset long")
    bounds = spark.createDataFrame([("t", 0, 0, 20_000_050)], "topic string, partition int, earliest_offset long, end_offset long")
    parts = led.split_backlog(starts, bounds).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.min("from_offset").alias("low")).collect()
    assert sum(r.n for r in parts) == 20_000 and min(r.low for r in parts) == 0
    assert max(r.n for r in parts) <= 10_000
