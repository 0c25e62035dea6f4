"""Approximate audits within their error bounds, and the loading jobs' quarantine rules."""

import math
from collections import Counter, defaultdict

import pytest

from helpers import distinct_log, read
from ledgerflow.plans import log_reports


def test_approx_distinct_keys(spark, tables):
    exact = defaultdict(set)
    parts = set()
    for (t, p, _), r in distinct_log(tables).items():
        parts.add((t, p))
        if r["key"] is not None:
            exact[(t, p)].add(bytes(r["key"]))
    got = {(r.topic, r.partition): r.distinct_keys for r in log_reports.approx_distinct_keys(spark, tables).collect()}
    assert set(got) == parts
    for k in parts:
        n = len(exact[k])
        assert (got[k] == 0) if n == 0 else abs(got[k] - n) <= 0.05 * n, k


def test_approx_value_size_quantiles(spark, tables):
    sizes = defaultdict(list)
    for (t, _, _), r in distinct_log(tables).items():
        if r["value"] is not None:
            sizes[t].append(len(r["value"]))
    got = {r.topic: (r.p50, r.p90, r.p99) for r in log_reports.approx_value_size_quantiles(spark, tables).collect()}
    assert set(got) == set(sizes)
    for t, v in sizes.items():
        v.sort()
        n = len(v)
        for q, g in zip((0.5, 0.9, 0.99), got[t]):
            pos = max(1, math.ceil(q * n))
            lo, hi = max(1, pos - math.floor(0.01 * n)), min(n, pos + math.floor(0.01 * n))
            assert g in v[lo - 1:hi], (t, q)


def test_approx_hot_keys(spark, tables):
    counts = defaultdict(Counter)
    for (t, _, _), r in distinct_log(tables).items():
        if r["key"] is not None:
            counts[t][bytes(r["key"])] += 1
    got = {(r.topic, bytes(r.key)): r.records_estimate for r in log_reports.approx_hot_keys(spark, tables).collect()}
    for t, c in counts.items():
        n = sum(c.values())
        for k, m in c.items():
            if m >= 0.01 * n:
                assert (t, k) in got
            if (t, k) in got:
                assert m >= 0.005 * n
                assert abs(got[(t, k)] - m) <= 0.001 * n
    assert got
