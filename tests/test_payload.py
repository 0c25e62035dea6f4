"""Payload parsing (one JSON object with an integer k) against Python's json module."""

from collections import defaultdict

from helpers import distinct_log, json_k, partition_earliest_starts, bounds, rows, sorted_rows, utf8
from ledgerflow.plans import ingest_jobs, log_reports

# Made-up payload texts around the edges of "one complete JSON object with an integer k".
TEXTS = ['{"k": 5}', ' {"k": -7} \n', '{"k": "5"}', '{"j": 1}', '{"k": 5', '{"k": 5}}', '{"k": 5} x',
         '[1, 2]', '7', '', 'null', '{"k": 1.5}', '{"k": true}', '{"k": null}', "{'k': 1}",
         '{"k": 9223372036854775807}', '{"k": {"k": 1}}', '{"a": [1, {"k": 2}], "k": 3}', '{"k": NaN}',
         '{"k": 1}{"k": 2}', '﻿{"k": 1}', '{"k":\t42}', '{"k": 1}, "x": 2', '{"k": 3} , "a": {"k": 9}', '{"k": 1}, {"k": 2}',
         '{"k": 1}, "z": 1', '{"k": [1, 2], "s": "],["}']


def test_payload_k_sums(spark, tables):
    agg = defaultdict(lambda: [0, 0, 0, None, None])
    for (t, _, _), r in distinct_log(tables).items():
        a = agg[t]
        a[0] += 1
        _, k = json_k(utf8(r["value"]))
        if k is not None:
            a[1] += 1
            a[2] += k
            a[3] = k if a[3] is None else min(a[3], k)
            a[4] = k if a[4] is None else max(a[4], k)
    want = sorted_rows((t, *a) for t, a in agg.items())
    assert rows(log_reports.payload_k_sums(spark, tables)) == want


def test_payload_parse_failures(spark, tables):
    want = []
    for (t, p, o), r in distinct_log(tables).items():
        v = r["value"]
        if v is None:
            continue
        try:
            text = bytes(v).decode("utf-8")
        except UnicodeDecodeError:
            want.append((t, p, o, "invalid_utf8", len(v)))
            continue
        if not json_k(text)[0]:
            want.append((t, p, o, "not_json_object", len(v)))
    assert rows(log_reports.payload_parse_failures(spark, tables)) == sorted_rows(want)


def test_first_batch_summary(spark, tables):
    b = bounds(tables)
    log = distinct_log(tables)
    ranges = defaultdict(list)
    for (g, t, p), s in partition_earliest_starts(tables).items():
        n = b[(t, p)][1]
        if n - s <= 100:
            continue
        f = s
        while f < n:
            u = min(f + 1000, n)
            if u - f > 100:
                ranges[g].append((f, t, p, u))
            f += 1000
    want = []
    for g, rs in ranges.items():
        for f, t, p, u in sorted(rs)[:10]:
            recs = [r for (lt, lp, lo), r in log.items() if lt == t and lp == p and f <= lo < u]
            ks = [json_k(utf8(r["value"]))[1] for r in recs]
            want.append((g, t, p, f, u, len(recs), sum(k for k in ks if k is not None)))
    assert rows(ingest_jobs.first_batch_summary(spark, tables)) == sorted_rows(want)
