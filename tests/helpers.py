"""Shared test helpers: row normalisation, DuckDB runs over a folder, brute-force decoding."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
import pyarrow.parquet as pq

TABLES = ["log_records", "topics", "consumer_groups", "subscriptions", "consumer_offsets",
          "offset_commits", "offset_ledger"]


def norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def sorted_rows(it):
    return sorted((tuple(norm(x) for x in r) for r in it), key=_key)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted_rows(con.execute(sql).fetchall())


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def utf8(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _reject(_):
    raise ValueError("not JSON")


def json_k(text):
    """(is one JSON object, its integer k or None), decided by Python's json module."""
    if text is None:
        return False, None
    try:
        o = json.loads(text, parse_constant=_reject)
    except (ValueError, RecursionError):
        return False, None
    if not isinstance(o, dict):
        return False, None
    k = o.get("k")
    if isinstance(k, int) and not isinstance(k, bool) and -2**63 <= k < 2**63:
        return True, k
    return True, None


def distinct_log(folder: str) -> dict[tuple, dict]:
    """One row per (topic, partition, offset)."""
    out = {}
    for r in read(folder, "log_records"):
        out.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return out


def bounds(folder: str) -> dict[tuple, tuple[int, int]]:
    b = {}
    for (t, p, o) in distinct_log(folder):
        lo, hi = b.get((t, p), (o, o))
        b[(t, p)] = (min(lo, o), max(hi, o))
    return {k: (lo, hi + 1) for k, (lo, hi) in b.items()}


def partition_earliest_starts(folder: str) -> dict[tuple, int]:
    """Resume offsets with missing partitions at their earliest offset, per (group, topic, partition)."""
    b = bounds(folder)
    stored = {(r["group_id"], r["topic"], r["partition"]): r["committed_offset"]
              for r in read(folder, "consumer_offsets")}
    subs = {(r["group_id"], r["topic"]) for r in read(folder, "subscriptions")}
    out = {}
    for g, t in subs:
        for (bt, p), (e, n) in b.items():
            if bt != t:
                continue
            c = stored.get((g, t, p))
            out[(g, t, p)] = e if c is None else max(c, e)
    return out
