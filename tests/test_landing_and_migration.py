"""Typed topic tables and the renumbered log, against answers worked out record by record."""

import bisect
import json
from collections import Counter

from helpers import distinct_log, json_k, read, rows, sorted_rows, utf8
from ledgerflow.plans import migration
from ledgerflow.plans.inputs import Inputs
from ledgerflow.session import new_run_dir


def kind(v):
    if isinstance(v, bool):
        return "boolean"
    return "string" if isinstance(v, str) else "number" if isinstance(v, (int, float)) else "json"


def expected_fields(folder):
    kinds, whole = {}, {}
    for (t, _, _), r in distinct_log(folder).items():
        text = utf8(r["value"])
        for name, v in (json.loads(text) if json_k(text)[0] else {}).items():
            if v is not None:
                kinds.setdefault((t, name), Counter())[kind(v)] += 1
                if kind(v) == "number":
                    whole[t, name] = whole.get((t, name), True) and isinstance(v, int) and -2**63 <= v < 2**63
    out = []
    for (t, name), found in kinds.items():
        best = min(found, key=lambda k: (-found[k], k))
        out.append((t, name, best if best != "number" else "bigint" if whole[t, name] else "double", found[best], found.total() - found[best]))
    return sorted_rows(out)


def test_migrated_groups_read_the_same_records(spark, tables):
    t, target = Inputs(spark, tables), new_run_dir(spark, "test-migration")
    old = {}
    for (topic, p, o), r in distinct_log(tables).items():
        old.setdefault((topic, p), []).append((o, r))
    for held in old.values():
        held.sort(key=lambda x: x[0])
    place = lambda topic, p, x: bisect.bisect_left([o for o, _ in old.get((topic, p), [])], x)
    want = [(r["group_id"], r["topic"], r["partition"], r["committed_offset"], place(r["topic"], r["partition"], r["committed_offset"]))
            for r in read(tables, "consumer_offsets")]
    got = rows(migration.migrate(t, target))
    assert got == sorted_rows((*r, len(old.get((r[1], r[2]), [])) - r[4]) for r in want)
    moved = Inputs(spark, target)
    assert rows(moved.log) == sorted_rows((*k, i, *list(r.values())[3:]) for k, held in old.items() for i, (_, r) in enumerate(held))
    assert rows(moved.offsets.select("group_id", "topic", "partition", "committed_offset")) == sorted_rows((*r[:3], r[4]) for r in want)
    ledger = [{**r, **{e: place(r["topic"], r["partition"], r[e]) for e in ("from_offset", "until_offset")}} for r in read(tables, "offset_ledger")]
    assert rows(moved.ledger) == sorted_rows(r.values() for r in ledger if r["from_offset"] < r["until_offset"])
