import hashlib

import numpy as np
from conftest import prose
from pyspark.sql import functions as F

from ledgerflow.llm import simhash


def test_edits_and_likeness(corpus, odd_rows):
    rows = sorted(odd_rows, key=lambda r: (r[0], r[1] or ""))
    out = simhash.compare_with_edits(corpus(odd_rows)).collect()
    assert len(out) == len(rows)
    shown = {}
    for i, (key, text) in enumerate(rows):
        text, following = text or "", rows[(i + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        shown.setdefault(key, set()).add((len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert all((r.n_chars, r.edited_sha256) in shown[r.doc_id] for r in out)
    prints = {r.doc_id: r.fingerprint for r in out}
    assert prints[6] == prints[7] != prints[8] and prints[1] == prints[2]
    assert simhash.compare_with_edits(corpus([])).count() == 0


def test_near_texts_are_near(corpus):
    base = prose(1, 400)
    out = {r.doc_id: r for r in simhash.compare_with_edits(corpus([(1, base), (2, base.replace(" ", " new ", 5)), (3, prose(2, 400))])).collect()}
    assert out[1].near_next > 0.85 > 0.7 > out[2].near_next


def test_block_tables_find_all_within_three_bits(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-2**63, 2**63, (20, 2))
    prints = [tuple(map(int, b)) for b in base]
    for high, low in list(prints):
        for n in range(1, 6):
            flips = rng.choice(128, n, replace=False).tolist()
            value = ((high % 2**64) << 64 | low % 2**64) ^ sum(1 << f for f in flips)
            parts = value >> 64, value & 2**64 - 1
            prints.append(tuple(p - 2**64 if p >> 63 else p for p in parts))
    prints += prints[:5]
    df = spark.createDataFrame(prints, "high long, low long")
    found = {(r.high, r.low): r.near_documents for r in simhash.near_counts(df, df).collect()}
    far = lambda a, b: sum(((x ^ y) % 2**64).bit_count() for x, y in zip(a, b))
    assert found == {a: sum(far(a, b) <= 3 for b in prints) for a in prints}
