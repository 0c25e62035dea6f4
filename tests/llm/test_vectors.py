import hashlib
import math

import numpy as np
import pytest

from ledgerflow.llm import near_vectors, queries, vector_codes

KINDS = "vec_id long, embedding array<float>, label int, key string, row int, n long, home int, code string"


def table(spark, rows):
    """Vectors from (vec_id, vector, label) with further columns whose names operators might use themselves."""
    return spark.createDataFrame([(k, None if v is None else [None if x is None else float(x) for x in v], label, "k", 1, 2, 3, "c")
                                  for k, v, label in rows], KINDS).repartition(3)


def odd(width):
    """Vectors that no operator can use."""
    return [(99001, None, 1), (99002, [None] * width, 1), (99003, [math.nan] + [1] * (width - 1), None), (99004, [math.inf] * width, 2),
            (99005, [], 2), (99006, [1.0], 2)]


def quantised(rows, parts, entries, rounds):
    """Codes by comparing every part with every entry in Python's whole numbers."""
    kept = sorted((k, [math.floor(256 * float(np.float32(x))) for x in v], label) for k, v, label in rows)
    width = len(kept[0][1]) // parts
    books = [[v[p * width:(p + 1) * width] for _, v, _ in kept[:entries]] for p in range(parts)]

    def assign(v, p):
        part = v[p * width:(p + 1) * width]
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for _, v, _ in kept:
                groups.setdefault(assign(v, p)[1], []).append(v[p * width:(p + 1) * width])
            books[p] = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(books[p])]
    out, by_label = {}, {}
    for k, v, label in kept:
        found = [assign(v, p) for p in range(parts)]
        out[k] = ("".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found), label)
        by_label[label] = by_label.get(label, 0) + out[k][1]
    text = ",".join(str(x) for book in books for e in book for x in e)
    return {k: (c, e, by_label[label]) for k, (c, e, label) in out.items()}, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("width", [2, 3, 5])
def test_codes_equal_those_of_a_full_comparison(spark, tmp_path, width):
    rng = np.random.default_rng(width)
    # Coarse values, so that many distances are equal.
    rows = [(int(k), (rng.integers(-3, 4, 16 * width) / 128).tolist(), [None, 1, 2][i % 3]) for i, k in enumerate(rng.permutation(200))]
    table(spark, rows + odd(16 * width) + [(99007, [1e30] * 16 * width, 1)]).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = queries.vector_compression(spark, str(tmp_path))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    codes, checksum = quantised(rows, 16, 64, 2)
    got = got.collect()
    assert {r.vec_id: tuple(r[1:4]) for r in got} == codes and {r.codebooks_sha256 for r in got} == {checksum}


def test_sequency_and_distances():
    for size in (1, 2, 8, 16):
        h = vector_codes.walsh(size)
        assert (h.T @ h == size * np.eye(size)).all() and ((h[1:] != h[:-1]).sum(0) == np.arange(size)).all()


def test_few_vectors_are_their_own_entries(spark):
    few = table(spark, [(3, [0.5] * 20, 1), (3, [0.5] * 20, 1), (5, [-0.5] * 20, 1)] + odd(20))
    got = vector_codes.encode(few, vector_codes.learn(few)).select("row.vec_id", "row.code", "code", "error").collect()
    assert sorted(tuple(r) for r in got) == [(3, "c", "00" * 16, 0)] * 2 + [(5, "c", "02" * 10 + "00" * 6, 0)]
    none = table(spark, odd(20)).filter("vec_id = 99001")
    assert vector_codes.encode(none, vector_codes.learn(none)).count() == 0


def linked(rows, cosine):
    """Number of links and smallest reachable key by comparing all pairs."""
    keys = np.array([k for k, _, _ in rows])
    x = np.array([v for _, v, _ in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= cosine
    label = keys.copy()
    while True:
        least = np.where(near, label, keys.max()).min(1)
        if (least == label).all():
            return {int(k): (int(n) - 1, int(c)) for k, n, c in zip(keys, near.sum(1), label)}
        label = least


def around(rng, centre, spread, n):
    noise = rng.standard_normal((n, len(centre)))
    return centre + spread * noise / np.linalg.norm(noise, axis=1, keepdims=True)


def test_links_equal_those_of_all_pairs(spark, tmp_path):
    rng = np.random.default_rng(5)
    unit = lambda n: (lambda v: v / np.linalg.norm(v, axis=1, keepdims=True))(rng.standard_normal((n, 64)))
    tight, loose = unit(40), unit(30)
    x = np.concatenate([unit(2_000), around(rng, unit(1)[0], 0.15, 1_500), *[around(rng, c, 0.12, 9) for c in tight],
                        *[around(rng, c, 0.3, 12) for c in loose]])
    keys = rng.permutation(len(x))
    rows = [(int(k), v.tolist(), None) for k, v in zip(keys, x)]
    table(spark, rows + odd(64) + [(99010, [0.0] * 64, 1)]).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = queries.near_duplicate_vectors(spark, str(tmp_path))
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    got = {r.vec_id: tuple(r[1:]) for r in got.collect()}
    want = linked(rows, 0.9)
    assert all(got.pop(k) == (0, k, True) for k in [*range(99001, 99007), 99010])
    assert got.keys() == want.keys() and all(kept == (c == k) for k, (_, c, kept) in got.items())
    assert all(got[k][0] <= want[k][0] and got[k][1] >= want[k][1] for k in want)
    tight_keys = [int(k) for k in keys[2_000:3_860]]
    assert all(got[k][:2] == want[k] for k in tight_keys)
    assert sum(n for n, _, _ in got.values()) >= 0.97 * sum(n for n, _ in want.values())


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "PIECE", 60)
    monkeypatch.setattr(near_vectors, "PAIRS_AT_ONCE", 50)
    rng = np.random.default_rng(8)
    # A wide group: near centres, and many vectors linked with a part of it only.
    rows = [(i, v.tolist(), None) for i, v in enumerate(around(rng, np.eye(6)[0], 0.5, 300))]
    got = {r.vec_id: tuple(r[1:]) for r in near_vectors.near_links(table(spark, rows)).collect()}
    want = linked(rows, 0.9)
    assert all(got[k][0] <= want[k][0] for k in want)
    assert sum(n for n, _ in got.values()) >= 0.9 * sum(n for n, _ in want.values())


def test_repeated_rows_and_small_tables(spark):
    same = [(4, [1, 0, 0], 1), (4, [1, 0, 0], 1), (2, [2, 0, 0], 1), (7, [0, 1, 0], 1), (None, [1, 0, 0], 1)]
    got = near_vectors.near_links(table(spark, same)).collect()
    assert sorted(map(tuple, got), key=str) == [(2, 1, 2), (4, 1, 2), (4, 1, 2), (7, 0, 7), (None, 0, None)]
    assert near_vectors.near_links(table(spark, same).limit(0)).count() == 0
    assert [tuple(r) for r in near_vectors.near_links(table(spark, same[3:4])).collect()] == [(7, 0, 7)]
