import random
import tracemalloc

import pyarrow as pa
from conftest import prose

from ledgerflow.llm import set_join


def shingles(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").split(" ") for w in w.split()]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Size of each set and the smallest key that links reach, by comparing all pairs."""
    sets = {k: shingles(t) for k, t in rows}
    group = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {k: (len(s), group[k]) for k, s in sets.items()}


def changed(text, n, seed):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(corpus):
    rows = [(i * 3, prose(1000 + i, 15 + i)) for i in range(60)]
    for i in range(0, 60, 4):
        rows += [(1000 + i * 20 + j, changed(rows[i][1], 1 + j % 4, i + j)) for j in range(8)]
    rows += [(5000 + j, changed(prose(77, 90), j % 5, j)) for j in range(150)] + [(6000 + j, prose(78, 60)) for j in range(40)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.duplicate_groups(corpus(rows)).collect()}
    assert got == expected(rows)


def test_odd_rows(corpus, odd_rows):
    out = set_join.duplicate_groups(corpus(odd_rows)).collect()
    assert sorted(r.doc_id for r in out) == sorted(k for k, _ in odd_rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == expected(odd_rows)
    assert set_join.duplicate_groups(corpus([])).count() == 0


def test_families_whose_members_differ_from_their_heads(corpus):
    """Two families of edited copies, and texts between them that are linked with some members of a family only."""
    base = prose(91, 100)
    other = changed(base, 9, 92)
    rows = [(1, base), (2, base), (3, other), (4, other)]
    rows += [(100 + i, changed(base, i % 7, i)) for i in range(60)] + [(200 + i, changed(other, i % 7, 300 + i)) for i in range(60)]
    rows += [(400 + i, changed(changed(base, 4, 500 + i), 4, 600 + i)) for i in range(40)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.duplicate_groups(corpus(rows)).collect()}
    assert got == expected(rows)


def test_a_passage_of_texts_stored_apart_is_common(corpus):
    """Each text lies in a partition of its own, so that none of them holds the passage twice."""
    passage = prose(55, 30)
    rows = [(i, f"{prose(2000 + i, 40)} {passage}") for i in range(6)] + [(6, prose(3000, 40))]
    found = set_join.common_shingles(corpus(rows).selectExpr("doc_id as key", "text").repartition(7, "key"), 3).collect()
    assert len(found) == len(shingles(passage)) and {r.times for r in found} == {6}


def test_copies_edited_too_far_to_be_linked_do_not_meet_in_pairs(corpus, monkeypatch):
    """Pairs left to compare grow with the texts, not with the square of the copies of one text."""
    base, saved, pairs = prose(88, 150).replace("\n", " "), set_join.saved, []

    def counted(df, name):
        out = saved(df, name)
        if name == "candidates":
            pairs.append(out.count())
        return out

    monkeypatch.setattr(set_join, "saved", counted)
    rows = [(1, base), (2, base)] + [(10 + i, changed(base, 6, 700 + i)) for i in range(200)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.duplicate_groups(corpus(rows)).collect()}
    assert got == expected(rows)
    assert pairs[0] <= 2 * len(rows)


def test_texts_are_read_in_small_slices():
    """The memory for many texts at once stays far below what all their words and hashes would take."""
    batch = pa.RecordBatch.from_pydict({"key": list(range(2000)), "text": [prose(i % 50, 600) for i in range(2000)]})
    list(set_join._describe([batch.slice(0, 10)]))
    tracemalloc.start()
    assert sum(b.num_rows for b in set_join._describe([batch])) == 2000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120 << 20
