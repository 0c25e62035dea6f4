import re
from itertools import permutations

from ledgerflow.llm import filter_audit, queries


def fails(rows, text):
    """The filters that a text fails, E left out."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text))}


def expected(rows):
    """Every order applied to every part, one document at a time. ``rows``: (key, text, part, good, toxic)."""
    out, judged = {}, []
    for key, text, part, good, toxic in rows:
        f = fails(rows, text)
        f["E"] = key is not None and any(k is not None and k < key and (t or "") == (text or "") for k, t, *_ in rows)
        judged.append((part or "", {c for c in f if f[c]}, good, toxic))
    for part in {p for p, *_ in judged}:
        docs = [d[1:] for d in judged if d[0] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, c in enumerate(order, 1):
                gone = [d for d in left if c in d[0]]
                left = [d for d in left if c not in d[0]]
                total[c] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), sum(c in d[0] for d in docs) - len(gone),
                                                   sum(d[0] == {c} for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_every_order_equals_filtering_one_by_one(spark, corpus, odd_rows, tmp_path):
    shouting = " ".join(f"Word{i}" for i in range(250))
    rows = odd_rows + [(20, shouting), (21, shouting), (22, "same " * 300), (23, "50 % off"), (24, shouting + " #"), (None, "one"), (None, "one")]
    corpus(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(2, 1, 0), (6, 0, 1), (20, 1, 1), (21, 1, None), (21, 0, 0), (99, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    full = [(k, t, ["web", "books", None][i % 3], k in (2, 20, 21), k in (6, 20)) for i, (k, t) in enumerate(rows)]
    got = queries.filter_interactions(spark, str(tmp_path))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = got.collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == expected(full) and len(got) == 3 * 600


def test_no_documents(spark, corpus):
    judged = filter_audit.judge(corpus([(1, "a")]).limit(0))
    assert filter_audit.audit(judged, "ABCDE", "part").count() == 0
