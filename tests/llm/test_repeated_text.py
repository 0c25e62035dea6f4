from conftest import prose
from pyspark.sql import functions as F

from ledgerflow.llm import lines, repeats


def expected_left(rows, length=100):
    """Bytes left and removed runs per document, from a table of every string's first place."""
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            s = data[i:i + length]
            if s in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(s)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out[key] = bytes(b for b, g in zip(data, gone) if not g), spans
    return out


def left(df):
    return {r.doc_id: (bytes(r.kept), len(r.spans)) for r in df.collect()}


def test_later_copies_of_strings_go(corpus):
    shared, other = prose(500, 60), "é漢😀" * 60
    rows = [(i, prose(i, 40)) for i in range(20)]
    rows += [(20 + i, prose(40 + i, i) + shared[i:] + prose(80 + i, 9)) for i in range(12)]
    rows += [(40, other), (41, "x" + other[3:]), (42, "ab" * 200), (43, "ab" * 51), (44, shared[:99]), (45, shared[:100]),
             (46, shared + "\n" + shared)]
    assert left(repeats.remove_copies(corpus(rows))) == expected_left(rows)


def test_strings_of_odd_rows(corpus, odd_rows):
    rows = [r for i, r in enumerate(odd_rows) if r not in odd_rows[:i]]
    assert left(repeats.remove_copies(corpus(odd_rows))) == expected_left(rows)
    assert repeats.remove_copies(corpus([])).count() == 0
    assert left(repeats.remove_copies(corpus([(None, prose(1)), (3, prose(1))])))[3][1] == 0


def test_repeated_passages_go_and_first_copies_stay(corpus):
    passage = prose(900, 480)
    rows = [(1, prose(1) + "\n" + passage), (2, prose(2, 60) + "\n" + passage + "\n" + prose(3, 60)), (3, prose(4, 240)),
            (4, passage), (5, "- - -\n" * 30)]
    out = {r.doc_id: r for r in lines.remove_repeats(corpus(rows)).select("document.*", F.col("n_removed").alias("gone")).collect()}
    for key in (1, 3):
        assert (out[key].text, out[key].gone) == (dict(rows)[key], 0)
    own, n = set((prose(2, 60) + "\n" + prose(3, 60)).split("\n")), passage.count("\n") + 1
    for key in (2, 4):
        assert out[key].gone > n // 2
        kept = out[key].text.split("\n")
        assert set(kept) <= own | set(passage.split("\n")) | {""}
    assert own <= set(out[2].text.split("\n"))


def expected_lines(rows):
    """Lines left per document: a line goes if it lies in a passage of 2 lines and 100 bytes that stood before."""
    seen, out = set(), {}
    for key, text in sorted(rows):
        own = text.split("\n")
        gone = set()
        for i in range(len(own)):
            for j in range(i + 2, len(own) + 1):
                passage = "\n".join(own[i:j])
                if len(passage.encode()) >= 100:
                    if passage in seen:
                        gone.update(range(i, j))
                    seen.add(passage)
        out[key] = [line for i, line in enumerate(own) if i not in gone], len(gone)
    return out


def test_short_passages_inside_texts_go(corpus):
    rows = []
    for i, width in enumerate([12, 12, 12, 12, 3, 3, 3, 3]):
        passage = prose(700 + i, width * (2 + i % 4) * (1 if width == 12 else 6), width)
        rows += [(10 * i + k, "\n".join([prose(1000 + 10 * i + k, 48), passage, prose(2000 + 10 * i + k, 48)])) for k in range(3)]
    out = {r.doc_id: (r.text.split("\n"), r.gone) for r in lines.remove_repeats(corpus(rows)).select("document.*", F.col("n_removed").alias("gone")).collect()}
    assert out == expected_lines(rows)
    assert [out[10 * i + 1][1] for i in range(4)] == [2, 3, 4, 5]


def test_one_copy_stays_of_a_passage_that_follows_itself(corpus):
    line = prose(5, 20, 20)
    out = lines.remove_repeats(corpus([(1, "\n".join([line] * 6)), (2, line + "\n\n"), (3, line + "\n\n")])).select("document.*").collect()
    assert {r.doc_id: r.text for r in out} == {1: f"{line}\n{line}\n", 2: line + "\n\n", 3: line + "\n\n"}


def test_passages_of_odd_rows(corpus, odd_rows):
    docs = corpus(odd_rows)
    out = lines.remove_repeats(docs)
    rows = out.select("document.*").collect()
    assert list(rows[0].asDict()) == docs.columns
    assert sorted(r.doc_id for r in rows) == sorted(k for k, _ in odd_rows)
    assert all(r.listed == "l" and r._key == "_k" for r in rows)
    texts = {r.doc_id: r.text for r in rows}
    assert texts[1] is None and texts[5] == dict(odd_rows)[5] and texts[6] == prose(6) and len(texts[7]) < len(prose(6))
    assert lines.remove_repeats(corpus([])).count() == 0
