import random
import re

from conftest import WORDS, prose
from pyspark.sql import functions as F

from ledgerflow.llm import licences, pieces, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_counts(text):
    words, seen, lines = WORD.findall(text or ""), {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    again = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(8)}
    repeated = 0
    for line in (text or "").split("\n"):
        repeated += bool(WORD.search(line)) and line in lines
        lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(again)


def test_quality_counts_and_verdicts(corpus, odd_rows):
    rows = odd_rows + [(20, "same line here\n" * 30), (21, "# $ % & < > * | " * 60), (22, "0123 4567 " * 5 + "ZZ 99 #1 " * 50)]
    rows += [(100 + i, prose(i, 300)) for i in range(30)]
    docs = corpus(rows)
    out = quality.score_quality(docs, quality.learn_references(docs)).collect()
    texts = dict(rows)
    for r in out:
        counts = expected_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (r.kept and r.base_failed)
    kept = {r.doc_id for r in out if r.kept}
    assert set(range(100, 130)) <= kept and not kept & {1, 2, 3, 20, 21, 22}
    good = quality.keep_good(docs, quality.learn_references(docs))
    assert good.columns == docs.columns and {r.doc_id for r in good.select("doc_id").collect()} == kept
    assert quality.score_quality(corpus([]), quality.learn_references(corpus([]))).count() == 0


def test_documents_of_every_language_are_kept(corpus):
    greek = prose(50, 300).translate({97 + i: 0x3B1 + i % 24 for i in range(26)})
    rows = [(i, prose(i, 60)) for i in range(40)] + [(100 + i, prose(i, 600)) for i in range(105)] + [(900, greek)]
    # A small language in another script, and more than a hundred others.
    name = F.when(F.col("doc_id") < 100, "xx").when(F.col("doc_id") == 900, "el").otherwise(F.col("doc_id").cast("string"))
    docs = corpus(rows).withColumn("lang", name)
    refs = quality.learn_references(docs)
    assert refs.count() == 106
    out = {r.doc_id: r for r in quality.score_quality(docs, refs).collect()}
    assert all(r.kept for r in out.values()) and out[900].word_distance is None and out[204].word_distance == 0
    assert quality.keep_good(docs, refs).filter("doc_id = 900").first().text == greek


def test_long_text_without_common_words_goes(corpus):
    # Invented language: every fourth word is one of 32 common ones.
    def text(seed, n, common=True):
        rng = random.Random(seed)
        return " ".join(WORDS[rng.randrange(32)] if common and rng.random() < 0.25 else rng.choice(WORDS[32:]) for _ in range(n))

    clean = [(i, text(i, 150 + 150 * (i % 3))) for i in range(240)]
    docs = corpus(clean + [(1000 + i, text(1000 + i, n, False)) for i, n in enumerate([300, 400, 9000])])
    out = {r.doc_id: r for r in quality.score_quality(docs, quality.learn_references(docs)).collect()}
    assert not any(out[1000 + i].kept or out[1000 + i].base_failed for i in range(3))
    assert sum(out[k].kept for k, _ in clean) >= 0.98 * len(clean)


def test_distance_is_symmetric_and_bounded():
    import numpy as np
    p, q = np.array([1.0, 0.0]), np.array([0.0, 1.0])
    assert quality.js_distance(p, p) == 0 and quality.js_distance(p, q) == quality.js_distance(q, p) == 1


def test_piece_counts_equal_those_of_a_unigram_tokenizer(corpus):
    from tokenizers import Tokenizer, models

    letters = [(c, -9.0 - i % 3) for i, c in enumerate(" abcdefghijklmnopqrstuvwxyz")]
    parts = sorted({w[:k] for w in WORDS for k in (2, 3, 5)} | {" " + w[:3] for w in WORDS})
    scored = letters + [(p, -float(3 + i % 12)) for i, p in enumerate(parts) if len(p) > 1]
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *scored], 0, False))
    rows = [(i, " ".join(prose(i, 30 + i).split())) for i in range(20)] + [(50, None), (51, ""), (52, "a"), (53, "a  b ")]
    out = {r.doc_id: r.n_tokens for r in pieces.count_pieces(corpus(rows), pieces.Vocabulary(dict(scored), False)).collect()}
    assert out == {k: len(tokenizer.encode(" " + t).ids) if t else 0 for k, t in rows}
    assert pieces.count_pieces(corpus([]), pieces.Vocabulary(dict(scored))).count() == 0


def test_licences(corpus, odd_rows):
    notice = next(n[2] for n in licences.NOTICES if n[0] == "bsd")
    rows = odd_rows + [(20, "The MIT-License, or the mit license."), (21, "a general public\nlicense; Apache License"), (22, prose(1) + " " + notice),
                       (23, "permit license mit"), (24, "mit"), (25, "license"), (26, "MIT License")]
    docs = corpus(rows)
    out = {r.doc_id: r for r in licences.scan_licences(docs, licences.build_index(docs)).collect()}
    for key, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
        places, r = [i for i, _ in at], out[key]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in at}))
        assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1
    assert out[22].labels == "bsd" and out[22].score == 1 and out[6].labels == ""
    assert licences.scan_licences(corpus([]), licences.build_index(corpus([]))).count() == 0
