import zlib
from collections import defaultdict

import numpy as np
from conftest import WORDS, prose

from ledgerflow.llm import mixing, packing


def targets(sizes, weights=(3, 1, 2), budget=1.5, most=2):
    """Share out the budget by weight, again and again while a source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, full = budget * sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > most * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def test_mix_meets_the_targets(corpus, odd_rows):
    docs = corpus([r for r in odd_rows if r[0] != 8] + [(100 + i, prose(i, 10 + i * 7 % 300)) for i in range(700)])
    out = mixing.mix(docs).collect()
    own, taken, aim = defaultdict(int), defaultdict(int), {}
    assert all(0 <= r.times <= 2 for r in out)
    for r in docs.select("source", mixing.word_count(docs["text"]).alias("n")).collect():
        own[r.source] += r.n
    by_size = {v: s for s, v in own.items()}
    for r in out:
        taken[by_size[r.source_size]] += r.size * r.times
        aim[by_size[r.source_size]] = r.target
    wanted = targets(own)
    for s in own:
        assert abs(aim[s] - wanted[s]) < 1e-6 and abs(taken[s] - aim[s]) < 0.01 * aim[s] + 5
    key = lambda rows: sorted((r.doc_id, r.size, r.times) for r in rows)
    assert key(mixing.mix(docs.repartition(7)).collect()) == key(out)
    assert mixing.take(docs).columns == docs.columns
    others = docs.selectExpr("*", "1 AS times", "2 AS _times", "3 AS _copy", "4 AS document", "5 AS col")
    assert mixing.take(others).select(docs.columns).exceptAll(mixing.take(docs)).count() == 0
    assert [tuple(r) for r in mixing.take(others).select(others.columns[-5:]).distinct().collect()] == [(1, 2, 3, 4, 5)]
    assert mixing.mix(corpus([])).count() == 0


def test_packing_is_a_round_trip(corpus, odd_rows):
    from tokenizers import Tokenizer

    definition = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(definition)
    rows = [r for i, r in enumerate(odd_rows) if r not in odd_rows[:i]] + [(100 + i, prose(i, 40 * i).title() + " | <|endoftext|> don't") for i in range(40)]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(corpus(rows), definition).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, text in rows:
        ids, at = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"), 0
        for r in sorted(pieces.pop(key), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    assert not pieces
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 2048 or end.bit_count() == 1
    assert packing.pack(corpus([]), definition).count() == 0


def test_related_texts_share_a_sequence():
    rng = np.random.default_rng(1)
    texts = [rng.integers(1000 * (i % 4), 1000 * (i % 4) + 300, 500).astype(np.uint32) for i in range(32)]
    rows = list(packing.fill(texts))
    alike = [len({i % 4 for i, _, _ in row}) for row in rows if len(row) > 2]
    assert sum(n == 1 for n in alike) >= len(alike) // 2


def test_related_texts_meet_across_the_whole_corpus(corpus, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 20)
    subject = lambda i: " ".join(np.random.default_rng(i).choice(WORDS[i % 10 * 60:][:60], 150))
    sequences = defaultdict(list)
    for r in packing.pack(corpus([(i, subject(i)) for i in range(200)]), packing.read_tokenizer()).collect():
        sequences[r.sequence_id].append((r.doc_id % 10, r.length))
    total = sum(n for row in sequences.values() for _, n in row)
    together = sum(max(sum(n for s, n in row if s == k) for k in range(10)) for row in sequences.values() if len(row) > 1)
    assert together > 0.7 * total


def test_tasks_of_one_process_share_known_words():
    definition = packing.read_tokenizer()
    assert packing._encoder(definition) is packing._encoder(definition)
