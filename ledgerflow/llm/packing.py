"""Packing documents into training sequences, related ones together.

A sample of the documents, as many as the square root of their number, leads:
every document joins the leader most like it. Documents are sorted by leader,
and each stretch of that order is a shard, so related texts from anywhere meet.
Each shard keeps a BM25 index over the token ids of its texts, weighted by
counts over all documents. The longest unused text opens a sequence, the index
returns the unused texts most like it, and these fill the window in turn. A text that
is longer than the space left is cut; its rest stays in the pool. So every
sequence is full but the last of a shard, which is cut into lengths that are
powers of two and need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import LOWER, Hasher, Known, Texts, chunks, distinct, ramp, strings, words
from ledgerflow.llm.storage import saved

WINDOW = 2048
END_ID = 1
#: Documents that share one index.
SHARD_DOCUMENTS = 1_500
#: Terms of the opening text that are looked up, and the usual BM25 constants.
QUERY_TERMS = 12
K1, B = 1.2, 0.75
#: Distinct words encoded together, and what stands between them.
TOGETHER = 100
BORDER = "|"


class Encoder:
    """Token ids of whole slices of text, each distinct word encoded once.

    For tokenizers that drop white space and never join words across it.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.known, self.ids = Tokenizer.from_str(definition), Known(), np.array([END_ID], np.uint32)
        border = self.tokenizer.encode(BORDER, add_special_tokens=False).ids
        self.border = border[0] if len(border) == 1 else None
        # Where case makes no difference, words are told apart without it, unless they may hold a special token.
        self.any_case = self.tokenizer.encode("Abc", add_special_tokens=False).ids == self.tokenizer.encode("abc", add_special_tokens=False).ids
        self.special = np.isin(np.arange(256), [t.content.encode()[0] for t in self.tokenizer.get_added_tokens_decoder().values()])

    def _encode(self, items: list[str]) -> list[np.ndarray]:
        """Ids of each word. Many words are encoded together, with a border between them."""
        out: list = [None] * len(items)
        plain = [i for i, w in enumerate(items) if BORDER not in w] if self.border is not None else []
        groups = [plain[i:i + TOGETHER] for i in range(0, len(plain), TOGETHER)]
        joined = [f" {BORDER} ".join(items[i] for i in g) for g in groups]
        for group, e in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(e.ids, np.uint32)
            cuts = [-1, *np.flatnonzero(ids == self.border).tolist(), len(ids)]
            for i, a, b in zip(group, cuts, cuts[1:]):
                out[i] = ids[a + 1:b]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([items[i] for i in rest], add_special_tokens=False)):
            out[i] = np.array(e.ids, np.uint32)
        return out

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text closed by the end id, and the offset of each text."""
        texts = Texts(column)
        begin, end, off = words(texts)
        data = texts.bytes
        if self.any_case:
            data = LOWER[data]
            keep = np.unique(np.searchsorted(begin, np.flatnonzero(self.special[texts.bytes]), "right") - 1)
            at = ramp(begin[keep], end[keep] - begin[keep])
            data[at] = texts.bytes[at]
        hashes, codes, first = distinct(Hasher(data)(begin, end))
        if len(self.known.hashes) + len(hashes) > self.known.limit:
            self.known, self.ids = Known(), self.ids[:1]

        def encode(new: np.ndarray) -> np.ndarray:
            """Where the ids of new words lie in ``self.ids``: place and number in one."""
            encoded = self._encode(strings(data, begin[first[new]], end[first[new]]).to_pylist())
            size = np.array([len(e) for e in encoded], np.int64)
            place = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate([self.ids, *encoded])
            return place << 24 | size

        where = np.append(self.known.get(hashes, encode), 1)
        where = where[np.insert(codes.astype(np.int64), off[1:], len(hashes))]
        size = where & 0xFFFFFF
        ids = self.ids[ramp(where >> 24, size)]
        return ids, np.concatenate([[0], np.cumsum(size)])[off + np.arange(len(off))]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """One encoder for all tasks that a Python process runs, so that words met before are not encoded again."""
    return Encoder(definition)


def _terms(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count of every distinct term of each text, in order of term."""
    pairs = np.repeat(np.arange(len(texts)), [len(t) for t in texts]) | np.concatenate(texts).astype(np.int64) << 32
    pairs, tf = np.unique(pairs, return_counts=True)
    return pairs & 0xFFFFFFFF, pairs >> 32, tf


@dataclass
class Statistics:
    """Number of texts, their mean length, and in how many of them each token id occurs."""

    n: int
    mean: float
    df: np.ndarray

    def weight(self, texts: list[np.ndarray], text: np.ndarray, term: np.ndarray, tf: np.ndarray) -> np.ndarray:
        """BM25 weight of each term in its text."""
        size, df = np.array([len(t) for t in texts]), self.df[term]
        return np.log(1 + (self.n - df + 0.5) / (df + 0.5)) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size[text] / self.mean))

    def subjects(self, texts: list[np.ndarray], leaders: Index | None) -> list[bytes]:
        """Sort keys that bring related texts together: the closest leader, then the terms that say most, the strongest first."""
        text, term, tf = _terms(texts)
        weight = np.where(self.df[term] > 1, self.weight(texts, text, term, tf), 0)
        order = np.lexsort((term, -weight, text))
        off = np.searchsorted(text[order], np.arange(len(texts) + 1))
        tops = [term[order[a:min(b, a + QUERY_TERMS)]] for a, b in zip(off, off[1:])]
        return [np.append(leaders.closest(top) if leaders else 0, top).astype(">u4").tobytes() for top in tops]


def _statistics(texts: list[np.ndarray]) -> Statistics:
    return Statistics(len(texts), sum(map(len, texts)) / len(texts), np.bincount(_terms(texts)[1]))


class Index:
    """BM25 over the token ids of one shard's texts, with the statistics of all texts."""

    def __init__(self, texts: list[np.ndarray], statistics: Statistics):
        n = len(texts)
        self.text, term, tf = _terms(texts)
        cuts = np.flatnonzero(np.diff(term, prepend=-1, append=-1))
        df, self.terms = np.diff(cuts), term[cuts[:-1]]
        self.weight = statistics.weight(texts, self.text, term, tf)
        # The terms of each text that say most about it; one that no other text has finds nothing.
        lists = np.repeat(np.arange(len(df)), df)
        order = np.lexsort((-np.where(np.repeat(df, df) > 1, self.weight, 0), self.text))
        place = np.arange(len(order)) - np.repeat(np.searchsorted(self.text[order], np.arange(n)), np.bincount(self.text, minlength=n))
        top = order[place < QUERY_TERMS]
        self.query, self.query_off = lists[top], np.searchsorted(self.text[top], np.arange(n + 1))
        self.begin, self.df, self.n = cuts[:-1], df, n

    def closest(self, terms: np.ndarray) -> int:
        """The text that these token ids fit best; the number of texts if none has any of them."""
        lists = np.searchsorted(self.terms, terms)
        lists = lists[self.terms[np.minimum(lists, len(self.terms) - 1)] == terms]
        at = ramp(self.begin[lists], self.df[lists])
        return int(np.argmax(np.bincount(self.text[at], self.weight[at], self.n))) if len(at) else self.n

    def nearest(self, text: int) -> np.ndarray:
        """All texts, the most similar first; equal scores in their own order."""
        terms = self.query[self.query_off[text]:self.query_off[text + 1]]
        at = ramp(self.begin[terms], self.df[terms])
        return np.argsort(-np.bincount(self.text[at], self.weight[at], self.n), kind="stable")


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def fill(texts: list[np.ndarray], statistics: Statistics | None = None) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of pieces (text, start, length), each ``WINDOW`` long or a power of two.

    Without ``statistics``, the texts themselves are counted.
    """
    if not texts:
        return
    index, start, size = Index(texts, statistics or _statistics(texts)), [0] * len(texts), [len(t) for t in texts]
    for seed in sorted(range(len(texts)), key=lambda i: -size[i]):
        while start[seed] < size[seed]:
            row, space = [], WINDOW
            for i in [seed, *index.nearest(seed).tolist()]:
                n = min(space, size[i] - start[i])
                if n:
                    row.append((i, start[i], n))
                    start[i] += n
                    space -= n
                    if not space:
                        break
            yield from [row] if not space else _powers_of_two(row, WINDOW - space)


def _powers_of_two(row: list[tuple[int, int, int]], left: int) -> Iterator[list[tuple[int, int, int]]]:
    while left:
        space, part = 1 << left.bit_length() - 1, []
        left -= space
        while space:
            i, start, n = row.pop(0)
            part.append((i, start, min(n, space)))
            if n > space:
                row.insert(0, (i, start + space, n - space))
            space -= part[-1][2]
        yield part


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where its ids begin in the document and where they stand in which sequence.

    ``tokenizer`` is the definition (JSON) of a tokenizer for ``Encoder``. A
    null or empty text has only the end id. Repeated rows are packed as often
    as they occur.
    """
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in chunks(batches):
            ids, off = encoder(batch.column("text"))
            rows = []
            for i, (a, b) in enumerate(zip(off.tolist(), off[1:].tolist())):
                # Full windows of a long text are sequences of their own; only its rest needs company.
                full = (b - a) // WINDOW * WINDOW
                rows += [(i, b - a, s, _crc(ids[a + s:a + s + WINDOW]), None) for s in range(0, full, WINDOW)]
                rows += [(i, b - a, full, None, ids[a + full:b].tobytes())] if b - a > full else []
            if rows:
                at, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(at)), *(pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))], ["key", "doc_tokens", "start", "crc", "ids"])

    encoded = saved(docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
                    .mapInArrow(encode, f"key {kind}, doc_tokens long, start long, crc long, ids binary"), "token-ids")
    whole, open_ = encoded.filter("crc is not null"), encoded.filter("crc is null").drop("crc")
    statistics = count_terms(open_)
    # Copies have one checksum, so they lead once or not at all.
    sample = (open_.filter(F.crc32("ids") < 2**32 / max(statistics.n, 1) ** 0.5).select("ids").distinct().orderBy("ids").toArrow())
    leaders = docs.sparkSession.sparkContext.broadcast(Index(_ids(sample["ids"]), statistics) if sample.num_rows else None)

    def subjects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("subject", pa.array(statistics.subjects(_ids(batch.column("ids")), leaders.value) if batch.num_rows else [], pa.binary()))

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(b.num_rows for b in batches):
            return
        table = pa.Table.from_batches(batches).sort_by([("key", "ascending"), ("start", "ascending"), ("doc_tokens", "ascending")])
        texts, first, rows = _ids(table["ids"]), table["start"].to_pylist(), []
        for s, row in enumerate(fill(texts, statistics), TaskContext.get().partitionId() << 32):
            offset = 0
            for i, start, n in row:
                rows.append((i, first[i] + start, n, _crc(texts[i][start:start + n]), s, offset))
                offset += n
        at, start, length, crc, sequence, offset = map(np.array, zip(*rows))
        yield from pa.table({"key": table["key"].take(pa.array(at)), "start": start, "length": length, "ids_crc32": crc,
                             "doc_tokens": table["doc_tokens"].take(pa.array(at)), "sequence_id": sequence, "offset": offset}).combine_chunks().to_batches()

    related = (open_.mapInArrow(subjects, f"key {kind}, doc_tokens long, start long, ids binary, subject binary")
               .repartitionByRange(1 + statistics.n // SHARD_DOCUMENTS, "subject", "key", F.crc32("ids")).drop("subject"))
    # Sequences of full windows are numbered beyond those of all shards.
    alone = whole.select("key", "start", F.lit(WINDOW).cast("long").alias("length"), F.col("crc").alias("ids_crc32"), "doc_tokens",
                         (F.monotonically_increasing_id() + (1 << 62)).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return (related.mapInArrow(arrange, f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
            .unionByName(alone).withColumnRenamed("key", key))


def _ids(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint32) for x in column]


def count_terms(encoded: DataFrame) -> Statistics:
    """Statistics of all texts in a column ``ids``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                more = np.bincount(_terms(_ids(batch.column("ids")))[1], minlength=len(df))
                more[:len(df)] += df
                df = more
        held = np.flatnonzero(df)
        yield pa.RecordBatch.from_pydict({"term": pa.array(held, pa.int64()), "n": pa.array(df[held], pa.int64())})

    n, size = encoded.agg(F.count("*"), F.coalesce(F.sum(F.length("ids") / 4), F.lit(0.0))).first()
    found = encoded.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    df = np.zeros(1 + max(found["term"].to_pylist(), default=0), np.int64)
    df[found["term"].to_numpy()] = found["n"].to_numpy()
    return Statistics(n, size / max(n, 1), df)


def read_tokenizer(path: str | None = None) -> str:
    """The definition in a tokenizer file, by default the word-wise one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()
