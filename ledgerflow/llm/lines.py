"""Removal of multi-line passages that the corpus holds more than once.

From every line on, and back from every line, the shortest chunk is taken that
has two filled lines and ``MIN_BYTES`` bytes. These chunks overlap and depend on
nothing outside them. A passage that stands elsewhere too, be it only two lines
long, therefore has the same chunks there, and they cover all of its lines.
Chunks whose hash occurs more than once are compared byte by byte with the first
of them; the lines of equal ones are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import SPACE, Hasher, Texts, chunks, strings, sums
from ledgerflow.llm.storage import saved

#: Shorter passages, in bytes, are left alone: headings, signatures, separators.
MIN_BYTES = 100


class _Lines:
    """The lines of a batch of texts: first byte, end of the content, byte after the line break, and text offsets."""

    def __init__(self, texts: Texts):
        breaks = np.flatnonzero(texts.bytes == 10)
        filled = texts.starts[:-1][texts.starts[1:] > texts.starts[:-1]]
        self.begin = np.union1d(filled, breaks[breaks + 1 < len(texts.bytes)] + 1)
        self.after = np.append(self.begin[1:], len(texts.bytes))[:len(self.begin)]
        self.end = self.after - (texts.bytes[self.after - 1] == 10)
        self.off = np.searchsorted(self.begin, texts.starts)
        self.texts, self.hasher = texts, Hasher(texts.bytes)

    def hash(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self.hasher(self.begin[first], self.end[last]).view(np.int64)

    def chunks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First line, last line and text of every chunk."""
        inked = np.concatenate([[0], np.cumsum(~SPACE[self.texts.bytes])])
        line = np.flatnonzero(inked[self.end] > inked[self.begin])
        text, at = np.searchsorted(self.off, line, "right") - 1, np.arange(len(line))
        begin, end = self.begin[line], self.end[line]
        last = np.maximum(np.searchsorted(end, begin + MIN_BYTES), at + 1)
        first = np.minimum(np.searchsorted(begin, end - MIN_BYTES, "right") - 1, at - 1)
        first, last = np.concatenate([at, first]), np.concatenate([last, at])
        ok = (first >= 0) & (last < len(line))
        first, last = first[ok], last[ok]
        ok = text[first] == text[last]
        first, last = np.divmod(np.unique(first[ok] * len(line) + last[ok]), max(len(line), 1))
        return line[first], line[last], text[first]


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        lines = _Lines(Texts(batch.column("text")))
        first, last, text = lines.chunks()
        yield pa.RecordBatch.from_pydict({"key": batch.column("key").take(pa.array(text)), "place": pa.array(first - lines.off[text]),
                                          "size": pa.array(last - first + 1), "hash": pa.array(lines.hash(first, last))})


def _listed(batch: pa.RecordBatch, lines: _Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chunks named in the column ``listed`` as (place, size, hash): first line, last line, text, position in that column."""
    lists = batch.column("listed")
    items, sizes = lists.flatten(), np.diff(lists.offsets.to_numpy())
    if lists.null_count:
        sizes = np.where(lists.is_valid().to_numpy(zero_copy_only=False), sizes, 0)
    place, size, hashes = (items.field(i).to_numpy(zero_copy_only=False) for i in range(3))
    text = np.repeat(np.arange(batch.num_rows), sizes)
    first = lines.off[text] + place
    last = first + size - 1
    # Rows with equal keys can have different texts.
    ok = last < lines.off[text + 1]
    ok[ok] = lines.hash(first[ok], last[ok]) == hashes[ok]
    return first[ok], last[ok], text[ok], np.flatnonzero(ok)


def _covered(begin: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the stretches."""
    return np.cumsum(np.bincount(begin, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] > 0


def repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every later copy of a chunk: (key, listed), its chunks by first line, number of lines and hash.

    The first copy is that of the smallest key, then the earliest place; a copy
    that shares lines with it is none. Texts without a key are not compared.
    """
    kind = docs.schema[key].dataType.simpleString()
    plain = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).filter("key is not null")
    places = saved(plain.mapInArrow(_occurrences, f"key {kind}, place long, size long, hash long"), "chunks")
    first = places.groupBy("hash").agg(F.min(F.struct("key", "place")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    again = (places.join(first, "hash").withColumn("is_first", F.struct("key", "place") == F.col("first"))
             .filter("is_first or key <> first.key or place >= first.place + size"))
    listed = again.groupBy("key").agg(F.collect_set(F.struct("place", "size", "hash", "is_first")).alias("listed"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = Texts(batch.column("text"))
            lines = _Lines(texts)
            begin, end, owner, item = _listed(batch, lines)
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key").take(pa.array(owner)), "place": pa.array(begin - lines.off[owner]),
                "size": pa.array(end - begin + 1), "hash": pa.array(lines.hash(begin, end)),
                "is_first": batch.column("listed").flatten().field(3).take(pa.array(item)),
                "passage": strings(texts.bytes, lines.begin[begin], lines.end[end]).cast(pa.string())})

    passages = saved(plain.join(listed, "key").select("key", "text", "listed").mapInArrow(
        cut_out, f"key {kind}, place long, size long, hash long, is_first boolean, passage string"), "passages")
    originals = passages.filter("is_first").select("hash", F.col("passage").alias("original")).distinct()
    equal = passages.filter("not is_first").join(originals, "hash").filter("passage = original")
    return saved(equal.groupBy("key").agg(F.collect_set(F.struct("place", "size", "hash")).alias("listed")), "repeated")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without later copies of multi-line passages: rows (document, n_lines, n_removed).

    ``document`` holds all columns of ``docs``, whatever their names; only the
    text can differ. A null text stays null. A text whose lines are all
    repeated becomes empty.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = Texts(batch.column("text"))
            lines = _Lines(texts)
            first, last, _, _ = _listed(batch, lines)
            keep = ~_covered(lines.begin[first], lines.after[last], len(texts.bytes))
            begin = np.concatenate([[0], np.cumsum(keep)])[texts.starts]
            left = strings(texts.bytes[keep], begin[:-1], begin[1:]).cast(pa.string())
            left = pc.if_else(batch.column("text").is_null(), pa.scalar(None, pa.string()), left)
            gone = _covered(first, last + 1, len(lines.begin))
            yield pa.RecordBatch.from_pydict({"others": batch.column("others"), "text": left, "n_lines": pa.array(np.diff(lines.off)),
                                              "n_removed": pa.array(sums(gone, lines.off))})

    listed = repeated_chunks(docs, key, text).withColumnRenamed("key", "listed_key")
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns if c != text]).alias("others"), F.col(text).cast("string").alias("text"))
    schema = whole.withColumns({"n_lines": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    left = whole.join(listed, F.col("others")[key] == F.col("listed_key"), "left").drop("listed_key").mapInArrow(remove, schema)
    document = F.struct(*[(F.col("text") if c == text else F.col("others")[c]).alias(c) for c in docs.columns])
    return left.select(document.alias("document"), "n_lines", "n_removed")
