"""Removal of long repeated strings across the whole corpus, keeping their first copy.

A suffix order brings equal beginnings together, and the longest match of a
suffix with an earlier one is that with the previous or next smaller position
in this order. A string of ``LENGTH`` bytes is a later copy if that match has
at least its length. Such an order over all bytes of a corpus is far too large,
so the strings are sorted into parts that no copy can leave.

Every string is filed under one of its 30-byte grams, the one with the smallest
hash. Copies choose the same gram at the same place, and neighbouring strings
mostly share theirs, so one entry stands for a stretch of strings. Where whole
stretches are equal, checksums tell so. Only where stretches around one gram
differ, at the ends of repeated passages, are their bytes fetched and put in
suffix order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import Hasher, Sender, Texts, chunks, mix, ramp, runs, stretches, strings, unpack
from ledgerflow.llm.storage import saved

#: Length in bytes of the strings compared.
LENGTH = 100
GRAM = 30
#: Bytes of text read at once, of text per part of the index, and fetched stretches that are sorted together.
SLICE_BYTES = 2 << 20
PART_BYTES = 16 << 20
PART_STRETCHES = 12_000

_PLACE = np.uint64((1 << 31) - 1)


def _grams(texts: Texts) -> tuple[np.ndarray, ...]:
    """Per stretch of strings with the same gram: text, first string, number of strings, gram, its hash, checksum."""
    size, hasher = len(texts.bytes), Hasher(texts.bytes)
    at = np.arange(max(size - GRAM + 1, 0))
    least = hasher(at, at + GRAM) & ~_PLACE | at.astype(np.uint64)
    width, count = 1, LENGTH - GRAM + 1
    while 2 * width <= count:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if count > width:
        least = np.minimum(least[:width - count], least[count - width:])
    strings_in = np.maximum(np.diff(texts.starts) - LENGTH + 1, 0)
    first = ramp(texts.starts[:-1], strings_in)
    gram = (least[first] & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), strings_in)
    cuts = stretches(text, gram)
    begin, n = first[cuts[:-1]], np.diff(cuts)
    gram, text = gram[cuts[:-1]], text[cuts[:-1]]
    check = mix(hasher(begin, begin + n - 1 + LENGTH) + (gram - begin).astype(np.uint64))
    return text, begin, n, gram, hasher(gram, gram + GRAM), check


def _meet(names: list[str]):
    def meet(table: pa.Table) -> pa.Table:
        """Later copies of whole stretches, and first copies that share a gram with a different stretch."""
        kinds = np.uint64, np.uint64, np.int64, np.int64, np.uint8, np.uint8
        gram, check, key, place, before, n = (unpack(table[c].to_pylist(), t) for c, t in zip(names, kinds))
        order = np.argsort(gram)
        cuts = stretches(gram[order])
        order = order[np.repeat(np.diff(cuts) > 1, np.diff(cuts))]
        order = order[np.lexsort((place[order], key[order], check[order], gram[order]))]
        gram, check, key, place, before, n = (c[order] for c in (gram, check, key, place, before, n))
        same, around = stretches(gram, check), stretches(gram)
        first = np.repeat(same[:-1], np.diff(same))
        later = (key != key[first]) | (place != place[first])
        mixed = np.zeros(len(gram), bool)
        mixed[same[:-1]] = True
        mixed &= np.repeat(np.add.reduceat(mixed, around[:-1]) > 1, np.diff(around)) if len(gram) else mixed
        keep = later | mixed
        begin = (place - before)[keep]
        return pa.table({"key": pa.array(key[keep]), "begin": pa.array(begin), "end": pa.array(begin + n[keep] - 1 + LENGTH),
                         "gram": pa.array(gram[keep].view(np.int64), mask=~mixed[keep])})
    return meet


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """Rank of the ``LENGTH`` bytes after each position in suffix order; equal strings have equal ranks.

    The ranks of eight bytes are joined to those of several times as many,
    as many times as fit into 64 bits. Positions with fewer bytes left have no meaning.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    ranks = np.zeros(len(data), np.uint64)
    for k in range(8):
        ranks = ranks << np.uint64(8) | padded[k:k + len(data)]
    rank = lambda x: np.unique(x, return_inverse=True)[1].astype(np.uint64)
    ranks, width, bits = rank(ranks), 8, max(1, len(data).bit_length())
    while width < LENGTH:
        steps = [min(k * width, LENGTH - width) for k in range(1, 64 // bits)]
        joined = ranks
        for step in sorted(set(steps)):
            joined = joined << np.uint64(bits) | np.concatenate([ranks[step:], np.zeros(min(step, len(ranks)), np.uint64)])
        ranks, width = rank(joined), width + steps[-1]
    return ranks


def _sort_suffixes(table: pa.Table) -> pa.Table:
    """Stretches of strings that also start earlier, among the fetched stretches of one part."""
    table = table.combine_chunks()
    key, begin = table["key"].to_numpy(), table["begin"].to_numpy()
    held = table["held"].to_pylist()
    size = np.array([len(b) for b in held])
    start = np.concatenate([[0], np.cumsum(size)])
    count = size - LENGTH + 1
    at, owner = ramp(start[:-1], count), np.repeat(np.arange(len(held)), count)
    place = ramp(begin, count)
    ranks = suffix_ranks(np.frombuffer(b"".join(held), np.uint8))[at]
    order = np.lexsort((place, key[owner], ranks))
    cuts = stretches(ranks[order])
    # Within a stretch of equal ranks the smallest position stands first, and every other one has a smaller one before it.
    first = order[np.repeat(cuts[:-1], np.diff(cuts))]
    again = np.zeros(len(order), bool)
    again[order] = (key[owner[order]] != key[owner[first]]) | (place[order] != place[first])
    a, b, off = runs(again, np.concatenate([[0], np.cumsum(count)]))
    of = owner[a]
    return pa.table({"key": pa.array(key[of]), "begin": pa.array(place[a]), "end": pa.array(place[a] + (b - a) - 1 + LENGTH)})


def later_copies(docs: DataFrame) -> DataFrame:
    """Byte ranges (key, begin, end) of columns (key, text) covered by later copies; they may overlap."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    names = ["gram", "check", "key", "place", "before", "n"]
    buckets = 1 + size // PART_BYTES

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = Sender(buckets, names)
        for batch in chunks(batches, limit=SLICE_BYTES):
            texts = Texts(batch.column("text"))
            text, begin, n, gram, hashes, check = _grams(texts)
            yield from sender.add(hashes, check, batch.column("key").to_numpy()[text], gram - texts.starts[text],
                                  (gram - begin).astype(np.uint8), n.astype(np.uint8))
        yield from sender.flush()

    found = saved(docs.mapInArrow(post, Sender(buckets, names).schema()).groupBy("bucket")
                  .applyInArrow(_meet(names), "key long, begin long, end long, gram long"), "copies")
    mixed = found.filter("gram is not null")
    n = mixed.count()
    listed = mixed.groupBy("key").agg(F.collect_list(F.struct("begin", "end", "gram")).alias("wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts, wanted = Texts(batch.column("text")), batch.column("wanted")
            owner = np.repeat(np.arange(len(texts)), np.diff(wanted.offsets.to_numpy()))
            begin, end, gram = (wanted.flatten().field(i).to_numpy() for i in range(3))
            ok = end <= np.diff(texts.starts)[owner]
            owner, begin, end, gram = owner[ok], begin[ok], end[ok], gram[ok]
            held = strings(texts.bytes, texts.starts[owner] + begin, texts.starts[owner] + end)
            yield pa.RecordBatch.from_pydict({"part": pa.array(gram), "key": batch.column("key").take(pa.array(owner)),
                                              "begin": pa.array(begin), "held": held.cast(pa.large_binary()).cast(pa.binary())})

    fetched = docs.join(listed, "key").select("key", "text", "wanted").mapInArrow(fetch, "part long, key long, begin long, held binary")
    edges = (fetched.withColumn("part", F.pmod("part", F.lit(1 + n // PART_STRETCHES))).groupBy("part")
             .applyInArrow(_sort_suffixes, "key long, begin long, end long"))
    return found.filter("gram is null").drop("gram").union(edges)


def remove_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (key, n_bytes, spans, kept), the removed byte ranges and the bytes left.

    Keys are whole numbers and order the documents; a text without a key is
    left whole. Rows equal in key and text are one document. What is left need
    not be valid UTF-8, since copies may begin inside a character.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    copies = later_copies(docs.filter("key is not null"))
    listed = copies.groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("copies"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts, copies = Texts(batch.column("text")), batch.column("copies")
            sizes = np.where(copies.is_valid().to_numpy(zero_copy_only=False), np.diff(copies.offsets.to_numpy()), 0)
            owner = np.repeat(texts.starts[:-1], sizes)
            change = np.zeros(len(texts.bytes) + 1, np.int64)
            for field, sign in ((0, 1), (1, -1)):
                np.add.at(change, owner + copies.flatten().field(field).to_numpy(), sign)
            gone = np.cumsum(change)[:-1] > 0
            begin, end, off = runs(gone, texts.starts)
            start = np.repeat(texts.starts[:-1], np.diff(off))
            left = np.concatenate([[0], np.cumsum(~gone)])[texts.starts]
            rest = texts.bytes[~gone]
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "n_bytes": pa.array(np.diff(texts.starts)),
                "spans": pa.ListArray.from_arrays(pa.array(off.astype(np.int32)), pa.StructArray.from_arrays(
                    [pa.array(begin - start), pa.array(end - start)], ["begin", "end"])),
                "kept": strings(rest, left[:-1], left[1:]).cast(pa.large_binary()).cast(pa.binary())})

    return docs.join(listed, "key", "left").select("key", "text", "copies").mapInArrow(
        remove, "key long, n_bytes long, spans array<struct<begin:long,end:long>>, kept binary").withColumnRenamed("key", key)
