"""Document fingerprints by SimHash, and the search for near ones.

Every run of three words is hashed to 128 bits and votes on each bit, plus for
a 1 and minus for a 0. Long words are rare words in most languages, so a run
that begins with one votes with more weight. Texts that share much of their
wording agree in most bits.

Fingerprints within a few bits of each other are found through permuted block
tables: the 128 bits form five blocks, and two fingerprints that differ in at
most three bits agree in at least two whole blocks. There is one table for each
pair of blocks, and only fingerprints that meet in a table are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import Hasher, Texts, chunks, mix, ramp, words
from ledgerflow.llm.storage import saved

BITS = 128
RADIUS = 3
TERM_WORDS = 3
_MOST_WEIGHT = 3


def fingerprints(column: pa.Array) -> np.ndarray:
    """Two 64-bit halves per text; zeros for a text without words."""
    texts = Texts(column)
    begin, end, off = words(texts)
    hashes, n = Hasher(texts.bytes)(begin, end), np.diff(off)
    ends = np.repeat(off[1:], n)
    term = np.zeros(len(hashes), np.uint64)
    for k in range(TERM_WORDS):
        at = np.arange(k, len(hashes) + k)
        inside = at < ends
        term = term * np.uint64(0xD6E8FEB86659FD93) + np.where(inside, hashes[np.where(inside, at, 0)], np.uint64(0)) if len(hashes) else term
    weight = (1 + (end - begin >= 5) + (end - begin >= 9)).astype(np.uint64)
    # Eight bits of a hash are counted at once, one in each byte of a number; a byte holds 255 at most.
    size = 255 // _MOST_WEIGHT
    parts = -(-n // size)
    first = np.repeat(off[:-1], parts) + ramp(np.zeros(len(n), np.int64), parts) * size
    filled = np.flatnonzero(n)
    of = np.concatenate([[0], np.cumsum(parts[filled])])[:-1]
    out = np.zeros((len(texts), 2), np.uint64)
    if not len(filled):
        return out
    total = np.add.reduceat(weight.astype(np.int64), off[filled])
    for half in range(2):
        h = mix(term + np.uint64(half + 1) * np.uint64(0x632BE59BD9B4E019))
        for shift in range(8):
            votes = np.add.reduceat((h >> np.uint64(shift) & np.uint64(0x0101010101010101)) * weight, first)
            votes = np.add.reduceat(votes.view(np.uint8).reshape(-1, 8).astype(np.int64), of, axis=0)
            for byte in range(8):
                out[filled, half] |= (2 * votes[:, byte] > total).astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / BITS


def _compare(key: pa.Array, texts: list[str], following: list[str], own: np.ndarray, following_own: np.ndarray) -> dict:
    """Result columns of texts whose next document is known."""
    edited = [t[:len(t) - len(t) // 2] + f[:len(t) // 2] for t, f in zip(texts, following)]
    changed = fingerprints(pa.array(edited, pa.large_string()))
    as_text = lambda f: pa.array([f"{a:016x}{b:016x}" for a, b in f.tolist()], pa.string())
    return {"key": key, "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": as_text(own), "edited_fingerprint": as_text(changed),
            "near_edited": pa.array(likeness(own, changed)), "near_next": pa.array(likeness(own, following_own)),
            "high": pa.array(own[:, 0].view(np.int64)), "low": pa.array(own[:, 1].view(np.int64))}


_RESULT = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, "
           "near_next double, high long, low long")


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, and the same text with its second half taken from the next document.

    The next document is the one with the next larger key; the first one
    follows the last. A null text is empty; rows with equal keys follow each
    other in order of text.
    """
    kind = docs.schema[key].dataType.simpleString()

    def by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, held = TaskContext.get().partitionId(), None, None
        for batch in chunks(batches):
            texts, own = batch.column("text").to_pylist(), fingerprints(batch.column("text"))
            keys = batch.column("key")
            if held:
                texts, own = held[1] + texts, np.concatenate([held[2], own])
                keys = pa.concat_arrays([held[0], keys])
            first = texts[0] if first is None else first
            held = keys[-1:], texts[-1:], own[-1:]
            if len(texts) > 1:
                yield rows(_compare(keys[:-1], texts[:-1], texts[1:], own[:-1], own[1:]), None)
        if held:
            yield rows({"key": held[0]}, (part, first, held[1][0]))

    def rows(columns: dict, edge: tuple | None) -> pa.RecordBatch:
        n = len(columns["key"])
        part, first, last = edge or (None, None, None)
        columns |= {"part": pa.array([part] * n, pa.int32()), "first": pa.array([first] * n, pa.string()), "last": pa.array([last] * n, pa.string())}
        return pa.RecordBatch.from_pydict({name: columns.get(name, pa.nulls(n, t)) for name, t in types})

    types = [("part", pa.int32()), ("first", pa.string()), ("last", pa.string()), ("key", None), ("n_chars", pa.int64()),
             ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
             ("near_edited", pa.float64()), ("near_next", pa.float64()), ("high", pa.int64()), ("low", pa.int64())]
    ordered = (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))
    compared = saved(ordered.mapInArrow(by_range, f"part int, first string, last string, key {kind}, {_RESULT}"), "simhash")

    # One document of each partition still waits for the first text of the next partition.
    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last, following = batch.column("last"), batch.column("following")
            yield pa.RecordBatch.from_pydict(_compare(batch.column("key"), last.to_pylist(), following.to_pylist(),
                                                      fingerprints(last), fingerprints(following)))

    order = Window.orderBy("part")
    following = F.coalesce(F.lead("first").over(order), F.first("first").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    edges = compared.filter("part is not null").select("key", "last", following.alias("following")).mapInArrow(finish, f"key {kind}, {_RESULT}")
    return compared.filter("part is null").drop("part", "first", "last").unionByName(edges).withColumnRenamed("key", key)


def _tables(high: Column, low: Column) -> Column:
    """The fingerprint in every block table: table number and the bits of its two blocks."""
    cuts = [0, 26, 52, 77, 102, 128]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    signed = lambda x: F.lit(x - (1 << 64) if x >> 63 else x)
    return F.array(*(F.struct(F.lit(i).alias("table"), high.bitwiseAND(signed((a | b) >> 64)).alias("h"),
                              low.bitwiseAND(signed((a | b) & (1 << 64) - 1)).alias("l"))
                     for i, (a, b) in enumerate(combinations(masks, 2))))


def near_counts(queries: DataFrame, index: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each fingerprint (high, low) of ``queries``, the rows of ``index`` within ``radius`` bits (three at most)."""
    if radius > RADIUS:
        raise ValueError(f"the block tables hold for at most {RADIUS} differing bits")
    at = lambda df: df.withColumn("at", F.explode(_tables(F.col("high"), F.col("low"))))
    q = at(queries.select("high", "low").distinct()).select("at", F.col("high").alias("q_high"), F.col("low").alias("q_low"))
    x = at(index.groupBy("high", "low").agg(F.count("*").alias("n")))
    differing = F.expr("bit_count(high ^ q_high) + bit_count(low ^ q_low)")
    return (q.join(x, (q["at"] == x["at"]) & (differing <= radius)).select("q_high", "q_low", "high", "low", "n").distinct()
            .groupBy(F.col("q_high").alias("high"), F.col("q_low").alias("low")).agg(F.sum("n").alias("near_documents")))
