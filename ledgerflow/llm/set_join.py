"""Near-duplicate groups: every pair of texts whose word shingles have a Jaccard likeness of 0.75 or more.

The search is exact. Two such texts share a shingle among the first quarter or
so of each, if shingles are put in one order for all texts, rare ones first.
An index lists, for each of these shingles, the texts that have it there, with
its position and the size of their sets. Pairs meet only where the first shingle
they share can stand, which is the first seventh of texts of equal size. Edited
copies of one text that are no longer alike have that many shingles of their own.

Relations between sets save most of the work. Texts that share several of their
smallest shingle hashes with one often-copied text are compared with that head;
those linked with it form its family. A family is one block in the index lists,
and the pairs inside a block are skipped, as their sets are connected already.
Positions too far apart for the overlap needed rule a pair out, too.

What a pair from two families has in common follows within bounds from what
their heads have in common and from the few shingles in which each differs from
its own head. So the heads are compared first. If these are linked, so are the
families; if not, the bounds settle most of the pairs between them. Only the
pairs left are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import (LOWER, Hasher, Sender, Texts, chunks, distinct, found, mix, ramp, stretches, unpack,
                                   windows, words)
from ledgerflow.llm.components import components
from ledgerflow.llm.context_tree import Tally
from ledgerflow.llm.storage import saved

SHINGLE = 5
#: Least likeness, in per cent.
LIKENESS = 75
#: Smallest hashes of a set that look for its family, and how many must be shared.
SMALLEST = 12
FAMILY_SHARED = 2
#: Shingles of so many texts are common and put last in the order, the most frequent ones if there are more than
#: COMMON of them; any choice gives the same links.
OFTEN = 4
COMMON = 2_000_000
#: Common shingles are told by the upper bits of their hashes.
UPPER = np.uint64(0xFFFFFFFFFF000000)
#: Index entries that one task handles at a time, pairs that it forms at once, and texts compared with one copy of a centre.
BUCKET_ROWS = 500_000
PAIRS_AT_ONCE = 1_000_000
MEMBERS = 500
#: Up to so many pairs, about 20 MB, are sent to where the texts are read; beyond that the texts are shuffled.
BROADCAST_PAIRS = 200_000


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; a text of fewer words is one shingle."""
    texts = Texts(column)
    data = LOWER[texts.bytes]
    begin, end, off = words(texts)
    hashes, n = Hasher(data)(begin, end), np.diff(off)
    shingles, _ = windows(hashes, off, SHINGLE)
    cuts = np.concatenate([[0], np.cumsum(np.maximum(n - SHINGLE + 1, 0))]).tolist()
    out = [np.unique(shingles[a:b]) for a, b in zip(cuts, cuts[1:])]
    for i in np.flatnonzero((n > 0) & (n < SHINGLE)).tolist():
        out[i] = windows(hashes[off[i]:off[i + 1]], np.array([0, n[i]]), int(n[i]))[0]
    return out


def _checksum(shingles: np.ndarray) -> np.uint64:
    return mix(shingles).sum(dtype=np.uint64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: size, checksum and smallest hashes of its set."""
    for batch in chunks(batches):
        sets = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_pydict({
            "key": batch.column("key").cast(pa.int64()), "n": pa.array([len(s) for s in sets], pa.int64()),
            "checksum": pa.array([int(_checksum(s).view(np.int64)) for s in sets], pa.int64()),
            "smallest": pa.array([s[:SMALLEST].view(np.int64).tolist() for s in sets], pa.list_(pa.int64()))})


def common_shingles(docs: DataFrame, buckets: int) -> DataFrame:
    """Shingles that ``OFTEN`` texts or more share, wherever these are stored: rows (shingle, times).

    Shingles that agree in their upper bits count as one. Equal texts that are
    read together count once.
    """
    names = ["shingle", "times"]

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = Sender(buckets, names)
        for batch in chunks(batches):
            sets = {int(_checksum(s)): s for s in shingle_sets(batch.column("text"))}
            every, codes, _ = distinct(np.concatenate([*sets.values(), np.zeros(0, np.uint64)]) & UPPER)
            yield from sender.add(every, np.bincount(codes, minlength=len(every)).astype(np.int32))
        yield from sender.flush()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = Tally()
        for batch in batches:
            sums.add(*(unpack(batch.column(c).to_pylist(), t) for c, t in zip(names, (np.uint64, np.int32))))
        every, times = sums.total()
        yield pa.RecordBatch.from_pydict({"shingle": pa.array(every[times >= OFTEN].view(np.int64)), "times": pa.array(times[times >= OFTEN])})

    return docs.mapInArrow(post, Sender(buckets, names).schema()).groupBy("bucket").applyInArrow(count, "shingle long, times long")


def overlaps(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Exact number of common shingles of pairs (a, b) of keys: rows (a, b, common, n_a, n_b).

    The texts paired with one ``a`` meet in parts of bounded size, each with a
    copy of that text, and stream past it.
    """
    sized = saved(pairs.join(pairs.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS).alias("parts")), "a"), "pairs")
    heads = sized.select("a", "parts").distinct().select(F.col("a").alias("key"), "a", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)).alias("part"), F.lit(0).alias("role"))
    members = sized.select(F.col("b").alias("key"), "a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"), F.lit(1).alias("role"))
    listed = heads.unionByName(members).groupBy("key").agg(F.collect_list(F.struct("a", "part", "role")).alias("at"))
    if sized.count() <= BROADCAST_PAIRS:
        listed = F.broadcast(listed)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, rows = None, []
        for batch in chunks(batches):
            for key, a, role, s in zip(*(batch.column(c).to_pylist() for c in ("key", "a", "role")), shingle_sets(batch.column("text"))):
                if role == 0:
                    head = s
                else:
                    at = np.minimum(np.searchsorted(head, s), len(head) - 1)
                    rows.append((a, key, int((head[at] == s).sum()), len(head), len(s)))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(5)], ["a", "b", "common", "n_a", "n_b"])
            rows = []

    return saved(docs.join(listed, "key").select("key", F.explode("at").alias("at"), "text").select("key", "at.*", "text")
                 .repartition("a", "part").sortWithinPartitions("a", "part", "role")
                 .mapInArrow(compare, "a long, b long, common long, n_a long, n_b long"), "overlaps")


def _linked(common: str = "common", size: str = "n_a + n_b") -> str:
    return f"100 * ({common}) >= {LIKENESS} * ({size} - ({common}))"


def _families(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Texts linked with the head of a family: rows (a, b, common, n_a, n_b), ``a`` the head. No head has a head itself."""
    hashes = sets.select("key", "copies", F.explode("smallest").alias("hash"))
    heads = hashes.groupBy("hash").agg(F.max(F.struct("copies", (-F.col("key")).alias("k"))).alias("head"), F.count("*").alias("m")).filter("m > 1").drop("m")
    chosen = (hashes.join(heads, "hash").groupBy("key", "head").agg(F.count("*").alias("m")).filter(f"m >= {FAMILY_SHARED}")
              .groupBy("key").agg(F.max("head").alias("head")).select((-F.col("head.k")).alias("a"), F.col("key").alias("b")))
    chosen = saved(chosen.filter("a <> b"), "heads")
    # A text that others look up to can itself look up to a third one; it then stays with its own family.
    pairs = chosen.join(chosen.select(F.col("a").alias("b")).distinct(), "b", "left_anti").select("a", "b")
    return overlaps(docs, pairs).filter(_linked())


def _links_between(docs: DataFrame, pairs: DataFrame, families: DataFrame, sizes: DataFrame) -> DataFrame:
    """Links (a, b) that connect whatever the candidate pairs connect, heads compared first."""
    own = sizes.join(families.select(F.col("b").alias("key"), "a", (F.col("n_b") - F.col("common")).alias("more"), (F.col("n_a") - F.col("common")).alias("less")), "key", "left")
    own = own.select("key", "n", F.coalesce("a", "key").alias("head"), F.coalesce("more", F.lit(0)).alias("more"), F.coalesce("less", F.lit(0)).alias("less"))
    side = lambda x: own.select(*[F.col(c).alias(x if c == "key" else f"{c}_{x}") for c in own.columns])
    low, high = F.least("head_a", "head_b"), F.greatest("head_a", "head_b")
    known = saved(pairs.join(side("a"), "a").join(side("b"), "b").withColumns({"low": low, "high": high}), "known-pairs")
    heads = overlaps(docs, known.select(F.col("low").alias("a"), F.col("high").alias("b")).distinct())
    families_linked = heads.filter(_linked()).select("a", "b")
    apart = known.join(heads.filter(f"not ({_linked()})").select(F.col("a").alias("low"), F.col("b").alias("high"), "common"), ["low", "high"])
    apart = apart.filter("a <> head_a or b <> head_b")
    sure = apart.filter(_linked("common - less_a - less_b")).select("a", "b")
    open_ = apart.filter(f"not ({_linked('common - less_a - less_b')}) and {_linked('least(common + more_a + more_b, n_a, n_b)')}")
    return families_linked.union(sure).union(overlaps(docs, open_.select("a", "b")).filter(_linked()).select("a", "b"))


def _largest_partner(n: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Size of the largest set that can be linked and first share the shingle at this place: all they share stands from there on."""
    return (100 + LIKENESS) * (n.astype(np.int64) - place) // LIKENESS - n


def _meetings(shingle: np.ndarray, block: np.ndarray, n: np.ndarray, most: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Which index entries of equal shingles to compare, as (left, right, begin, count).

    Entry ``left[k]`` meets ``count[k]`` entries of ``right`` from ``begin[k]``
    on. An entry is early if its text can be linked with one of equal size or
    more there. Of two linked texts the smaller one has an early entry, so late
    entries meet none but the early ones of smaller texts: edited copies of one
    text, too far from it and from each other, do not meet in what they kept.
    """
    early, late = np.flatnonzero(most >= n), np.flatnonzero(most < n)
    order = early[np.lexsort((block[early], shingle[early]))]
    lists, inner = stretches(shingle[order]), stretches(shingle[order], block[order])
    after_block = np.repeat(inner[1:], np.diff(inner))
    yield order, order, after_block, np.repeat(lists[1:], np.diff(lists)) - after_block

    _, codes, _ = distinct(shingle)
    by_size = lambda who, size: codes[who].astype(np.int64) << 32 | np.maximum(size, 0)
    order = early[np.argsort(by_size(early, n[early]))]
    sizes = by_size(order, n[order])
    begin = np.searchsorted(sizes, by_size(late, -(-LIKENESS * n[late].astype(np.int64) // 100)))
    yield late, order, begin, np.maximum(np.searchsorted(sizes, by_size(late, most[late]), "right") - begin, 0)


def _candidates(docs: DataFrame, blocks: DataFrame, common: np.ndarray, rank: np.ndarray, buckets: int) -> DataFrame:
    """Pairs (a, b) from different blocks that share an early shingle and may overlap enough."""
    names = ["shingle", "key", "block", "n", "place"]
    likely = np.zeros(1 << 24, bool)
    likely[common >> np.uint64(40)] = True

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = Sender(buckets, names)
        for batch in chunks(batches):
            early = []
            for s in shingle_sets(batch.column("text")):
                keep = len(s) - -(-LIKENESS * len(s) // 100) + 1
                maybe = np.flatnonzero(likely[s >> np.uint64(40)])
                if len(maybe):
                    at = found(common, s[maybe] & UPPER)
                    last = maybe[at >= 0]
                    s = np.concatenate([np.delete(s, last), s[last][np.argsort(rank[at[at >= 0]], kind="stable")]])
                early.append(s[:keep])
            size, n = np.array([len(s) for s in early]), batch.column("n").to_numpy()
            key, block = batch.column("key").to_numpy(), batch.column("block").to_numpy()
            yield from sender.add(np.concatenate(early), np.repeat(key, size), np.repeat(block ^ key, size),
                                  np.repeat(n.astype(np.int32), size), ramp(np.zeros(len(size), np.int64), size).astype(np.int32))
        yield from sender.flush()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        shingle, key, block, n, place = (unpack([p for b in parts for p in b.column(c).to_pylist()], t)
                                         for c, t in zip(names, (np.uint64, np.int64, np.int64, np.int32, np.int32)))
        order = np.argsort(shingle)
        cuts = stretches(shingle[order])
        shared = order[np.repeat(np.diff(cuts) > 1, np.diff(cuts))]
        block = block ^ key
        shingle, key, block, n, place = (c[shared] for c in (shingle, key, block, n, place))
        most = _largest_partner(n, place)
        for left, right, begin, count in _meetings(shingle, block, n, most):
            total, start = np.concatenate([[0], np.cumsum(count)]), 0
            while start < len(count):
                stop = max(start + 1, int(np.searchsorted(total, total[start] + PAIRS_AT_ONCE, "right")) - 1)
                i = left[np.repeat(np.arange(start, stop), count[start:stop])]
                j = right[ramp(begin[start:stop], count[start:stop])]
                start = stop
                # What stands before and after the shingle in both texts bounds how much they differ.
                both = n[i].astype(np.int64) + n[j]
                differ = np.abs(place[i] - place[j]) + np.abs(n[i] - place[i] - n[j] + place[j])
                ok = (differ * (100 + LIKENESS) <= (100 - LIKENESS) * both) & (n[i] <= most[j]) & (n[j] <= most[i]) & (block[i] != block[j])
                a, b = np.minimum(key[i[ok]], key[j[ok]]), np.maximum(key[i[ok]], key[j[ok]])
                first = distinct(mix(a.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + b.view(np.uint64)))[2]
                yield pa.RecordBatch.from_arrays([pa.array(a[first]), pa.array(b[first])], ["a", "b"])

    packed = docs.join(blocks, "key").mapInArrow(post, Sender(buckets, names).schema())
    return packed.groupBy("bucket").applyInArrow(meet, "a long, b long").distinct()


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (key, n_shingles, component_id), the smallest key that links reach from it.

    Keys are whole numbers. A text without words, or without a key, is linked
    with nothing; rows with equal keys are taken as the first of them.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    sets = saved(docs.mapInArrow(_describe, "key long, n long, checksum long, smallest array<long>"), "sets")

    # Equal sets count as one, that of the smallest key.
    different = saved(sets.filter("n > 0 and key is not null").groupBy("checksum", "n").agg(F.min("key").alias("key"), F.first("smallest").alias("smallest"),
                                                                                            F.count("*").alias("copies")), "different")
    families = saved(_families(docs, different), "families")
    blocks = saved(different.join(families.select(F.col("b").alias("key"), "a"), "key", "left").select("key", "n", F.coalesce("a", "key").alias("block")), "blocks")

    shingles = different.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = saved(common_shingles(docs, 1 + shingles // BUCKET_ROWS), "common").orderBy(F.desc("times"), "shingle").limit(COMMON).toArrow()
    common = often["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    common, rank = common[order], (len(order) - np.arange(len(order), dtype=np.int32))[order]
    entries = shingles * (100 - LIKENESS) // 100
    pairs = saved(_candidates(docs, blocks, common, rank, 1 + entries // BUCKET_ROWS), "candidates")
    links = _links_between(docs, pairs, families, different.select("key", "n"))
    group = components(families.select("a", "b").union(links)).withColumnRenamed("node", "first")
    return (sets.join(different.select("checksum", "n", F.col("key").alias("first")), ["checksum", "n"], "left").join(group, "first", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("key").isNotNull(), F.coalesce("component", "first", "key")).alias("component_id")))
