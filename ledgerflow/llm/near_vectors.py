"""Links between near vectors, found through the reference points that both are close to.

A bounded sample of the vectors gives the reference points. Every vector is
described by those nearest to it, and an inverted list for each two of them
names the vectors that have both. Vectors that share two or more such points
meet in a list and are compared by cosine; one that shares fewer is missed,
which is rare (``REFERENCES``). Nothing below the limit is ever linked.

Groups of copies would fill lists and ask for the square of their size. Sampled
points that lie close together tell where such groups are. Two vectors within
half the limit's angle of one point are within the whole angle of each other.
So all vectors that near to the centre of a group are linked without comparison
and are left out of the lists, unless some other vector lies near enough to be
linked with part of them only. Even then, members of one group are not compared.
Long lists are cut into blocks, and each pair of blocks is a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import ramp, stretches
from ledgerflow.llm.components import components
from ledgerflow.llm.storage import saved
from ledgerflow.llm.vectors import common_length, matrix, usable

COSINE = 0.9
#: Vectors sampled for reference points, and the most points taken from them.
SAMPLE = 4096
REFERENCES = 1024
#: Nearest reference points that describe a vector. Of random pairs in 64 dimensions with a cosine of exactly
#: 0.9, 92% share two of six among 1024 points; at 0.93 it is 97%, at 0.97 more than 99%.
NEAREST = 6
#: Vectors that one piece of the lists holds, and pairs compared at a time.
PIECE = 20_000
PAIRS_AT_ONCE = 100_000
#: Keeps rounding from turning a bound on angles into a link below the limit.
MARGIN = 1e-9


def _units(column: pa.Array, length: int) -> np.ndarray:
    x = matrix(column, length)
    x = x / np.maximum(np.abs(x).max(axis=1, keepdims=True), np.finfo(float).tiny)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


class Index:
    """Reference points, and centres of groups that a sample of all vectors shows to be dense."""

    def __init__(self, sample: np.ndarray, cosine: float, references: int):
        self.cosine = cosine
        #: Cosines of half the limit's angle and of one and a half times it.
        self.near = float(np.sqrt((1 + cosine) / 2)) + MARGIN
        self.reach = 4 * self.near ** 3 - 3 * self.near - MARGIN
        close = sample @ sample.T >= cosine
        free, chosen, centres = np.ones(len(sample), bool), [], []
        for i in np.argsort(-close.sum(1), kind="stable").tolist():
            if free[i]:
                group = close[i] & free
                chosen.append(i)
                free[group] = False
                if group.sum() > 1:
                    centre = sample[group].sum(0)
                    centres.append(centre / np.sqrt(centre @ centre))
        self.points = sample[np.sort(chosen)[:references]]
        self.centres = np.array(centres).reshape(-1, sample.shape[1])

    def group(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The centre that each vector belongs to, or -1, and which other centres have members that it may be linked with."""
        if not len(self.centres):
            return np.full(len(x), -1), np.zeros((len(x), 0), bool)
        cosines = x @ self.centres.T
        best = cosines.argmax(1)
        own = np.where(cosines[np.arange(len(x)), best] >= self.near, best, -1)
        return own, (cosines >= self.reach) & (own[:, None] != np.arange(len(self.centres)))

    def describe(self, x: np.ndarray) -> np.ndarray:
        """The nearest reference points of each vector in ascending order."""
        k = min(NEAREST, len(self.points))
        return np.sort(np.argpartition(-(x @ self.points.T), k - 1, axis=1)[:, :k], axis=1)


class Lists:
    """Where the inverted list of each two reference points is kept: a piece of its own, or one shared with others."""

    def __init__(self, points: int, sizes: dict[int, int]):
        self.points = points
        self.first = np.full(points * points, -1, np.int64)
        self.blocks = np.ones(points * points, np.int32)
        piece, filled = 0, 0
        for at, size in sorted(sizes.items()):
            if size > PIECE // 2:
                self.blocks[at] = blocks = -(-2 * size // PIECE)
                self.first[at] = piece = piece + (filled > 0)
                piece, filled = piece + blocks * blocks, 0
            else:
                if filled + size > PIECE:
                    piece, filled = piece + 1, 0
                self.first[at], filled = piece, filled + size

    def entries(self, nearest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and lists of all entries: every two reference points of a vector name one."""
        pairs = list(combinations(range(nearest.shape[1]), 2)) or [(0, 0)]
        a, b = np.array(pairs).T
        return np.repeat(np.arange(len(nearest)), len(pairs)), (nearest[:, a] * self.points + nearest[:, b]).ravel()

    def place(self, row: np.ndarray, at: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece that an entry goes to: (row, list, piece, first side, second side)."""
        blocks = self.blocks[at].astype(np.int64)
        spread = np.repeat(np.arange(len(row)), blocks)
        other = ramp(np.zeros(len(row), np.int64), blocks)
        own = (key[row].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)[spread] % blocks[spread]
        low, high = np.minimum(own, other), np.maximum(own, other)
        return row[spread], at[spread], self.first[at][spread] + low * blocks[spread] + high, own == low, own == high


def _reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of ``n`` numbers is connected with by the links (a, b)."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        before = label.copy()
        for side in (a, b):
            np.minimum.at(label, before[side], least)
            np.minimum.at(label, side, least)
        label = label[label]
        if np.array_equal(before, label):
            return label


def near_links(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """One row per vector: (key, n_links, component_id), the smallest key that links reach from it.

    Two vectors are linked if their cosine in double precision is ``cosine`` or
    more. A vector is linked with nothing if it is null or zero, holds null or
    non-finite components or is not as long as most. Keys are whole numbers.
    Rows with equal keys count as one vector, the smallest usable one, and all
    stay; a row without a key is linked with nothing.
    """
    if not 0.5 < cosine < 1:
        raise ValueError("the cosine must lie between 0.5 and 1")
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    ok = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("key").isNotNull()
    length = common_length(rows.filter(ok), "vector")
    kept = rows.filter(F.when(ok, F.size("vector") == length).otherwise(False)).groupBy("key").agg(F.min("vector").alias("vector"))
    sample = kept.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).select("vector").toArrow()
    alone = rows.select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    if len(sample) < 2:
        return alone.toDF(key, "n_links", "component_id")
    index = Index(_units(sample["vector"].combine_chunks(), length), cosine, REFERENCES)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _units(batch.column("vector"), length)
            own, open_ = index.group(x)
            of, centre = np.nonzero(open_)
            partial = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(x) + 1)), pa.int32()), pa.array(centre, pa.int32()))
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "vector": batch.column("vector"), "home": pa.array(own, pa.int32()), "partly": partial,
                "nearest": pa.FixedSizeListArray.from_arrays(pa.array(index.describe(x).ravel(), pa.int32()), min(NEAREST, len(index.points))).cast(pa.list_(pa.int32()))})

    kind = kept.schema["vector"].dataType.simpleString()
    described = saved(kept.mapInArrow(describe, f"key long, vector {kind}, home int, partly array<int>, nearest array<int>"), "described-vectors")

    # Per centre, at most half as many rows as the sample has: size, smallest key, and whether others may be linked with some members.
    groups = described.filter("home >= 0").groupBy("home").agg(F.count("*").alias("n"), F.min("key").alias("head")).toArrow()
    size, head = np.zeros(len(index.centres), np.int64), np.zeros(len(index.centres), np.int64)
    size[groups["home"].to_numpy()], head[groups["home"].to_numpy()] = groups["n"].to_numpy(), groups["head"].to_numpy()
    touched = described.select(F.explode("partly").alias("centre"), "home")
    partly = touched.select("centre").union(touched.filter("home >= 0").select("home")).distinct().toArrow()["centre"].to_numpy()
    listed = described.filter((F.col("home") < 0) | F.col("home").isin(partly.tolist()))

    # At most half a million lists, whatever the number of vectors.
    unfilled = Lists(len(index.points), {})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(unfilled.first), np.int64)
        for batch in batches:
            nearest = batch.column("nearest").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            count += np.bincount(unfilled.entries(nearest)[1], minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"list": pa.array(used), "n": pa.array(count[used])})

    counted = listed.select("nearest").mapInArrow(measure, "list long, n long").groupBy("list").agg(F.sum("n").alias("n")).filter("n > 1").toArrow()
    lists = Lists(len(index.points), dict(zip(counted["list"].to_pylist(), counted["n"].to_pylist())))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = batch.column("nearest").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            row, at = lists.entries(nearest)
            row, at = row[lists.first[at] >= 0], at[lists.first[at] >= 0]
            row, _, piece, _, _ = lists.place(row, at, batch.column("key").to_numpy())
            row, piece = np.unique(np.stack([row, piece]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(piece), *batch.take(pa.array(row)).columns], ["piece", *batch.schema.names])

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        key, home = table["key"].to_numpy(), table["home"].to_numpy()
        x = _units(table["vector"].chunk(0), length)
        nearest = table["nearest"].chunk(0).flatten().to_numpy().astype(np.int64).reshape(len(x), -1)
        row, at = lists.entries(nearest)
        row, at = row[lists.first[at] >= 0], at[lists.first[at] >= 0]
        row, at, piece, low, high = lists.place(row, at, key)
        here = piece == table["piece"][0].as_py()
        row, at, low, high = row[here], at[here], low[here], high[here]
        # Members of one group stand together; an entry meets those after them in its list.
        block = np.where(home[row] >= 0, home[row], len(index.centres) + row)
        order = np.lexsort((block, at))
        row, at, low, high, block = (c[order] for c in (row, at, low, high, block))
        whole, inner = stretches(at), stretches(at, block)
        after = np.repeat(inner[1:], np.diff(inner))
        count = np.repeat(whole[1:], np.diff(whole)) - after
        done, n, start = np.concatenate([[0], np.cumsum(count)]), np.zeros(len(x), np.int64), 0
        label = np.arange(len(x))
        while start < len(count):
            stop = max(start + 1, int(np.searchsorted(done, done[start] + PAIRS_AT_ONCE, "right")) - 1)
            i, j = np.repeat(np.arange(start, stop), count[start:stop]), ramp(after[start:stop], count[start:stop])
            apart = low[i] & high[j] | high[i] & low[j]
            i, j = i[apart], j[apart]
            a, b = row[i], row[j]
            linked = np.einsum("ij,ij->i", x[a], x[b]) >= cosine
            i, a, b, start = i[linked], a[linked], b[linked], stop
            if not len(i):
                continue
            # A pair counts in the list of the first two reference points that both vectors have.
            both = (nearest[a][:, :, None] == nearest[b][:, None, :]).any(axis=2)
            first = both.argmax(axis=1)
            both[np.arange(len(a)), first] = False
            every = np.arange(len(a))
            once = nearest[a][every, first] * lists.points + nearest[a][every, both.argmax(axis=1)] == at[i]
            a, b = a[once], b[once]
            n += np.bincount(a, minlength=len(x)) + np.bincount(b, minlength=len(x))
            label = _reached(len(x), np.concatenate([a, np.arange(len(x))]), np.concatenate([b, label]))
        node = np.where(home >= 0, head[home], key) if len(head) else key
        out = np.flatnonzero(n)
        return pa.table({"key": key[out], "n": n[out], "a": node[out], "b": node[label[out]]})

    links = saved(listed.select("key", "vector", "home", "nearest").mapInArrow(
        post, f"piece long, key long, vector {kind}, home int, nearest array<int>").groupBy("piece").applyInArrow(compare, "key long, n long, a long, b long"), "vector-links")
    group = components(links.select("a", "b"))
    more = links.groupBy("key").agg(F.sum("n").alias("n"))
    homes = vectors.sparkSession.createDataFrame([(c, int(size[c]) - 1, int(head[c])) for c in range(len(size))], "home int, others long, head long")
    found = (described.select("key", "home").join(F.broadcast(homes), "home", "left").join(more, "key", "left")
             .select("key", (F.coalesce("others", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("head", "key").alias("node"))
             .join(group, "node", "left").select("key", "n_links", F.coalesce("component", "node").alias("component_id")))
    # Rows that no comparison could use keep no links of their own.
    return (rows.select("key").join(found, "key", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "key").alias("component_id")))
