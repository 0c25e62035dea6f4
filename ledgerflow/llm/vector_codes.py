"""Product quantisation in whole numbers: vectors as short codes, the same on every machine.

Components are scaled and floored, vectors cut into equal parts, and each part
is named by the nearest of a few entries learned for its position. Parts and
entries are padded with zeros and put through the Walsh-Hadamard transform,
which only adds and subtracts and multiplies every squared distance by the same
number. Its coefficients go from slow to fast sign changes, and the first ones
hold most of the difference. So the squared differences are added in that order,
and an entry is dropped as soon as its sum passes the distance of a known one.
No step rounds, so ties are ties.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.vectors import common_length, matrix, usable

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Vectors with a component of this size or more are left out; sums of squares stay within 64 bits below it.
LARGEST = 65536.0
#: Vectors compared with all entries at a time.
BLOCK = 4096


def walsh(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, columns by their number of sign changes."""
    h = np.ones((1, 1), np.int64)
    while len(h) < size:
        h = np.block([[h, h], [h, -h]])
    return h[:, np.argsort((h[1:] != h[:-1]).sum(0), kind="stable")]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry nearest to each part, the lowest of equals, and its squared distance."""
    size = 1 << (entries.shape[1] - 1).bit_length()
    h = walsh(size)[:entries.shape[1]]                     # rows of padded zeros add nothing
    x, e = parts @ h, entries @ h
    start = (x[:, :1] - e[:, 0]) ** 2
    limit = ((x - e[start.argmin(1)]) ** 2).sum(1)
    part, entry = np.nonzero(start <= limit[:, None])
    total = start[part, entry]
    for k in range(1, size):
        total = total + (x[part, k] - e[entry, k]) ** 2
        left = total <= limit[part]
        part, entry, total = part[left], entry[left], total[left]
    order = np.lexsort((entry, total, part))
    best = order[np.flatnonzero(np.diff(part[order], prepend=-1))]
    return entry[best], total[best] // size


class Coder:
    """Codebooks (part, entry, position) of whole numbers for vectors of ``length`` components."""

    def __init__(self, books: np.ndarray, length: int, scale: int):
        self.books, self.length, self.scale = books, length, scale

    def cut(self, column: pa.Array) -> np.ndarray:
        """Vectors as whole numbers (vector, part, position); zeros fill the last part if the length asks for it."""
        parts, _, width = self.books.shape
        whole = np.zeros((len(column), parts * width), np.int64)
        whole[:, :self.length] = np.floor(matrix(column, self.length) * self.scale)
        return whole.reshape(len(column), parts, width)

    def assign(self, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of every part and the distances added up over the parts."""
        found = [nearest(cut[:, p], book) for p, book in enumerate(self.books)]
        return np.stack([f[0] for f in found], 1), np.sum([f[1] for f in found], axis=0)

    def checksum(self) -> str:
        """SHA-256 of all components as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.books.ravel().tolist())).encode()).hexdigest()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            yield batch.slice(start, BLOCK)


def _kept(vectors: DataFrame, vector: str, length: int) -> DataFrame:
    # A conditional, since a filter alone could look at the size of unusable vectors first.
    return vectors.filter(F.when(usable(vectors[vector], LARGEST), F.size(vectors[vector]) == length).otherwise(False))


def learn(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
          entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> Coder:
    """Codebooks that start from the vectors with the smallest keys and follow the means of their parts.

    In each round every part goes to its nearest entry and every entry to the
    floored mean of its parts; an entry without parts stays. Vectors are left
    out if they are null, hold null, non-finite or very large components, or are
    not as long as most. Only sums by entry leave the tasks.
    """
    length = common_length(vectors.filter(usable(vectors[vector], LARGEST)), vector)
    kept = _kept(vectors, vector, length).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    width = max(1, -(-length // parts))
    coder = Coder(np.zeros((parts, 0, width), np.int64), length, scale)
    first = kept.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    if not len(first):
        return coder
    coder.books = coder.cut(first["vector"].combine_chunks()).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], coder: Coder = coder) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*coder.books.shape[:2], width + 1), np.int64)
            for batch in _blocks(batches):
                cut = coder.cut(batch.column("vector"))
                entry, _ = coder.assign(cut)
                for p in range(parts):
                    np.add.at(total[p], (entry[:, p], slice(0, width)), cut[:, p])
                    total[p, :, width] += np.bincount(entry[:, p], minlength=total.shape[1])
            used = np.flatnonzero(np.repeat(total[:, :, width:] > 0, width + 1, axis=2))
            yield pa.RecordBatch.from_pydict({"place": pa.array(used), "total": pa.array(total.ravel()[used])})

        found = kept.select("vector").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros((*coder.books.shape[:2], width + 1), np.int64)
        total.ravel()[found["place"].to_numpy()] = found["total"].to_numpy()
        count = total[:, :, width:]
        coder = Coder(np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), coder.books), length, scale)
    return coder


def encode(vectors: DataFrame, coder: Coder, vector: str = "embedding") -> DataFrame:
    """The usable vectors as rows (row, code, error).

    ``row`` holds the other columns, whatever their names, ``code`` two hex
    digits for each part and ``error`` the squared distance to what the code
    stands for. Repeated rows stay. At most 256 entries have a code.
    """
    if coder.books.shape[1] > 256:
        raise ValueError("two hex digits name at most 256 entries")
    others = F.struct(*[vectors[c] for c in vectors.columns if c != vector])
    kept = _kept(vectors, vector, coder.length).select(others.alias("row"), F.col(vector).alias("vector"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            entry, error = coder.assign(coder.cut(batch.column("vector")))
            codes = pa.array([e.tobytes().hex() for e in entry.astype(np.uint8)], pa.string())
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "code": codes, "error": pa.array(error)})

    schema = kept.select("row", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return kept.mapInArrow(code, schema)
