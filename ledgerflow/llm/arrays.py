"""Whole batches of texts as numpy arrays: words, hashes and their occurrences.

A batch of texts is one array of UTF-8 bytes plus the offset of each text.
Hashes of any stretch of bytes come from one running sum, so the cost per byte
does not depend on how many stretches are looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; temporary arrays take about 60 times as much.
CHUNK_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C13
_BYTE_CODES = np.random.RandomState(7).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[str, np.ndarray] = {}


class Texts:
    """UTF-8 bytes of some texts and the offset where each begins (one more at the end)."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        self.starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.bytes = whole[self.starts[0]:self.starts[-1]]
        self.starts = self.starts - self.starts[0]

    def __len__(self) -> int:
        return len(self.starts) - 1

    def code_points(self) -> np.ndarray:
        """Number of code points of each text."""
        return sums(((self.bytes & 0xC0) != 0x80), self.starts)


def chunks(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices holding about ``limit`` bytes of text each; one long text stays whole."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // limit
        cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist() + [batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each stretch ``starts[i]:starts[i + 1]``, 0 where it is empty."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[starts[1:]] - total[starts[:-1]]


def runs(inside: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each maximal run of ``inside``, cut at text borders, and each text's offset among the runs."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = starts[:-1][starts[1:] > starts[:-1]]
    ends = starts[1:][starts[1:] > starts[:-1]] - 1
    first[filled], last[ends] = inside[filled], inside[ends]
    begin = np.flatnonzero(first)
    return begin, np.flatnonzero(last) + 1, np.searchsorted(begin, starts)


def words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every white-space separated word, and each text's offset among the words."""
    return runs(~SPACE[texts.bytes], texts.starts)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = 1 << n.bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _POWERS[name] = np.multiply.accumulate(p)
    return _POWERS["up"], _POWERS["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class Hasher:
    """64-bit hashes of stretches of one byte array. Equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(len(data) + 1)
        self._sum = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=self._sum[1:])

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sum[end] - self._sum[begin]) * self._down[begin] + (end - begin).astype(np.uint64))


def hash_words(items: list[str]) -> np.ndarray:
    """The hashes that ``Hasher`` gives these strings."""
    texts = Texts(pa.array(items, pa.string()))
    return Hasher(texts.bytes)(texts.starts[:-1], texts.starts[1:])


def windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``width`` consecutive words that lie within one text, and the index of the first of them."""
    count = np.maximum(np.diff(offsets) - width + 1, 0)
    first = ramp(offsets[:-1], count)
    out = np.zeros(len(first), np.uint64)
    for k in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[first + k]
    return mix(out), first


def ramp(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``begin[i], begin[i] + 1, ...``, ``count[i]`` values for each i, in one array."""
    total = np.cumsum(count)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(begin - (total - count), count)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values in order of appearance, the code of every value, and where each distinct value first stands."""
    coded = pa.array(values).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    first = np.empty(len(coded.dictionary), np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return coded.dictionary.to_numpy(zero_copy_only=False), codes, first


def found(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Index of each value in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


class Known:
    """Numbers remembered by hash; forgets all of them when they become more than ``limit``."""

    def __init__(self, limit: int = 1_000_000):
        self.limit, self.hashes, self.values = limit, np.zeros(0, np.uint64), None

    def get(self, hashes: np.ndarray, make) -> np.ndarray:
        """The value of each distinct hash; ``make`` gives those of the unknown ones from their indices."""
        at = found(self.hashes, hashes)
        new = np.flatnonzero(at < 0)
        made = make(new)
        out = np.empty(len(hashes), made.dtype)
        out[new] = made
        if self.values is not None:
            out[at >= 0] = self.values[at[at >= 0]]
        if self.values is None or len(self.hashes) + len(new) > self.limit:
            self.hashes, self.values = self.hashes[:0], made[:0]
        order = np.argsort(hashes[new])
        place = np.searchsorted(self.hashes, hashes[new][order])
        self.hashes, self.values = np.insert(self.hashes, place, hashes[new][order]), np.insert(self.values, place, made[order])
        return out


def strings(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given stretches of bytes as an Arrow array of strings."""
    size = end - begin
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(offsets), pa.py_buffer(data[ramp(begin, size)]))


def pack(values: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest bytes first, so that small numbers compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpack(parts: Iterable[bytes], kind: type) -> np.ndarray:
    """The numbers of several packed arrays, one after the other."""
    width = np.dtype(kind).itemsize
    return np.concatenate([np.ascontiguousarray(np.frombuffer(p, np.uint8).reshape(width, -1).T).view(kind).ravel() for p in parts]
                          or [np.zeros(0, kind)])


class Sender:
    """Collects rows of numbers and hands them on as one packed row per bucket."""

    def __init__(self, buckets: int, names: list[str], limit: int = 1_000_000, by: Callable[[np.ndarray], np.ndarray] = lambda hashes: hashes):
        self.buckets, self.names, self.limit, self.by, self.rows, self.size = buckets, names, limit, by, [], 0

    def add(self, hashes: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The first column says which bucket a row goes to: it is a hash, or ``by`` makes it one."""
        self.rows.append((hashes, *columns))
        self.size += len(hashes)
        if self.size >= self.limit:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            columns = [np.concatenate(c) for c in zip(*self.rows)]
            bucket = (self.by(columns[0]) >> np.uint64(40)) % np.uint64(self.buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
            filled = np.flatnonzero(np.diff(cuts))
            parts = [[pack(c[order[cuts[b]:cuts[b + 1]]]) for b in filled] for c in columns]
            self.rows, self.size = [], 0
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(filled, pa.int32())} | {n: pa.array(p, pa.binary()) for n, p in zip(self.names, parts)})

    def schema(self) -> str:
        return ", ".join(["bucket int", *(f"{n} binary" for n in self.names)])


def stretches(*columns: np.ndarray) -> np.ndarray:
    """First index of each stretch of equal rows, plus the end."""
    n = len(columns[0])
    new = np.ones(n + 1, bool)
    new[1:n] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns]) if n else new[1:n]
    return np.flatnonzero(new) if n else np.zeros(1, np.int64)
