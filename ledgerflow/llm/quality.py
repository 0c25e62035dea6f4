"""Quality rules: does a document look like running text of some language?

Two histograms of a document are compared with those of its language in the
corpus by Jensen-Shannon distance: classes of characters (small and capital
letters, digits, other scripts, punctuation, symbols) and the language's most
common words. A document stays if it is near in both. Short documents have noisy
histograms, so each comparison has a minimum length, and how far common words may
be off follows from the language's other documents of that length. A language
with too little text to compare with has its documents judged by length and
repetition alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import (SPACE, Hasher, Texts, chunks, distinct, found, mix, ramp, runs, sums, windows,
                                   words)
from ledgerflow.llm.storage import saved

SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?'\"-()"
COMMON_WORDS = 32

#: Fewest characters and words for which the two distances are trusted.
MIN_CHARS = 200
MIN_WORDS = 50
#: Fewest words of a language that show what it looks like.
REFERENCE_WORDS = 500
#: Largest distances (0 to 1) at which a document still counts as text of a language.
MAX_CLASS_DISTANCE = 0.30
MAX_WORD_DISTANCE = 0.48
#: Documents of one length whose word distances show what is usual, and how far above their median a
#: document may lie, in distances between their quartiles: three standard deviations if they are normal.
LIMIT_DOCUMENTS = 50
LIMIT_SPREAD = 2.25

_SMALL, _CAPITAL, _DIGIT, _OTHER_SCRIPT, _PUNCTUATION, _SYMBOL, _NONE = range(7)


def _classes() -> np.ndarray:
    c = np.full(256, _SYMBOL, np.uint8)
    c[97:123], c[65:91], c[48:58], c[192:] = _SMALL, _CAPITAL, _DIGIT, _OTHER_SCRIPT
    c[list(PUNCTUATION.encode())] = _PUNCTUATION
    c[SPACE] = c[128:192] = _NONE
    return c


CLASSES = _classes()
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


#: Bytes of text whose common words are counted together; in smaller slices more of them would stay below the least share.
COUNTED_BYTES = 4 << 20


def _count_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice and language: characters by class, words, and each word that is at least one in 2,000."""
    for batch in chunks(batches, limit=COUNTED_BYTES):
        parts = []
        for part in chunks([batch]):
            texts = Texts(part.column("text"))
            begin, end, off = words(texts)
            parts.append((Hasher(texts.bytes)(begin, end), np.diff(off), _histogram(texts)))
        hashes, n_words, histogram = map(np.concatenate, zip(*parts))
        off = np.concatenate([[0], np.cumsum(n_words)])
        lang = batch.column("lang").dictionary_encode(null_encoding="encode")
        codes, rows = lang.indices.to_numpy(zero_copy_only=False), []
        for code, name in enumerate(lang.dictionary.to_pylist()):
            of = np.flatnonzero(codes == code)
            rows += [(name, -1 - k, int(n)) for k, n in enumerate(histogram[of].sum(axis=0))]
            rows.append((name, -10, int(n_words[of].sum())))
            value, place, _ = distinct(hashes[ramp(off[of], n_words[of])])
            count = np.bincount(place, minlength=len(value))
            often = np.flatnonzero(count * 2000 >= len(place))
            rows += zip([name] * len(often), (value[often] >> np.uint64(1)).astype(np.int64).tolist(), count[often].tolist())
        yield pa.RecordBatch.from_pydict({"lang": pa.array([r[0] for r in rows], pa.string()),
                                          "item": pa.array([r[1] for r in rows], pa.int64()),
                                          "n": pa.array([r[2] for r in rows], pa.int64())})


def learn_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """What each language looks like, from all documents: (lang, size, classes, common, limits).

    ``size`` is its number of words, ``classes`` its characters by class,
    ``common`` its most common words with their counts and ``limits`` the
    largest word distance for each length. Word counts are summed
    from slices of the corpus, each of which reports the words that make up at
    least one in 2,000 of its own; a language's 32 most common words lie far
    above that.
    """
    counts = (docs.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
              .mapInArrow(_count_languages, "lang string, item long, n long")
              .groupBy("lang", "item").agg(F.sum("n").alias("n")))
    ranked = counts.withColumn("r", F.row_number().over(
        Window.partitionBy("lang", F.col("item") >= 0).orderBy(F.desc("n"), "item")))
    of = lambda item: F.coalesce(F.sum(F.when(F.col("item") == item, F.col("n"))), F.lit(0))
    common = F.collect_list(F.when(F.col("item") >= 0, F.struct("item", "n")))
    refs = saved(ranked.filter(f"item < 0 or r <= {COMMON_WORDS}").groupBy("lang")
                 .agg(of(-10).alias("size"), F.array(*(of(-1 - k) for k in range(6))).alias("classes"), common.alias("common"))
                 .filter(F.col("size") >= REFERENCE_WORDS), "languages")
    return saved(refs.join(_word_limits(docs, refs, text, lang), F.col("lang").eqNullSafe(F.col("limits_lang")), "left").drop("limits_lang"),
                 "language-limits")


def _length_class(n_words: np.ndarray) -> np.ndarray:
    """Number of binary digits: each class reaches to twice the length of the one before."""
    return np.frexp(n_words.astype(float))[1]


def _word_limits(docs: DataFrame, refs: DataFrame, text: str, lang: str) -> DataFrame:
    """For each language (limits_lang, limits) the largest usual word distance by length class.

    A class with few documents takes the limit of all languages together, or
    null if these are few, too. The quartiles do not move much with the
    documents that are no proper text.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = Texts(batch.column("text"))
            begin, end, off = words(texts)
            _, by_word = _distances(batch, _histogram(texts), Hasher(texts.bytes)(begin, end), off)
            at = np.flatnonzero((np.diff(off) >= MIN_WORDS) & ~np.isnan(by_word))
            yield pa.RecordBatch.from_pydict({"limits_lang": batch.column("lang").take(pa.array(at)),
                                              "length": pa.array(_length_class(np.diff(off)[at]), pa.int32()), "distance": pa.array(by_word[at])})

    measured = saved(_with_references(docs, refs, text, lang).mapInArrow(measure, "limits_lang string, length int, distance double"), "distances")
    q = F.percentile_approx("distance", [0.25, 0.5, 0.75], 1000)
    usual = F.least(F.lit(MAX_WORD_DISTANCE), q[1] + LIMIT_SPREAD * (q[2] - q[0]))
    enough = F.count("*") >= LIMIT_DOCUMENTS
    together = measured.groupBy("length").agg(F.when(enough, usual).alias("general"))
    own = measured.groupBy("limits_lang", "length").agg(F.when(enough, usual).alias("own"))
    every = refs.select(F.col("lang").alias("of")).crossJoin(together)
    return (every.join(own, every["of"].eqNullSafe(own["limits_lang"]) & (every["length"] == own["length"]), "left")
            .groupBy(F.col("of").alias("limits_lang"))
            .agg(F.sort_array(F.collect_list(F.struct(every["length"], F.coalesce("own", "general").alias("limit")))).alias("limits")))


def _histogram(texts: Texts) -> np.ndarray:
    kinds = CLASSES[texts.bytes]
    return np.stack([sums(kinds == k, texts.starts) for k in range(6)], axis=1)


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) along the last axis."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return np.sqrt(np.clip(parts.sum(axis=-1) / 2, 0, 1))


def _repeated_words(hashes: np.ndarray, off: np.ndarray, width: int = 8) -> np.ndarray:
    """Per text, the words inside ``width``-word windows that the text holds more than once."""
    window, first = windows(hashes, off, width)
    owner = np.repeat(np.arange(len(off) - 1), np.maximum(np.diff(off) - width + 1, 0)).astype(np.uint64)
    _, codes, _ = distinct(mix(window + owner * np.uint64(0x9E3779B97F4A7C15)))
    again = first[np.bincount(codes)[codes] > 1] if len(codes) else first
    change = np.zeros(len(hashes) + 1, np.int64)
    change[again] += 1
    change[again + width] -= 1
    return sums(np.cumsum(change)[:-1] > 0, off)


def _repeated_lines(texts: Texts, hasher: Hasher) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    begin, end, off = runs(texts.bytes != 10, texts.starts)
    filled = np.concatenate([[0], np.cumsum(~SPACE[texts.bytes])])
    owner = np.repeat(np.arange(len(texts)), np.diff(off)).astype(np.uint64)
    _, codes, first = distinct(mix(hasher(begin, end) + owner * np.uint64(0x9E3779B97F4A7C15)))
    return sums((first[codes] != np.arange(len(codes))) & (filled[end] > filled[begin]), off)


def _distances(batch: pa.RecordBatch, histogram: np.ndarray, hashes: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distances of each text to its language in character classes and in common words; NaN without a reference."""
    by_class, by_word = np.full((2, batch.num_rows), np.nan)
    lang = batch.column("lang").dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    _, code, first = distinct(lang)
    refs = batch.column("reference").take(pa.array(first)).to_pylist()
    # Common words of all languages in one sorted table: a word counts only for texts of its own language.
    shares, table, slot = np.zeros((len(refs), COMMON_WORDS + 1)), [], []
    salt = np.arange(len(refs), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for i, ref in enumerate(refs):
        if ref:
            shares[i, :len(ref["common"])] = [w["n"] / ref["size"] for w in ref["common"]]
            table.append(mix(np.array([w["item"] for w in ref["common"]], np.uint64) + salt[i]))
            slot.append(np.arange(len(ref["common"])))
    if not table:
        return by_class, by_word
    shares[:, -1] = 1 - shares.sum(axis=1)
    table, slot = np.concatenate(table), np.concatenate(slot)
    order, n_words = np.argsort(table), np.diff(off)
    owner = np.repeat(np.arange(batch.num_rows), n_words)
    at = found(table[order], mix((hashes >> np.uint64(1)) + salt[code[owner]]))
    place = owner[at >= 0] * COMMON_WORDS + slot[order[at[at >= 0]]]
    own = np.bincount(place, minlength=batch.num_rows * COMMON_WORDS).reshape(-1, COMMON_WORDS) / np.maximum(n_words, 1)[:, None]
    classes = np.array([ref["classes"] if ref else [0] * 6 for ref in refs], float)
    classes /= np.maximum(classes.sum(axis=1, keepdims=True), 1)
    known = np.array([ref is not None for ref in refs])[code]
    by_class[known] = js_distance(histogram / np.maximum(histogram.sum(axis=1), 1)[:, None], classes[code])[known]
    by_word[known] = js_distance(np.column_stack([own, 1 - own.sum(axis=1)]), shares[code])[known]
    return by_class, by_word


def _limits(batch: pa.RecordBatch, n_words: np.ndarray) -> np.ndarray:
    """The largest word distance at which each text still counts as text of its language.

    Distances fall with length, so a length without a limit takes that of the next shorter one.
    """
    _, code, first = distinct(batch.column("lang").dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False))
    table = np.full((len(first), 64), MAX_WORD_DISTANCE)
    for i, ref in enumerate(batch.column("reference").take(pa.array(first)).to_pylist()):
        for step in (ref and ref["limits"]) or ():
            if step["limit"] is not None:
                table[i, step["length"]:] = step["limit"]
    return table[code, _length_class(n_words)]


def judge(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """All figures and the verdict for each text; the columns are text, lang and reference."""
    texts = Texts(batch.column("text"))
    begin, end, off = words(texts)
    hasher, n_words = Hasher(texts.bytes), np.diff(off)
    hashes, histogram = hasher(begin, end), _histogram(texts)
    n_chars, repeated = histogram.sum(axis=1), _repeated_words(hashes, off)
    failed = (n_words < 20) | (100 * repeated > 30 * n_words)
    by_class, by_word = _distances(batch, histogram, hashes, off)
    # Comparisons with NaN are false, so a text without a reference is never far.
    far = (by_class > MAX_CLASS_DISTANCE) & (n_chars >= MIN_CHARS) | (by_word > _limits(batch, n_words)) & (n_words >= MIN_WORDS)
    return {"n_words": n_words, "word_chars": n_chars, "n_symbols": sums(_IS_SYMBOL[texts.bytes], texts.starts),
            "n_dup_lines": _repeated_lines(texts, hasher), "n_repeat_words": repeated, "base_failed": failed,
            "kept": ~failed & ~far, "class_distance": by_class, "word_distance": by_word}


def _with_references(docs: DataFrame, refs: DataFrame, text: str, lang: str, **others: Column) -> DataFrame:
    """The texts with their language and its reference, null if it has none, and the columns ``others``."""
    plain = docs.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"),
                        *(c.alias(name) for name, c in others.items()))
    named = refs.select(F.col("lang").alias("reference_lang"), F.struct(*[c for c in refs.columns if c != "lang"]).alias("reference"))
    return plain.join(named, F.col("lang").eqNullSafe(F.col("reference_lang")), "left").drop("reference_lang")


def score_quality(docs: DataFrame, refs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per document with its counts, the distances to its language (null without a reference) and the verdict."""
    def score(batches):
        for batch in chunks(batches):
            yield pa.RecordBatch.from_pydict({"key": batch.column("key")} | {
                k: pa.array(v, from_pandas=True) for k, v in judge(batch).items()})

    kind = docs.schema[key].dataType.simpleString()
    return _with_references(docs, refs, text, lang, key=F.col(key)).mapInArrow(
        score, f"key {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, kept boolean, class_distance double, word_distance double").withColumnRenamed("key", key)


def keep_good(docs: DataFrame, refs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents whose verdict is to keep them, with all their columns."""
    def keep(batches):
        for batch in chunks(batches):
            yield batch.select(["document"]).filter(pa.array(judge(batch)["kept"]))

    whole = _with_references(docs, refs, text, lang, document=F.struct(*[docs[c] for c in docs.columns]))
    return whole.mapInArrow(keep, whole.select("document").schema).select("document.*")
