"""Token counts of a unigram tokenizer, without producing the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at a
character; the best segmentation up to there is carried as its score and its
number of pieces. Pieces never hold a space after another character, so a text
splits before each word, and each distinct word is counted once per task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import Hasher, Known, Texts, chunks, distinct, strings, sums

#: A character that no piece covers costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0


@dataclass
class Vocabulary:
    """Pieces with their scores; a space is written as an ordinary space."""

    scores: dict[str, float]
    byte_fallback: bool = True


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces and scores of a sentencepiece model file, without its control, byte and unknown pieces."""
    from sentencepiece import SentencePieceProcessor

    m = SentencePieceProcessor(model_file=path)
    special = lambda i: m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i)
    size = m.get_piece_size()
    return Vocabulary({m.id_to_piece(i).replace("▁", " "): m.get_score(i) for i in range(size) if not special(i)},
                      any(m.is_byte(i) for i in range(size)))


class Counter:
    """Counts the pieces of the best segmentation of one string.

    Among equal scores the segmentation found first stays, and at each end
    longer pieces are tried first, as unigram tokenizers do.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self.byte_fallback = vocabulary.byte_fallback
        self.known = {p for p in vocabulary.scores if len(p) == 1}

    def __call__(self, text: str) -> int:
        best, count = [0.0] + [-np.inf] * len(text), [0] * (len(text) + 1)
        strange = [i for i, c in enumerate(text) if c not in self.known]
        following = 0
        for end, (length, score) in self.pieces.iter(text):
            while following < len(strange) and strange[following] < end:
                self._add_unknown(text, strange[following], best, count)
                following += 1
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], count[end + 1] = total, count[end + 1 - length] + 1
        for i in strange[following:]:
            self._add_unknown(text, i, best, count)
        return count[-1]

    def _add_unknown(self, text: str, i: int, best: list[float], count: list[int]) -> None:
        if best[i] + self.unknown > best[i + 1]:
            best[i + 1] = best[i] + self.unknown
            count[i + 1] = count[i] + (len(text[i].encode()) if self.byte_fallback else 1)


def count_pieces(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its number of tokens; a null or empty text has none.

    As in sentencepiece, every text is read with one space put before it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, seen = Counter(vocabulary), Known()
        for batch in chunks(batches):
            plain = pc.fill_null(batch.column("text"), "")
            texts = Texts(pc.binary_join_element_wise("", plain, " "))
            space = texts.bytes == 32
            first = space.copy()
            first[1:] &= ~space[:-1]
            first[texts.starts[:-1]] = True
            begin = np.flatnonzero(first)
            end, off = np.append(begin[1:], len(space)), np.searchsorted(begin, texts.starts)
            hashes, codes, at = distinct(Hasher(texts.bytes)(begin, end))
            counts = seen.get(hashes, lambda new: np.array(
                [counter(w) for w in strings(texts.bytes, begin[at[new]], end[at[new]]).to_pylist()], np.int64))
            total = np.where(np.diff(texts.starts) > 1, sums(counts[codes], off), 0)
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "n_tokens": pa.array(total)})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(
        count, f"key {kind}, n_tokens long").withColumnRenamed("key", key)


def default_vocabulary_path() -> str:
    """The sentencepiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
