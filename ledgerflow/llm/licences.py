"""Licence scan: which licences do a text's notices name or quote?

Known notices form a small positional index. A text is looked up only by its
rare licence words: those that are among the highest-IDF words of a notice,
with document frequencies counted over the whole corpus. Where several of them
stand in the same relative positions as in a notice, the notice's mandatory
phrase is checked word by word and the share of its words found there is the
score. Plain mentions ("MIT license") are found as phrases of consecutive words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import LOWER, Hasher, Texts, chunks, found, hash_words, ramp, runs

#: Phrases that name a licence, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, mandatory phrase and wording of well-known notices.
NOTICES = [
    ("mit", "permission is hereby granted free of charge",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files, to deal in the Software without restriction"),
    ("mit", "under the mit license", "Released under the MIT License"),
    ("apache", "under the apache license", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "under the gnu general public license", "licensed under the GNU General Public License"),
    ("apache", "you may not use this file except in compliance with the license",
     "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "gnu general public license",
     "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
     "the Free Software Foundation"),
    ("lgpl", "gnu lesser general public license",
     "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "gnu affero general public license",
     "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("bsd", "redistribution and use in source and binary forms",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met"),
    ("mpl", "mozilla public license",
     "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("isc", "permission to use copy modify and or distribute this software",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted"),
    ("unlicense", "free and unencumbered software",
     "This is free and unencumbered software released into the public domain"),
    ("cc-by", "licensed under cc by 4 0", "Licensed under CC BY 4.0"),
    ("cc-by", "creative commons attribution 4 0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under cc by sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "creative commons attribution sharealike",
     "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "licensed under cc by nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "creative commons attribution noncommercial",
     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]

#: Words of a notice that index it, how many of them must agree on one position, and the least share of words found.
RARE_WORDS = 6
MIN_AGREEING = 3
MIN_SHARE = 0.6
#: Score of a licence that is only named.
NAMED_SCORE = 0.5

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def _split(text: str) -> list[str]:
    return _WORD.findall(text.lower())


@dataclass
class Index:
    """Notices by word position. Words are numbers in a sorted table of hashes."""

    vocabulary: np.ndarray
    phrases: list[tuple[np.ndarray, str]]
    notices: list[tuple[str, np.ndarray, np.ndarray, int]]  # label, words, mandatory phrase, its place in the notice
    postings: np.ndarray      # rows of word, notice, position, sorted by word; rare words only


def _vocabulary() -> np.ndarray:
    return np.unique(hash_words(sorted({w for t in [*PHRASES, *(n[2] for n in NOTICES)] for w in _split(t)})))


class _Scan:
    """The places of licence words in a batch of texts."""

    def __init__(self, column: pa.Array, vocabulary: np.ndarray):
        texts = Texts(column)
        data = LOWER[texts.bytes]
        begin, end, self.off = runs(_IN_WORD[data], texts.starts)
        hashes = Hasher(data)(begin, end)
        likely = np.zeros(1 << 16, bool)
        likely[vocabulary & np.uint64(0xFFFF)] = True
        at = np.flatnonzero(likely[hashes & np.uint64(0xFFFF)])
        word = found(vocabulary, hashes[at])
        self.word = np.full(len(hashes) + 64, -1, np.int16)
        self.word[at] = word
        self.at = at[word >= 0]
        self.text = np.searchsorted(self.off, self.at, "right") - 1

    def places(self, phrase: np.ndarray) -> np.ndarray:
        """Where the words of ``phrase`` stand one after the other within one text."""
        start = self.at[self.word[self.at] == phrase[0]]
        for k, w in enumerate(phrase):
            start = start[self.word[start + k] == w]
        return start[start + len(phrase) <= self.off[np.searchsorted(self.off, start, "right")]] if len(start) else start


def build_index(docs: DataFrame, text: str = "text") -> Index:
    """Index the notices by their rarest words, as counted over all documents."""
    vocabulary = _vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in chunks(batches):
            scan = _Scan(batch.column("text"), vocabulary)
            pairs = np.unique(scan.text * len(vocabulary) + scan.word[scan.at])
            total += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_pydict({"word": pa.array(range(len(vocabulary)), pa.int32()), "n": pa.array(total)})

    frequency = np.zeros(len(vocabulary), np.int64)
    for r in docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        frequency[r.word] = r.n
    number = lambda t: np.searchsorted(vocabulary, hash_words(_split(t)))
    notices, postings = [], []
    for i, (label, key, wording) in enumerate(NOTICES):
        own, phrase = number(wording), number(key)
        place = next(p for p in range(len(own)) if np.array_equal(own[p:p + len(phrase)], phrase))
        notices.append((label, own, phrase, place))
        rarest = sorted(set(own.tolist()), key=lambda w: (frequency[w], w))[:RARE_WORDS]
        postings += [(w, i, p) for p, w in enumerate(own) if w in rarest]
    return Index(vocabulary, [(number(p), label) for p, label in PHRASES.items()], notices, np.array(sorted(postings)))


def _quoted(scan: _Scan, index: Index) -> Iterator[tuple[int, str, float]]:
    """Text, label and share of words for every notice whose wording stands in a text."""
    low = np.searchsorted(index.postings[:, 0], scan.word[scan.at])
    count = np.searchsorted(index.postings[:, 0], scan.word[scan.at], "right") - low
    _, notice, position = index.postings[ramp(low, count)].T
    start = np.repeat(scan.at, count) - position
    span = len(scan.word)
    keys, agreeing = np.unique(notice * span + np.maximum(start, 0), return_counts=True)
    for key, n in zip(keys[agreeing >= 2].tolist(), agreeing[agreeing >= 2].tolist()):
        label, own, phrase, place = index.notices[key // span]
        at = key % span
        text = int(np.searchsorted(scan.off, at, "right")) - 1
        inside = scan.word[at:min(at + len(own), int(scan.off[text + 1]))]
        share = float((inside == own[:len(inside)]).mean() * len(inside) / len(own)) if len(inside) else 0.0
        if n >= min(MIN_AGREEING, len(own)) and share >= MIN_SHARE and np.array_equal(inside[place:place + len(phrase)], phrase):
            yield text, label, share


def scan_licences(docs: DataFrame, index: Index, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its number of words, the plain mentions of licences, all labels and a score.

    A text without words or licences has no labels (an empty string) and score 0.
    """
    def scan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            scan = _Scan(batch.column("text"), index.vocabulary)
            n = batch.num_rows
            places, first, last = np.zeros(n, np.int64), np.full(n, 1 << 62), np.full(n, -1)
            base, score = [set() for _ in range(n)], np.zeros(n)
            for phrase, label in index.phrases:
                start = scan.places(phrase)
                of = np.searchsorted(scan.off, start, "right") - 1
                places += np.bincount(of, minlength=n)
                np.minimum.at(first, of, start - scan.off[of])
                np.maximum.at(last, of, start - scan.off[of])
                for i in np.unique(of).tolist():
                    base[i].add(label)
                    score[i] = NAMED_SCORE
            labels = [set(x) for x in base]
            for i, label, share in _quoted(scan, index):
                labels[i].add(label)
                score[i] = max(score[i], share)
            none = places == 0
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "n_words": pa.array(np.diff(scan.off)), "n_base": pa.array(places),
                "first_word": pa.array(first, mask=none), "last_word": pa.array(last, mask=none),
                "base_labels": pa.array([",".join(sorted(x)) for x in base], pa.string()),
                "labels": pa.array([",".join(sorted(x)) for x in labels], pa.string()), "score": pa.array(score)})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(
        scan_all, f"key {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
                  "labels string, score double").withColumnRenamed("key", key)
