"""How filters interact: what each filter removes, repeats or loses in every order of applying them.

A document is known by its mask, the set of filters that it fails. In a given
order it leaves at the earliest position that any failed filter has, so the
step of removal is the product of two matrices, masks by filters and filters by
orders (the positions, an order's inverse permutation), in which a minimum takes
the place of the sum. That table is the same for all data. Spark counts the
documents of every part and mask once; all orders follow from these counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import saved

#: More filters than this have too many orders to list.
MAX_FILTERS = 7
#: Parts turned into rows at a time.
PARTS_AT_ONCE = 200

WORD_BREAK = r"[\x20\x09-\x0D]+"


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders (orders, steps) and the step at which each mask leaves (masks, orders); ``n_filters`` if it stays."""
    orders = np.array(list(permutations(range(n_filters))), np.int64)
    position = np.argsort(orders, axis=1)
    fails = np.arange(1 << n_filters)[:, None] >> np.arange(n_filters) & 1 == 1
    return orders, np.where(fails[:, None, :], position, n_filters).min(axis=2)


def audit(judged: DataFrame, filters: Sequence[str], part: str, weights: Sequence[str] = ()) -> DataFrame:
    """One row per part, order of the filters and step.

    ``judged`` has one row per document: a boolean column per filter, true when
    the document fails it (null counts as false), a column ``part``, where null
    counts as the empty string, and whole-number ``weights`` (null: 0). Rows:
    (part, filter_order, step, kept, removed, redundant, unique_fails, shapley)
    and ``<weight>_lost`` for each weight. ``redundant`` counts documents that
    fail the step's filter but left earlier, ``unique_fails`` those that fail no
    other filter, ``shapley`` the filter's removals over all orders. Repeated
    rows count each time. A table without rows gives none.
    """
    n = len(filters)
    if not 1 <= n <= MAX_FILTERS:
        raise ValueError(f"1 to {MAX_FILTERS} filters can be audited, not {n}")
    mask = sum((F.coalesce(judged[f], F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(filters)), F.lit(0))
    rows = judged.select(F.coalesce(judged[part].cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
                         F.array(F.lit(1).cast("long"), *[F.coalesce(judged[w].cast("long"), F.lit(0)) for w in weights]).alias("n"))
    counted = rows.groupBy("part", "mask").agg(F.array(*[F.sum(F.col("n")[i]) for i in range(len(weights) + 1)]).alias("n"))
    per_part = counted.groupBy("part").agg(F.collect_list(F.struct("mask", "n")).alias("masks"))
    names = ["kept", "removed", "redundant", "unique_fails", *[f"{w}_lost" for w in weights], "shapley"]
    letters = list(filters)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, leaves = removal_steps(n)
        fails = (np.arange(1 << n)[:, None] >> np.arange(n) & 1).astype(np.int64)
        labels = pa.array(np.repeat(["".join(letters[f] for f in o) for o in orders], n))
        step = (leaves[:, :, None] == np.arange(n)).reshape(1 << n, -1).astype(np.int64)
        which = orders.ravel()
        for whole in batches:
            for start in range(0, whole.num_rows, PARTS_AT_ONCE):
                batch = whole.slice(start, PARTS_AT_ONCE)
                count = np.zeros((batch.num_rows, len(weights) + 1, 1 << n), np.int64)
                for i, masks in enumerate(batch.column("masks").to_pylist()):
                    for m in masks:
                        count[i, :, m["mask"]] = m["n"]
                gone = count @ step                                          # part, weight, order and step
                removed, documents = gone[:, 0], count[:, 0]
                kept = documents.sum(1)[:, None, None] - np.cumsum(removed.reshape(len(count), -1, n), axis=2)
                shapley = np.stack([removed[:, which == f].sum(1) for f in range(n)], axis=1)
                columns = [kept.reshape(len(count), -1), removed, (documents @ fails)[:, which] - removed,
                           documents[:, 1 << which], *np.moveaxis(gone[:, 1:], 1, 0), shapley[:, which]]
                every = np.repeat(np.arange(batch.num_rows), len(which))
                yield pa.RecordBatch.from_pydict({
                    "part": batch.column("part").take(pa.array(every)), "filter_order": pa.concat_arrays([labels] * batch.num_rows),
                    "step": pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(every) // n)),
                    **{name: pa.array(c.ravel()) for name, c in zip(names, columns)}})

    return per_part.mapInArrow(spread, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in names))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Which of five common filters each document fails: rows (key, part, A, B, C, D, E).

    A: under 200 words. B: fewer distinct words than half of all. C: over 2% of
    the characters are capitals A-Z. D: holds one of ``#$%&*|``. E: the text is
    that of a document with a smaller key. A null text is an empty one. A row
    without a key is no copy and makes none; rows with equal keys and texts are
    no copies of each other.
    """
    whole = docs.select(docs[key].alias("key"), docs[part].alias("part"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", WORD_BREAK), "")
    seen = saved(whole.withColumn("words", words).select(
        "key", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.size("words") < 200).alias("A"), (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text")).alias("C"), F.col("text").rlike("[#$%&*|]").alias("D")), "judged")
    # Joined by key and digest: copies of one text then meet in no single task.
    first = seen.groupBy("digest").agg(F.min("key").alias("key")).withColumn("is_first", F.lit(True))
    return seen.join(first, ["key", "digest"], "left").select(
        "key", "part", "A", "B", "C", "D", (F.col("key").isNotNull() & F.col("is_first").isNull()).alias("E"))


def with_labels(judged: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Adds ``good`` and ``toxic``, 1 for documents that a label of quality 1 or toxic 1 names, else 0."""
    marked = labels.groupBy(labels[key].alias("key")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return judged.join(marked, "key", "left").fillna(0, ["good", "toxic"])
