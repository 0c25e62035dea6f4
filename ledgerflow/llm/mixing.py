"""Mixing sources to target weights by balanced sampling (the cube method).

Each source gets a target number of words. Its documents are repeated as often
as the target asks for in full, and the fraction that is left becomes a
probability for every document. The cube method settles these probabilities to
0 or 1 while the chosen words and the number of chosen documents stay on their
expected totals: it moves along directions that change neither, until too few
documents are open. Only those few are then settled by rounding.
"""

from __future__ import annotations

import bisect
import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import saved

#: Documents of a source that are settled together, and how many of them, of all sizes, stay open for the last block.
BLOCK = 5_000
RESERVE = 16
_EPS = 1e-9


def word_count(text) -> F.Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """Target words per source, from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn and share
    ``budget`` times all words. No target passes ``most`` times the source's
    own words; what is cut off is shared out again by weight.
    """
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    table = table.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    table = table.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.expr(f"int(place % {len(weights)} + 1)")))
    table = table.withColumn("cap", F.col("source_size") * most).withColumn("level", F.col("cap") / F.col("weight"))
    # Sources reach their caps in order of level; the common level is the first that the remaining sources can hold.
    order = Window.orderBy("level", "place")
    table = (table.withColumn("full", F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             .withColumn("open", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
             .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * float(budget))
             .withColumn("even", (F.col("total") - F.col("full")) / F.col("open")))
    fits = F.when(F.col("even") <= F.col("level"), F.struct("level", "place", "even"))
    common = F.min(fits).over(Window.partitionBy())["even"]
    return table.select("source", "source_size", "n_docs",
                        F.least("cap", F.col("weight") * F.coalesce(common, F.lit(float("inf")))).alias("target"))


def fly(chance: list[float], size: list[float], rng: random.Random, apart: Sequence[int] = ()) -> None:
    """Settle all but at most two chances to 0 or 1 in place, keeping the expected words and documents.

    Those listed in ``apart`` are left alone.

    Three open documents span one direction that changes neither total. The
    step along it, up or down at odds that keep each chance's expectation,
    settles at least one of them.
    """
    hand: list[int] = []
    for i, p in enumerate(chance):
        if _EPS < p < 1 - _EPS and i not in apart:
            hand.append(i)
        while len(hand) == 3:
            a, b, c = hand
            u = [size[b] - size[c], size[c] - size[a], size[a] - size[b]]
            if u == [0, 0, 0]:
                u = [1, -1, 0]
            up = min((1 - chance[i] if d > 0 else chance[i]) / abs(d) for i, d in zip(hand, u) if d)
            down = min((chance[i] if d > 0 else 1 - chance[i]) / abs(d) for i, d in zip(hand, u) if d)
            step = up if rng.random() * (up + down) < down else -down
            for i, d in zip(hand, u):
                chance[i] = min(1.0, max(0.0, chance[i] + step * d))
            hand = [i for i in hand if _EPS < chance[i] < 1 - _EPS]
    for i, p in enumerate(chance):
        if i not in hand and i not in apart:
            chance[i] = float(round(p))


def land(chance: list[float], size: list[float], expected: float) -> None:
    """Round the open chances, then change one or two documents at a time until the words come near ``expected``."""
    for i, p in enumerate(chance):
        chance[i] = float(round(p))
    for _ in range(10):
        missing = expected - sum(p * s for p, s in zip(chance, size))
        changes = sorted([(-s if p else s, i) for i, (p, s) in enumerate(zip(chance, size))] + [(0.0, -1)])
        best, pair = abs(missing), ()
        for change, i in changes:
            at = bisect.bisect(changes, (missing - change,))
            for other, j in changes[max(0, at - 1):at + 2]:
                if i != j and abs(missing - change - other) < best:
                    best, pair = abs(missing - change - other), (i, j)
        if not pair:
            break
        for i in pair:
            if i >= 0:
                chance[i] = 1 - chance[i]


def _settle(rows: DataFrame, blocks, last: bool) -> DataFrame:
    """One flight over each block of a source's rows, largest documents first, so that small ones stay open."""
    def settle(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "order"], ascending=[False, True], ignore_index=True)
        chance, size = group["chance"].tolist(), group["size"].astype(float).tolist()
        expected, rng = sum(p * s for p, s in zip(chance, size)), random.Random(int(group["order"].iloc[0]))
        apart = () if last else range(0, len(size), max(1, len(size) // RESERVE))
        fly(chance, size, rng, apart)
        if last:
            land(chance, size, expected)
        return group.assign(chance=chance)

    block = F.pmod(F.col("order"), blocks)
    return rows.groupBy("source", block).applyInPandas(settle, rows.schema)


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, most: float = 2.0,
        key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document: (key, size, source_size, target, times).

    A document without words changes no total. Rows that are equal in key and
    size can stand for each other. Reruns over the same rows agree.
    """
    sizes = saved(docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
                              word_count(F.col(text)).alias("size")), "mix-sizes")
    targets = saved(source_targets(sizes, weights, budget, most), "mix-targets")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))
            .select("key", "d.source", "size", "source_size", "target", "n_docs", F.floor(share + _EPS).alias("whole"),
                    F.xxhash64("key", "size").alias("order"))
            .withColumn("chance", F.greatest(share - F.col("whole"), F.lit(0.0))))
    is_open, settled = F.col("chance").between(_EPS, 1 - _EPS), []
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    blocks = F.ceil(F.col("n_docs") / BLOCK)
    while largest > BLOCK:
        rows = saved(_settle(rows, blocks, last=False), "mix-flight")
        settled.append(rows.filter(~is_open))
        rows = rows.filter(is_open).withColumn("order", F.xxhash64("order"))
        open_rows = 2 * RESERVE + 2
        largest, blocks = open_rows * -(-largest // BLOCK), F.ceil(open_rows * blocks / BLOCK)
    out = _settle(rows, F.lit(1), last=True)
    for part in settled:
        out = out.unionByName(part)
    return out.select(F.col("key").alias(key), "size", "source_size", "target",
                      (F.col("whole") + F.col("chance")).cast("long").alias("times"))


def take(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus itself: every document as many times as the mix takes it.

    Rows with equal keys are taken equally often, as often as the most wanted of them.
    """
    times = saved(mix(docs, key=key, **options).groupBy(F.col(key).alias("key")).agg(F.max("times").cast("int").alias("times"))
                  .filter("times > 0"), "mix-times")
    rows = docs.select(F.struct(*docs.columns).alias("document"))
    return (rows.join(times, rows["document"][key].eqNullSafe(times["key"]))
            .select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*"))
