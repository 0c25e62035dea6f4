"""Frequent keys per topic, without an exact count of every key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_keys(records: DataFrame, support: float) -> DataFrame:
    """Keys of each topic holding at least ``support`` of its records, with estimated counts.

    ``records`` has one row per record with ``topic`` and a non-null ``key``.
    Every task keeps a frequent-items sketch per topic, and the sketches are
    merged. A sketch that tracks ``m`` keys overstates a count by at most
    3.5 / m of the topic's records and never understates it. With 100 /
    ``support`` tracked keys the estimates are within ``support`` / 25 of the
    topic's records, so no key at or above ``support`` is missed.
    """
    at_most, tracked = int(2 / support), int(100 / support)
    top = F.expr(f"approx_top_k(hex(key), {at_most}, {tracked})")
    found = records.groupBy("topic").agg(top.alias("top"), F.count("*").alias("n"))
    return (found.select("topic", "n", F.explode("top").alias("hit")).filter(F.col("hit.count") >= F.col("n") * support)
            .select("topic", F.unhex("hit.item").alias("key"), F.col("hit.count").alias("records_estimate")))
