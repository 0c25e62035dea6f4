"""Latest value per key of compacted topics, kept as a keyed table that increments merge into.

The stored table keeps, per (topic, partition, key bytes), the record with the
largest offset seen, tombstones included (value null). Keeping tombstones is
what makes a merge idempotent: replaying an older increment cannot bring back
a deleted key, because the stored tombstone has the larger offset. The
readable view drops tombstones and decodes the value.

A merge is one aggregate, ``max(struct(offset, value, timestamp))`` per key,
over the stored rows and the increment. It combines map-side, so a key that
holds a large share of the log adds one partial row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.text import decode_utf8

KEY = ["topic", "partition", "key"]

STATE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])


def compacted_records(log: DataFrame, topics: DataFrame) -> DataFrame:
    """Keyed records of topics whose cleanup policy is ``compact`` (names matched exactly)."""
    compact = topics.where(F.col("cleanup_policy") == "compact").select("topic").distinct()
    return log.where(F.col("key").isNotNull()).join(compact, "topic", "left_semi")


def latest_per_key(records: DataFrame) -> DataFrame:
    """The record with the largest offset per (topic, partition, key), tombstones kept."""
    w = records.select(*KEY, F.struct("offset", "value", "timestamp").alias("_lf_r")).groupBy(*KEY).agg(
        F.max("_lf_r").alias("_lf_r"))
    return w.select(*KEY, "_lf_r.offset", "_lf_r.value", "_lf_r.timestamp")


def merge_changelog(state: DataFrame, increment: DataFrame) -> DataFrame:
    """Merge an increment of keyed records into the stored table; later offsets win."""
    inc = increment.where(F.col("key").isNotNull()).select(*STATE_SCHEMA.fieldNames())
    return latest_per_key(state.select(*STATE_SCHEMA.fieldNames()).unionByName(inc))


def changelog_view(state: DataFrame) -> DataFrame:
    """Live keys only, value decoded from UTF-8."""
    return state.where(F.col("value").isNotNull()).select(
        *KEY, "offset", decode_utf8("value").alias("value"), "timestamp")
