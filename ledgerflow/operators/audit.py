"""Record-level audits of the log: sizes, headers, tombstones, encodings, payloads and keys.

Every audit counts distinct records: copies of a coordinate (topic,
partition, offset) are identical, so ``distinct_records`` keeps one of each
after projecting only the columns the audit needs. The deduplication is a
shuffle hashed on the full coordinate, which spreads even the hottest
partition evenly; the aggregations after it combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.payload import json_object_k
from ledgerflow.functions.text import byte_length, decode_utf8, is_valid_utf8_bytes
from ledgerflow.operators.log import distinct_records
from ledgerflow.schemas import COORD, TP


def _n(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast("bigint")


def tombstone_counts(log: DataFrame) -> DataFrame:
    """Per partition: records, tombstones (null value), null keys and keyed tombstones."""
    d = log.select(*COORD, F.col("key").isNull().alias("nk"), F.col("value").isNull().alias("nv")).distinct()
    return d.groupBy(*TP).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("nv"), 1)).alias("tombstones"),
        F.count(F.when(F.col("nk"), 1)).alias("null_keys"),
        F.count(F.when(F.col("nv") & ~F.col("nk"), 1)).alias("keyed_tombstones"),
    )


def record_size_stats(log: DataFrame) -> DataFrame:
    """Per topic: records, key and value bytes, largest and mean value size, records with headers."""
    d = log.select(*COORD, byte_length("key").alias("kb"), byte_length("value").alias("vb"),
                   (F.coalesce(F.size("headers"), F.lit(-1)) > 0).alias("h")).distinct()
    return d.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        _n(F.sum("kb")).alias("key_bytes"),
        _n(F.sum("vb")).alias("value_bytes"),
        F.max("vb").alias("max_value_bytes"),
        F.avg("vb").alias("avg_value_bytes"),
        F.count(F.when(F.col("h"), 1)).alias("with_headers"),
    )


def hourly_throughput(log: DataFrame) -> DataFrame:
    """Per topic and UTC hour of record time: records, value bytes and tombstones.

    The hour is computed from epoch microseconds, so it does not depend on the
    session time zone.
    """
    d = log.where(F.col("timestamp").isNotNull()).select(
        *COORD, "timestamp", byte_length("value").alias("vb")).distinct()
    hour = F.timestamp_seconds(F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)) * F.lit(3600))
    return d.groupBy("topic", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        _n(F.sum("vb")).alias("value_bytes"),
        F.count(F.when(F.col("vb").isNull(), 1)).alias("tombstones"),
    )


def header_key_counts(log: DataFrame) -> DataFrame:
    """Per topic and header key: records carrying it, occurrences, and entries with a null value."""
    d = distinct_records(log.where(F.col("headers").isNotNull()), "headers")
    e = d.select(*COORD, F.explode("headers").alias("h")).select(
        *COORD, F.col("h.key").alias("header_key"), F.col("h.value").isNull().alias("nv"))
    per_record = e.groupBy(*COORD, "header_key").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("nv"), 1)).alias("nn"))
    return per_record.groupBy("topic", "header_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("n").cast("bigint").alias("occurrences"),
        F.sum("nn").cast("bigint").alias("null_values"),
    )


def invalid_utf8_records(log: DataFrame) -> DataFrame:
    """Distinct records whose key or value bytes are not well-formed UTF-8."""
    bad_k = F.coalesce(~is_valid_utf8_bytes("key"), F.lit(False))
    bad_v = F.coalesce(~is_valid_utf8_bytes("value"), F.lit(False))
    d = log.select(*COORD, bad_k.alias("bad_key"), bad_v.alias("bad_value")).where(
        F.col("bad_key") | F.col("bad_value"))
    return d.distinct()


def payload_parse_failures(log: DataFrame) -> DataFrame:
    """Distinct non-null payloads that are not valid UTF-8 or not exactly one JSON object."""
    v = F.col("value")
    reason = (F.when(~is_valid_utf8_bytes(v), F.lit("invalid_utf8"))
              .when(~json_object_k(decode_utf8(v))["is_object"], F.lit("not_json_object")))
    d = log.where(v.isNotNull()).select(*COORD, reason.alias("reason"), byte_length(v).alias("value_bytes"))
    return d.where(F.col("reason").isNotNull()).distinct()


def payload_k_sums(log: DataFrame) -> DataFrame:
    """Per topic: records, those whose payload object carries an integer ``k``, and its sum, min and max."""
    # k is a function of the value, so copies give equal rows and only (coordinate, k) is shuffled.
    d = log.select(*COORD, json_object_k(decode_utf8("value"))["k"].alias("k")).distinct()
    return d.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("k").alias("k_records"),
        _n(F.sum("k")).alias("k_sum"),
        F.min("k").alias("k_min"),
        F.max("k").alias("k_max"),
    )


def partition_skew(log: DataFrame) -> DataFrame:
    """Partitions ranked within their topic by distinct records, with their share of the topic."""
    per = log.select(*COORD).distinct().groupBy(*TP).agg(F.count(F.lit(1)).alias("records"))
    topic_w = Window.partitionBy("topic")
    rank_w = Window.partitionBy("topic").orderBy(F.col("records").desc(), "partition")
    return per.select(
        *TP, "records",
        (F.col("records") / F.sum("records").over(topic_w)).alias("share"),
        F.row_number().over(rank_w).cast("int").alias("rank"),
    )


def key_counts(log: DataFrame) -> DataFrame:
    """Distinct records per (topic, key), null keys included as their own row."""
    return distinct_records(log, "key").groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))


def hot_keys(log: DataFrame, n: int = 5) -> DataFrame:
    """Each topic's ``n`` most frequent non-null keys by distinct records, ties by key bytes.

    Counting is a map-side-combined aggregate, so a key holding a third of the
    log adds one partial row per task, not one task's worth of rows. The
    per-topic limit runs in each task before the shuffle (window group limit).
    Null keys sort after all others and are dropped after ranking, so the
    topic totals and the ranking share one aggregate of the log.
    """
    kc = key_counts(log)
    totals = kc.groupBy("topic").agg(F.sum("records").alias("_total"))
    w = Window.partitionBy("topic").orderBy(F.col("key").isNull(), F.col("records").desc(), F.col("key"))
    top = kc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).where(F.col("key").isNotNull())
    return top.join(totals, "topic").select(
        "topic", F.col("rank").cast("int"), "key", "records",
        (F.col("records") / F.col("_total")).alias("share"))


def approx_distinct_keys(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys per partition (relative error ``rsd``)."""
    return log.groupBy(*TP).agg(F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys"))


def approx_value_size_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of non-null payload sizes per topic.

    ``percentile_approx`` returns a value that occurs, within ``1/accuracy``
    of the exact rank.
    """
    d = log.where(F.col("value").isNotNull()).select(
        *COORD, byte_length("value").alias("vb")).distinct()
    q = F.percentile_approx("vb", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("topic").agg(q.alias("q")).select(
        "topic", F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))
