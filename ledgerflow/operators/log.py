"""Operators over the log: bounds, range reads, decoding and record-level audits."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import decode_utf8
from ledgerflow.operators.sequence import bucket_of, with_next_position, with_prior_max
from ledgerflow.schemas import COORD, TP

# Offset buckets of range joins are 2^10, 2^14, 2^18, ... offsets wide. The first is close to the
# default range size.
FIRST_CLASS, CLASS_STEP = 10, 4
# Ranges joined by broadcast when there are at most this many of them.
BROADCAST_RANGES = 200_000
# Terms of a literal filter. Spark checks them for every row in one method. With 20 terms that costs
# next to nothing, with 40 it takes twice as long as reading the rows, with 75 five times as long.
FILTER_TERMS = 20


def distinct_records(log: DataFrame, *columns: str) -> DataFrame:
    """One row per record coordinate, keeping only ``columns`` besides the coordinate.

    Copies of a coordinate are identical in every column, so a distinct over
    the projected columns keeps one row per coordinate. Projecting first means
    only the needed columns are shuffled, and a distinct runs as a hash
    aggregate (variable-width values are grouping keys, not buffers), where
    keeping the first copy per coordinate would sort the whole log.
    """
    cols = list(dict.fromkeys(COORD + list(columns)))
    return log.select(*cols).distinct()


def list_partitions(log: DataFrame, topics: DataFrame | None = None) -> DataFrame:
    """Distinct (topic, partition) of the log, restricted to the topics table when given."""
    parts = log.select(*TP).distinct()
    if topics is not None:
        parts = parts.join(topics.select("topic").distinct(), "topic", "left_semi")
    return parts


def log_bounds(log: DataFrame) -> DataFrame:
    """Retained interval ``[earliest_offset, end_offset)`` of each partition, in one pass."""
    return log.groupBy(*TP).agg(
        F.min("offset").alias("earliest_offset"),
        (F.max("offset") + 1).alias("end_offset"),
    )


def _only_topics(log: DataFrame, topics: list[str] | None) -> DataFrame:
    # A literal list reaches the parquet scan as a pushed filter (and prunes topic folders).
    return log if topics is None else log.where(F.col("topic").isin(topics))


def earliest_offsets(log: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Oldest retained offset per partition, for all topics or the named ones."""
    return _only_topics(log, topics).groupBy(*TP).agg(F.min("offset").alias("earliest_offset"))


def end_offsets(log: DataFrame, partitions: DataFrame | None = None, topics: list[str] | None = None) -> DataFrame:
    """End of the log per partition; restricted to ``partitions`` (topic, partition) or ``topics`` when given."""
    log = _only_topics(log, topics)
    if partitions is not None:
        log = log.join(partitions.select(*TP).distinct(), TP, "left_semi")
    return log.groupBy(*TP).agg((F.max("offset") + 1).alias("end_offset"))


def size_class() -> Column:
    """The size class of a range ``[from_offset, until_offset)``: the narrowest bucket width that covers it."""
    steps = F.ceil((F.log2((F.col("until_offset") - F.col("from_offset")).cast("double")) - FIRST_CLASS) / CLASS_STEP)
    return F.pow(F.lit(2.0), F.least(F.greatest(steps, F.lit(0)) * CLASS_STEP + FIRST_CLASS, F.lit(62))).cast("bigint")


def range_join(log: DataFrame, ranges: DataFrame, *, keys: list[str] = TP, broadcast_rows: int = BROADCAST_RANGES,
               sizes: dict[int, int] | None = None) -> DataFrame:
    """Pair each log row with every range ``[from_offset, until_offset)`` of its partition holding it.

    ``ranges`` carries ``keys``, ``from_offset``, ``until_offset`` and any other
    columns. Empty or inverted ranges select nothing. Every range is listed in
    offset buckets as wide as its own size class, which are two at most, however
    long other ranges are. A log row looks once into each class that occurs,
    and there meets only ranges of about the size of its bucket. One small
    aggregate over the ranges counts them by class; callers that know these
    counts pass them as ``sizes``. When the listed ranges number at most
    ``broadcast_rows``, they are broadcast and the log is joined where it is
    read, without a shuffle; otherwise both sides are shuffled on the bucket,
    which also spreads a partition holding much of the log over many tasks.
    """
    r = ranges.where(F.col("from_offset") < F.col("until_offset"))
    clash = {c for c in r.columns if c not in keys} & {c for c in log.columns if c not in keys}
    if clash:
        raise ValueError(f"range and log columns overlap: {sorted(clash)}")
    if sizes is None:
        sizes = {row[0]: row[1] for row in r.groupBy(size_class()).count().collect()}
    width = F.col("_lf_w")
    rb = r.withColumn("_lf_w", size_class()).withColumn("_lf_b", F.explode(F.sequence(
        bucket_of("from_offset", width), bucket_of(F.col("until_offset") - 1, width))))
    if sum(sizes.values()) * 2 <= broadcast_rows:
        rb = F.broadcast(rb)
    widths = [F.lit(w).cast("bigint") for w in sorted(sizes) or [1 << FIRST_CLASS]]
    lb = log.withColumn("_lf_w", widths[0] if len(widths) == 1 else F.explode(F.array(*widths)))
    inside = (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset"))
    return lb.withColumn("_lf_b", bucket_of("offset", width)).join(rb, [*keys, "_lf_w", "_lf_b"]).where(inside).drop("_lf_w", "_lf_b")


def offset_envelope_filter(ranges_rows, max_terms: int = FILTER_TERMS) -> Column:
    """A literal filter on topic, partition and offset that covers collected ranges.

    Parquet min/max statistics can only skip data for literal predicates, not
    for a join condition. Up to ``max_terms`` partitions have a term each;
    beyond that there is one for each topic, and for as many topics one for
    all. Ranges without offsets select nothing.
    """
    ranges = [r for r in ranges_rows if r["from_offset"] < r["until_offset"]]
    for depth in (2, 1, 0):
        envelope: dict[tuple, list[int]] = {}
        for r in ranges:
            lo, hi = envelope.get(k := (r["topic"], r["partition"])[:depth], [r["from_offset"], r["until_offset"]])
            envelope[k] = [min(lo, r["from_offset"]), max(hi, r["until_offset"])]
        if len(envelope) <= max_terms:
            break
    terms = []
    for key, (lo, hi) in sorted(envelope.items()):
        term = (F.col("offset") >= F.lit(lo)) & (F.col("offset") < F.lit(hi))
        for name, value in zip(TP, key):
            term = (F.col(name) == F.lit(value)) & term
        terms.append(term)
    return reduce(Column.__or__, terms) if terms else F.lit(False)


def range_scan(log: DataFrame, ranges: DataFrame, **kw) -> DataFrame:
    """Records inside each range, raw bytes kept; a record in two ranges appears once per range."""
    rk = [c for c in ["group_id", "topic", "partition", "from_offset", "until_offset"] if c in ranges.columns]
    j = range_join(log.select(*TP, "offset", "key", "value"), ranges.select(*rk), **kw)
    return j.select(*rk, "offset", "key", "value")


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value bytes decoded from UTF-8 with U+FFFD for each ill-formed sequence."""
    return records.withColumn("key", decode_utf8("key")).withColumn("value", decode_utf8("value"))


def duplicate_coordinates(log: DataFrame) -> DataFrame:
    """Coordinates delivered more than once, with the number of copies."""
    return (log.groupBy(*COORD).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def offset_gaps(log: DataFrame) -> DataFrame:
    """Maximal runs of absent offsets strictly between two present offsets of a partition."""
    d = log.select(*COORD).distinct()
    d = with_next_position(d, TP, "offset", "next_offset")
    return (d.where(F.col("next_offset") > F.col("offset") + 1)
            .select(*TP, (F.col("offset") + 1).alias("gap_from"),
                    F.col("next_offset").alias("gap_until"),
                    (F.col("next_offset") - F.col("offset") - 1).alias("missing")))


def _micros_literal(instant: _dt.datetime):
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (instant - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def offsets_for_time(log: DataFrame, instant: _dt.datetime) -> DataFrame:
    """First offset per partition whose record time is at or after ``instant``.

    Offset order alone decides; later records with earlier times do not count.
    Partitions with no such record get nulls.
    """
    t = _micros_literal(instant)
    hit = F.when(F.col("timestamp").isNotNull() & (F.col("timestamp") >= t),
                 F.struct(F.col("offset").alias("o"), F.col("timestamp").alias("ts")))
    agg = log.groupBy(*TP).agg(F.min(hit).alias("_first"))
    return agg.select(*TP, F.col("_first.o").alias("offset"), F.col("_first.ts").alias("timestamp"))


def timestamp_regressions(log: DataFrame) -> DataFrame:
    """Records whose time is below the largest time of a lower offset in the same partition."""
    d = distinct_records(log.where(F.col("timestamp").isNotNull()), "timestamp")
    d = with_prior_max(d, TP, "offset", "timestamp", "prior_max")
    return (d.where(F.col("timestamp") < F.col("prior_max"))
            .select(*COORD, "timestamp", "prior_max",
                    (F.unix_micros("prior_max") - F.unix_micros("timestamp")).alias("behind_us")))


def range_record_counts(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Records actually present in each distinct non-empty ledger range."""
    rk = ["group_id", "topic", "partition", "from_offset", "until_offset"]
    ranges = ledger.where(F.col("from_offset") < F.col("until_offset")).select(*rk).distinct()
    counts = range_join(log.select(*COORD), ranges).groupBy(*rk).agg(F.count_distinct("offset").alias("records"))
    out = ranges.join(counts, rk, "left").withColumn("records", F.coalesce("records", F.lit(0)).cast("bigint"))
    span = (F.col("until_offset") - F.col("from_offset"))
    return out.select(*rk, span.alias("span"), "records", (span - F.col("records")).alias("missing"))
