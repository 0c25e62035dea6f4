"""Questions about all records from some offset on, for many offsets of a partition at once.

Groups that read the same partition start at different offsets, and what one
has left to read contains what those further ahead have. So a partition is cut
at the starts, every record is counted once, in the piece that it lies in, and
the pieces are added up from the end. Work grows with the records plus the
starts, not with records times groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.log import distinct_records, range_join
from ledgerflow.operators.sequence import with_next_position, with_prior_max
from ledgerflow.schemas import COORD, GTP, TP

#: Larger than every offset; ends the last piece of each partition.
NO_END = (1 << 63) - 1


def totals_from(records: DataFrame, starts: DataFrame, *, sums: dict[str, Column], least: dict[str, Column] | None = None) -> DataFrame:
    """Rows (topic, partition, start_offset) with totals over the partition's records at or above that offset.

    ``records`` holds each (topic, partition, offset) once, with the columns
    that ``sums`` and ``least`` need. ``starts`` has topic, partition and
    ``start_offset``, repeats allowed. Sums are 0 and least values null where no
    record is left.
    """
    least = least or {}
    ascending = Window.partitionBy(*TP).orderBy("start_offset")
    cuts = starts.select(*TP, "start_offset").distinct()
    pieces = cuts.select(*TP, F.col("start_offset").alias("from_offset"),
                         F.coalesce(F.lead("start_offset").over(ascending), F.lit(NO_END)).alias("until_offset"))
    held = range_join(records, pieces).groupBy(*TP, F.col("from_offset").alias("start_offset")).agg(
        *[F.sum(c).alias(n) for n, c in sums.items()], *[F.min(c).alias(n) for n, c in least.items()])
    from_here = ascending.rowsBetween(0, Window.unboundedFollowing)
    return cuts.join(held, [*TP, "start_offset"], "left").select(
        *TP, "start_offset", *[F.coalesce(F.sum(n).over(from_here), F.lit(0)).cast("bigint").alias(n) for n in sums],
        *[F.min(n).over(from_here).alias(n) for n in least])


def delivery_times(commits: DataFrame) -> DataFrame:
    """Disjoint offset intervals of each group and partition with the time at which a commit first covered them.

    An offset is delivered by the earliest request whose ``until_offset`` lies
    above it. Going down from the highest request, that time can only get
    earlier, so each interval between two requests has one time. Rows:
    (group_id, topic, partition, from_offset, until_offset, delivered_us), the
    time in microseconds since 1970.
    """
    at = commits.where(F.col("requested_at").isNotNull()).groupBy(*GTP, (-F.col("until_offset")).alias("_lf_down")).agg(
        F.max(-F.unix_micros("requested_at")).alias("_lf_t"))
    at = with_prior_max(at, GTP, "_lf_down", "_lf_t", "_lf_above")
    at = with_next_position(at, GTP, "_lf_down", "_lf_next")
    return at.select(*GTP, F.coalesce(-F.col("_lf_next"), F.lit(0)).alias("from_offset"), (-F.col("_lf_down")).alias("until_offset"),
                     (-F.greatest("_lf_t", "_lf_above")).alias("delivered_us"))


def delivery_delay(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and topic, how many records were delivered, how many wait, and the delays' median and 99th percentile.

    A group's records are those of the partitions that it sent commit requests
    for. Delays are in seconds, negative where clocks differ; records without a
    time have none. The percentiles come from a sketch whose rank error is a
    ten-thousandth of the delays.
    """
    records = distinct_records(log, "timestamp")
    every = records.groupBy(*TP).agg(F.count("*").alias("n")).join(commits.select(*GTP).distinct(), TP).groupBy(
        "group_id", "topic").agg(F.sum("n").alias("n"))
    hits = range_join(records, delivery_times(commits))
    delay = (F.col("delivered_us") - F.unix_micros("timestamp")) / F.lit(1e6)
    found = hits.groupBy("group_id", "topic").agg(F.count("*").alias("delivered"), F.percentile_approx(delay, [0.5, 0.99], 10_000).alias("q"))
    delivered = F.coalesce("delivered", F.lit(0))
    return every.join(found, ["group_id", "topic"], "left").select(
        "group_id", "topic", delivered.alias("delivered"), (F.col("n") - delivered).alias("waiting"), F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p99_s"))


def retention_risk(log: DataFrame, topics: DataFrame, starts: DataFrame, now_us: int, hours: int = 24, min_size: int = 100) -> DataFrame:
    """Partitions where a group loses unread records to retention within some hours.

    ``starts`` has a row per group and partition with its ``start_offset`` and
    the partition's ``end_offset``. A record of a topic whose policy is
    ``delete`` expires ``retention_hours`` after its time. ``withheld`` says that
    the backlog is too small for a refill (``min_size``) to pick up.
    """
    kept = topics.where("cleanup_policy = 'delete' and retention_hours is not null").select("topic", "retention_hours").distinct()
    records = distinct_records(log.where(F.col("timestamp").isNotNull()).join(kept, "topic"), "timestamp", "retention_hours")
    expiry = F.unix_micros("timestamp") + F.col("retention_hours").cast("bigint") * 3_600_000_000
    left = totals_from(records.select(*COORD, expiry.alias("_lf_e")), starts,
                       sums={"at_risk": (F.col("_lf_e") <= now_us + hours * 3_600_000_000).cast("int")}, least={"next_expiry": F.col("_lf_e")})
    return starts.join(left, [*TP, "start_offset"]).where("at_risk > 0").select(
        *GTP, "start_offset", "at_risk", F.timestamp_micros("next_expiry").alias("next_expiry"),
        (F.col("end_offset") - F.col("start_offset") <= min_size).alias("withheld"))
