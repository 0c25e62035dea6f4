"""Moving a log to a place that numbers its records afresh, from 0 without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.segments import totals_from
from ledgerflow.operators.sequence import bucket_of
from ledgerflow.schemas import COORD, TP

#: Offsets of a partition that one task numbers at a time, with their records.
STRETCH = 1 << 16


def renumbered_log(log: DataFrame) -> DataFrame:
    """Each record once, its ``offset`` being the number of the partition's records before it."""
    stretch = bucket_of("offset", STRETCH)
    sizes = log.select(*COORD).distinct().groupBy(*TP, stretch.alias("_lf_s")).agg(F.count("*").alias("_lf_n"))
    before = Window.partitionBy(*TP).orderBy("_lf_s").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*TP, "_lf_s", F.coalesce(F.sum("_lf_n").over(before), F.lit(0)).alias("_lf_before"))
    inside = Window.partitionBy(*TP, "_lf_s").orderBy("offset")
    rows = log.withColumn("_lf_s", stretch).withColumn("_lf_prior", F.lag("offset").over(inside)).withColumn("_lf_rank", F.dense_rank().over(inside))
    first = rows.where("_lf_prior is null or _lf_prior <> offset").join(sizes, [*TP, "_lf_s"])
    return first.withColumn("offset", F.col("_lf_before") + F.col("_lf_rank") - 1).select(*log.columns)


def new_positions(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Where old positions lie in the renumbered log.

    ``positions`` has topic, partition and ``old_offset``. Adds ``new_offset``,
    the number of records below it, and ``unread``, the number from it on. Both
    are 0 in a partition without records.
    """
    seen = log.select(*COORD).distinct()
    left = totals_from(seen, positions.select(*TP, F.col("old_offset").alias("start_offset")), sums={"unread": F.lit(1)})
    every = seen.groupBy(*TP).agg(F.count("*").alias("_lf_n"))
    found = left.join(every, TP, "left").select(*TP, F.col("start_offset").alias("old_offset"),
                                                F.coalesce(F.col("_lf_n") - F.col("unread"), F.lit(0)).alias("new_offset"), "unread")
    return positions.join(found, [*TP, "old_offset"])


def moved_ledger(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """The ledger with both ends of its ranges moved; ranges without a record are left out, repeated rows stay."""
    ends = ledger.select(*TP, F.explode(F.array("from_offset", "until_offset")).alias("old_offset")).distinct()
    moved = new_positions(log, ends).drop("unread")
    out = ledger
    for end in ("from_offset", "until_offset"):
        out = out.join(moved.withColumnsRenamed({"old_offset": end, "new_offset": f"_lf_{end}"}), [*TP, end]).withColumn(end, F.col(f"_lf_{end}"))
    return out.where("from_offset < until_offset").select(*ledger.columns)
