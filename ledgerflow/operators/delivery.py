"""Proof of delivery: an output table compared with the log and the committed offsets.

Both tables are reduced to one count per coordinate. Whole stretches of a
partition whose counts agree hold no loss; only the others are compared record
by record, so an audit of a healthy table never pairs records with groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.segments import totals_from
from ledgerflow.operators.sequence import bucket_of
from ledgerflow.schemas import COORD, GCOORD, GTP, TP

STRETCH = 1 << 14


def missing_records(output: DataFrame, log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Committed records that the output lacks: (group_id, topic, partition, offset), to be read again."""
    seen = log.select(*COORD).distinct().withColumn("stretch", bucket_of("offset", STRETCH))
    stored = output.select(*GCOORD).distinct()
    ends = offsets.select(*GTP, "committed_offset", bucket_of("committed_offset", STRETCH).alias("last"))
    # The stretch that the committed offset cuts is always compared by record.
    whole = seen.groupBy(*TP, "stretch").agg(F.count("*").alias("n")).join(ends, TP).where("stretch <= last")
    found = stored.join(seen, COORD).groupBy(*GTP, "stretch").agg(F.count("*").alias("found"))
    unsure = whole.join(found, [*GTP, "stretch"], "left").where("stretch = last or found is null or found < n")
    return (seen.join(unsure.select(*GTP, "stretch", "committed_offset"), [*TP, "stretch"]).where("offset < committed_offset")
            .select(*GCOORD).join(stored, GCOORD, "left_anti"))


def delivery_summary(output: DataFrame, log: DataFrame, offsets: DataFrame, missing: DataFrame) -> DataFrame:
    """One row per stored offset: records expected, missing, stored twice, and stored but not yet committed."""
    seen = log.select(*COORD).distinct()
    starts = offsets.select(*GTP, F.col("committed_offset").alias("start_offset"))
    ahead = totals_from(seen, starts, sums={"ahead": F.lit(1)})
    every = seen.groupBy(*TP).agg(F.count("*").alias("n"))
    lost = missing.groupBy(*GTP).agg(F.count("*").alias("missing"), F.min("offset").alias("first_missing"))
    copies = output.groupBy(*GCOORD).agg(F.count("*").alias("copies")).join(starts, GTP)
    kept = copies.groupBy(*GTP).agg(F.sum(F.col("copies") - 1).alias("repeated"), F.sum((F.col("offset") >= F.col("start_offset")).cast("int")).alias("uncommitted"))
    out = starts.join(ahead, [*TP, "start_offset"], "left").join(every, TP, "left").join(lost, GTP, "left").join(kept, GTP, "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return out.select(*GTP, number(F.col("n") - F.col("ahead")).alias("expected"), number(F.col("missing")).alias("missing"), "first_missing",
                      number(F.col("repeated")).alias("repeated"), number(F.col("uncommitted")).alias("uncommitted"))
