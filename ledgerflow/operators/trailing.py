"""Totals over the time before each event, such as the payments of the last hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.sequence import bucket_of


def trailing_sums(events: DataFrame, keys: list[str], ids: list[str], at: str, value: str, span: int, pieces: int) -> DataFrame:
    """For each event, parts of the sum of ``value`` over events of the same ``keys`` in ``[at - span, at)``.

    Gives rows (``ids``, ``value``), up to two for each event; their sum is the
    result, null where no event came before. ``ids`` identify an event, ``keys``
    and ``at`` must not be null, and ``pieces`` must divide ``span``.

    Time is cut into buckets, ``pieces`` to a span. A span is then the end of
    its first bucket, the whole buckets between, and the start of its last one.
    Each part is found within one bucket or from one total for each bucket, so a
    key with most of the events is spread over as many tasks as it has buckets.
    """
    width = span // pieces
    rows = events.select(*keys, *ids, F.col(at).alias("at"), F.col(value).alias("value"), bucket_of(at, width).alias("bucket"))
    within = Window.partitionBy(*keys, "bucket").orderBy("at")
    totals = rows.groupBy(*keys, "bucket").agg(F.sum("value").alias("total"))
    between = F.sum("total").over(Window.partitionBy(*keys).orderBy("bucket").rangeBetween(1 - pieces, -1))
    last = (rows.withColumn("here", F.sum("value").over(within.rangeBetween(Window.unboundedPreceding, -1)))
            .join(totals.select(*keys, "bucket", between.alias("between")), [*keys, "bucket"])
            .select(*ids, F.when(F.col("here").isNull(), F.col("between")).otherwise(F.col("here") + F.coalesce("between", F.lit(0))).alias("value")))
    # The start of each span is looked up in the bucket that it lies in, if that holds events.
    starts = rows.select(*keys, *ids, (F.col("at") - span).alias("at"), (F.col("bucket") - pieces).alias("bucket"), F.lit(True).alias("asked"))
    starts = starts.join(totals.select(*keys, "bucket"), [*keys, "bucket"], "left_semi")
    first = (rows.select(*keys, "at", "value", "bucket").unionByName(starts, allowMissingColumns=True)
             .withColumn("value", F.sum("value").over(within.rangeBetween(0, Window.unboundedFollowing))).where("asked").select(*ids, "value"))
    return last.unionByName(first)
