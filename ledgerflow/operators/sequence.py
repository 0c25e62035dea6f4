"""Order-dependent steps within a partition of the log, split into offset buckets.

A window over a whole topic partition would put that partition into one task,
and one partition may hold a large share of the log. These helpers cut each
partition into fixed-width offset buckets, run the window inside a bucket (at
most ``width`` distinct positions per task group), and stitch buckets together
through a per-bucket summary, which has one row per non-empty bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 20


def bucket_of(c, width: int | Column) -> Column:
    """The index of the bucket, ``width`` positions wide, that a position lies in; exact for all 64-bit positions."""
    col = F.col(c) if isinstance(c, str) else c
    width = width if isinstance(width, Column) else F.lit(width)
    return F.call_function("div", col - F.pmod(col, width), width)


def with_next_position(df: DataFrame, keys: list[str], pos: str, out: str,
                       width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = the next larger ``pos`` within ``keys`` (null for the last).

    ``pos`` must be unique within ``keys``.
    """
    b = "_lf_bucket"
    d = df.withColumn(b, bucket_of(pos, width))
    inner = Window.partitionBy(*keys, b).orderBy(pos)
    d = d.withColumn("_lf_next_in", F.lead(pos).over(inner))
    heads = d.groupBy(*keys, b).agg(F.min(pos).alias("_lf_head"))
    heads = heads.withColumn(
        "_lf_next_head", F.lead("_lf_head").over(Window.partitionBy(*keys).orderBy(b))
    ).select(*keys, b, "_lf_next_head")
    d = d.join(heads, keys + [b], "left")
    return d.withColumn(out, F.coalesce("_lf_next_in", "_lf_next_head")).drop(
        b, "_lf_next_in", "_lf_next_head")


def with_prior_max(df: DataFrame, keys: list[str], pos: str, value: str, out: str,
                   width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the same ``keys`` with smaller ``pos``."""
    b = "_lf_bucket"
    d = df.withColumn(b, bucket_of(pos, width))
    inner = Window.partitionBy(*keys, b).orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_lf_in", F.max(value).over(inner))
    tops = d.groupBy(*keys, b).agg(F.max(value).alias("_lf_top"))
    carry = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.withColumn("_lf_carry", F.max("_lf_top").over(carry)).select(*keys, b, "_lf_carry")
    d = d.join(tops, keys + [b], "left")
    return d.withColumn(out, F.greatest("_lf_in", "_lf_carry")).drop(b, "_lf_in", "_lf_carry")


def with_running_sum(df: DataFrame, keys: list[str], pos: str, value: str, out: str,
                     width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``keys`` with ``pos`` at or below this row's."""
    b = "_lf_bucket"
    d = df.withColumn(b, bucket_of(pos, width))
    inner = Window.partitionBy(*keys, b).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_lf_in", F.sum(value).over(inner))
    sums = d.groupBy(*keys, b).agg(F.sum(value).alias("_lf_total"))
    carry = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_lf_carry", F.coalesce(F.sum("_lf_total").over(carry), F.lit(0))).select(
        *keys, b, "_lf_carry")
    d = d.join(sums, keys + [b], "left")
    return d.withColumn(out, F.col("_lf_in") + F.col("_lf_carry")).drop(b, "_lf_in", "_lf_carry")
