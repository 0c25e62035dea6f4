"""The range ledger: cutting backlogs into ranges and set-based maintenance of range rows.

A ledger row is ``(group_id, topic, partition, from_offset, until_offset,
status)`` with status 0 pending, 1 in flight, 2 done. The range key (RK) is the
first five columns. The table has no key of its own: repeated rows are kept,
and every operator below applies its rule to each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import byte_length
from ledgerflow.operators.log import range_join
from ledgerflow.operators.sequence import with_next_position, with_running_sum
from ledgerflow.schemas import DONE, GTP, IN_FLIGHT, LEDGER_COLUMNS, PENDING, RK, TP

DEFAULT_MIN_SIZE = 100
DEFAULT_MAX_SIZE = 1000
DEFAULT_LIMIT = 10
#: Ranges of one partition that are cut together.
CUT_TOGETHER = 1000


def ledger_rows(ledger: DataFrame) -> DataFrame:
    """The six ledger columns (drops ``updated_at`` and anything else)."""
    return ledger.select(*LEDGER_COLUMNS)


def split_backlog(starts: DataFrame, bounds: DataFrame, min_size: int = DEFAULT_MIN_SIZE,
                  max_size: int = DEFAULT_MAX_SIZE, start_col: str = "committed_offset") -> DataFrame:
    """Cut each partition's backlog ``[start, end)`` into ranges of ``max_size`` offsets.

    Partitions whose backlog is ``min_size`` or less give nothing; a final
    remainder of ``min_size`` or less is withheld. Ranges are contiguous,
    disjoint and lie within ``[start, end)``. A long backlog, such as that of a
    group that starts from offset 0 of an old partition, is cut by many tasks.
    """
    if not 0 <= min_size < max_size:
        raise ValueError("need 0 <= min_size < max_size")
    j = starts.select(*GTP, F.col(start_col).alias("_lf_s")).join(bounds.select(*TP, "end_offset"), TP)
    j = j.where(F.col("end_offset") - F.col("_lf_s") > min_size)
    last = F.floor((F.col("end_offset") - F.col("_lf_s") - 1) / F.lit(max_size)).cast("bigint")
    j = j.withColumn("_lf_n", last).withColumn("_lf_i", F.explode(F.sequence(F.lit(0).cast("bigint"), "_lf_n", F.lit(CUT_TOGETHER).cast("bigint"))))
    # With a fixed number of parts, since these few rows would be put together again for their size.
    j = j.repartition(int(starts.sparkSession.conf.get("spark.sql.shuffle.partitions")), *GTP, "_lf_i")
    j = j.withColumn("_lf_i", F.explode(F.sequence("_lf_i", F.least("_lf_n", F.col("_lf_i") + CUT_TOGETHER - 1))))
    frm = F.col("_lf_s") + F.col("_lf_i") * F.lit(max_size)
    r = j.select(*GTP, frm.alias("from_offset"),
                 F.least(frm + F.lit(max_size), F.col("end_offset")).alias("until_offset"))
    return r.where(F.col("until_offset") - F.col("from_offset") > min_size)


def append_ranges(ledger: DataFrame, ranges: DataFrame, status: int = PENDING) -> DataFrame:
    """Add ranges whose range key the ledger does not hold, in any status, with ``status``."""
    new = ranges.select(*RK).distinct().join(ledger.select(*RK), RK, "left_anti")
    return ledger_rows(ledger).unionByName(new.withColumn("status", F.lit(status)))


def next_ranges(ledger: DataFrame, limit: int = DEFAULT_LIMIT, group_id: str | None = None) -> DataFrame:
    """Each group's ``limit`` pending range keys lowest by (from_offset, topic, partition, until_offset).

    Repeated rows count once; ``rank`` starts at 1. The per-group limit is
    applied map-side before the shuffle (window group limit).
    """
    p = ledger.where(F.col("status") == PENDING)
    if group_id is not None:
        p = p.where(F.col("group_id") == F.lit(group_id))
    p = p.select(*RK).distinct()
    w = Window.partitionBy("group_id").orderBy("from_offset", "topic", "partition", "until_offset")
    return (p.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
            .select("group_id", F.col("rank").cast("int"), "topic", "partition", "from_offset", "until_offset"))


def set_range_status(ledger: DataFrame, keys: DataFrame, *, old: int, new: int) -> DataFrame:
    """Set ``status = new`` on rows matching ``keys`` whose status is ``old``; other rows unchanged.

    ``keys`` may hold the full range key or a prefix of it such as ``group_id``
    alone (a group-wide change). Row count and repeats are kept.
    """
    on = [c for c in RK if c in keys.columns]
    k = keys.select(*on).distinct().withColumn("_lf_hit", F.lit(True))
    j = ledger_rows(ledger).join(k, on, "left")
    hit = F.col("_lf_hit").isNotNull() & (F.col("status") == F.lit(old))
    return j.withColumn("status", F.when(hit, F.lit(new)).otherwise(F.col("status"))).select(*LEDGER_COLUMNS)


def claim_ranges(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Mark the ranges named by ``keys``, such as those of ``next_ranges``, in flight (pending rows only).

    Claiming the same keys again changes nothing.
    """
    return set_range_status(ledger, keys, old=PENDING, new=IN_FLIGHT)


def plan_batches(ledger: DataFrame, groups: DataFrame, limit: int = DEFAULT_LIMIT, batches: int = 1) -> DataFrame:
    """Add ``batch``: 1 for the rows of each group's next ``limit`` pending ranges, 2 for those after them, and so on.

    Only the first ``batches`` of each of ``groups`` are numbered; other rows
    have null. Rows sharing a planned range key share its number, whatever
    their status.
    """
    mine = ledger.join(groups.select("group_id").distinct(), "group_id", "left_semi")
    planned = next_ranges(mine, limit * batches).withColumn("batch", F.ceil(F.col("rank") / limit).cast("int"))
    return ledger_rows(ledger).join(planned.select(*RK, "batch"), RK, "left").select(*LEDGER_COLUMNS, "batch")


def complete_ranges(ledger: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Mark in-flight ranges done; by default the keys are those of all in-flight rows."""
    if keys is None:
        keys = ledger.where(F.col("status") == IN_FLIGHT).select(*RK)
    return set_range_status(ledger, keys, old=IN_FLIGHT, new=DONE)


def requeue_in_flight(ledger: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Send in-flight ranges back to pending, for the given groups or all of them."""
    if groups is None:
        return ledger_rows(ledger).withColumn(
            "status", F.when(F.col("status") == IN_FLIGHT, F.lit(PENDING)).otherwise(F.col("status")))
    return set_range_status(ledger, groups.select("group_id"), old=IN_FLIGHT, new=PENDING)


def delete_ranges(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove rows whose five key columns all equal a key, whatever their status."""
    return ledger_rows(ledger).join(keys.select(*RK).distinct(), RK, "left_anti")


def delete_done_ranges(ledger: DataFrame) -> DataFrame:
    return delete_ranges(ledger, ledger.where(F.col("status") == DONE))


def _with_earliest(ledger: DataFrame, bounds: DataFrame) -> DataFrame:
    return ledger_rows(ledger).join(bounds.select(*TP, "earliest_offset"), TP, "left")


def _for_group(group_id: str | None) -> F.Column:
    return F.lit(True) if group_id is None else (F.col("group_id") == F.lit(group_id))


def expire_ranges(ledger: DataFrame, bounds: DataFrame, group_id: str | None = None) -> DataFrame:
    """Remove ranges wholly below the partition's earliest offset, whatever their status.

    With ``group_id`` only that group's rows are considered; rows of
    partitions without bounds are kept.
    """
    j = _with_earliest(ledger, bounds)
    lost = (_for_group(group_id) & F.col("earliest_offset").isNotNull()
            & (F.col("until_offset") <= F.col("earliest_offset")))
    return j.where(~lost).select(*LEDGER_COLUMNS)


def trim_ranges(ledger: DataFrame, bounds: DataFrame, group_id: str | None = None) -> DataFrame:
    """Expire, then raise starts below the earliest offset to it (for ``group_id`` only, when given)."""
    j = _with_earliest(expire_ranges(ledger, bounds, group_id), bounds)
    raised = F.when(_for_group(group_id), F.greatest("from_offset", "earliest_offset")).otherwise(F.col("from_offset"))
    return j.withColumn("from_offset", raised).select(*LEDGER_COLUMNS)


def recover_ledger(ledger: DataFrame, bounds: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Start-up repair: expire, trim, then requeue in-flight rows.

    With ``groups`` only those groups' rows are repaired; other rows are untouched.
    Running it twice equals running it once.
    """
    rows = ledger_rows(ledger)
    if groups is None:
        return requeue_in_flight(trim_ranges(rows, bounds))
    g = groups.select("group_id").distinct()
    mine = rows.join(g, "group_id", "left_semi")
    rest = rows.join(g, "group_id", "left_anti")
    return rest.unionByName(requeue_in_flight(trim_ranges(mine, bounds)))


def groups_without_pending(ledger: DataFrame, groups: DataFrame) -> DataFrame:
    pending = ledger.where(F.col("status") == PENDING).select("group_id").distinct()
    return groups.select("group_id").distinct().join(pending, "group_id", "left_anti")


def refill_ledger(ledger: DataFrame, starts: DataFrame, bounds: DataFrame,
                  min_size: int = DEFAULT_MIN_SIZE, max_size: int = DEFAULT_MAX_SIZE) -> DataFrame:
    """Cut new pending ranges for every group in ``starts`` that has no pending range."""
    idle = groups_without_pending(ledger, starts)
    ranges = split_backlog(starts.join(idle, "group_id", "left_semi"), bounds, min_size, max_size)
    return append_ranges(ledger, ranges)


def ready_ledger(ledger: DataFrame, groups: DataFrame, bounds: DataFrame) -> DataFrame:
    """The ledger from which ``groups`` take their next ranges: those stopped with ranges in flight are repaired."""
    stopped = ledger.where(F.col("status") == IN_FLIGHT).join(groups, "group_id", "left_semi")
    return recover_ledger(ledger, bounds, stopped)


def batch_envelopes(ledger: DataFrame, groups: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Per group and partition, the offset interval that the group's next batch lies in.

    Ranges without offsets keep their place in the batch, but widen nothing.
    """
    batch = next_ranges(ledger.join(groups.select("group_id"), "group_id", "left_semi"), limit)
    return batch.where("from_offset < until_offset").groupBy(*GTP).agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"))


def invalid_reason():
    """First rule a ledger row breaks, or null: negative start, empty or inverted range, unknown status."""
    return (F.when(F.col("from_offset") < 0, F.lit("negative_offset"))
            .when(F.col("until_offset") <= F.col("from_offset"), F.lit("empty_or_inverted"))
            .when(~F.col("status").isin(PENDING, IN_FLIGHT, DONE), F.lit("bad_status")))


def invalid_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Distinct rows that are invalid or repeated, with copies and the first reason that applies."""
    cols = LEDGER_COLUMNS + ["updated_at"]
    g = ledger.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    reason = invalid_reason().when(F.col("copies") > 1, F.lit("repeated"))
    return g.withColumn("reason", reason).where(F.col("reason").isNotNull())


def ledger_status_summary(ledger: DataFrame) -> DataFrame:
    """Rows, distinct ranges and offsets per group and status."""
    per_range = ledger.groupBy("group_id", "status", "topic", "partition", "from_offset", "until_offset").agg(
        F.count(F.lit(1)).alias("_lf_n"))
    span = F.when(F.col("until_offset") > F.col("from_offset"),
                  F.col("until_offset") - F.col("from_offset")).otherwise(F.lit(0))
    return per_range.groupBy("group_id", "status").agg(
        F.sum("_lf_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ranges"),
        F.sum(span).alias("offsets"),
    )


def ledger_overlaps(ledger: DataFrame) -> DataFrame:
    """Pairs of distinct ranges of the same group and partition sharing offsets.

    With ``a`` the range ordered first, the pair overlaps exactly when ``b``
    starts inside ``a``. So the starts of all ranges are looked up in the ranges,
    which emits each pair once; work grows with the ranges and the overlapping
    pairs, not with all pairs of a partition.
    """
    r = ledger.where(F.col("from_offset") < F.col("until_offset")).select(*RK).distinct()
    b = r.select(*GTP, F.col("from_offset").alias("offset"), F.col("until_offset").alias("until_b"))
    j = range_join(b, r, keys=GTP).where((F.col("from_offset") < F.col("offset")) | (F.col("until_offset") < F.col("until_b")))
    overlap = F.least("until_offset", "until_b") - F.col("offset")
    return j.select(*GTP, F.col("from_offset").alias("from_a"), F.col("until_offset").alias("until_a"),
                    F.col("offset").alias("from_b"), "until_b", overlap.alias("overlap"))


def ledger_coverage(ledger: DataFrame, width: int = 1 << 20) -> DataFrame:
    """Offsets covered once or more and twice or more per group and partition, and the holes.

    A sweep over range starts (+1) and ends (-1): the depth after each event
    point holds until the next point. The running depth and the next point are
    computed per offset bucket and stitched across buckets.
    """
    r = ledger.where((F.col("from_offset") < F.col("until_offset")) &
                     F.col("status").isin(PENDING, IN_FLIGHT, DONE)).select(*RK).distinct()
    ev = r.select(*GTP, F.col("from_offset").alias("pos"), F.lit(1).alias("d")).unionByName(
        r.select(*GTP, F.col("until_offset").alias("pos"), F.lit(-1).alias("d")))
    ev = ev.groupBy(*GTP, "pos").agg(F.sum("d").alias("d"))
    ev = with_running_sum(ev, GTP, "pos", "d", "depth", width)
    ev = with_next_position(ev, GTP, "pos", "next_pos", width)
    seg = F.coalesce(F.col("next_pos") - F.col("pos"), F.lit(0))
    per = ev.groupBy(*GTP).agg(
        F.sum(F.when(F.col("depth") >= 1, seg).otherwise(0)).alias("covered"),
        F.sum(F.when(F.col("depth") >= 2, seg).otherwise(0)).alias("covered_twice"),
    )
    span = r.groupBy(*GTP).agg(F.min("from_offset").alias("min_from"), F.max("until_offset").alias("max_until"))
    out = span.join(per, GTP)
    return out.select(*GTP, "min_from", "max_until", F.col("covered").cast("bigint"),
                      F.col("covered_twice").cast("bigint"),
                      (F.col("max_until") - F.col("min_from") - F.col("covered")).cast("bigint").alias("holes"))


def next_batch_sizes(ledger: DataFrame, log: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Ranges, offsets, records and payload bytes of each group's next batch."""
    batch = next_ranges(ledger, limit)
    recs = log.select(*TP, "offset", F.coalesce(byte_length("value"), F.lit(0)).alias("_lf_vb"))
    hits = range_join(recs, batch.select(*RK)).select(*RK, "offset", "_lf_vb").distinct()
    per_range = hits.groupBy(*RK).agg(
        F.count(F.lit(1)).alias("records"), F.sum("_lf_vb").alias("value_bytes"))
    b = batch.join(per_range, RK, "left")
    span = F.when(F.col("until_offset") > F.col("from_offset"),
                  F.col("until_offset") - F.col("from_offset")).otherwise(F.lit(0))
    return b.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("ranges"),
        F.sum(span).alias("offsets"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum("value_bytes"), F.lit(0)).cast("bigint").alias("value_bytes"),
    )
