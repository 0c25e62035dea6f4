"""Consumer offsets: where groups resume, resets, clamps, commits and lag.

``bounds`` is the output of ``log_bounds`` (topic, partition, earliest_offset,
end_offset). Operators take it as an input so that callers can supply bounds
from a broker instead of computing them from the log. All of these tables have
one row per partition or per group and partition, so their joins are small
next to the log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.segments import totals_from
from ledgerflow.operators.sequence import with_prior_max
from ledgerflow.schemas import COORD, GTP, TP

EARLIEST_NAMES = ("smallest", "earliest")
LATEST_NAMES = ("largest", "latest")


def stored_offsets(offsets: DataFrame) -> DataFrame:
    return offsets.select(*GTP, "committed_offset")


def subscribed_partitions(subscriptions: DataFrame, bounds: DataFrame) -> DataFrame:
    """Distinct (group_id, topic) pairs times each partition of the topic in ``bounds``.

    Names match exactly; topics without records give nothing.
    """
    subs = subscriptions.select("group_id", "topic").distinct()
    return subs.join(bounds.select(*TP, "earliest_offset", "end_offset"), "topic").select(
        *GTP, "earliest_offset", "end_offset")


def _with_stored(subscriptions: DataFrame, offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    sp = subscribed_partitions(subscriptions, bounds)
    j = sp.join(stored_offsets(offsets), GTP, "left")
    topic_w = Window.partitionBy("group_id", "topic")
    return j.withColumn("_lf_missing", F.max(F.col("committed_offset").isNull().cast("int")).over(topic_w) == 1)


def unconsumed_topics(subscriptions: DataFrame, offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    """Subscribed topics of a group where at least one partition has no stored offset."""
    sp = subscribed_partitions(subscriptions, bounds)
    return sp.join(stored_offsets(offsets), GTP, "left_anti").select("group_id", "topic").distinct()


def normalize_policy(policy: str) -> str:
    """``earliest`` or ``latest`` for the accepted names in any letter case; ValueError otherwise."""
    p = policy.lower()
    if p in EARLIEST_NAMES:
        return "earliest"
    if p in LATEST_NAMES:
        return "latest"
    raise ValueError(f"unknown offset reset target: {policy!r}")


def reset_offsets(offsets: DataFrame, bounds: DataFrame, subscriptions: DataFrame,
                  group_id: str, to: str) -> DataFrame:
    """Upsert the group's subscribed partitions at the earliest or end offset; other rows kept.

    This may move offsets backwards. ``to`` is smallest/earliest or largest/latest.
    """
    target = normalize_policy(to)
    col = "earliest_offset" if target == "earliest" else "end_offset"
    subs = subscriptions.where(F.col("group_id") == F.lit(group_id))
    new = subscribed_partitions(subs, bounds).select(*GTP, F.col(col).alias("committed_offset"))
    return upsert_offsets(stored_offsets(offsets), new)


def upsert_offsets(offsets: DataFrame, new: DataFrame) -> DataFrame:
    """Replace or insert rows of ``new`` by (group_id, topic, partition)."""
    kept = offsets.join(new.select(*GTP), GTP, "left_anti")
    return kept.unionByName(new.select(*GTP, "committed_offset"))


def clamp_offsets(offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    """Raise offsets below the partition's earliest offset to it; never lower one."""
    j = stored_offsets(offsets).join(bounds.select(*TP, "earliest_offset"), TP, "left")
    return j.select(*GTP, F.greatest("committed_offset", "earliest_offset").alias("committed_offset"))


def current_offsets(subscriptions: DataFrame, offsets: DataFrame, bounds: DataFrame,
                    missing: str = "topic_latest") -> DataFrame:
    """Where each group resumes on each subscribed partition, with no reset policy.

    ``missing="topic_latest"``: if any partition of a subscribed topic lacks a
    stored offset, every partition of that topic resumes at the end; otherwise
    each resumes at max(committed, earliest).
    ``missing="partition_earliest"``: a partition without a stored offset
    starts at its earliest offset and the others are clamped.
    Offsets beyond the end are kept.
    """
    j = _with_stored(subscriptions, offsets, bounds)
    clamped = F.greatest("committed_offset", "earliest_offset")
    if missing == "topic_latest":
        resume = F.when(F.col("_lf_missing"), F.col("end_offset")).otherwise(clamped)
    elif missing == "partition_earliest":
        resume = F.when(F.col("committed_offset").isNull(), F.col("earliest_offset")).otherwise(clamped)
    else:
        raise ValueError(f"unknown missing-offset rule: {missing!r}")
    return j.select(*GTP, resume.alias("committed_offset"))


@dataclass
class ResetResolution:
    offsets: DataFrame
    rejected: DataFrame


def current_offsets_with_reset(subscriptions: DataFrame, offsets: DataFrame, bounds: DataFrame,
                               groups: DataFrame) -> ResetResolution:
    """Resume offsets under each group's configured reset policy.

    The policy is lower-cased with white space kept. A topic with a missing
    offset resumes at the end whatever the policy; otherwise smallest/earliest
    gives earliest, largest/latest the end, and no policy max(committed,
    earliest). Groups whose policy is anything else are rejected: none of their
    rows is returned and they are listed with their policy value.
    """
    pol = groups.select("group_id", F.lower("auto_offset_reset").alias("_lf_policy"),
                        F.col("auto_offset_reset").alias("policy"))
    j = _with_stored(subscriptions, offsets, bounds).join(pol, "group_id", "left")
    p = F.col("_lf_policy")
    known = p.isNull() | p.isin(*EARLIEST_NAMES, *LATEST_NAMES)
    resume = (F.when(F.col("_lf_missing"), F.col("end_offset"))
              .when(p.isin(*EARLIEST_NAMES), F.col("earliest_offset"))
              .when(p.isin(*LATEST_NAMES), F.col("end_offset"))
              .otherwise(F.greatest("committed_offset", "earliest_offset")))
    accepted = j.where(known).select(*GTP, resume.alias("committed_offset"))
    subs_groups = subscriptions.select("group_id").distinct()
    rejected = (subs_groups.join(pol, "group_id")
                .where(~(F.col("_lf_policy").isNull() | F.col("_lf_policy").isin(*EARLIEST_NAMES, *LATEST_NAMES)))
                .select("group_id", "policy"))
    return ResetResolution(accepted, rejected)


def commit_offsets(offsets: DataFrame, commits: DataFrame) -> DataFrame:
    """Apply commit requests: each key moves to the largest of its stored and requested offsets.

    Keys with requests but no stored row are inserted. Order and repeats of
    requests do not matter, so applying the same requests again changes nothing.
    """
    req = commits.groupBy(*GTP).agg(F.max("until_offset").alias("_lf_req"))
    j = stored_offsets(offsets).join(req, GTP, "full_outer")
    return j.select(*GTP, F.greatest("committed_offset", "_lf_req").alias("committed_offset"))


def commit_done_ranges(offsets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Advance offsets to the ends of the ledger's done (status 2) ranges."""
    done = ledger.where(F.col("status") == 2).select(*GTP, "until_offset")
    return commit_offsets(offsets, done)


def consumer_lag(offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    """Backlog ``end_offset - committed_offset`` of each stored offset whose partition has records."""
    j = stored_offsets(offsets).join(bounds.select(*TP, "end_offset"), TP)
    return j.select(*GTP, "committed_offset", "end_offset",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag"))


def stale_commits(commits: DataFrame, offsets: DataFrame) -> DataFrame:
    """Requests at or below the stored offset, which cannot move it."""
    j = commits.select(*GTP, "until_offset", "requested_at").join(stored_offsets(offsets), GTP)
    return j.where(F.col("until_offset") <= F.col("committed_offset")).select(
        *GTP, "until_offset", "requested_at", "committed_offset")


def orphan_offsets(offsets: DataFrame, subscriptions: DataFrame, bounds: DataFrame) -> DataFrame:
    """Stored offsets that no consumer reads: unsubscribed topic, or a partition without records."""
    subs = subscriptions.select("group_id", "topic").distinct().withColumn("_lf_sub", F.lit(True))
    parts = bounds.select(*TP).withColumn("_lf_rec", F.lit(True))
    j = stored_offsets(offsets).join(subs, ["group_id", "topic"], "left").join(parts, TP, "left")
    reason = (F.when(F.col("_lf_sub").isNull(), F.lit("unsubscribed"))
              .when(F.col("_lf_rec").isNull(), F.lit("no_records")))
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *GTP, "committed_offset", "reason")


def retention_loss(offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    """Stored offsets that retention has overtaken, with the offsets lost."""
    j = stored_offsets(offsets).join(bounds.select(*TP, "earliest_offset"), TP)
    return j.where(F.col("committed_offset") < F.col("earliest_offset")).select(
        *GTP, "committed_offset", "earliest_offset",
        (F.col("earliest_offset") - F.col("committed_offset")).alias("lost_offsets"))


def groups_ahead_of_log(offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    """Stored offsets beyond the end of the log, with the excess."""
    j = stored_offsets(offsets).join(bounds.select(*TP, "end_offset"), TP)
    return j.where(F.col("committed_offset") > F.col("end_offset")).select(
        *GTP, "committed_offset", "end_offset",
        (F.col("committed_offset") - F.col("end_offset")).alias("excess"))


def top_lagging_partitions(offsets: DataFrame, bounds: DataFrame, n: int = 3) -> DataFrame:
    """Per group, the ``n`` partitions with the largest stored lag."""
    lag = consumer_lag(offsets, bounds)
    w = Window.partitionBy("group_id").orderBy(F.col("lag").desc(), "topic", "partition")
    return (lag.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("group_id", F.col("rank").cast("int"), "topic", "partition", "lag"))


def resolved_lag(subscriptions: DataFrame, offsets: DataFrame, bounds: DataFrame,
                 missing: str = "topic_latest") -> DataFrame:
    """Rows of ``current_offsets`` with ``lag = end_offset - committed_offset``."""
    cur = current_offsets(subscriptions, offsets, bounds, missing)
    return cur.join(bounds.select(*TP, "end_offset"), TP).withColumn(
        "lag", F.col("end_offset") - F.col("committed_offset"))


def group_lag_summary(subscriptions: DataFrame, offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    """Backlog per group and subscribed topic after resolving resume offsets."""
    lag = resolved_lag(subscriptions, offsets, bounds)
    return lag.groupBy("group_id", "topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("lag").alias("total_lag"),
        F.max("lag").alias("max_lag"),
        F.count(F.when(F.col("lag") > 0, 1)).alias("partitions_behind"),
    )


def topic_lag_summary(subscriptions: DataFrame, offsets: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per topic: consuming groups, total lag, and the group furthest behind."""
    per_group = resolved_lag(subscriptions, offsets, bounds).groupBy("topic", "group_id").agg(
        F.sum("lag").alias("glag"))
    worst = F.min(F.struct((-F.col("glag")).alias("neg"), F.col("group_id").alias("g")))
    return per_group.groupBy("topic").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("glag").alias("total_lag"),
        worst.alias("_w"),
    ).select("topic", "groups", "total_lag", F.col("_w.g").alias("worst_group"),
             (-F.col("_w.neg")).alias("worst_group_lag"))


def unread_record_counts(subscriptions: DataFrame, offsets: DataFrame, bounds: DataFrame,
                         log: DataFrame) -> DataFrame:
    """Unread records per subscribed partition next to its offset lag.

    Start offsets are those of ``current_offsets(missing="partition_earliest")``.
    Records are distinct offsets at or above the start; in compacted topics and
    across gaps they are fewer than the lag.
    """
    starts = current_offsets(subscriptions, offsets, bounds, "partition_earliest").join(bounds.select(*TP, "end_offset"), TP).select(
        *GTP, F.col("committed_offset").alias("start_offset"), "end_offset")
    unread = totals_from(log.select(*COORD).distinct(), starts, sums={"unread_records": F.lit(1)})
    return starts.join(unread, [*TP, "start_offset"]).select(
        *GTP, "start_offset", "end_offset", (F.col("end_offset") - F.col("start_offset")).alias("lag_offsets"), "unread_records")


def subscription_check(subscriptions: DataFrame, topics: DataFrame, groups: DataFrame,
                       bounds: DataFrame) -> DataFrame:
    """Per distinct (group_id, topic), one row per problem: unknown_topic, no_records, unknown_group, repeated.

    Names are compared exactly. ``copies`` is the number of subscription rows of the pair.
    """
    c = subscriptions.groupBy("group_id", "topic").agg(F.count(F.lit(1)).alias("copies"))
    known_t = topics.select("topic").distinct().withColumn("_lf_kt", F.lit(True))
    rec_t = bounds.select("topic").distinct().withColumn("_lf_rt", F.lit(True))
    known_g = groups.select("group_id").distinct().withColumn("_lf_kg", F.lit(True))
    j = c.join(known_t, "topic", "left").join(rec_t, "topic", "left").join(known_g, "group_id", "left")
    reasons = F.array(
        F.when(F.col("_lf_kt").isNull(), F.lit("unknown_topic")),
        F.when(F.col("_lf_kt").isNotNull() & F.col("_lf_rt").isNull(), F.lit("no_records")),
        F.when(F.col("_lf_kg").isNull(), F.lit("unknown_group")),
        F.when(F.col("copies") > 1, F.lit("repeated")),
    )
    return (j.select("group_id", "topic", "copies", F.explode(reasons).alias("reason"))
            .where(F.col("reason").isNotNull())
            .select("group_id", "topic", "reason", "copies"))


def lag_forecast(log: DataFrame, offsets: DataFrame, commits: DataFrame, bounds: DataFrame,
                 hours: int = 24) -> DataFrame:
    """Forecast of each group's lag per topic for each of the next ``hours`` hours.

    The produce rate of a partition is the least-squares slope of offset over
    record time (distinct records with a time); the consume rate of a group on
    a partition is the slope of requested offset over request time in its
    commit history, 0 with fewer than two distinct request times. Commits only move
    forward, so a request below an earlier one counts as the highest offset requested so far. Both are per
    hour and at least 0. Current lag is the stored offset's backlog,
    ``end_offset - committed_offset``, at least 0. The forecast for hour ``h``
    is ``max(0, lag + (produce - consume) * h)`` per partition, summed per group
    and topic. Partitions without a stored offset are left out: their resume
    point is a policy decision, not history.
    """
    secs = F.unix_micros("timestamp") / F.lit(1e6)
    recs = log.where(F.col("timestamp").isNotNull()).select(*TP, "offset", secs.alias("_lf_t")).distinct()
    produce = recs.groupBy(*TP).agg(
        F.greatest(F.coalesce(F.regr_slope("offset", "_lf_t"), F.lit(0.0)) * 3600, F.lit(0.0)).alias(
            "produce_per_hour"))
    asked = commits.groupBy(*GTP, F.unix_micros("requested_at").alias("_lf_us")).agg(F.max("until_offset").alias("until_offset"))
    asked = with_prior_max(asked.where("_lf_us is not null"), GTP, "_lf_us", "until_offset", "_lf_before", 86_400_000_000)
    cons = asked.groupBy(*GTP).agg(
        F.greatest(F.coalesce(F.regr_slope(F.greatest("until_offset", "_lf_before"), F.col("_lf_us") / F.lit(1e6)), F.lit(0.0)) * 3600, F.lit(0.0)).alias(
            "consume_per_hour"))
    lag = consumer_lag(offsets, bounds).select(*GTP, F.greatest("lag", F.lit(0)).alias("lag"))
    per = (lag.join(produce, TP, "left").join(cons, GTP, "left")
           .fillna(0.0, ["produce_per_hour", "consume_per_hour"]))
    per = per.withColumn("hours_ahead", F.explode(F.sequence(F.lit(1), F.lit(hours))))
    fc = F.greatest(F.col("lag") + (F.col("produce_per_hour") - F.col("consume_per_hour")) * F.col("hours_ahead"),
                    F.lit(0.0))
    return per.groupBy("group_id", "topic", "hours_ahead").agg(
        F.sum("lag").cast("bigint").alias("lag_now"),
        F.sum("produce_per_hour").alias("produce_per_hour"),
        F.sum("consume_per_hour").alias("consume_per_hour"),
        F.round(F.sum(fc)).cast("bigint").alias("forecast_lag"),
    )
