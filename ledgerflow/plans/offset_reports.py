"""Consumer-offset jobs and reports: resume positions, resets, clamps, commits and lag.

Bounds come from the log (``Inputs.bounds``). The offset tables hold one row
per group and partition, so every join here is small next to the log scan
that produces the bounds. Jobs that change the offset store (reset, commit)
write it as a new state version and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import offsets as offs
from ledgerflow.operators import segments
from ledgerflow.plans.inputs import Inputs
from ledgerflow.plans.state import StateStore
from ledgerflow.schemas import GTP, TP
from ledgerflow.session import new_run_dir

RESET_GROUP = "warehouse-loader"
RESET_TARGET = "smallest"

# Shared SQL fragments: bounds per partition, and subscribed partitions with their stored offset.
_BOUNDS = """b AS (SELECT topic, "partition", min("offset") AS e, max("offset") + 1 AS n
             FROM log_records GROUP BY 1, 2)"""
_SUBSCRIBED = _BOUNDS + """,
s AS (SELECT DISTINCT group_id, topic FROM subscriptions),
j AS (SELECT s.group_id, b.topic, b."partition", b.e, b.n, o.committed_offset AS c
      FROM s JOIN b ON s.topic = b.topic
      LEFT JOIN consumer_offsets o ON o.group_id = s.group_id AND o.topic = b.topic
       AND o."partition" = b."partition"),
m AS (SELECT *, bool_or(c IS NULL) OVER (PARTITION BY group_id, topic) AS miss FROM j)"""


def current_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resume offsets without a reset policy; a topic with a missing offset resumes at its end."""
    t = Inputs(spark, base_dir)
    return offs.current_offsets(t.subscriptions, t.offsets, t.bounds, "topic_latest")


CURRENT_OFFSETS_SQL = "WITH " + _SUBSCRIBED + """
SELECT group_id, topic, "partition", CASE WHEN miss THEN n ELSE greatest(c, e) END AS committed_offset FROM m
"""


def current_offsets_partition_earliest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resume offsets where a partition without an offset starts at its earliest offset."""
    t = Inputs(spark, base_dir)
    return offs.current_offsets(t.subscriptions, t.offsets, t.bounds, "partition_earliest")


CURRENT_OFFSETS_PARTITION_EARLIEST_SQL = "WITH " + _SUBSCRIBED + """
SELECT group_id, topic, "partition", CASE WHEN c IS NULL THEN e ELSE greatest(c, e) END AS committed_offset FROM m
"""


def current_offsets_with_reset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resume offsets under each group's reset policy; groups with unknown policies are written to a table of rejections."""
    t = Inputs(spark, base_dir)
    resolved = offs.current_offsets_with_reset(t.subscriptions, t.offsets, t.bounds, t.groups)
    resolved.rejected.write.parquet(new_run_dir(spark, "rejected-reset-policies"))
    return resolved.offsets


def reset_policy_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribed groups whose configured reset policy is not a recognised name, with the value."""
    t = Inputs(spark, base_dir)
    return offs.current_offsets_with_reset(t.subscriptions, t.offsets, t.bounds, t.groups).rejected


CURRENT_OFFSETS_WITH_RESET_SQL = "WITH " + _SUBSCRIBED + """,
p AS (SELECT m.*, lower(g.auto_offset_reset) AS pol FROM m LEFT JOIN consumer_groups g ON g.group_id = m.group_id)
SELECT group_id, topic, "partition",
       CASE WHEN miss THEN n WHEN pol IN ('smallest', 'earliest') THEN e
            WHEN pol IN ('largest', 'latest') THEN n ELSE greatest(c, e) END AS committed_offset
FROM p WHERE pol IS NULL OR pol IN ('smallest', 'earliest', 'largest', 'latest')
"""


def reset_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reset warehouse-loader to the earliest offsets and store the upserted offset store."""
    t = Inputs(spark, base_dir)
    new = offs.reset_offsets(t.offsets, t.bounds, t.subscriptions, RESET_GROUP, RESET_TARGET)
    store = StateStore.fresh(spark, "reset-offsets")
    store.write(offsets=new)
    return store.offsets()


RESET_OFFSETS_SQL = """
WITH b AS (SELECT topic, "partition", min("offset") AS e FROM log_records GROUP BY 1, 2),
new AS (SELECT DISTINCT s.group_id, b.topic, b."partition", b.e AS committed_offset
        FROM subscriptions s JOIN b ON s.topic = b.topic WHERE s.group_id = 'warehouse-loader')
SELECT group_id, topic, "partition", committed_offset FROM new
UNION ALL
SELECT o.group_id, o.topic, o."partition", o.committed_offset FROM consumer_offsets o
WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.group_id = o.group_id AND new.topic = o.topic
                  AND new."partition" = o."partition")
"""


def clamp_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return offs.clamp_offsets(t.offsets, t.bounds)


CLAMP_OFFSETS_SQL = """
WITH b AS (SELECT topic, "partition", min("offset") AS e FROM log_records GROUP BY 1, 2)
SELECT o.group_id, o.topic, o."partition",
       CASE WHEN b.e IS NULL THEN o.committed_offset ELSE greatest(o.committed_offset, b.e) END AS committed_offset
FROM consumer_offsets o LEFT JOIN b ON o.topic = b.topic AND o."partition" = b."partition"
"""


def commit_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every commit request to the offset store and store the result."""
    t = Inputs(spark, base_dir)
    new = offs.commit_offsets(t.offsets, t.commits)
    store = StateStore.fresh(spark, "commit-offsets")
    store.write(offsets=new)
    return store.offsets()


COMMIT_OFFSETS_SQL = """
WITH u AS (SELECT group_id, topic, "partition", committed_offset AS v FROM consumer_offsets
           UNION ALL SELECT group_id, topic, "partition", until_offset FROM offset_commits)
SELECT group_id, topic, "partition", max(v) AS committed_offset FROM u GROUP BY 1, 2, 3
"""


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return offs.consumer_lag(t.offsets, t.bounds)


CONSUMER_LAG_SQL = "WITH " + _BOUNDS + """
SELECT o.group_id, o.topic, o."partition", o.committed_offset, b.n AS end_offset, b.n - o.committed_offset AS lag
FROM consumer_offsets o JOIN b ON o.topic = b.topic AND o."partition" = b."partition"
"""


def stale_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return offs.stale_commits(t.commits, t.offsets)


STALE_COMMITS_SQL = """
SELECT c.group_id, c.topic, c."partition", c.until_offset, c.requested_at, o.committed_offset
FROM offset_commits c JOIN consumer_offsets o
  ON o.group_id = c.group_id AND o.topic = c.topic AND o."partition" = c."partition"
WHERE c.until_offset <= o.committed_offset
"""


def orphan_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return offs.orphan_offsets(t.offsets, t.subscriptions, t.bounds)


ORPHAN_OFFSETS_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition" FROM log_records),
r AS (SELECT o.*, CASE
        WHEN NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.group_id = o.group_id AND s.topic = o.topic)
          THEN 'unsubscribed'
        WHEN NOT EXISTS (SELECT 1 FROM p WHERE p.topic = o.topic AND p."partition" = o."partition")
          THEN 'no_records' END AS reason
      FROM consumer_offsets o)
SELECT group_id, topic, "partition", committed_offset, reason FROM r WHERE reason IS NOT NULL
"""


def commit_done_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advance offsets to the ends of done ledger ranges and store the result."""
    t = Inputs(spark, base_dir)
    new = offs.commit_done_ranges(t.offsets, t.ledger)
    store = StateStore.fresh(spark, "commit-done-ranges")
    store.write(offsets=new)
    return store.offsets()


COMMIT_DONE_RANGES_SQL = """
WITH u AS (SELECT group_id, topic, "partition", committed_offset AS v FROM consumer_offsets
           UNION ALL SELECT group_id, topic, "partition", until_offset FROM offset_ledger WHERE status = 2)
SELECT group_id, topic, "partition", max(v) AS committed_offset FROM u GROUP BY 1, 2, 3
"""


def retention_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return offs.retention_loss(t.offsets, t.bounds)


RETENTION_LOSS_SQL = "WITH " + _BOUNDS + """
SELECT o.group_id, o.topic, o."partition", o.committed_offset, b.e AS earliest_offset,
       b.e - o.committed_offset AS lost_offsets
FROM consumer_offsets o JOIN b ON o.topic = b.topic AND o."partition" = b."partition"
WHERE o.committed_offset < b.e
"""


def groups_ahead_of_log(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return offs.groups_ahead_of_log(t.offsets, t.bounds)


GROUPS_AHEAD_OF_LOG_SQL = "WITH " + _BOUNDS + """
SELECT o.group_id, o.topic, o."partition", o.committed_offset, b.n AS end_offset,
       o.committed_offset - b.n AS excess
FROM consumer_offsets o JOIN b ON o.topic = b.topic AND o."partition" = b."partition"
WHERE o.committed_offset > b.n
"""


def unconsumed_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return offs.unconsumed_topics(t.subscriptions, t.offsets, t.bounds)


UNCONSUMED_TOPICS_SQL = "WITH " + _SUBSCRIBED + """
SELECT DISTINCT group_id, topic FROM m WHERE c IS NULL
"""


def subscription_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return offs.subscription_check(t.subscriptions, t.topics, t.groups, t.bounds)


SUBSCRIPTION_CHECK_SQL = """
WITH c AS (SELECT group_id, topic, count(*) AS copies FROM subscriptions GROUP BY 1, 2),
lt AS (SELECT DISTINCT topic FROM log_records),
r AS (
  SELECT group_id, topic, 'unknown_topic' AS reason, copies FROM c
   WHERE topic NOT IN (SELECT topic FROM topics)
  UNION ALL
  SELECT group_id, topic, 'no_records', copies FROM c
   WHERE topic IN (SELECT topic FROM topics) AND topic NOT IN (SELECT topic FROM lt)
  UNION ALL
  SELECT group_id, topic, 'unknown_group', copies FROM c
   WHERE group_id NOT IN (SELECT group_id FROM consumer_groups)
  UNION ALL
  SELECT group_id, topic, 'repeated', copies FROM c WHERE copies > 1)
SELECT * FROM r
"""


def group_lag_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return offs.group_lag_summary(t.subscriptions, t.offsets, t.bounds)


_RESOLVED_LAG = "WITH " + _SUBSCRIBED + """,
l AS (SELECT group_id, topic, "partition", n - CASE WHEN miss THEN n ELSE greatest(c, e) END AS lag FROM m)"""

GROUP_LAG_SUMMARY_SQL = _RESOLVED_LAG + """
SELECT group_id, topic, count(*) AS partitions, CAST(sum(lag) AS BIGINT) AS total_lag, max(lag) AS max_lag,
       count(*) FILTER (WHERE lag > 0) AS partitions_behind
FROM l GROUP BY 1, 2
"""


def topic_lag_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return offs.topic_lag_summary(t.subscriptions, t.offsets, t.bounds)


TOPIC_LAG_SUMMARY_SQL = _RESOLVED_LAG + """,
g AS (SELECT topic, group_id, CAST(sum(lag) AS BIGINT) AS glag FROM l GROUP BY 1, 2),
w AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY glag DESC, group_id) AS r FROM g)
SELECT topic, count(*) AS groups, CAST(sum(glag) AS BIGINT) AS total_lag,
       max(group_id) FILTER (WHERE r = 1) AS worst_group, max(glag) FILTER (WHERE r = 1) AS worst_group_lag
FROM w GROUP BY 1
"""


def top_lagging_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return offs.top_lagging_partitions(t.offsets, t.bounds, 3)


TOP_LAGGING_PARTITIONS_SQL = "WITH " + _BOUNDS + """,
l AS (SELECT o.group_id, o.topic, o."partition", b.n - o.committed_offset AS lag
      FROM consumer_offsets o JOIN b ON o.topic = b.topic AND o."partition" = b."partition"),
r AS (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY lag DESC, topic, "partition") AS rk FROM l)
SELECT group_id, CAST(rk AS INTEGER) AS rank, topic, "partition", lag FROM r WHERE rk <= 3
"""


def unread_record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return offs.unread_record_counts(t.subscriptions, t.offsets, t.bounds, t.log)


UNREAD_RECORD_COUNTS_SQL = "WITH " + _SUBSCRIBED + """,
st AS (SELECT group_id, topic, "partition", n, CASE WHEN c IS NULL THEN e ELSE greatest(c, e) END AS s FROM m),
d AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records)
SELECT st.group_id, st.topic, st."partition", st.s AS start_offset, st.n AS end_offset, st.n - st.s AS lag_offsets,
       (SELECT count(*) FROM d WHERE d.topic = st.topic AND d."partition" = st."partition"
         AND d."offset" >= st.s) AS unread_records
FROM st
"""


def lag_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast each group's lag per topic for the next hours from produce and commit rates."""
    t = Inputs(spark, base_dir)
    return offs.lag_forecast(t.log, t.offsets, t.commits, t.bounds)


def delivery_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long records wait until a group commits them, per group and topic."""
    t = Inputs(spark, base_dir)
    return segments.delivery_delay(t.log, t.commits)


# Exact percentiles; the report's are sketched.
DELAYS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", timestamp FROM log_records),
g AS (SELECT DISTINCT group_id, topic, "partition" FROM offset_commits),
r AS (SELECT g.group_id, g.topic, epoch_us(d.timestamp) AS timestamp,
             (SELECT epoch_us(min(c.requested_at)) FROM offset_commits c WHERE c.group_id = g.group_id AND c.topic = g.topic
               AND c."partition" = g."partition" AND c.until_offset > d."offset") AS t
      FROM g JOIN d ON d.topic = g.topic AND d."partition" = g."partition")
SELECT group_id, topic, count(t) AS delivered, count(*) - count(t) AS waiting,
       list((t - timestamp) / 1e6 ORDER BY t - timestamp) FILTER (t - timestamp IS NOT NULL) AS delays
FROM r GROUP BY 1, 2
"""


def retention_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partitions where a group will lose unread records to retention within a day of the log's newest record."""
    t = Inputs(spark, base_dir)
    now = t.log.agg(F.unix_micros(F.max("timestamp"))).first()[0] or 0
    starts = offs.current_offsets(t.subscriptions, t.offsets, t.bounds, "partition_earliest").join(t.bounds, TP)
    starts = starts.select(*GTP, F.col("committed_offset").alias("start_offset"), "end_offset")
    return segments.retention_risk(t.log, t.topics, starts, now)


RETENTION_RISK_SQL = "WITH " + _SUBSCRIBED + """,
st AS (SELECT group_id, topic, "partition", n, CASE WHEN c IS NULL THEN e ELSE greatest(c, e) END AS s FROM m),
d AS (SELECT DISTINCT topic, "partition", "offset", timestamp + to_hours(retention_hours) AS x
      FROM log_records JOIN topics USING (topic) WHERE cleanup_policy = 'delete')
SELECT st.group_id, st.topic, st."partition", st.s AS start_offset,
       count(*) FILTER (x <= (SELECT max(timestamp) FROM log_records) + to_hours(24)) AS at_risk,
       min(x) AS next_expiry, any_value(st.n - st.s <= 100) AS withheld
FROM st JOIN d ON d.topic = st.topic AND d."partition" = st."partition" AND d."offset" >= st.s
GROUP BY 1, 2, 3, 4 HAVING at_risk > 0
"""
