"""Ingestion jobs over the tables of one folder: first batch, one increment, drain, idempotent sink.

Jobs that change state start a fresh state store seeded with the offset store
and ledger tables as version 1, run, and return what they produced. Outputs
go to a new folder under the session's shared root, so no run reads or
overwrites another's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.payload import json_object_k, payload_k
from ledgerflow.operators import ledger as led
from ledgerflow.operators import log as logops
from ledgerflow.operators import offsets as offs
from ledgerflow.plans import ingest
from ledgerflow.plans.file_bounds import refreshed_bounds
from ledgerflow.plans.inputs import Inputs
from ledgerflow.plans.state import StateStore
from ledgerflow.schemas import COORD, DECODED_SCHEMA, GTP, LEDGER_SCHEMA, PENDING, RK, TP
from ledgerflow.session import materialize, new_run_dir
from ledgerflow.sources.tables import table_path

INGEST_GROUP = "billing-sync"

BATCH_SCHEMA = "group_id string, topic string, partition int, from_offset bigint, until_offset bigint, records bigint"


def seeded_store(spark: SparkSession, t: Inputs, name: str, *, empty_ledger: bool = False) -> StateStore:
    """A fresh store whose version 1 holds the offset store and ledger tables."""
    store = StateStore.fresh(spark, name)
    ledger = spark.createDataFrame([], LEDGER_SCHEMA) if empty_ledger else led.ledger_rows(t.ledger)
    store.write(offsets=offs.stored_offsets(t.offsets), ledger=ledger)
    return store


def first_batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each subscribed group's first batch from an empty ledger, with records and the payload ``k`` sum.

    Starts are resolved with missing partitions at their earliest offset, ranges
    are cut as a refill cuts them, and each group's ten lowest ranges form its
    batch. Nothing is written.
    """
    t = Inputs(spark, base_dir)
    starts = offs.current_offsets(t.subscriptions, t.offsets, t.bounds, "partition_earliest")
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    batch = led.next_ranges(led.append_ranges(empty, led.split_backlog(starts, t.bounds)), 10)
    hits = logops.range_join(t.log.select(*COORD, "value"), batch.select(*RK).withColumnRenamed("group_id", "_lf_g"))
    hits = hits.select("_lf_g", *COORD, "from_offset", "until_offset", payload_k("value").alias("k")).distinct()
    agg = hits.groupBy(F.col("_lf_g").alias("group_id"), *TP, "from_offset", "until_offset").agg(
        F.count(F.lit(1)).alias("records"), F.sum("k").alias("k_sum"))
    out = batch.select(*RK).join(agg, RK, "left")
    return out.select(*RK, F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                      F.coalesce("k_sum", F.lit(0)).cast("bigint").alias("k_sum"))


def write_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write billing-sync's pending-range records into an empty table, replay the write, return the table."""
    t = Inputs(spark, base_dir)
    ranges = (t.ledger.where((F.col("group_id") == INGEST_GROUP) & (F.col("status") == PENDING))
              .select(*RK).distinct().withColumnRenamed("group_id", "_lf_g"))
    hits = logops.range_join(t.log.select(*COORD, "key", "value"), ranges)
    batch = logops.decode_records(hits.select(F.col("_lf_g").alias("group_id"), *COORD, "key", "value"))
    out = new_run_dir(spark, "write-once")
    ingest.write_once(spark, batch, out, groups=[INGEST_GROUP])
    ingest.write_once(spark, batch, out, groups=[INGEST_GROUP])
    return ingest.read_output(spark, out)


def _increment(spark: SparkSession, base_dir: str, groups: list[str] | None, name: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    store = seeded_store(spark, t, name)
    batch = ingest.ingest_next(spark, t.log, t.bounds, t.subscriptions, store, new_run_dir(spark, f"{name}-out"), groups=groups)
    return batch.counts() if batch else spark.createDataFrame([], BATCH_SCHEMA)


def ingest_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """One increment for billing-sync: the processed ranges with their record counts."""
    return _increment(spark, base_dir, [INGEST_GROUP], "ingest-batch")


def ingest_batch_all_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """One increment for every subscribed group at once."""
    return _increment(spark, base_dir, None, "ingest-batch-all")


def ingest_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The offset interval of each partition that a group's next batch will read; nothing is claimed or stored."""
    t = Inputs(spark, base_dir)
    groups = t.subscriptions.select("group_id").distinct()
    ready = materialize(led.ready_ledger(led.ledger_rows(t.ledger), groups, t.bounds))
    starts = ingest.idle_starts(t.subscriptions, t.offsets, ready, t.bounds)
    return led.batch_envelopes(led.append_ranges(ready, led.split_backlog(starts, t.bounds)), groups)


def drain_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Increments for every subscribed group from an empty ledger until none finds work; the output table."""
    t = Inputs(spark, base_dir)
    store = seeded_store(spark, t, "drain-backlog", empty_ledger=True)
    out = new_run_dir(spark, "drain-backlog-out")
    ingest.Ingestion(spark, t.log, t.bounds, t.subscriptions, store, out).run()
    return ingest.read_output(spark, out)


def serve(spark: SparkSession, base_dir: str, state_path: str, out_path: str, **options) -> DataFrame:
    """Ingest everything that the groups of ``base_dir`` have not read yet; each partition's offset and stored records.

    State and output stay in the given folders. A later call on the same ones,
    after a stop at any point or with a longer log, continues from them; the
    offset and ledger tables only start a new state. The options are those of
    ``ingest.Ingestion``.
    """
    t, store = Inputs(spark, base_dir), StateStore(spark, state_path)
    bounds = refreshed_bounds(spark, table_path(base_dir, "log_records"), store)
    ingest.resume(spark, t.log, bounds, t.subscriptions, t.offsets, t.ledger, store, out_path, **options)
    stored = ingest.read_output(spark, out_path, STORED_KEYS).groupBy(*GTP).agg(F.count("*").alias("records"))
    return store.offsets().join(stored, GTP, "left").select(*GTP, "committed_offset", F.coalesce("records", F.lit(0)).alias("records"))


def resume_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole service from the stored offsets and ledger until no group has work."""
    run = new_run_dir(spark, "resume-ingest")
    return serve(spark, base_dir, f"{run}/state", f"{run}/out")


# Every group first reads its repaired open ranges (p), which moves its offsets (c). It is then refilled
# from there (s), but for ranges that the ledger still holds as done or invalid (z).
RESUME_INGEST_SQL = """
WITH b AS (SELECT topic, "partition", min("offset") AS e, max("offset") + 1 AS n FROM log_records GROUP BY 1, 2),
sub AS (SELECT DISTINCT group_id, topic FROM subscriptions),
l AS (SELECT l.group_id, l.topic, l."partition", greatest(l.from_offset, coalesce(b.e, l.from_offset)) AS f, l.until_offset AS u, l.status
      FROM offset_ledger l LEFT JOIN b ON b.topic = l.topic AND b."partition" = l."partition" WHERE NOT coalesce(l.until_offset <= b.e, false)),
p AS (SELECT DISTINCT group_id, topic, "partition", f, u FROM l WHERE status IN (0, 1) AND group_id IN (SELECT group_id FROM sub)),
z AS (SELECT group_id, topic, "partition", f, u FROM l EXCEPT SELECT * FROM p),
m AS (SELECT group_id, topic, "partition", max(u) AS u FROM p GROUP BY ALL),
c AS (SELECT group_id, topic, "partition", greatest(o.committed_offset, m.u) AS c
      FROM consumer_offsets o FULL JOIN m USING (group_id, topic, "partition")),
s AS (SELECT sub.group_id, b.topic, b."partition", b.n, greatest(b.e, coalesce(c.c, b.e)) AS s
      FROM sub JOIN b USING (topic) LEFT JOIN c ON c.group_id = sub.group_id AND c.topic = b.topic AND c."partition" = b."partition"),
i AS (SELECT *, unnest(range(s, n, 1000)) AS f FROM s WHERE n - s > 100),
a AS (SELECT group_id, topic, "partition", f, least(f + 1000, n) AS u FROM i WHERE least(f + 1000, n) - f > 100 EXCEPT SELECT * FROM z),
t AS (SELECT group_id, topic, "partition", greatest(any_value(s.s), max(a.u)) AS u FROM s LEFT JOIN a USING (group_id, topic, "partition") GROUP BY ALL),
r AS (SELECT * FROM p UNION SELECT * FROM a),
d AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
k AS (SELECT r.group_id, r.topic, r."partition", count(DISTINCT d."offset") AS records
      FROM r JOIN d ON d.topic = r.topic AND d."partition" = r."partition" AND d."offset" >= r.f AND d."offset" < r.u GROUP BY ALL)
SELECT group_id, topic, "partition", coalesce(t.u, c.c) AS committed_offset, coalesce(k.records, 0) AS records
FROM c FULL JOIN t USING (group_id, topic, "partition") LEFT JOIN k USING (group_id, topic, "partition")
"""


STORED_KEYS = T.StructType(DECODED_SCHEMA.fields[:4])

PAYLOAD_FIELDS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("k", T.LongType()),
    T.StructField("value_bytes", T.LongType()),
])


def payload_fields(records: DataFrame) -> DataFrame:
    """A record transform: keep the key text, and replace the payload by its ``k`` and byte size.

    It keeps the record coordinates and gives one row per record, as the sink requires.
    """
    return records.select(
        "group_id", *TP, "offset", "key",
        json_object_k(F.col("value"))["k"].alias("k"),
        F.octet_length("value").cast("bigint").alias("value_bytes"))


def ingest_with_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain every group's backlog from the stored ledger through ``payload_fields``; the output table."""
    t = Inputs(spark, base_dir)
    store = seeded_store(spark, t, "ingest-transform")
    out = new_run_dir(spark, "ingest-transform-out")
    ingest.Ingestion(spark, t.log, t.bounds, t.subscriptions, store, out, transform=payload_fields).run()
    return ingest.read_output(spark, out, PAYLOAD_FIELDS_SCHEMA)


_BOUNDS = """b AS (SELECT topic, "partition", min("offset") AS e, max("offset") + 1 AS n
             FROM log_records GROUP BY 1, 2)"""

# One increment for every subscribed group, stated over the tables: repair groups with in-flight
# rows, refill groups with no pending row from their resolved starts, then each group's 10 lowest
# pending ranges with the distinct records inside them.
INGEST_BATCH_ALL_GROUPS_SQL = "WITH " + _BOUNDS + """,
l AS (SELECT group_id, topic, "partition", from_offset, until_offset, status FROM offset_ledger),
stuck AS (SELECT DISTINCT group_id FROM l WHERE status = 1),
r AS (SELECT l.group_id, l.topic, l."partition",
             CASE WHEN k.group_id IS NOT NULL AND b.e IS NOT NULL AND l.from_offset < b.e THEN b.e
                  ELSE l.from_offset END AS from_offset,
             l.until_offset,
             CASE WHEN k.group_id IS NOT NULL AND l.status = 1 THEN 0 ELSE l.status END AS status
      FROM l LEFT JOIN stuck k ON k.group_id = l.group_id
      LEFT JOIN b ON b.topic = l.topic AND b."partition" = l."partition"
      WHERE NOT (k.group_id IS NOT NULL AND b.e IS NOT NULL AND l.until_offset <= b.e)),
sub AS (SELECT DISTINCT group_id, topic FROM subscriptions),
idle AS (SELECT DISTINCT group_id FROM sub WHERE group_id NOT IN (SELECT group_id FROM r WHERE status = 0)),
st AS (SELECT sub.group_id, b.topic, b."partition", b.n,
              CASE WHEN o.committed_offset IS NULL THEN b.e ELSE greatest(o.committed_offset, b.e) END AS c
       FROM sub JOIN idle USING (group_id) JOIN b ON sub.topic = b.topic
       LEFT JOIN consumer_offsets o ON o.group_id = sub.group_id AND o.topic = b.topic
        AND o."partition" = b."partition"),
s AS (SELECT * FROM st WHERE n - c > 100),
i AS (SELECT s.*, unnest(range(0, CAST(ceil((n - c) / 1000.0) AS BIGINT))) AS i FROM s),
new AS (SELECT group_id, topic, "partition", c + 1000 * i AS from_offset, least(c + 1000 * (i + 1), n) AS until_offset
        FROM i WHERE least(c + 1000 * (i + 1), n) - (c + 1000 * i) > 100),
p AS (SELECT DISTINCT group_id, topic, "partition", from_offset, until_offset FROM r
      WHERE status = 0 AND group_id IN (SELECT group_id FROM sub)
      UNION SELECT group_id, topic, "partition", from_offset, until_offset FROM new
      WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.group_id = new.group_id AND r.topic = new.topic
        AND r."partition" = new."partition" AND r.from_offset = new.from_offset
        AND r.until_offset = new.until_offset)),
nb AS (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY from_offset, topic, "partition", until_offset) AS rk
       FROM p),
bt AS (SELECT * FROM nb WHERE rk <= 10),
d AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records)
SELECT bt.group_id, bt.topic, bt."partition", bt.from_offset, bt.until_offset, count(d."offset") AS records
FROM bt LEFT JOIN d ON d.topic = bt.topic AND d."partition" = bt."partition"
 AND d."offset" >= bt.from_offset AND d."offset" < bt.until_offset
GROUP BY ALL
"""

INGEST_BATCH_SQL = ("SELECT * FROM (" + INGEST_BATCH_ALL_GROUPS_SQL + ") q WHERE group_id = '"
                    + INGEST_GROUP + "'")

INGEST_ENVELOPES_SQL = """SELECT group_id, topic, "partition", min(from_offset) AS from_offset, max(until_offset) AS until_offset
FROM (""" + INGEST_BATCH_ALL_GROUPS_SQL + ") q WHERE from_offset < until_offset GROUP BY 1, 2, 3"
