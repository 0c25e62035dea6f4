"""Range-ledger jobs and reports: cutting, appending, picking, status changes and repair.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame, except the repair and refill jobs, which store the new ledger
as a state version and return what was stored. ``<NAME>_SQL`` constants state
the same results in plain SQL over the tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import ledger as led
from ledgerflow.operators import log as logops
from ledgerflow.operators import offsets as offs
from ledgerflow.plans.inputs import Inputs
from ledgerflow.plans.state import StateStore

_BOUNDS = """b AS (SELECT topic, "partition", min("offset") AS e, max("offset") + 1 AS n
             FROM log_records GROUP BY 1, 2)"""
_LEDGER = """SELECT group_id, topic, "partition", from_offset, until_offset, status FROM offset_ledger"""


def _split_sql(starts_cte: str) -> str:
    """Ranges cut from a CTE ``st(group_id, topic, partition, c)`` against bounds ``b``."""
    return starts_cte + """,
s AS (SELECT st.group_id, st.topic, st."partition", st.c, b.n FROM st JOIN b USING (topic, "partition")
      WHERE b.n - st.c > 100),
i AS (SELECT s.*, unnest(range(0, CAST(ceil((n - c) / 1000.0) AS BIGINT))) AS i FROM s),
r AS (SELECT group_id, topic, "partition", c + 1000 * i AS from_offset, least(c + 1000 * (i + 1), n) AS until_offset
      FROM i)
SELECT group_id, topic, "partition", from_offset, until_offset FROM r WHERE until_offset - from_offset > 100"""


def split_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranges of at most 1,000 offsets cut from every stored offset's backlog of more than 100."""
    t = Inputs(spark, base_dir)
    return led.split_backlog(t.offsets, t.bounds)


SPLIT_BACKLOG_SQL = "WITH " + _split_sql(_BOUNDS + """,
st AS (SELECT group_id, topic, "partition", committed_offset AS c FROM consumer_offsets)""")


def append_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger plus, as pending, each newly cut range whose key it does not hold."""
    t = Inputs(spark, base_dir)
    return led.append_ranges(t.ledger, led.split_backlog(t.offsets, t.bounds))


APPEND_RANGES_SQL = "WITH new AS (" + SPLIT_BACKLOG_SQL + ")\n" + _LEDGER + """
UNION ALL
SELECT DISTINCT group_id, topic, "partition", from_offset, until_offset, 0 FROM new
WHERE NOT EXISTS (SELECT 1 FROM offset_ledger l WHERE l.group_id = new.group_id AND l.topic = new.topic
  AND l."partition" = new."partition" AND l.from_offset = new.from_offset AND l.until_offset = new.until_offset)
"""


def next_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return led.next_ranges(Inputs(spark, base_dir).ledger, 10)


_NEXT = """n AS (SELECT *, row_number() OVER (PARTITION BY group_id
                 ORDER BY from_offset, topic, "partition", until_offset) AS rk
      FROM (SELECT DISTINCT group_id, topic, "partition", from_offset, until_offset
            FROM offset_ledger WHERE status = 0) p)"""

NEXT_RANGES_SQL = "WITH " + _NEXT + """
SELECT group_id, CAST(rk AS INTEGER) AS rank, topic, "partition", from_offset, until_offset FROM n WHERE rk <= 10
"""


def claim_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    ledger = Inputs(spark, base_dir).ledger
    return led.claim_ranges(ledger, led.next_ranges(ledger, 10))


CLAIM_RANGES_SQL = "WITH " + _NEXT + """
SELECT l.group_id, l.topic, l."partition", l.from_offset, l.until_offset,
       CASE WHEN l.status = 0 AND EXISTS (SELECT 1 FROM n WHERE n.rk <= 10 AND n.group_id = l.group_id
         AND n.topic = l.topic AND n."partition" = l."partition" AND n.from_offset = l.from_offset
         AND n.until_offset = l.until_offset) THEN 1 ELSE l.status END AS status
FROM offset_ledger l
"""


def complete_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return led.complete_ranges(Inputs(spark, base_dir).ledger)


COMPLETE_RANGES_SQL = """
SELECT group_id, topic, "partition", from_offset, until_offset, CASE WHEN status = 1 THEN 2 ELSE status END AS status
FROM offset_ledger
"""


def requeue_in_flight(spark: SparkSession, base_dir: str) -> DataFrame:
    return led.requeue_in_flight(Inputs(spark, base_dir).ledger)


REQUEUE_IN_FLIGHT_SQL = """
SELECT group_id, topic, "partition", from_offset, until_offset, CASE WHEN status = 1 THEN 0 ELSE status END AS status
FROM offset_ledger
"""


def delete_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger without every row sharing a range key with a done row."""
    return led.delete_done_ranges(Inputs(spark, base_dir).ledger)


DELETE_RANGES_SQL = _LEDGER + """ l
WHERE NOT EXISTS (SELECT 1 FROM offset_ledger d WHERE d.status = 2 AND d.group_id = l.group_id
  AND d.topic = l.topic AND d."partition" = l."partition" AND d.from_offset = l.from_offset
  AND d.until_offset = l.until_offset)
"""


def expire_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return led.expire_ranges(t.ledger, t.bounds)


EXPIRE_RANGES_SQL = "WITH " + _BOUNDS + """
SELECT l.group_id, l.topic, l."partition", l.from_offset, l.until_offset, l.status
FROM offset_ledger l LEFT JOIN b ON b.topic = l.topic AND b."partition" = l."partition"
WHERE b.e IS NULL OR l.until_offset > b.e
"""


def trim_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return led.trim_ranges(t.ledger, t.bounds)


TRIM_RANGES_SQL = "WITH " + _BOUNDS + """
SELECT l.group_id, l.topic, l."partition",
       CASE WHEN b.e IS NOT NULL AND l.from_offset < b.e THEN b.e ELSE l.from_offset END AS from_offset,
       l.until_offset, l.status
FROM offset_ledger l LEFT JOIN b ON b.topic = l.topic AND b."partition" = l."partition"
WHERE b.e IS NULL OR l.until_offset > b.e
"""


def recover_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair every group's ledger (expire, trim, requeue) and store it as a new state version."""
    t = Inputs(spark, base_dir)
    store = StateStore.fresh(spark, "recover-ledger")
    store.write(ledger=led.recover_ledger(t.ledger, t.bounds))
    return store.ledger()


RECOVER_LEDGER_SQL = "WITH " + _BOUNDS + """
SELECT l.group_id, l.topic, l."partition",
       CASE WHEN b.e IS NOT NULL AND l.from_offset < b.e THEN b.e ELSE l.from_offset END AS from_offset,
       l.until_offset, CASE WHEN l.status = 1 THEN 0 ELSE l.status END AS status
FROM offset_ledger l LEFT JOIN b ON b.topic = l.topic AND b."partition" = l."partition"
WHERE b.e IS NULL OR l.until_offset > b.e
"""


def refill_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut pending ranges for every subscribed group with none, and store the ledger as a new version.

    Start offsets are resolved with partitions lacking an offset starting at
    their earliest offset. The offset store is not changed.
    """
    t = Inputs(spark, base_dir)
    starts = offs.current_offsets(t.subscriptions, t.offsets, t.bounds, "partition_earliest")
    store = StateStore.fresh(spark, "refill-ledger")
    store.write(ledger=led.refill_ledger(t.ledger, starts, t.bounds))
    return store.ledger()


# Resolved starts with partitions lacking an offset at their earliest offset.
_STARTS = _BOUNDS + """,
sub AS (SELECT DISTINCT group_id, topic FROM subscriptions),
st AS (SELECT sub.group_id, b.topic, b."partition",
              CASE WHEN o.committed_offset IS NULL THEN b.e ELSE greatest(o.committed_offset, b.e) END AS c
       FROM sub JOIN b ON sub.topic = b.topic
       LEFT JOIN consumer_offsets o ON o.group_id = sub.group_id AND o.topic = b.topic
        AND o."partition" = b."partition")"""

REFILL_LEDGER_SQL = "WITH new AS (WITH " + _split_sql(_STARTS) + ")\n" + _LEDGER + """
UNION ALL
SELECT DISTINCT group_id, topic, "partition", from_offset, until_offset, 0 FROM new
WHERE group_id NOT IN (SELECT group_id FROM offset_ledger WHERE status = 0)
  AND NOT EXISTS (SELECT 1 FROM offset_ledger l WHERE l.group_id = new.group_id AND l.topic = new.topic
  AND l."partition" = new."partition" AND l.from_offset = new.from_offset AND l.until_offset = new.until_offset)
"""


def invalid_ledger_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return led.invalid_ledger_rows(Inputs(spark, base_dir).ledger)


INVALID_LEDGER_ROWS_SQL = """
WITH g AS (SELECT group_id, topic, "partition", from_offset, until_offset, status, updated_at, count(*) AS copies
           FROM offset_ledger GROUP BY ALL),
r AS (SELECT *, CASE WHEN from_offset < 0 THEN 'negative_offset'
                     WHEN until_offset <= from_offset THEN 'empty_or_inverted'
                     WHEN status NOT IN (0, 1, 2) THEN 'bad_status'
                     WHEN copies > 1 THEN 'repeated' END AS reason FROM g)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def ledger_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return led.ledger_status_summary(Inputs(spark, base_dir).ledger)


LEDGER_STATUS_SUMMARY_SQL = """
WITH d AS (SELECT group_id, status, topic, "partition", from_offset, until_offset, count(*) AS n
           FROM offset_ledger GROUP BY ALL)
SELECT group_id, status, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_ranges,
       CAST(coalesce(sum(CASE WHEN until_offset > from_offset THEN until_offset - from_offset ELSE 0 END), 0)
            AS BIGINT) AS offsets
FROM d GROUP BY 1, 2
"""


def ledger_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return led.ledger_overlaps(Inputs(spark, base_dir).ledger)


LEDGER_OVERLAPS_SQL = """
WITH r AS (SELECT DISTINCT group_id, topic, "partition", from_offset, until_offset FROM offset_ledger
           WHERE from_offset < until_offset)
SELECT a.group_id, a.topic, a."partition", a.from_offset AS from_a, a.until_offset AS until_a,
       b.from_offset AS from_b, b.until_offset AS until_b,
       least(a.until_offset, b.until_offset) - greatest(a.from_offset, b.from_offset) AS overlap
FROM r a JOIN r b ON a.group_id = b.group_id AND a.topic = b.topic AND a."partition" = b."partition"
 AND (a.from_offset < b.from_offset OR (a.from_offset = b.from_offset AND a.until_offset < b.until_offset))
 AND greatest(a.from_offset, b.from_offset) < least(a.until_offset, b.until_offset)
"""


def ledger_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return led.ledger_coverage(Inputs(spark, base_dir).ledger)


LEDGER_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT group_id, topic, "partition", from_offset, until_offset FROM offset_ledger
           WHERE from_offset < until_offset AND status IN (0, 1, 2)),
ev AS (SELECT group_id, topic, "partition", from_offset AS pos, 1 AS d FROM r
       UNION ALL SELECT group_id, topic, "partition", until_offset, -1 FROM r),
p AS (SELECT group_id, topic, "partition", pos, sum(d) AS d FROM ev GROUP BY ALL),
w AS (SELECT *, sum(d) OVER (PARTITION BY group_id, topic, "partition" ORDER BY pos) AS depth,
             lead(pos) OVER (PARTITION BY group_id, topic, "partition" ORDER BY pos) AS nx FROM p),
c AS (SELECT group_id, topic, "partition",
             sum(CASE WHEN depth >= 1 THEN coalesce(nx - pos, 0) ELSE 0 END) AS covered,
             sum(CASE WHEN depth >= 2 THEN coalesce(nx - pos, 0) ELSE 0 END) AS covered_twice FROM w GROUP BY ALL),
s AS (SELECT group_id, topic, "partition", min(from_offset) AS min_from, max(until_offset) AS max_until
      FROM r GROUP BY ALL)
SELECT s.group_id, s.topic, s."partition", min_from, max_until, CAST(covered AS BIGINT) AS covered,
       CAST(covered_twice AS BIGINT) AS covered_twice, CAST(max_until - min_from - covered AS BIGINT) AS holes
FROM s JOIN c USING (group_id, topic, "partition")
"""


def range_record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return logops.range_record_counts(t.log, t.ledger)


RANGE_RECORD_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT group_id, topic, "partition", from_offset, until_offset FROM offset_ledger
           WHERE from_offset < until_offset),
d AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
c AS (SELECT r.group_id, r.topic, r."partition", r.from_offset, r.until_offset, count(d."offset") AS records
      FROM r LEFT JOIN d ON d.topic = r.topic AND d."partition" = r."partition"
       AND d."offset" >= r.from_offset AND d."offset" < r.until_offset GROUP BY ALL)
SELECT group_id, topic, "partition", from_offset, until_offset, until_offset - from_offset AS span,
       records, until_offset - from_offset - records AS missing FROM c
"""


def next_batch_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return led.next_batch_sizes(t.ledger, t.log, 10)


NEXT_BATCH_SIZES_SQL = "WITH " + _NEXT + """,
bt AS (SELECT * FROM n WHERE rk <= 10),
d AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
             coalesce(octet_length(value), 0) AS vb FROM log_records),
per AS (SELECT bt.group_id, bt.topic, bt."partition", bt.from_offset, bt.until_offset,
               count(d."offset") AS records, coalesce(sum(d.vb), 0) AS vb
        FROM bt LEFT JOIN d ON d.topic = bt.topic AND d."partition" = bt."partition"
         AND d."offset" >= bt.from_offset AND d."offset" < bt.until_offset GROUP BY ALL)
SELECT group_id, count(*) AS ranges,
       CAST(sum(CASE WHEN until_offset > from_offset THEN until_offset - from_offset ELSE 0 END) AS BIGINT) AS offsets,
       CAST(sum(records) AS BIGINT) AS records, CAST(sum(vb) AS BIGINT) AS value_bytes
FROM per GROUP BY 1
"""
