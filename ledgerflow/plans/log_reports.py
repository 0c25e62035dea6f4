"""Reports over the log table: bounds, range reads, decoding and record audits.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame. Where the result can be stated in plain SQL, a constant
``<NAME>_SQL`` beside the function gives it over the same tables (registered as
views under their names), and the tests compare the two.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import audit, log as logops
from ledgerflow.operators.hot_keys import frequent_keys
from ledgerflow.plans.inputs import Inputs
from ledgerflow.schemas import COORD, PENDING, IN_FLIGHT, RK, TP

# The instant from which offsets_for_time searches.
OFFSETS_FOR_TIME_AT = _dt.datetime(2026, 3, 5, tzinfo=_dt.timezone.utc)


def list_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partitions seen in the log of every topic in the topics table."""
    t = Inputs(spark, base_dir)
    return logops.list_partitions(t.log, t.topics)


LIST_PARTITIONS_SQL = """
SELECT DISTINCT l.topic, l."partition"
FROM log_records l JOIN topics t ON l.topic = t.topic
"""


def earliest_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return logops.earliest_offsets(Inputs(spark, base_dir).log)


EARLIEST_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS earliest_offset FROM log_records GROUP BY 1, 2
"""


def end_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return logops.end_offsets(Inputs(spark, base_dir).log)


END_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") + 1 AS end_offset FROM log_records GROUP BY 1, 2
"""


def log_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).bounds


LOG_BOUNDS_SQL = """
SELECT topic, "partition", min("offset") AS earliest_offset, max("offset") + 1 AS end_offset
FROM log_records GROUP BY 1, 2
"""


def decode_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log row with key and value decoded from UTF-8, repeats kept."""
    log = Inputs(spark, base_dir).log.select(*COORD, "key", "value")
    return logops.decode_records(log)


def open_ranges(ledger: DataFrame) -> DataFrame:
    """Distinct range keys of pending and in-flight ledger rows."""
    return ledger.where(F.col("status").isin(PENDING, IN_FLIGHT)).select(*RK).distinct()


def range_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log rows inside each open ledger range, once per (range, row)."""
    t = Inputs(spark, base_dir)
    return logops.range_scan(t.log, open_ranges(t.ledger))


RANGE_SCAN_SQL = """
WITH r AS (SELECT DISTINCT group_id, topic, "partition", from_offset, until_offset
           FROM offset_ledger WHERE status IN (0, 1))
SELECT r.group_id, r.topic, r."partition", r.from_offset, r.until_offset, l."offset", l.key, l.value
FROM r JOIN log_records l ON l.topic = r.topic AND l."partition" = r."partition"
 AND l."offset" >= r.from_offset AND l."offset" < r.until_offset
"""


def duplicate_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    return logops.duplicate_coordinates(Inputs(spark, base_dir).log)


DUPLICATE_COORDINATES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM log_records
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return logops.offset_gaps(Inputs(spark, base_dir).log)


OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nx FROM d)
SELECT topic, "partition", "offset" + 1 AS gap_from, nx AS gap_until, nx - "offset" - 1 AS missing
FROM n WHERE nx > "offset" + 1
"""


def partition_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.partition_skew(Inputs(spark, base_dir).log)


PARTITION_SKEW_SQL = """
WITH p AS (SELECT topic, "partition", count(DISTINCT "offset") AS records FROM log_records GROUP BY 1, 2)
SELECT topic, "partition", records,
       records::DOUBLE / sum(records) OVER (PARTITION BY topic) AS share,
       CAST(row_number() OVER (PARTITION BY topic ORDER BY records DESC, "partition") AS INTEGER) AS rank
FROM p
"""


def offsets_for_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """First offset per partition at or after 2026-03-05T00:00:00Z."""
    return logops.offsets_for_time(Inputs(spark, base_dir).log, OFFSETS_FOR_TIME_AT)


OFFSETS_FOR_TIME_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition" FROM log_records),
h AS (SELECT topic, "partition", min("offset") AS o FROM log_records
      WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY 1, 2),
f AS (SELECT DISTINCT h.topic, h."partition", h.o, l."timestamp" FROM h JOIN log_records l
      ON l.topic = h.topic AND l."partition" = h."partition" AND l."offset" = h.o)
SELECT p.topic, p."partition", f.o AS "offset", f."timestamp"
FROM p LEFT JOIN f ON p.topic = f.topic AND p."partition" = f."partition"
"""


def hourly_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.hourly_throughput(Inputs(spark, base_dir).log)


HOURLY_THROUGHPUT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", octet_length(value) AS vb
           FROM log_records WHERE "timestamp" IS NOT NULL)
SELECT topic, to_timestamp(floor(epoch_us("timestamp") / 3600000000) * 3600) AS hour,
       count(*) AS records, CAST(coalesce(sum(vb), 0) AS BIGINT) AS value_bytes,
       count(*) FILTER (WHERE vb IS NULL) AS tombstones
FROM d GROUP BY 1, 2
"""


def hot_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.hot_keys(Inputs(spark, base_dir).log, 5)


HOT_KEYS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key FROM log_records),
tot AS (SELECT topic, count(*) AS n FROM d GROUP BY 1),
k AS (SELECT topic, key, count(*) AS records FROM d WHERE key IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rk FROM k)
SELECT r.topic, CAST(rk AS INTEGER) AS rank, key, records, records::DOUBLE / n AS share
FROM r JOIN tot USING (topic) WHERE rk <= 5
"""


def invalid_utf8_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.invalid_utf8_records(Inputs(spark, base_dir).log)


def tombstone_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.tombstone_counts(Inputs(spark, base_dir).log)


TOMBSTONE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key IS NULL AS nk, value IS NULL AS nv FROM log_records)
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE nv) AS tombstones,
       count(*) FILTER (WHERE nk) AS null_keys, count(*) FILTER (WHERE nv AND NOT nk) AS keyed_tombstones
FROM d GROUP BY 1, 2
"""


def record_size_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.record_size_stats(Inputs(spark, base_dir).log)


RECORD_SIZE_STATS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", octet_length(key) AS kb, octet_length(value) AS vb,
                  coalesce(len(headers), 0) > 0 AS h FROM log_records)
SELECT topic, count(*) AS records, CAST(coalesce(sum(kb), 0) AS BIGINT) AS key_bytes,
       CAST(coalesce(sum(vb), 0) AS BIGINT) AS value_bytes, max(vb) AS max_value_bytes,
       avg(vb) AS avg_value_bytes, count(*) FILTER (WHERE h) AS with_headers
FROM d GROUP BY 1
"""


def timestamp_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    return logops.timestamp_regressions(Inputs(spark, base_dir).log)


TIMESTAMP_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records WHERE "timestamp" IS NOT NULL),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM d)
SELECT topic, "partition", "offset", "timestamp", prior_max,
       epoch_us(prior_max) - epoch_us("timestamp") AS behind_us
FROM m WHERE "timestamp" < prior_max
"""


def payload_k_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.payload_k_sums(Inputs(spark, base_dir).log)


def header_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.header_key_counts(Inputs(spark, base_dir).log)


HEADER_KEY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", headers
           FROM log_records WHERE headers IS NOT NULL),
e AS (SELECT topic, "partition", "offset", unnest(headers, recursive := true) FROM d)
SELECT topic, key AS header_key, count(DISTINCT ("partition", "offset")) AS records,
       count(*) AS occurrences, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM e GROUP BY 1, 2
"""


def payload_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.payload_parse_failures(Inputs(spark, base_dir).log)


def approx_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.approx_distinct_keys(Inputs(spark, base_dir).log)


def approx_value_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.approx_value_size_quantiles(Inputs(spark, base_dir).log)


def approx_hot_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys holding at least 1% of a topic's keyed records, from mergeable frequent-item summaries."""
    log = logops.distinct_records(Inputs(spark, base_dir).log.where(F.col("key").isNotNull()), "key")
    return frequent_keys(log.select("topic", "key"), support=0.01)
