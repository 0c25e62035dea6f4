"""The latest-value-per-key table of the compacted topics, merged into a versioned store.

Keys are dealt to parts by hash. A merge rewrites only the parts that its
records touch, and a reader takes each part from the newest version that has
it, so a small increment costs as much as the parts it meets, not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import changelog as cl
from ledgerflow.plans.inputs import Inputs
from ledgerflow.plans.state import StateStore

TABLE = "changelog"
#: Parts of a new table. Reading needs no such number, and a change of it would put keys in two parts.
PARTS = 64


def read_parts(store: StateStore, parts: list[int] | None = None) -> DataFrame:
    """The stored rows, tombstones included, of all parts or some."""
    paths = store.part_paths(TABLE, "part")
    chosen = [p for part, p in paths.items() if parts is None or int(part) in parts]
    return store.spark.read.schema(cl.STATE_SCHEMA).parquet(*chosen) if chosen else store.spark.createDataFrame([], cl.STATE_SCHEMA)


def merge_into(store: StateStore, increment: DataFrame) -> int | None:
    """Merge ``increment`` into the store's table; the new version holds the parts that changed. None without records."""
    part = F.pmod(F.xxhash64(*cl.KEY), F.lit(PARTS)).cast("int")
    increment = cl.latest_per_key(increment.where(F.col("key").isNotNull())).persist()
    touched = [r[0] for r in increment.select(part).distinct().collect()]
    version = None
    if touched:
        merged = cl.merge_changelog(read_parts(store, touched), increment).withColumn("part", part)
        version = store.write(partition_by={TABLE: "part"}, **{TABLE: merged.repartition("part")})
    increment.unpersist()
    return version


def read_changelog(store: StateStore) -> DataFrame:
    return cl.changelog_view(read_parts(store))


def merge_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the compacted topics' log into an empty keyed table; return its live keys."""
    t = Inputs(spark, base_dir)
    store = StateStore.fresh(spark, "merge-changelog")
    merge_into(store, cl.compacted_records(t.log, t.topics))
    return read_changelog(store)
