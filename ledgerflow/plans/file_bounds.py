"""Bounds of the log's partitions from a table of each file's bounds, kept up to date without reading old files.

Log files are written once. So the smallest and largest offset that a file
holds of each partition are worked out when it first appears, and forgotten
when retention deletes it. A file that was replaced counts as a new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.state import StateStore
from ledgerflow.schemas import LOG_SCHEMA, TP

TABLE = "file_bounds"
SCHEMA = "file string, modified timestamp, topic string, partition int, earliest_offset bigint, end_offset bigint"


def _file_key(path: Column) -> Column:
    """One spelling of a path: file listings and the columns of read files write slashes and special characters differently."""
    return F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "^([a-z0-9]+):/+", "$1:/")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Path and modification time of the Parquet files under ``path``; no file is opened."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return reader.load(path).select("path", _file_key(F.regexp_replace("path", "%", "%25")).alias("file"), F.col("modificationTime").alias("modified"))


def refreshed_bounds(spark: SparkSession, log_path: str, store: StateStore) -> DataFrame:
    """The output of ``log_bounds`` for the log at ``log_path``; only files that ``store`` doesn't know yet are read.

    If the files are the same as last time, nothing is stored.
    """
    known, now = store.read(TABLE, spark.createDataFrame([], SCHEMA).schema), list_files(spark, log_path)
    new = now.join(known, ["file", "modified"], "left_anti").select("path", "file", "modified").collect()
    gone = known.join(now, ["file", "modified"], "left_anti")
    if new or not gone.isEmpty():
        kept = known.join(now, ["file", "modified"], "left_semi")
        if new:
            log = spark.read.schema(LOG_SCHEMA).parquet(*[r["path"] for r in new])
            found = log.groupBy(_file_key(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.file_modification_time").alias("modified"), *TP).agg(
                F.min("offset").alias("earliest_offset"), (F.max("offset") + 1).alias("end_offset"))
            # A file without rows is known, too.
            files = spark.createDataFrame([(r["file"], r["modified"]) for r in new], "file string, modified timestamp")
            kept = kept.unionByName(files.join(found, ["file", "modified"], "full"))
        store.write(**{TABLE: kept})
    return store.read(TABLE).where(F.col("topic").isNotNull()).groupBy(*TP).agg(
        F.min("earliest_offset").alias("earliest_offset"), F.max("end_offset").alias("end_offset"))
