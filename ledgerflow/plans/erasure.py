"""Erase customers who had themselves deleted from stored records, and keep replays from bringing them back.

Parquet files are not changed in place. An erasure writes the remaining records
as a new output table, to which ingestion then points; the old folder is left
for its owner to remove. Beside the records, the new table remembers where the
erased ones lay in the log, and the sink of the ingestion treats these places as
stored. A customer who comes back later has new places, so new records are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.text import decode_utf8
from ledgerflow.operators.changelog import latest_per_key
from ledgerflow.operators.log import distinct_records
from ledgerflow.plans import ingest
from ledgerflow.schemas import COORD, GCOORD
from ledgerflow.session import materialize
from ledgerflow.sources.tables import path_exists

#: What a byte that is not UTF-8 turns into when a key is stored as text.
REPLACED = "�"


def deleted_keys(profiles: DataFrame) -> DataFrame:
    """Keys (bytes) whose latest profile is a tombstone in every partition that holds them."""
    latest = latest_per_key(profiles.where("key is not null"))
    return latest.groupBy("key").agg(F.min(F.col("value").isNull()).alias("gone")).where("gone").select("key")


def records_of(stored: DataFrame, keys: DataFrame, log: DataFrame) -> DataFrame:
    """Places and owners of the stored records that belong to ``keys``: (group_id, topic, partition, offset, owner).

    Keys stored as bytes are compared as they are. Different keys can give the
    same text once their invalid bytes are replaced, so where a text holds a
    replaced byte, the record's key in the log decides.
    """
    if isinstance(stored.schema["key"].dataType, T.BinaryType):
        return stored.select(*GCOORD, F.col("key").alias("owner")).join(keys.select(F.col("key").alias("owner")), "owner").select(*GCOORD, "owner")
    named = stored.select(*GCOORD, "key").join(keys.select(decode_utf8("key").alias("key"), F.col("key").alias("owner")), "key")
    unsure = F.col("key").contains(REPLACED)
    true_keys = distinct_records(log.where(decode_utf8("key").contains(REPLACED)), "key").withColumnRenamed("key", "owner")
    return named.where(~unsure).select(*GCOORD, "owner").unionByName(named.where(unsure).join(true_keys, [*COORD, "owner"]).select(*GCOORD, "owner"))


def erase(out_path: str, new_path: str, keys: DataFrame, log: DataFrame) -> DataFrame:
    """Write the output table at ``out_path`` to ``new_path`` without the records of ``keys``; the receipt.

    The receipt has one row for each key: how many records were erased, and from
    how many topics. ``new_path`` must not exist yet.
    """
    spark = keys.sparkSession
    stored = spark.read.parquet(out_path)
    erased = materialize(records_of(stored, keys, log))
    # Only places are kept, no keys, together with those of earlier erasures.
    places, earlier = erased.select(*GCOORD), ingest.erased_path(out_path)
    if path_exists(spark, earlier):
        places = places.unionByName(spark.read.parquet(earlier))
    places.write.mode("errorifexists").parquet(ingest.erased_path(new_path))
    left = stored.join(erased.select(*GCOORD), GCOORD, "left_anti")
    left.write.mode("errorifexists").partitionBy(ingest.FOLDER).parquet(new_path)
    counts = erased.groupBy(F.col("owner").alias("key")).agg(F.count("*").alias("records"), F.count_distinct("topic").alias("topics"))
    return keys.join(counts, "key", "left").select("key", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "topics")])
