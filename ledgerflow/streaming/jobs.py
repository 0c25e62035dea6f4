"""Streaming ingestion and changelog merge with ``foreachBatch``.

Spark's checkpoint is the authority on stream progress. Each micro-batch is
written with the idempotent sink, so a batch replayed after a stop adds
nothing, and the group's offsets are then reported in the state store as the
largest written offset + 1 per partition (a maximum, so replays do not move
them back). The batch is persisted while it is used twice and released after.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators import changelog as cl
from ledgerflow.operators import offsets as offs
from ledgerflow.operators.log import decode_records, offset_envelope_filter
from ledgerflow.plans import changelog_jobs, ingest
from ledgerflow.plans.state import StateStore
from ledgerflow.schemas import COORD


def start_batches(df: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool,
                  processing_time: str | None, mode: str = "append") -> StreamingQuery:
    """Start a stream that hands its micro-batches to ``each``, until its input ends or at intervals."""
    w = df.writeStream.outputMode(mode).foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def start_ingest_stream(spark: SparkSession, log_stream: DataFrame, subscriptions: DataFrame, group_id: str,
                        out_path: str, store: StateStore, checkpoint: str, *,
                        transform: Callable[[DataFrame], DataFrame] | None = None,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Ingest the group's subscribed topics from ``log_stream`` into ``out_path``, once per record.

    No size gate applies: every record that arrives is written.
    """
    topics = subscriptions.where(F.col("group_id") == F.lit(group_id)).select("topic").distinct()
    stream = log_stream.select(*COORD, "key", "value").join(topics, "topic", "left_semi")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            recs = decode_records(batch).withColumn("group_id", F.lit(group_id)).select(
                "group_id", *COORD, "key", "value").distinct()
            out = transform(recs) if transform is not None else recs
            # One row per partition in the batch: its offset envelope, which bounds the stored
            # rows the sink reads, and its progress, reported as the largest offset + 1.
            env = [r.asDict() for r in batch.groupBy("topic", "partition").agg(
                F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")).collect()]
            if not env:
                return
            ingest.write_once(spark, out, out_path, groups=[group_id], prune=offset_envelope_filter(env))
            progress = spark.createDataFrame([(group_id, r["topic"], r["partition"], r["until_offset"]) for r in env],
                                             "group_id string, topic string, partition int, until_offset bigint")
            store.write(offsets=offs.commit_offsets(store.offsets(), progress))
        finally:
            batch.unpersist()

    return start_batches(stream, each, checkpoint, available_now, processing_time)


def start_changelog_stream(spark: SparkSession, log_stream: DataFrame, topics: DataFrame, store: StateStore,
                           checkpoint: str, *, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Merge the compacted topics' records into the store's keyed table, one version per micro-batch."""
    stream = cl.compacted_records(log_stream, topics)

    def each(batch: DataFrame, batch_id: int) -> None:
        changelog_jobs.merge_into(store, cl.latest_per_key(batch))

    return start_batches(stream, each, checkpoint, available_now, processing_time)
