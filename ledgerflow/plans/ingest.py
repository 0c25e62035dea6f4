"""Once-only ingestion: an idempotent sink, and a service that works through the ledger in batches.

``Ingestion`` repeats two steps. A plan repairs groups that were stopped with
ranges in flight, refills groups without pending ranges from their resolved
start offsets, and numbers the next batches of every group. It is stored as one
state version. Each batch is then claimed, read, decoded, transformed, appended
once and finished. Claiming and finishing add an empty file each, however large
the ledger is, and finishing completes the ranges, commits their offsets and
removes them in one step. Batches that follow each other share these steps up
to a fixed number of offsets, so that the number of Spark jobs depends on how
much there is to read, not on how finely it is cut.

A stop at any point needs no cleaning up. The next start finds a claimed batch
and runs it again, and the sink drops what the first attempt already stored.

Of the log's size, nothing reaches the driver but one row per partition and
range size of a batch: the offset interval that it reads. It becomes a literal
filter by which parquet statistics can skip row groups.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import ledger as led
from ledgerflow.operators import offsets as offs
from ledgerflow.operators.log import decode_records, offset_envelope_filter, range_join, size_class
from ledgerflow.plans.state import StateStore
from ledgerflow.schemas import COORD, DECODED_SCHEMA, GCOORD, GTP, IN_FLIGHT, PENDING, RK, TP
from ledgerflow.session import materialize
from ledgerflow.sources.tables import path_exists

Transform = Callable[[DataFrame], DataFrame]

#: Column that names a group's folder in the output table.
FOLDER = "group_folder"
#: Batches of each group that one plan numbers. Groups that run out of ranges are refilled by the next plan.
PLANNED_BATCHES = 10_000
#: Offsets that batches written together span in all; a batch that spans more is written alone.
OFFSETS_PER_WRITE = 50_000_000


def _existing_output(spark: SparkSession, out_path: str, schema) -> DataFrame | None:
    if not path_exists(spark, out_path):
        return None
    return spark.read.schema(schema).parquet(out_path)


def erased_path(out_path: str) -> str:
    """Where the places of records that were erased from an output table are kept, so that no replay stores them again."""
    return f"{out_path.rstrip('/')}-erased"


def only_new(spark: SparkSession, records: DataFrame, out_path: str, *,
             prune: F.Column | None = None, groups: list[str] | None = None) -> DataFrame:
    """The rows of ``records`` whose (group_id, topic, partition, offset) the table lacks, one for each.

    Records that were erased from the table don't come back.

    ``prune`` is an optional literal filter on topic, partition and offset that
    bounds which stored rows are read. The table has a folder for each group;
    ``groups`` names those of the records when the caller knows them, so that no
    other folder is read.
    """
    # Copies are rare. Looking for them before the shuffle, too, would sort all payloads twice.
    once = records.repartition(*GCOORD).dropDuplicates(GCOORD)
    places = records.select(*GCOORD).schema
    erased = _existing_output(spark, erased_path(out_path), places)
    if erased is not None:
        once = once.join(erased if prune is None else erased.where(prune), GCOORD, "left_anti")
    stored = _existing_output(spark, out_path, places)
    if stored is None:
        return once
    if groups is not None:
        stored = stored.where(F.col(FOLDER).isin([f"g-{g}" for g in groups]))
    if prune is not None:
        stored = stored.where(prune)
    return once.join(stored.select(*GCOORD), GCOORD, "left_anti")


def append(records: DataFrame, out_path: str) -> None:
    """Add rows to the output table, each to the folder of its group."""
    # A folder named by the bare group would turn an empty name into null.
    folder = F.concat(F.lit("g-"), "group_id")
    records.withColumn(FOLDER, folder).write.mode("append").partitionBy(FOLDER).parquet(out_path)


def write_once(spark: SparkSession, batch: DataFrame, out_path: str, *,
               prune: F.Column | None = None, groups: list[str] | None = None) -> None:
    """Append the rows of ``batch`` whose (group_id, topic, partition, offset) the table lacks.

    Rows repeated within the batch are stored once. A write that stops half way
    and is run again stores each record once, since the rerun skips what the
    first attempt committed. The options are those of ``only_new``.
    """
    append(only_new(spark, batch, out_path, prune=prune, groups=groups), out_path)


def read_output(spark: SparkSession, out_path: str, schema=DECODED_SCHEMA) -> DataFrame:
    """The output table, columns in the order of ``schema``; empty if nothing was written."""
    ex = _existing_output(spark, out_path, schema)
    if ex is None:
        return spark.createDataFrame([], schema)
    return ex.select(*schema.fieldNames())


def idle_starts(subscriptions: DataFrame, offsets: DataFrame, ledger: DataFrame, bounds: DataFrame) -> DataFrame:
    """Where the subscribed groups without a pending range resume, per partition."""
    idle = led.groups_without_pending(ledger, subscriptions)
    return offs.current_offsets(subscriptions.join(idle, "group_id", "left_semi"), offsets, bounds, "partition_earliest")


@dataclass
class Batch:
    ranges: DataFrame       # the range keys of a processed batch, or of several in a row
    hits: DataFrame         # the log records inside them, one row per range and delivery
    batches: int = 1        # how many planned batches these are

    def counts(self) -> DataFrame:
        """One row per range of the batch with the number of records found in it."""
        found = self.hits.groupBy(F.col("_lf_g").alias("group_id"), *TP, "from_offset", "until_offset").agg(
            F.count_distinct("offset").alias("records"))
        return self.ranges.join(found, RK, "left").select(*RK, F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))


class Ingestion:
    """Ingests one log for many groups into one output table, on the state of one store.

    ``groups`` limits it to some subscribed groups. ``transform`` maps decoded
    records (group_id, topic, partition, offset, key, value) to the rows to
    store; it must keep the first four columns and give at most one row per
    record. One writer per store is assumed. The log's ``bounds`` are read once.
    """

    def __init__(self, spark: SparkSession, log: DataFrame, bounds: DataFrame, subscriptions: DataFrame,
                 store: StateStore, out_path: str, *, groups: list[str] | None = None, transform: Transform | None = None,
                 min_size: int = led.DEFAULT_MIN_SIZE, max_size: int = led.DEFAULT_MAX_SIZE, limit: int = led.DEFAULT_LIMIT):
        self.spark, self.log, self.bounds, self.store, self.out_path = spark, log, materialize(bounds), store, out_path
        self.groups, self.transform = groups, transform
        self.min_size, self.max_size, self.limit = min_size, max_size, limit
        subs = subscriptions.select("group_id", "topic").distinct()
        self.subscriptions = subs if groups is None else subs.where(F.col("group_id").isin(groups))

    def repair(self) -> None:
        """Start-up repair of the whole ledger, of all groups; stored only if it changes a row."""
        ledger = self.store.ledger()
        lost = ledger.join(self.bounds, TP, "left").where(
            (F.col("status") == IN_FLIGHT) | (F.least("from_offset", F.col("until_offset") - 1) < F.col("earliest_offset")))
        if not lost.isEmpty():
            self.store.write(offsets=self.store.offsets(), ledger=led.recover_ledger(ledger, self.bounds))

    def plan(self, batches: int = PLANNED_BATCHES) -> bool:
        """Repair stopped groups, refill idle ones and number the next batches; False if there was nothing to do."""
        offsets, ledger = self.store.offsets(), self.store.ledger()
        groups = self.subscriptions.select("group_id").distinct()
        stopped = ledger.where(F.col("status") == IN_FLIGHT).join(groups, "group_id", "left_semi")
        ready = led.ready_ledger(ledger, groups, self.bounds).persist()
        starts = idle_starts(self.subscriptions, offsets, ready, self.bounds).persist()
        filled = led.append_ranges(ready, led.split_backlog(starts, self.bounds, self.min_size, self.max_size)).persist()
        moved = starts.join(offsets, [*GTP, "committed_offset"], "left_anti")
        pending = filled.where(F.col("status") == PENDING).join(groups, "group_id", "left_semi")
        work = not all(df.select("group_id").isEmpty() for df in (pending, moved, stopped))
        if work:
            self.store.write(offsets=offs.upsert_offsets(offsets, starts),
                             ledger=led.plan_batches(filled, groups, self.limit, batches).sortWithinPartitions("batch"))
        for df in (ready, starts, filled):
            df.unpersist()
        return work

    def step(self, offsets: int = 0) -> Batch | None:
        """Process the next planned batch of all groups; None if the plan has no further one.

        The batches after it join in as long as all together span up to
        ``offsets`` offsets. A stop before the end leaves all of them claimed.
        """
        first = last = self.store.marks()[0] + 1
        if offsets:
            spans = self.store.planned_offsets(first)
            last += max(sum(n <= offsets for n in accumulate(spans)), 1) - 1
        ranges = self.store.planned(first, last)
        size = ranges.groupBy(*TP, F.when(F.col("from_offset") < F.col("until_offset"), size_class()).alias("size")).agg(
            F.count("*").alias("n"), F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset")).collect()
        if not size:
            return None
        self.store.claim(last)
        sizes, filled = Counter(), [r.asDict() for r in size if r["size"] is not None]
        for r in filled:
            sizes[r["size"]] += r["n"]
        envelope = offset_envelope_filter(filled)
        hits = range_join(self.log.select(*COORD, "key", "value").where(envelope), ranges.withColumnRenamed("group_id", "_lf_g"), sizes=sizes)
        records = hits.select(F.col("_lf_g").alias("group_id"), *COORD, "key", "value")
        records = decode_records(only_new(self.spark, records, self.out_path, prune=envelope, groups=self.groups))
        append(self.transform(records) if self.transform else records, self.out_path)
        self.store.finish(last)
        return Batch(ranges, hits, last - first + 1)

    def run(self) -> int:
        """Work until no group has a pending range and a refill adds none; returns the number of batches."""
        done = 0
        while True:
            while batch := self.step(OFFSETS_PER_WRITE):
                done += batch.batches
            if not self.plan():
                return done


def ingest_next(spark: SparkSession, log: DataFrame, bounds: DataFrame, subscriptions: DataFrame,
                store: StateStore, out_path: str, **options) -> Batch | None:
    """Plan and process one batch; one that an earlier run claimed but did not finish is processed as it was.

    The options are those of ``Ingestion``. None if no group has work.
    """
    job = Ingestion(spark, log, bounds, subscriptions, store, out_path, **options)
    finished, claimed = store.marks()
    if claimed <= finished:
        job.plan(1)
    return job.step()


def resume(spark: SparkSession, log: DataFrame, bounds: DataFrame, subscriptions: DataFrame, offsets: DataFrame,
           ledger: DataFrame, store: StateStore, out_path: str, **options) -> int:
    """Run the whole service: repair the ledger, then ingest until no group has work; returns the number of batches.

    An empty store starts from ``offsets`` and ``ledger``; any other one goes on
    from its own state, wherever the last run stopped. With nothing to do,
    nothing is stored. The options are those of ``Ingestion``.
    """
    if store.latest("ledger") is None:
        store.write(offsets=offs.stored_offsets(offsets), ledger=led.ledger_rows(ledger))
    job = Ingestion(spark, log, bounds, subscriptions, store, out_path, **options)
    job.repair()
    return job.run()
