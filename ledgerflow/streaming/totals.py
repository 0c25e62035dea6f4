"""Hourly payment totals that follow the log.

Spark keeps the places of the payments already counted and the running totals
in its checkpointed state, both of which a restart takes up where the last
finished micro-batch left them. No watermark is set, so a payment counts in its
own hour however late it comes, and a repeated delivery never counts again; the
price is one state entry for each payment. Use the RocksDB state store
(``build_session`` does), which keeps that state on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.plans.payment_jobs import valid_payments
from ledgerflow.plans.state import StateStore
from ledgerflow.streaming.jobs import start_batches

TABLE = "payment_totals"
TOTALS_SCHEMA = "hour timestamp, currency string, payments bigint, amount double"


def hourly_totals(payments: DataFrame) -> DataFrame:
    """Payments and their sum by the UTC hour of the record and currency, each payment counted once; batch or stream."""
    hour = F.timestamp_micros(F.expr("unix_micros(timestamp) - pmod(unix_micros(timestamp), 3600000000)"))
    once = payments.select("partition", "offset", hour.alias("hour"), "currency", "amount").dropDuplicates(["partition", "offset"])
    return once.groupBy("hour", "currency").agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))


def read_totals(store: StateStore) -> DataFrame:
    return store.read(TABLE, store.spark.createDataFrame([], TOTALS_SCHEMA).schema)


def start_totals_stream(log_stream: DataFrame, store: StateStore, checkpoint: str, *, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Keep the store's totals current: a micro-batch brings the new totals of the hours that it touched.

    A micro-batch that is repeated after a stop brings the same totals again.
    """
    def each(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        if not changed.isEmpty():
            new = changed.select(F.col("hour").alias("new_hour"), F.col("currency").alias("new_currency"))
            same = F.col("hour").eqNullSafe(F.col("new_hour")) & (F.col("currency") == F.col("new_currency"))
            store.write(**{TABLE: read_totals(store).join(new, same, "left_anti").unionByName(changed)})
        changed.unpersist()

    return start_batches(hourly_totals(valid_payments(log_stream)), each, checkpoint, available_now, processing_time, mode="update")
