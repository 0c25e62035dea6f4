"""Streaming jobs run over a folder's log file until it is consumed, then restarted once on the same checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import changelog_jobs, ingest
from ledgerflow.plans.inputs import Inputs
from ledgerflow.plans.state import StateStore
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import stream_log
from ledgerflow.streaming.jobs import start_changelog_stream, start_ingest_stream
from ledgerflow.streaming.totals import read_totals, start_totals_stream

STREAM_GROUP = "analytics-new"


def _run_twice(start) -> None:
    """Run a stream until its input is consumed, then once more on the same checkpoint."""
    for _ in range(2):
        q = start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream analytics-new's topics into an output table once per record; the table after a restart."""
    t = Inputs(spark, base_dir)
    root = new_run_dir(spark, "ingest-stream")
    store = StateStore(spark, f"{root}/state")
    out = f"{root}/out"
    _run_twice(lambda: start_ingest_stream(spark, stream_log(spark, base_dir), t.subscriptions, STREAM_GROUP,
                                           out, store, f"{root}/checkpoint"))
    return ingest.read_output(spark, out)


def merge_changelog_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the compacted topics into the keyed table; its live keys after a restart."""
    t = Inputs(spark, base_dir)
    root = new_run_dir(spark, "changelog-stream")
    store = StateStore(spark, f"{root}/state")
    _run_twice(lambda: start_changelog_stream(spark, stream_log(spark, base_dir), t.topics, store,
                                              f"{root}/checkpoint"))
    return changelog_jobs.read_changelog(store)


def payment_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the payments into hourly totals by currency; the totals after a restart."""
    root = new_run_dir(spark, "payment-totals")
    store = StateStore(spark, f"{root}/state")
    _run_twice(lambda: start_totals_stream(stream_log(spark, base_dir), store, f"{root}/checkpoint"))
    return read_totals(store)
