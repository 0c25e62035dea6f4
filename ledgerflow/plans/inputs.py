"""The tables a job reads, loaded lazily from one base folder.

Every table is a parquet dataset ``<base_dir>/<name>.parquet``. The log is read
with its declared schema; the other tables as stored. ``bounds`` is derived
from the log in one aggregate over the offset column only, so the scan reads
three columns however wide the records are.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import log as logops
from ledgerflow.sources.tables import read_log, read_table


class Inputs:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def log(self) -> DataFrame:
        return read_log(self.spark, self.base_dir)

    @cached_property
    def bounds(self) -> DataFrame:
        return logops.log_bounds(self.log)

    @cached_property
    def topics(self) -> DataFrame:
        return self.table("topics")

    @cached_property
    def groups(self) -> DataFrame:
        return self.table("consumer_groups")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @cached_property
    def offsets(self) -> DataFrame:
        return self.table("consumer_offsets")

    @cached_property
    def commits(self) -> DataFrame:
        return self.table("offset_commits")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table("offset_ledger")
