"""Move a log with its groups' offsets and open ranges to a cluster that numbers records afresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.renumber import moved_ledger, new_positions, renumbered_log
from ledgerflow.plans.inputs import Inputs
from ledgerflow.schemas import GTP
from ledgerflow.session import materialize, new_run_dir
from ledgerflow.sources.tables import table_path


def migrate(t: Inputs, target: str) -> DataFrame:
    """Write the tables ``log_records``, ``consumer_offsets`` and ``offset_ledger`` of the new cluster to ``target``.

    Returns one row for each stored offset: the old and the new one, and the
    records that the group has still to read, which are the same ones as before.
    A group ahead of the log starts at its new end.
    """
    where = materialize(new_positions(t.log, t.offsets.withColumnRenamed("committed_offset", "old_offset")))
    tables = {"log_records": renumbered_log(t.log),
              "consumer_offsets": where.withColumn("committed_offset", F.col("new_offset")).select(*t.offsets.columns),
              "offset_ledger": moved_ledger(t.ledger, t.log)}
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(table_path(target, name))
    return where.select(*GTP, "old_offset", "new_offset", "unread")


def migrate_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every group's place in the renumbered log, whose tables are written to a new folder."""
    return migrate(Inputs(spark, base_dir), new_run_dir(spark, "migrated"))
