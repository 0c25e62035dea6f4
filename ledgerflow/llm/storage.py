"""Intermediate tables that survive the loss of executors."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from ledgerflow.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and return the table read back.

    Later steps then start from files that every executor sees, rather than
    repeating the work. The files stay until the folder is cleared. Shuffle
    files of the steps behind it are no longer needed; Spark deletes them once
    the driver's garbage is collected, so that is asked for here.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    del df
    gc.collect()
    spark._jvm.System.gc()
    return out
