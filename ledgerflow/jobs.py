"""Catalogue of the jobs a folder of tables supports, by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import (changelog_jobs, ingest_jobs, landing, ledger_reports, load_jobs, log_reports, migration,
                              offset_reports, payment_jobs, stream_jobs)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (log_reports, offset_reports, ledger_reports, ingest_jobs, load_jobs, changelog_jobs, payment_jobs,
            stream_jobs, landing, migration)


def catalogue() -> dict[str, Job]:
    """Every public function of the plan modules taking exactly ``(spark, base_dir)``."""
    out: dict[str, Job] = {}
    for m in _MODULES:
        for name in dir(m):
            f = getattr(m, name)
            if (name.startswith("_") or not inspect.isfunction(f)
                    or f.__module__ != m.__name__):
                continue
            if list(inspect.signature(f).parameters) == ["spark", "base_dir"]:
                out[name] = f
    return out
