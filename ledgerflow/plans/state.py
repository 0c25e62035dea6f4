"""Versioned consumer state on plain parquet: offsets, ledger and keyed tables.

Parquet has no in-place update, and overwriting a path while a plan still
reads it destroys the data. So every change writes a new version folder
``<root>/v<N>/`` holding the changed tables, and marks it committed with an
empty ``_COMMITTED`` file only after all of its tables are written. Readers
take, for each table, the newest committed version that holds it. A job that
dies half way leaves an uncommitted folder that no reader sees; the next write
takes a higher number. Reading a version back also cuts the plan's lineage.

A ledger changes with every ingested batch, but need not be written each time.
Its rows carry the number of the batch that they are planned for, and an empty
file beside the table says that a batch is claimed or finished. ``ledger`` and
``offsets`` fold these marks into what they return: a claimed batch is in
flight, a finished one is gone and has moved the offsets. The next version
that holds a ledger starts without marks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.offsets import commit_offsets
from ledgerflow.schemas import IN_FLIGHT, LEDGER_COLUMNS, LEDGER_SCHEMA, OFFSETS_SCHEMA, PENDING, RK
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import list_children, path_exists

MARKER = "_COMMITTED"
CLAIMED = "claimed-"
FINISHED = "finished-"

#: The stored ledger: rows without a batch number wait for the next plan.
PLANNED_SCHEMA = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("batch", T.IntegerType(), True)])
EMPTY_SCHEMAS = {"offsets": OFFSETS_SCHEMA, "ledger": PLANNED_SCHEMA}


def _version_number(name: str) -> int | None:
    if name.startswith("v") and name[1:].isdigit():
        return int(name[1:])
    return None


class StateStore:
    """A folder of state versions for one ingestion job (one or many groups)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StateStore":
        """A store in a new folder under the session's shared root."""
        return cls(spark, new_run_dir(spark, name))

    def _all_versions(self) -> list[int]:
        nums = (_version_number(n) for n in list_children(self.spark, self.root))
        return sorted(n for n in nums if n is not None)

    def _folder(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def committed_versions(self) -> list[int]:
        return [n for n in self._all_versions() if path_exists(self.spark, f"{self._folder(n)}/{MARKER}")]

    def latest(self, name: str) -> int | None:
        """The newest committed version holding table ``name``.

        Versions are checked newest first, so a read costs a few file-system
        lookups however many versions the store holds.
        """
        for n in reversed(self._all_versions()):
            if path_exists(self.spark, f"{self._folder(n)}/{MARKER}") and path_exists(self.spark, f"{self._folder(n)}/{name}"):
                return n
        return None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The newest committed copy of ``name`` as written; an empty frame of ``schema`` if there is none."""
        n = self.latest(name)
        schema = schema or EMPTY_SCHEMAS.get(name)
        if n is None:
            if schema is None:
                raise FileNotFoundError(f"no committed table {name!r} under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self._folder(n)}/{name}")

    def part_paths(self, name: str, column: str) -> dict[str, str]:
        """For each value of the column that divides table ``name``, the newest committed folder holding it."""
        found: dict[str, str] = {}
        for n in self.committed_versions():
            for folder in list_children(self.spark, f"{self._folder(n)}/{name}"):
                if folder.startswith(f"{column}="):
                    found[folder[len(column) + 1:]] = f"{self._folder(n)}/{name}/{folder}"
        return found

    def write(self, partition_by: dict[str, str] | None = None, **tables: DataFrame) -> int:
        """Write the given tables as one new committed version and return its number.

        ``partition_by`` names a column that divides a table into folders; such
        a version may hold only the parts that changed (``part_paths``).
        """
        existing = self._all_versions()
        n = (existing[-1] + 1) if existing else 1
        for name, df in tables.items():
            writer = df.write.mode("errorifexists")
            if name in (partition_by or {}):
                writer = writer.partitionBy(partition_by[name])
            writer.parquet(f"{self._folder(n)}/{name}")
        self._touch(f"{self._folder(n)}/{MARKER}")
        return n

    def marks(self) -> tuple[int, int]:
        """The last finished and the last claimed batch of the newest ledger, 0 for none."""
        n = self.latest("ledger")
        names = [] if n is None else list_children(self.spark, self._folder(n))
        last = lambda mark: max((int(f[len(mark):]) for f in names if f.startswith(mark)), default=0)
        return last(FINISHED), last(CLAIMED)

    def claim(self, batch: int) -> None:
        """Mark the planned batches up to this one as being read. Claiming them again changes nothing."""
        self._touch(f"{self._folder(self.latest('ledger'))}/{CLAIMED}{batch:08d}")

    def finish(self, batch: int) -> None:
        """In one step, mark the batches up to this one as done, commit their offsets and remove their ranges."""
        self._touch(f"{self._folder(self.latest('ledger'))}/{FINISHED}{batch:08d}")

    def planned(self, first: int, last: int) -> DataFrame:
        """The range keys of the planned batches ``first`` to ``last``; only their row groups are read."""
        rows = self.read("ledger").where(F.col("batch").between(first, last) & (F.col("status") == PENDING))
        return rows.select(*RK).distinct()

    def planned_offsets(self, first: int) -> list[int]:
        """How many offsets each planned batch spans, from batch ``first`` on."""
        rows = self.read("ledger").where((F.col("batch") >= first) & (F.col("status") == PENDING))
        span = F.greatest(F.col("until_offset") - F.col("from_offset"), F.lit(0))
        return [r["n"] for r in rows.groupBy("batch").agg(F.sum(span).alias("n")).orderBy("batch").collect()]

    def ledger(self) -> DataFrame:
        """The ledger as it stands, marks applied."""
        finished, claimed = self.marks()
        rows = self.read("ledger").where(F.col("batch").isNull() | (F.col("batch") > finished))
        in_flight = (F.col("batch") <= claimed) & (F.col("status") == PENDING)
        return rows.withColumn("status", F.when(in_flight, F.lit(IN_FLIGHT)).otherwise(F.col("status"))).select(*LEDGER_COLUMNS)

    def offsets(self) -> DataFrame:
        """The offsets as they stand, moved by the finished batches unless they were written after the ledger."""
        offsets, finished = self.read("offsets"), self.marks()[0]
        if not finished or self.latest("offsets") > self.latest("ledger"):
            return offsets
        return commit_offsets(offsets, self.read("ledger").where((F.col("batch") <= finished) & (F.col("status") == PENDING)))

    def _touch(self, path: str) -> None:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        fs.create(p, True).close()
