"""Table readers.

Tables are parquet datasets named ``<name>.parquet`` inside a base folder.
The log can also come from a Kafka batch read (``read_kafka_envelope``), which
yields the same columns when the Kafka connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import LOG_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_log(spark: SparkSession, base_dir: str, name: str = "log_records") -> DataFrame:
    """Read the log with its declared schema (no inference, columns in declared order)."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(base_dir, name))


def _shape(dt):
    """Type with nullability removed, for comparing a file schema to a declared one."""
    from pyspark.sql import types as T
    if isinstance(dt, T.StructType):
        return tuple((f.name, _shape(f.dataType)) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return ("array", _shape(dt.elementType))
    if isinstance(dt, T.MapType):
        return ("map", _shape(dt.keyType), _shape(dt.valueType))
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dt.simpleString()


def read_log_checked(spark: SparkSession, path: str) -> DataFrame:
    """Read log files at ``path`` and fail unless their schema is the declared one."""
    found = spark.read.parquet(path).schema
    if _shape(found) != _shape(LOG_SCHEMA):
        raise ValueError(f"log schema mismatch: expected {LOG_SCHEMA.simpleString()}, found {found.simpleString()}")
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def stream_log(spark: SparkSession, base_dir: str, name: str = "log_records",
               max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = 16 << 30) -> DataFrame:
    """Stream the log's files from the first one, with the declared schema.

    A micro-batch takes files up to the given number and size, one at least.
    A file stream source needs a folder or a glob, so a single file is matched
    through a one-character class in its name.
    """
    path = table_path(base_dir, name)
    head, last = path[:-1], path[-1]
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(f"{head}[{last}]")


def widest_intervals(rows) -> tuple[dict, dict]:
    """Smallest start and largest end offset of each partition, as ``{topic: {partition: offset}}``."""
    start, end = {}, {}
    for r in rows:
        first, last, p = start.setdefault(r.topic, {}), end.setdefault(r.topic, {}), str(r.partition)
        first[p] = min(first.get(p, r.from_offset), r.from_offset)
        last[p] = max(last.get(p, r.until_offset), r.until_offset)
    return start, end


def read_kafka_envelope(spark: SparkSession, bootstrap_servers: str, envelope: DataFrame) -> DataFrame:
    """Batch-read each partition's envelope ``[earliest_from, latest_until)`` from Kafka.

    ``envelope`` is small (a row per topic, partition and group at most) and is collected to
    build the connector's ``startingOffsets``/``endingOffsets`` options. The
    result has the log's columns; ``range_scan`` then cuts it into ranges.
    Needs the ``spark-sql-kafka`` connector on the classpath.
    """
    import json
    rows = envelope.select("topic", "partition", "from_offset", "until_offset").collect()
    start, end = widest_intervals(rows)
    assign = {t: [int(p) for p in ps] for t, ps in start.items()}
    df = (spark.read.format("kafka")
          .option("kafka.bootstrap.servers", bootstrap_servers)
          .option("assign", json.dumps(assign))
          .option("startingOffsets", json.dumps(start))
          .option("endingOffsets", json.dumps(end))
          .option("includeHeaders", "true")
          .load())
    return df.select("topic", "partition", "offset", "key", "value",
                     "timestamp", F.col("timestampType").alias("timestamp_type"), "headers")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
