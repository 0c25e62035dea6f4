"""Session settings and the shared working folder for state and output tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ledgerflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC session time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors for state versions and written tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). Only a
    local session without one gets a fresh temporary folder; a cluster session
    without one is an error, since a machine-local folder would not survive the
    loss of the machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for state and output tables")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a frame reading it back.

    Used for small results that several steps reuse (such as partition bounds),
    so each step reads the stored copy instead of recomputing it from the log.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
