"""Streaming ingestion and the changelog merge against brute-force answers; restarts change nothing."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import distinct_log, read, rows, sorted_rows, utf8
from ledgerflow.operators import changelog as cl
from ledgerflow.plans import changelog_jobs, stream_jobs
from ledgerflow.plans.inputs import Inputs
from ledgerflow.plans.state import StateStore
from ledgerflow.session import new_run_dir


def expected_changelog(folder):
    compact = {r["topic"] for r in read(folder, "topics") if r["cleanup_policy"] == "compact"}
    best = {}
    for (t, p, o), r in distinct_log(folder).items():
        if t not in compact or r["key"] is None:
            continue
        k = (t, p, bytes(r["key"]))
        if k not in best or best[k]["offset"] < o:
            best[k] = r
    return sorted_rows((t, p, k, r["offset"], utf8(r["value"]), r["timestamp"])
                       for (t, p, k), r in best.items() if r["value"] is not None)


def test_merge_changelog(spark, tables):
    assert rows(changelog_jobs.merge_changelog(spark, tables)) == expected_changelog(tables)


def test_merge_in_increments_and_replay(spark, data_root):
    folder = f"{data_root}/odd"
    t = Inputs(spark, folder)
    recs = cl.compacted_records(t.log, t.topics)
    store = StateStore.fresh(spark, "test-changelog")
    # Increments in offset order per partition: each partition's offsets split into thirds by rank.
    ranked = recs.withColumn("_third", F.ntile(3).over(Window.partitionBy("topic", "partition").orderBy("offset")))
    for i in (1, 2, 3):
        changelog_jobs.merge_into(store, ranked.where(F.col("_third") == i).drop("_third"))
    changelog_jobs.merge_into(store, ranked.where(F.col("_third") == 1).drop("_third"))
    assert rows(changelog_jobs.read_changelog(store)) == expected_changelog(folder)


def test_merge_changelog_stream(spark, data_root):
    folder = f"{data_root}/odd"
    assert rows(stream_jobs.merge_changelog_stream(spark, folder)) == expected_changelog(folder)


def test_ingest_stream(spark, data_root):
    folder = f"{data_root}/odd"
    topics = {r["topic"] for r in read(folder, "subscriptions") if r["group_id"] == "analytics-new"}
    want = sorted_rows(("analytics-new", t, p, o, utf8(r["key"]), utf8(r["value"]))
                       for (t, p, o), r in distinct_log(folder).items() if t in topics)
    assert rows(stream_jobs.ingest_stream(spark, folder)) == want


def test_ingest_stream_reports_offsets_and_restarts(spark, data_root):
    from ledgerflow.sources.tables import stream_log
    from ledgerflow.streaming.jobs import start_ingest_stream
    from ledgerflow.plans import ingest
    folder = f"{data_root}/odd"
    t = Inputs(spark, folder)
    root = new_run_dir(spark, "test-stream")
    store = StateStore(spark, f"{root}/state")
    q = start_ingest_stream(spark, stream_log(spark, folder), t.subscriptions, "analytics-new",
                            f"{root}/out", store, f"{root}/ckpt")
    q.awaitTermination()
    first = rows(ingest.read_output(spark, f"{root}/out"))
    versions = store.committed_versions()
    q = start_ingest_stream(spark, stream_log(spark, folder), t.subscriptions, "analytics-new",
                            f"{root}/out", store, f"{root}/ckpt")
    q.awaitTermination()
    assert rows(ingest.read_output(spark, f"{root}/out")) == first
    assert store.committed_versions() == versions
    top = {}
    for r in first:
        top[(r[1], r[2])] = max(top.get((r[1], r[2]), -1), r[3] + 1)
    got = {(r.topic, r.partition): r.committed_offset for r in store.offsets().collect()}
    assert got == top


def test_ingest_stream_survives_a_stop_after_the_write(spark, data_root, monkeypatch):
    """A micro-batch that stops after its write but before its offsets are stored is replayed once."""
    from ledgerflow.plans import ingest
    from ledgerflow.schemas import LOG_SCHEMA
    from ledgerflow.streaming import jobs
    folder = f"{data_root}/odd"
    t = Inputs(spark, folder)
    root = new_run_dir(spark, "test-stream-crash")
    # The log split into several files by offset, so the stream runs several micro-batches.
    t.log.repartitionByRange(4, "offset").write.parquet(f"{root}/log")
    source = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/log")
    store = StateStore(spark, f"{root}/state")
    real = ingest.write_once
    calls = {"n": 0}

    def stop_on_second(*args, **kwargs):
        real(*args, **kwargs)
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped after the write")

    monkeypatch.setattr(jobs.ingest, "write_once", stop_on_second)
    q = jobs.start_ingest_stream(spark, source, t.subscriptions, "analytics-new", f"{root}/out", store,
                                 f"{root}/ckpt")
    with pytest.raises(Exception):
        q.awaitTermination()
    monkeypatch.setattr(jobs.ingest, "write_once", real)
    q = jobs.start_ingest_stream(spark, source, t.subscriptions, "analytics-new", f"{root}/out", store,
                                 f"{root}/ckpt")
    q.awaitTermination()
    topics = {r["topic"] for r in read(folder, "subscriptions") if r["group_id"] == "analytics-new"}
    want = sorted_rows(("analytics-new", tp, p, o, utf8(r["key"]), utf8(r["value"]))
                       for (tp, p, o), r in distinct_log(folder).items() if tp in topics)
    assert rows(ingest.read_output(spark, f"{root}/out")) == want
    top = {}
    for r in want:
        top[(r[1], r[2])] = max(top.get((r[1], r[2]), -1), r[3] + 1)
    assert {(r.topic, r.partition): r.committed_offset for r in store.offsets().collect()} == top


def test_changelog_stream_survives_a_stop_after_the_merge(spark, data_root, monkeypatch):
    """A micro-batch merged but not recorded as done is merged again on restart, changing nothing."""
    from ledgerflow.schemas import LOG_SCHEMA
    from ledgerflow.streaming import jobs
    folder = f"{data_root}/odd"
    t = Inputs(spark, folder)
    root = new_run_dir(spark, "test-changelog-crash")
    t.log.repartitionByRange(4, "offset").write.parquet(f"{root}/log")
    source = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/log")
    store = StateStore(spark, f"{root}/state")
    real = changelog_jobs.merge_into
    calls = {"n": 0}

    def stop_on_second(*args, **kwargs):
        real(*args, **kwargs)
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped after the merge")

    monkeypatch.setattr(jobs.changelog_jobs, "merge_into", stop_on_second)
    q = jobs.start_changelog_stream(spark, source, t.topics, store, f"{root}/ckpt")
    with pytest.raises(Exception):
        q.awaitTermination()
    monkeypatch.setattr(jobs.changelog_jobs, "merge_into", real)
    q = jobs.start_changelog_stream(spark, source, t.topics, store, f"{root}/ckpt")
    q.awaitTermination()
    assert rows(changelog_jobs.read_changelog(store)) == expected_changelog(folder)
