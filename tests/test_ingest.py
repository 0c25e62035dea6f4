"""Once-only ingestion: drain against a brute-force answer, crash and replay, and the idempotent sink."""

import pytest
from pyspark.sql import functions as F

from helpers import bounds, distinct_log, duck, partition_earliest_starts, rows, sorted_rows, utf8
from ledgerflow.operators import offsets as offs
from ledgerflow.plans import ingest, ingest_jobs
from ledgerflow.plans.inputs import Inputs
from ledgerflow.plans.state import StateStore
from ledgerflow.schemas import GCOORD, LEDGER_SCHEMA, OFFSETS_SCHEMA
from ledgerflow.session import new_run_dir


def expected_drain(folder):
    """Records and final offsets of a drain from an empty ledger, from the covered intervals."""
    b = bounds(folder)
    log = distinct_log(folder)
    out, final = [], {}
    for (g, t, p), s in partition_earliest_starts(folder).items():
        n = b[(t, p)][1]
        lag = n - s
        end = s
        if lag > 100:
            r = lag % 1000
            end = s + 1000 * (lag // 1000) + (r if r > 100 else 0)
        final[(g, t, p)] = end
        for o in range(s, end):
            rec = log.get((t, p, o))
            if rec is not None:
                out.append((g, t, p, o, utf8(rec["key"]), utf8(rec["value"])))
    return sorted_rows(out), final


class Stop(Exception):
    """Raised by ``stopping`` in place of a crash."""


def stopping(monkeypatch, owner, name, before):
    """Make the first call of ``owner.name`` stop the job, before or after its work."""
    real = getattr(owner, name)

    def stop(*args, **kwargs):
        if not before:
            real(*args, **kwargs)
        raise Stop

    monkeypatch.setattr(owner, name, stop)


#: Moments at which a batch can stop: planned, claimed, written, finished.
STOPS = {"plan": (StateStore, "claim", True), "claim": (StateStore, "claim", False), "write": (ingest, "append", False),
         "finish": (StateStore, "finish", False)}


def _stopped(monkeypatch, moment, run):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        stopping(patch, *STOPS[moment])
        run()


def _drain(spark, folder, monkeypatch=None, stop=None, limit=10):
    t = Inputs(spark, folder)
    store = ingest_jobs.seeded_store(spark, t, "test-drain", empty_ledger=True)
    out = new_run_dir(spark, "test-drain-out")
    job = lambda: ingest.Ingestion(spark, t.log, t.bounds, t.subscriptions, store, out, limit=limit)
    if stop:
        _stopped(monkeypatch, stop, job().run)
    job().run()
    return store, ingest.read_output(spark, out)


@pytest.mark.parametrize("stop", [None, "claim", "write"])
def test_drain_matches_covered_intervals(spark, data_root, monkeypatch, stop):
    folder = f"{data_root}/odd"
    want, final = expected_drain(folder)
    store, out = _drain(spark, folder, monkeypatch, stop)
    assert rows(out) == want
    assert store.ledger().count() == 0
    got = {(r.group_id, r.topic, r.partition): r.committed_offset for r in store.offsets().collect()}
    for k, v in final.items():
        assert got[k] == v, k


def test_drain_does_not_depend_on_limit(spark, data_root):
    folder = f"{data_root}/odd"
    _, a = _drain(spark, folder, limit=3)
    want, _ = expected_drain(folder)
    assert rows(a) == want


def test_drain_registered_query(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want, _ = expected_drain(folder)
    assert rows(ingest_jobs.drain_backlog(spark, folder)) == want


def test_ingest_batch_effects(spark, data_root):
    folder = f"{data_root}/odd"
    t = Inputs(spark, folder)
    store = ingest_jobs.seeded_store(spark, t, "test-batch")
    out = new_run_dir(spark, "test-batch-out")
    batch = ingest.ingest_next(spark, t.log, t.bounds, t.subscriptions, store, out, groups=["billing-sync"]).counts().collect()
    assert batch and all(r.group_id == "billing-sync" for r in batch)
    ledger = store.ledger()
    keys = {(r.topic, r.partition, r.from_offset, r.until_offset) for r in batch}
    left = {(r.topic, r.partition, r.from_offset, r.until_offset)
            for r in ledger.where(F.col("group_id") == "billing-sync").collect()}
    assert not keys & left
    assert ledger.where(F.col("status") == 1).where(F.col("group_id") == "billing-sync").count() == 0
    stored = {(r.topic, r.partition): r.committed_offset
              for r in store.offsets().where(F.col("group_id") == "billing-sync").collect()}
    for r in batch:
        assert stored[(r.topic, r.partition)] >= r.until_offset
    written = ingest.read_output(spark, out)
    assert written.count() == sum(r.records for r in batch)
    assert written.select("group_id", "topic", "partition", "offset").distinct().count() == written.count()
    others = offs.stored_offsets(t.offsets).where(F.col("group_id") != "billing-sync")
    assert rows(store.offsets().where(F.col("group_id") != "billing-sync")) == rows(others)


def test_write_once_replay_and_partial_write(spark, data_root):
    folder = f"{data_root}/odd"
    once = rows(ingest_jobs.write_once(spark, folder))
    assert len(once) == len(set((r[0], r[1], r[2], r[3]) for r in once))
    t = Inputs(spark, folder)
    recs = (t.log.select("topic", "partition", "offset", "key", "value")
            .withColumn("group_id", F.lit("")).withColumn("key", F.col("key").cast("string"))
            .withColumn("value", F.col("value").cast("string"))
            .select("group_id", "topic", "partition", "offset", "key", "value"))
    out = new_run_dir(spark, "test-sink")
    ingest.write_once(spark, recs.where(F.col("offset") % 2 == 0), out)
    ingest.write_once(spark, recs, out)
    ingest.write_once(spark, recs, out)
    got = ingest.read_output(spark, out)
    assert got.where("group_id = ''").count() == got.count()
    n = t.log.select("topic", "partition", "offset").distinct().count()
    assert got.count() == n
    assert got.select("topic", "partition", "offset").distinct().count() == n


def test_rerun_after_a_stop_repeats_the_batch(spark, monkeypatch):
    """The first pending range has expired, so a repair would drop it and change the pick."""
    log = spark.createDataFrame([("t", 0, o, b"k", b"v") for o in range(100, 500)],
                                "topic string, partition int, offset long, key binary, value binary")
    bounds_ = spark.createDataFrame([("t", 0, 100, 500)], "topic string, partition int, earliest_offset long, end_offset long")
    subs = spark.createDataFrame([("g", "t")], "group_id string, topic string")
    ledger = spark.createDataFrame([("g", "t", 0, a, a + 100, 0) for a in (0, 100, 200)], LEDGER_SCHEMA)
    offsets = spark.createDataFrame([("g", "t", 0, 0)], OFFSETS_SCHEMA)
    results = []
    for stop in (None, "plan", "claim", "write"):
        store, out = StateStore.fresh(spark, "test-rerun"), new_run_dir(spark, "test-rerun-out")
        store.write(offsets=offsets, ledger=ledger)
        run = lambda: ingest.ingest_next(spark, log, bounds_, subs, store, out, limit=2)
        if stop:
            _stopped(monkeypatch, stop, run)
        run()
        results.append((rows(ingest.read_output(spark, out)), rows(store.offsets()), rows(store.ledger())))
    assert results[0] == results[1] == results[2] == results[3] and len(results[0][0]) == 100


@pytest.mark.parametrize("scale, limit", [("odd", 4), ("sf0.01", 10)])
def test_service_equals_its_sql_and_a_second_start_stores_nothing(spark, data_root, scale, limit):
    tables, run = f"{data_root}/{scale}", new_run_dir(spark, "test-service")
    serve = lambda: rows(ingest_jobs.serve(spark, tables, f"{run}/state", f"{run}/out", limit=limit))
    first = serve()
    assert first == duck(tables, ingest_jobs.RESUME_INGEST_SQL)
    versions = StateStore(spark, f"{run}/state").committed_versions()
    assert serve() == first and StateStore(spark, f"{run}/state").committed_versions() == versions


@pytest.mark.parametrize("moment", STOPS)
def test_service_continues_after_a_stop(spark, data_root, monkeypatch, moment):
    folder, run = f"{data_root}/odd", new_run_dir(spark, "test-service-stop")
    serve = lambda: ingest_jobs.serve(spark, folder, f"{run}/state", f"{run}/out")
    _stopped(monkeypatch, moment, serve)
    assert rows(serve()) == duck(folder, ingest_jobs.RESUME_INGEST_SQL)
    out = ingest.read_output(spark, f"{run}/out")
    assert out.select(*GCOORD).distinct().count() == out.count()


@pytest.mark.parametrize("at_once, writes", [(1000, 1), (300, 4), (10, 10)])
def test_small_batches_share_a_write(spark, monkeypatch, at_once, writes):
    """Ten batches of 100 offsets: the number of writes follows from the offsets, not from the batches."""
    log = spark.range(1000).selectExpr("'t' as topic", "0 as partition", "id as offset", "cast('k' as binary) as key", "cast(null as binary) as value")
    ledger = spark.createDataFrame([("g", "t", 0, a, a + 50, 0) for a in range(0, 1000, 50)], LEDGER_SCHEMA)
    store, out = StateStore.fresh(spark, "test-together"), new_run_dir(spark, "test-together-out")
    store.write(offsets=spark.createDataFrame([], OFFSETS_SCHEMA), ledger=ledger)
    bounds_ = spark.createDataFrame([("t", 0, 0, 1000)], "topic string, partition int, earliest_offset long, end_offset long")
    subs = spark.createDataFrame([("g", "t")], "group_id string, topic string")
    calls, append = [], ingest.append
    monkeypatch.setattr(ingest, "append", lambda *args: (calls.append(1), append(*args)))
    monkeypatch.setattr(ingest, "OFFSETS_PER_WRITE", at_once)
    assert ingest.Ingestion(spark, log, bounds_, subs, store, out, limit=2).run() == 10 and len(calls) == writes
    assert [r.offset for r in ingest.read_output(spark, out).orderBy("offset").collect()] == list(range(1000))
    assert rows(store.offsets()) == [("g", "t", 0, 1000)] and store.ledger().isEmpty()


def test_a_transform_sees_batches_that_share_a_write(spark, monkeypatch):
    """The payloads are made up for the test; the first stop comes after all batches are written."""
    log = spark.range(600).selectExpr("'t' as topic", "0 as partition", "id as offset", "cast('k' as binary) as key",
                                      """cast(concat('{"k": ', id, '}') as binary) as value""")
    ledger = spark.createDataFrame([("g", "t", 0, a, a + 100, 0) for a in range(0, 600, 100)], LEDGER_SCHEMA)
    store, out = StateStore.fresh(spark, "test-transform"), new_run_dir(spark, "test-transform-out")
    store.write(offsets=spark.createDataFrame([], OFFSETS_SCHEMA), ledger=ledger)
    bounds_ = spark.createDataFrame([("t", 0, 0, 600)], "topic string, partition int, earliest_offset long, end_offset long")
    subs = spark.createDataFrame([("g", "t")], "group_id string, topic string")
    job = lambda: ingest.Ingestion(spark, log, bounds_, subs, store, out, limit=1, transform=ingest_jobs.payload_fields)
    _stopped(monkeypatch, "write", job().run)
    assert ingest.read_output(spark, out, ingest_jobs.PAYLOAD_FIELDS_SCHEMA).count() == 600 and store.marks() == (0, 6)
    assert job().run() == 6
    want = [("g", "t", 0, o, "k", o, len(f'{{"k": {o}}}')) for o in range(600)]
    assert rows(ingest.read_output(spark, out, ingest_jobs.PAYLOAD_FIELDS_SCHEMA)) == want


def test_a_batch_adds_only_marks_to_the_state(spark):
    """Ten batches planned at once leave one version behind, whatever is stored beside them."""
    log = spark.range(1000).selectExpr("'t' as topic", "0 as partition", "id as offset", "cast('k' as binary) as key", "cast(null as binary) as value")
    ledger = spark.createDataFrame([("g", "t", 0, a, a + 50, 0) for a in range(0, 1000, 50)] + [("h", "t", 0, 5, 10, 2)], LEDGER_SCHEMA)
    store, out = StateStore.fresh(spark, "test-marks"), new_run_dir(spark, "test-marks-out")
    store.write(offsets=spark.createDataFrame([], OFFSETS_SCHEMA), ledger=ledger)
    bounds_ = spark.createDataFrame([("t", 0, 0, 1000)], "topic string, partition int, earliest_offset long, end_offset long")
    subs = spark.createDataFrame([("g", "t")], "group_id string, topic string")
    job = ingest.Ingestion(spark, log, bounds_, subs, store, out, limit=2)
    assert job.plan() and store.committed_versions() == [1, 2]
    for i in range(10):
        assert job.step().ranges.count() == 2
        assert rows(store.offsets()) == [("g", "t", 0, 100 * (i + 1))] and store.ledger().count() == 19 - 2 * i
    assert job.step() is None and store.committed_versions() == [1, 2] and ingest.read_output(spark, out).count() == 1000
    assert rows(store.ledger()) == [("h", "t", 0, 5, 10, 2)]
