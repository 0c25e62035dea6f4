"""Tables that follow the log without being rebuilt: file bounds and the parts of the keyed table."""

from helpers import rows
from ledgerflow.operators import changelog as cl
from ledgerflow.operators.log import log_bounds
from ledgerflow.plans import changelog_jobs
from ledgerflow.plans.file_bounds import refreshed_bounds
from ledgerflow.plans.inputs import Inputs
from ledgerflow.plans.state import StateStore


def test_bounds_read_new_files_only(spark, data_root, tmp_path, monkeypatch):
    log = Inputs(spark, f"{data_root}/odd").log
    path, store = str(tmp_path / "a log" / "topic=x+y %41"), StateStore.fresh(spark, "test-bounds")
    read = []
    reader = type(spark.read)
    parquet = reader.parquet
    monkeypatch.setattr(reader, "parquet", lambda self, *paths, **o: read.extend(p for p in paths if "a log" in p) or parquet(self, *paths, **o))
    for i in range(3):
        log.where(f"offset % 3 = {i}").coalesce(1).write.mode("append").parquet(path)
        log.limit(0).coalesce(1).write.mode("append").parquet(path)
        before = len(read)
        got = rows(refreshed_bounds(spark, path, store))
        assert len(read) - before <= 2
        assert got == rows(log_bounds(parquet(spark.read, path)))
    before, versions = len(read), store.committed_versions()
    assert rows(refreshed_bounds(spark, path, store)) == got
    assert len(read) == before and store.committed_versions() == versions
    assert "log" not in refreshed_bounds(spark, path, store)._jdf.queryExecution().optimizedPlan().toString().replace("Logical", "")


def test_bounds_forget_deleted_files(spark, tmp_path):
    kinds = "topic string, partition int, offset long"
    path, store = tmp_path / "log", StateStore.fresh(spark, "test-bounds-gone")
    spark.createDataFrame([("t", 0, 5), ("t", 0, 6)], kinds).coalesce(1).write.parquet(str(path))
    old = list(path.glob("*.parquet"))
    spark.createDataFrame([("t", 0, 7)], kinds).coalesce(1).write.mode("append").parquet(str(path))
    assert rows(refreshed_bounds(spark, str(path), store)) == [("t", 0, 5, 8)]
    for f in old:
        f.unlink()
    assert rows(refreshed_bounds(spark, str(path), store)) == [("t", 0, 7, 8)]


def test_a_merge_rewrites_only_the_parts_it_touches(spark):
    record = lambda key, offset, value: ("t", 0, key.encode(), offset, value and value.encode(), None)
    table = lambda records: spark.createDataFrame(records, cl.STATE_SCHEMA)
    store = StateStore.fresh(spark, "test-parts")
    changelog_jobs.merge_into(store, table([record(f"k{i}", i, "old") for i in range(500)]))
    before = store.part_paths(changelog_jobs.TABLE, "part")
    assert len(before) == changelog_jobs.PARTS
    changelog_jobs.merge_into(store, table([record("k1", 900, "new"), record("k2", 901, None), record("k3", 0, "stale")]))
    after = store.part_paths(changelog_jobs.TABLE, "part")
    assert 1 <= sum(before[p] != after[p] for p in before) <= 3
    live = {bytes(r.key).decode(): r.value for r in changelog_jobs.read_changelog(store).collect()}
    assert live == {f"k{i}": "new" if i == 1 else "old" for i in range(500) if i != 2}
    assert changelog_jobs.merge_into(store, table([])) is None
