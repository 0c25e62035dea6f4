"""Physical plans: offset filters reach the scan, and reports run without Python row functions."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerflow.operators import ledger as led
from ledgerflow.operators.log import earliest_offsets, offset_envelope_filter, range_join
from ledgerflow.plans import ingest, ledger_reports, log_reports, offset_reports
from ledgerflow.plans.file_bounds import refreshed_bounds
from ledgerflow.plans.inputs import Inputs
from ledgerflow.plans.state import StateStore
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import widest_intervals

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_batch_read_pushes_offset_bounds(spark, data_root):
    t = Inputs(spark, f"{data_root}/sf0.001")
    rows = [dict(topic="orders.events", partition=1, from_offset=100, until_offset=1100)]
    scan = t.log.select("topic", "partition", "offset", "key", "value").where(offset_envelope_filter(rows))
    plan = _plan(range_join(scan, spark.createDataFrame(rows), sizes={1024: 1}))
    assert "GreaterThanOrEqual(offset,100)" in plan and "LessThan(offset,1100)" in plan
    assert "BroadcastHashJoin" in plan


def test_topic_filter_reaches_scan(spark, data_root):
    t = Inputs(spark, f"{data_root}/sf0.001")
    assert "EqualTo(topic,audit.trail)" in _plan(earliest_offsets(t.log, ["audit.trail"]))


@pytest.mark.parametrize("job", [
    log_reports.hot_keys, log_reports.tombstone_counts, log_reports.payload_k_sums, log_reports.offset_gaps,
    log_reports.timestamp_regressions, log_reports.range_scan, offset_reports.current_offsets_with_reset,
    offset_reports.unread_record_counts, ledger_reports.ledger_coverage, ledger_reports.ledger_overlaps,
    ledger_reports.next_batch_sizes,
])
def test_no_python_row_functions(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert not any(n in plan for n in PYTHON_NODES)


def test_group_scoped_expiry_leaves_other_groups(spark):
    ledger = spark.createDataFrame([("g", "t", 0, 0, 10, 0), ("h", "t", 0, 0, 10, 0), ("g", "t", 0, 5, 50, 1)],
                                   "group_id string, topic string, partition int, from_offset bigint, "
                                   "until_offset bigint, status int")
    bounds = spark.createDataFrame([("t", 0, 20, 100)],
                                   "topic string, partition int, earliest_offset bigint, end_offset bigint")
    got = sorted(tuple(r) for r in led.trim_ranges(ledger, bounds, "g").collect())
    assert got == [("g", "t", 0, 20, 50, 1), ("h", "t", 0, 0, 10, 0)]
    assert led.expire_ranges(ledger, bounds).where(F.col("group_id") == "h").count() == 0


def test_offset_filter_holds_for_many_partitions(spark, data_root):
    log = Inputs(spark, f"{data_root}/odd").log
    interval = lambda topic, p, a, b: {"topic": topic, "partition": p, "from_offset": a, "until_offset": b}
    many = [interval("a", p, p, p + 10) for p in range(600)] + [interval("b", 0, 5, 5)]
    pushed = lambda ranges: log.where(offset_envelope_filter(ranges))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).split("PushedFilters")[1]
    assert "LessThan(offset,609)" in pushed(many) and "EqualTo(topic,a)" in pushed(many)
    topics = [interval(f"t{i}", 0, 7, 9) for i in range(600)]
    assert "LessThan(offset,9)" in pushed(topics)
    assert log.where(offset_envelope_filter([interval("a", 0, 9, 3)])).count() == 0


@pytest.mark.parametrize("topics, partitions, terms", [(1, 20, 20), (1, 75, 1), (20, 2, 20), (90, 3, 1)])
def test_offset_filter_stays_short(topics, partitions, terms):
    ranges = [{"topic": f"t{t}", "partition": p, "from_offset": 5, "until_offset": 9} for t in range(topics) for p in range(partitions)]
    assert str(offset_envelope_filter(ranges)).count(">=") == terms


def test_sink_looks_for_copies_only_after_the_shuffle(spark):
    records = spark.createDataFrame([("g", "t", 0, 1, "v"), ("g", "t", 0, 1, "v"), ("g", "t", 0, 2, None)],
                                    "group_id string, topic string, partition int, offset bigint, value string")
    new = ingest.only_new(spark, records, new_run_dir(spark, "test-no-output"))
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
    assert sorted(r.offset for r in new.collect()) == [1, 2]


def test_bounds_of_new_files_take_one_scan(spark, monkeypatch):
    """One of the files has no rows."""
    plans, write, log = [], StateStore.write, new_run_dir(spark, "test-log")

    def noted(store, **tables):
        plans.extend(df._jdf.queryExecution().executedPlan().toString() for df in tables.values())
        return write(store, **tables)

    monkeypatch.setattr(StateStore, "write", noted)
    rows = spark.createDataFrame([("t", 0, 5), ("t", 0, 9), ("t", 1, 7)], "topic string, partition int, offset bigint")
    for part in (rows.where("offset < 8"), rows.where("offset > 8"), rows.where("offset < 0")):
        part.coalesce(1).write.mode("append").parquet(log)
    store = StateStore.fresh(spark, "test-one-scan")
    assert sorted(map(tuple, refreshed_bounds(spark, log, store).collect())) == [("t", 0, 5, 10), ("t", 1, 7, 8)]
    assert len(plans) == 1 and plans[0].count("FileScan parquet") == 1
    assert refreshed_bounds(spark, log, store).count() == 2 and len(plans) == 1


def test_repeated_partitions_keep_the_widest_interval():
    rows = [Row(topic="t", partition=1, from_offset=a, until_offset=b) for a, b in ((50, 60), (10, 20), (15, 99))]
    assert widest_intervals(rows) == ({"t": {"1": 10}}, {"t": {"1": 99}})
