"""The job catalogue and the command-line runner."""

from ledgerflow.__main__ import main
from ledgerflow.jobs import catalogue


def test_list_and_unknown_job(capsys):
    assert main(["list"]) == 0
    assert "drain_backlog:" in capsys.readouterr().out
    assert main(["run", "no_such_job", "/nowhere"]) == 2


def test_run_writes_result(spark, data_root, tmp_path):
    out = str(tmp_path / "lag")
    assert main(["run", "consumer_lag", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_ingest_keeps_its_output_between_runs(spark, data_root, tmp_path, capsys):
    folders = ["--state", str(tmp_path / "state"), "--out", str(tmp_path / "out")]
    assert main(["ingest", f"{data_root}/sf0.001", *folders, "--group", "billing-sync"]) == 0
    first = capsys.readouterr().out
    assert "billing-sync" in first and spark.read.parquet(str(tmp_path / "out")).count() > 0
    assert main(["ingest", f"{data_root}/sf0.001", *folders, "--group", "billing-sync"]) == 0
    assert capsys.readouterr().out == first
