"""The command-line entry point."""

from ledgerloom.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.split()
    assert "overdrawn_checking_accounts" in out and "load_all_drops" in out
    assert out == job_names()


def test_runs_a_job_to_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "total")
    assert main(["run", "total_assets", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
