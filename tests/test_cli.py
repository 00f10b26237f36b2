"""The command line lists jobs and runs one."""

from calltopics.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "daily_volume" in names and "candidate_topics" in names and "upsert_extractions" in names


def test_runs_a_job_to_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "daily")
    assert main(["daily_volume", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == jobs()["daily_volume"](spark, sf001).count()
