"""The command line lists every job and writes a job's result."""

from review_mart.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(available_jobs()) >= 60
    assert all(": " in line for line in lines)


def test_runs_a_job_to_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "dates")
    assert main(["run", "dim_date", "--staging", str(data_dir / "sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["time_key", "date", "year", "quarter", "month", "day", "day_of_week"]
    assert written.count() == written.select("date").distinct().count() > 0
