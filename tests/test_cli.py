"""The command-line entry lists the jobs and runs one over a folder."""

from __future__ import annotations

from seatwise.__main__ import jobs, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in jobs())
    assert "yoy_combine" in jobs()


def test_runs_a_job_and_writes_parquet(spark, small_folder, tmp_path):
    out = str(tmp_path / "yoy")
    assert main(["current_null_route", small_folder, "--out", out]) == 0
    written = spark.read.parquet(out)
    expected = spark.read.parquet(f"{small_folder}/inventory_current.parquet").where(
        "route IS NULL")
    assert written.count() == expected.count()
