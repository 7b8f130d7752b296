from sparkloom.__main__ import jobs, main
from tests.conftest import data_dir


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "age_gender_stats" in names and "points_in_boxes" in names and len(names) == len(jobs())


def test_runs_a_job_to_parquet(spark, tmp_path):
    out = str(tmp_path / "stats")
    assert main(["age_gender_stats", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["age_band", "gender", "min_total", "max_total", "avg_total"]
