"""The command line runs jobs by name and writes their results."""

from quarry import cli


def test_run_job_by_name(spark, root, tmp_path):
    out = str(tmp_path / "extent")
    assert cli.main(["run", "rating_extent", "--tables", root, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_every_listed_job_is_known():
    names = cli.jobs()
    for name in ("busiest_routes", "ratings_kfold", "page_param_sweep", "log_size_segments"):
        assert name in names
