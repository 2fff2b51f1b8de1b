"""The command-line runner writes a job's result with its parameters."""

from aerolens.cli import JOBS, main


def test_runner_writes_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "worst")
    main(["worst_cities_daily", small_dir, out, "--param", "k=2"])
    df = spark.read.parquet(out)
    assert df.columns == ["day", "rank", "city", "max_aqi"]
    assert df.agg({"rank": "max"}).first()[0] == 2
    assert len(JOBS) >= 70
