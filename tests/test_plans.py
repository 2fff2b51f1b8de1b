"""Plan shape: no Python evaluation, one hash shuffle per summary, and
filters kept above the JSON parse."""

from aerolens.plans import air, rollups, weather

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan):
    """Hash exchanges other than spreading a single-split input by its id."""
    return [line for line in plan.split("\n") if "hashpartitioning(" in line and "hashpartitioning(seq#" not in line]


def test_flagship_plan(spark, small_dir):
    plan = _plan(air.city_window_aqi(spark, small_dir))
    assert not any(n in plan for n in PYTHON_NODES)
    assert len(_exchanges(plan)) == 1 and "hashpartitioning(window" in _exchanges(plan)[0]
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    assert len(scans) == 1 and "ReadSchema: struct<seq:bigint,value:string,ingest_ts:timestamp>" in scans[0]


def test_summary_plans(spark, small_dir):
    for df in (weather.weather_summary(spark, small_dir), air.air_summary(spark, small_dir)):
        plan = _plan(df)
        assert not any(n in plan for n in PYTHON_NODES)
        assert len(_exchanges(plan)) == 1


def test_filters_stay_above_the_parse(spark, small_dir):
    plan = _plan(rollups.city_daily_air_rollup(spark, small_dir))
    scan_filters = [l for l in plan.split("\n") if "FileScan" in l and "DataFilters: [" in l]
    assert all("parseJson" not in l for l in scan_filters)
    assert "Generate" in plan
