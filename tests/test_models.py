"""The learning jobs keep to their promises on held-out rows."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from aerolens.config import output_path
from aerolens.plans import air, models


def _metrics(spark, folder, job):
    return spark.read.parquet(output_path(spark, folder, "models", job, "metrics")).first()


def test_category_model_beats_the_most_frequent_category(spark, mid_dir):
    got = models.provider_category_model(spark, mid_dir).collect()
    usable = models._usable_readings(spark, mid_dir).where(F.col("seq") % 10 == 0)
    assert sorted(r.seq for r in got) == sorted(r.seq for r in usable.select("seq").collect())
    assert {r.predicted for r in got} <= {1, 2, 3, 4, 5}
    metrics = _metrics(spark, mid_dir, "provider_category")
    assert metrics.test_rows == len(got) > 0
    assert metrics.test_accuracy >= metrics.baseline_accuracy
    model = PipelineModel.load(output_path(spark, mid_dir, "models", "provider_category", "model"))
    again = {r.seq: int(r.prediction) + 1 for r in model.transform(usable).collect()}
    assert again == {r.seq: r.predicted for r in got}


def test_forecast_is_as_good_as_each_citys_mean(spark, mid_dir):
    got = models.aqi_forecast(spark, mid_dir, min_history=5).collect()
    metrics = _metrics(spark, mid_dir, "aqi_forecast")
    assert metrics.windows == len(got) > 0
    assert metrics.mae <= 1.05 * metrics.baseline_mae
    last = air.city_window_aqi(spark, mid_dir).where("city IS NOT NULL AND aqi IS NOT NULL").select(
        F.max(F.to_date("window_start"))
    ).first()[0]
    assert {r.window_start.date() for r in got} == {last}


def test_clusters_cover_every_city(spark, mid_dir):
    got = models.city_pollution_clusters(spark, mid_dir, k=4).collect()
    cities = air.air_summary(spark, mid_dir).where("city IS NOT NULL").select("city").distinct().collect()
    assert sorted(r.city for r in got) == sorted(r.city for r in cities)
    assert {r.cluster for r in got} == {0, 1, 2, 3}
