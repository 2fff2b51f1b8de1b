"""Learning jobs on Spark MLlib: the provider's category from pollutant
concentrations, short-term AQI forecasts, and city pollution profiles."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.config import output_path
from aerolens.functions.clock import utc_date
from aerolens.plans import air
from aerolens.plans.rollups import _scored
from aerolens.sinks import tables as sink

POLLUTANTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]


def _usable_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = air.air_parse(spark, base_dir).where(F.col("parse_error").isNull())
    for p in POLLUTANTS:
        rows = rows.where(F.col(p).isNotNull())
    integral = (F.col("aqi") == F.floor(F.col("aqi"))) & F.col("aqi").between(1, 5)
    return rows.where(integral).withColumn("label", (F.col("aqi") - 1).cast("double"))


def provider_category_model(spark: SparkSession, base_dir: str, trees: int = 40, depth: int = 8) -> DataFrame:
    """Learn the provider's 1-5 category from the eight pollutants with a
    random forest; predict it for the held-out readings (seq % 10 == 0).

    The fitted pipeline is saved, and test accuracy with the majority-class
    baseline is written next to it.
    """
    rows = _usable_readings(spark, base_dir)
    train = rows.where(F.col("seq") % 10 != 0)
    test = rows.where(F.col("seq") % 10 == 0)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=POLLUTANTS, outputCol="features"),
            RandomForestClassifier(
                labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth, seed=11
            ),
        ]
    )
    model: PipelineModel = pipeline.fit(train)
    root = output_path(spark, base_dir, "models", "provider_category")
    model.write().overwrite().save(f"{root}/model")

    scored = model.transform(test).select(
        "seq", (F.col("prediction") + 1).cast("int").alias("predicted"), F.col("aqi").cast("int").alias("actual")
    )
    path = f"{root}/predictions"
    sink.overwrite(scored, path)
    predictions = spark.read.parquet(path)

    majority = (
        train.groupBy("label").count().orderBy(F.col("count").desc(), F.col("label")).limit(1)
        .select((F.col("label") + 1).cast("int")).scalar()
    )
    metrics = predictions.agg(
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("test_accuracy"),
        F.avg((majority == F.col("actual")).cast("double")).alias("baseline_accuracy"),
        F.count(F.lit(1)).alias("test_rows"),
    )
    sink.overwrite(metrics, f"{root}/metrics")
    return predictions.select("seq", "predicted")


def aqi_forecast(spark: SparkSession, base_dir: str, min_history: int = 50) -> DataFrame:
    """Forecast each city's window scores on the last UTC day from its
    earlier windows.

    The forecast is the city's median score before the last day, which
    minimises absolute error for a stable level; the mean absolute error of
    the forecasts and of the per-city mean baseline are written as metrics.
    """
    scored = _scored(spark, base_dir).where(F.col("city").isNotNull() & F.col("score").isNotNull())
    scored = scored.select("city", "window_start", "score", utc_date(F.col("window_start")).alias("day"))
    last_day = scored.select(F.max("day")).scalar()
    history = scored.where(F.col("day") < last_day)
    target = scored.where(F.col("day") >= last_day)
    per_city = history.groupBy("city").agg(
        F.count(F.lit(1)).alias("windows"),
        F.median("score").alias("forecast"),
        F.avg("score").alias("baseline"),
    ).where(F.col("windows") >= min_history)
    joined = target.join(per_city, on="city", how="inner")
    root = output_path(spark, base_dir, "models", "aqi_forecast")
    sink.overwrite(joined.select("city", "window_start", "forecast", "baseline", "score"), f"{root}/forecasts")
    out = spark.read.parquet(f"{root}/forecasts")
    metrics = out.agg(
        F.avg(F.abs(F.col("forecast") - F.col("score"))).alias("mae"),
        F.avg(F.abs(F.col("baseline") - F.col("score"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("windows"),
    )
    sink.overwrite(metrics, f"{root}/metrics")
    return out.select("city", "window_start", "forecast")


def city_pollution_clusters(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 3) -> DataFrame:
    """Cluster cities by their mean pollutant profile over window means.

    Profiles are log-scaled and standardised so no pollutant dominates by
    its units; k-means assigns each city to one of ``k`` clusters.
    """
    windows = air.air_summary(spark, base_dir).where(F.col("city").isNotNull())
    profile = windows.groupBy("city").agg(
        F.count(F.lit(1)).alias("windows"), *[F.avg(p).alias(p) for p in POLLUTANTS]
    )
    logged = profile.select(
        "city", "windows", *POLLUTANTS, *[F.log1p(F.greatest(F.col(p), F.lit(0.0))).alias(f"l_{p}") for p in POLLUTANTS]
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"l_{p}" for p in POLLUTANTS], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(logged)
    root = output_path(spark, base_dir, "models", "city_clusters")
    model.write().overwrite().save(f"{root}/model")
    return model.transform(logged).select("city", F.col("cluster").cast("int").alias("cluster"), "windows", *POLLUTANTS)
