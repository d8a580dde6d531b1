"""Model jobs: incident hotspots by k-means, a classifier for missing weather conditions, arrival times of trips."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.payload import is_incident, location_pair
from roadlake.operators import ml
from roadlake.operators.observations import EMERGENCY, WEATHER
from roadlake.plans.feeds import clean_records
from roadlake.operators.tracks import mark_arrival, rebuild_tracks
from roadlake.session import materialize, shared_root, use_utc, work_dir
from roadlake.sources import tables

log = logging.getLogger(__name__)

CONDITIONS = ["Sunny", "Cloudy", "Rainy", "Storm"]


def kmeans_incident_hotspots(spark: SparkSession, base: str, k: int = 8) -> DataFrame:
    """Eight hotspots of real incidents: each centre and its number of incidents."""
    em = clean_records(spark, base, ["type", "location"], topics=[EMERGENCY])
    pair = location_pair("location")
    points = em.where(is_incident("type")).select(pair["latitude"].alias("latitude"), pair["longitude"].alias("longitude"))
    points = points.where(F.col("latitude").isNotNull())
    shared_root(spark)
    points = points.checkpoint()
    return ml.kmeans_hotspots(points, k=k)


def weather_condition_classifier(spark: SparkSession, base: str, split_at: str = "2026-03-21 00:00:00") -> DataFrame:
    """Predict the weather condition from readings; trained before ``split_at``, tested after.

    The fitted pipeline is saved and loaded back for scoring; the test
    accuracy is logged and stored beside the model.
    """
    cols = ["timestamp", "weatherCondition", *ml.WEATHER_FEATURES]
    w = clean_records(spark, base, cols, topics=[WEATHER])
    w = w.where(
        F.col("timestamp").isNotNull()
        & F.col("weatherCondition").isin(CONDITIONS)
        & F.col("temperature").isNotNull()
        & F.col("precipitation").isNotNull()
        & F.col("windSpeed").isNotNull()
    ).select("id", *cols)
    w = materialize(w)
    cut = F.to_timestamp(F.lit(split_at))
    train = w.where(F.col("timestamp") < cut)
    test = w.where(F.col("timestamp") >= cut)
    root = work_dir(spark, "condition_model")
    ml.train_condition_model(train, f"{root}/model")
    model = PipelineModel.load(f"{root}/model")
    scored = ml.predict_condition(model, test.withColumnRenamed("weatherCondition", "actual").withColumn("weatherCondition", F.col("actual")))
    result = scored.select("id", "actual", "predicted")
    result.write.parquet(f"{root}/predictions")
    out = spark.read.parquet(f"{root}/predictions")
    acc = ml.accuracy(out)
    log.info("weather condition classifier: test accuracy %.4f", acc)
    spark.createDataFrame([(acc,)], "test_accuracy double").write.mode("overwrite").json(f"{root}/metrics")
    return out


def trip_arrival_forecast(spark: SparkSession, base: str, split_at: str = "2026-03-21 00:00:00") -> DataFrame:
    """Seconds until arrival at every step of trips that started from ``split_at`` on, learned from those before.

    The fitted model is saved and loaded back for scoring; the test error is
    logged and stored beside it.  Where no earlier trip has arrived, each trip's
    own pace is the forecast.
    """
    use_utc(spark)
    marked = mark_arrival(rebuild_tracks(tables.trip_steps(spark, base), tables.trips(spark, base)))
    ends = marked.where("NOT kept").groupBy("trip_id").agg(F.min(F.struct("seq", "step_id", "event_ts")).alias("end"))
    left = (F.unix_micros("end.event_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    steps = ml.arrival_features(marked.where("kept")).join(ends, "trip_id").withColumn("actual_s", left).where("actual_s IS NOT NULL")
    steps = materialize(steps.select("step_id", "trip_id", "start_ts", "actual_s", *ml.ARRIVAL_FEATURES))
    early = F.col("start_ts") < F.to_timestamp(F.lit(split_at))
    train, test, root = steps.where(early), steps.where(~early), work_dir(spark, "arrival_model")
    if train.isEmpty():
        return test.select("step_id", "trip_id", "actual_s", F.col("pace_s").alias("predicted_s"))
    ml.train_arrival_model(train, f"{root}/model")
    scored = PipelineModel.load(f"{root}/model").transform(test)
    out = materialize(scored.select("step_id", "trip_id", "actual_s", F.greatest("prediction", F.lit(0.0)).alias("predicted_s")))
    error = out.agg(F.avg(F.abs(F.col("actual_s") - F.col("predicted_s"))).alias("mean_absolute_error_s"))
    error.write.json(f"{root}/metrics")
    log.info("arrival forecast: %s", error.first())
    return out
