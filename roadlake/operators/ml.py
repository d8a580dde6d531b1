"""Models over feed records: incident hotspots and a weather-condition classifier.

Both train with Spark ML on the cluster.  The k-means result is then refined
with Lloyd steps expressed as DataFrame jobs until the assignment is stable,
so every point belongs to its nearest centre and every centre is the mean of
its points; only the k centres pass through the Spark driver.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def _nearest(lat: Column, lon: Column, centers: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre by plane distance; ties to the smaller index."""
    arr = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(a).alias("a"), F.lit(o).alias("o")) for i, (a, o) in enumerate(centers)])

    def step(acc, c):
        d = F.pow(lat - c["a"], 2) + F.pow(lon - c["o"], 2)
        return F.when(d < acc["d"], F.struct(c["i"].alias("i"), d.alias("d"))).otherwise(acc)

    init = F.struct(F.lit(-1).alias("i"), F.lit(float("inf")).alias("d"))
    return F.aggregate(arr, init, step)["i"]


def kmeans_hotspots(points: DataFrame, k: int = 8, seed: int = 7, tolerance: float = 1e-9, max_refine: int = 1000) -> DataFrame:
    """Cluster ``latitude, longitude`` points into ``k`` clusters.

    Returns ``cluster_id, center_lat, center_lon, points``.  ``points`` should
    be checkpointed by the caller, since it is scanned once per iteration.
    Centres are refined until none moves by more than ``tolerance`` degrees;
    if that takes over ``max_refine`` passes, an error is raised.
    """
    vec = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    for _ in range(max_refine):
        assigned = points.select(_nearest(F.col("latitude"), F.col("longitude"), centers).alias("cluster_id"), "latitude", "longitude")
        means = {
            r["cluster_id"]: (r["lat"], r["lon"])
            for r in assigned.groupBy("cluster_id").agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon")).collect()
        }
        updated = [means.get(i, c) for i, c in enumerate(centers)]
        moved = max(abs(a - b) for old, new in zip(centers, updated) for a, b in zip(old, new))
        centers = updated
        if moved <= tolerance:
            break
    else:
        raise RuntimeError(f"k-means did not settle within {max_refine} passes")
    assigned = points.select(_nearest(F.col("latitude"), F.col("longitude"), centers).alias("cluster_id"))
    counts = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("points"))
    spark = points.sparkSession
    table = spark.createDataFrame(
        [(i, a, o) for i, (a, o) in enumerate(centers)], "cluster_id int, center_lat double, center_lon double"
    )
    return table.join(counts, "cluster_id", "left").select(
        "cluster_id", "center_lat", "center_lon", F.coalesce("points", F.lit(0)).cast("bigint").alias("points")
    )


ARRIVAL_FEATURES = ["elapsed_s", "lat_left", "lon_left", "lat_done", "lon_done", "steps", "pace_s"]


def arrival_features(tracks: DataFrame) -> DataFrame:
    """``tracks`` with what is known of a trip at each step: time and way so far, way left, and its time at the trip's own pace.

    Only the step and those before it count.  Without a position yet the trip
    is taken to be at its origin.  Trips arrive once both axes have.
    """
    rows = tracks.withColumns({"elapsed_s": (F.unix_micros("event_ts") - F.unix_micros("start_ts")) / F.lit(1_000_000.0), "steps": F.col("seq").cast("double")})
    paces = []
    for axis in ("lat", "lon"):
        at = F.coalesce(f"{axis}_e6", f"origin_{axis}_e6")
        rows = rows.withColumns(
            {f"{axis}_left": F.greatest(F.col(f"dest_{axis}_e6") - at, F.lit(0)).cast("double"), f"{axis}_done": (at - F.col(f"origin_{axis}_e6")).cast("double")}
        )
        paces.append(F.when(F.col(f"{axis}_done") > 0, F.col(f"{axis}_left") * F.col("elapsed_s") / F.col(f"{axis}_done")))
    # a trip that has hardly moved says little about its pace
    return rows.withColumn("pace_s", F.least(F.coalesce(F.greatest(*paces), F.lit(86_400.0)), F.lit(86_400.0)))


def train_arrival_model(train: DataFrame, path: str, seed: int = 11) -> PipelineModel:
    """Fit the seconds until arrival, ``actual_s``, and save the model to ``path`` for reuse."""
    forest = RandomForestRegressor(featuresCol="features", labelCol="actual_s", numTrees=30, maxDepth=9, seed=seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=ARRIVAL_FEATURES, outputCol="features"), forest]).fit(train)
    model.write().overwrite().save(path)
    return model


WEATHER_FEATURES = ["temperature", "precipitation", "windSpeed", "humidity", "airQualityIndex"]


def condition_pipeline(label: str = "weatherCondition", seed: int = 11) -> Pipeline:
    """Impute the optional readings, index the label and fit a random forest."""
    imputed = [f"{c}_filled" for c in WEATHER_FEATURES]
    return Pipeline(
        stages=[
            Imputer(inputCols=WEATHER_FEATURES, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="features"),
            StringIndexer(inputCol=label, outputCol="label", handleInvalid="keep"),
            RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60, maxDepth=8, seed=seed),
        ]
    )


def train_condition_model(train: DataFrame, path: str) -> PipelineModel:
    """Fit the classifier and save it to ``path`` for reuse."""
    model = condition_pipeline().fit(train)
    model.write().overwrite().save(path)
    return model


def predict_condition(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted``: the condition name the model predicts."""
    labels = model.stages[2].labels
    scored = model.transform(rows)
    return IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)


def accuracy(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> float:
    row = scored.agg(F.avg((F.col(actual) == F.col(predicted)).cast("double")).alias("acc")).first()
    return float(row["acc"]) if row["acc"] is not None else float("nan")
