"""The lake's observations as a star: one fact per observation, with keys into device and camera dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.operators.dimensions import refresh_dimension
from roadlake.plans.analytics import feeds_joined_by_observation
from roadlake.session import materialize, work_dir
from roadlake.sources import fs, tables
from roadlake.streaming.tables import VersionedDataset

MEASURES = ["vehicle_speed", "temperature", "airQualityIndex", "incident_type"]


class StarWarehouse:
    """Dimensions and facts below one folder; facts are kept by the period that a run loaded."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.devices = VersionedDataset(spark, f"{self.root}/devices")
        self.cameras = VersionedDataset(spark, f"{self.root}/cameras")

    def load(self, period: str, observations: DataFrame, devices: DataFrame, cameras: DataFrame) -> bool:
        """Add the observations of one period; False, and nothing changed, if it was loaded before.

        ``devices`` and ``cameras`` are the registries, with their ids in the
        first column.  A run that broke off may be repeated: keys that it gave
        stay.
        """
        facts = VersionedDataset(self.spark, f"{self.root}/facts/{period}")
        if facts.version:
            return False
        keys = []
        for dimension, registry, column in ((self.devices, devices, "deviceID"), (self.cameras, cameras, "cameraID")):
            registry = registry.withColumnRenamed(registry.columns[0], "id")
            seen = observations.select(F.col(column).alias("id")).distinct()
            dimension.commit(refresh_dimension(registry, seen, dimension.read()))
            keys.append(dimension.read().select(F.col("id").alias(column), F.col("key").alias(f"{column[:-2]}_key")))
        rows = observations.join(keys[0], "deviceID").join(keys[1], "cameraID", "left")
        date = F.date_format("timestamp", "yyyyMMdd").cast("int").alias("date_key")
        facts.commit(rows.select("device_key", "camera_key", date, F.col("timestamp").alias("event_ts"), *MEASURES))
        return True

    def facts(self) -> DataFrame:
        """Every fact, as loaded."""
        periods = [VersionedDataset(self.spark, f"{self.root}/facts/{p}").read() for p in fs.list_names(self.spark, f"{self.root}/facts")]
        return reduce(DataFrame.unionByName, [p for p in periods if p is not None])

    def described(self) -> DataFrame:
        """Every fact with the ids of its device and camera, and whether the registries know them."""
        device, camera = (
            d.read().select(F.col("key").alias(f"{n}_key"), F.col("id").alias(f"{n}ID"), F.col("known").alias(f"{n}_known"))
            for n, d in (("device", self.devices), ("camera", self.cameras))
        )
        return self.facts().join(device, "device_key").join(camera, "camera_key", "left")


def warehouse_star_load(spark: SparkSession, base: str, split_at: str = "2026-03-16 00:00:00", root: str | None = None) -> DataFrame:
    """Observations in the star warehouse, loaded in two runs: those before ``split_at``, then the rest.

    ``root`` is the folder of the warehouse to load into; without one, a new
    warehouse is built.
    """
    star = StarWarehouse(spark, root or work_dir(spark, "warehouse"))
    observations = materialize(feeds_joined_by_observation(spark, base))
    early = F.col("timestamp") < F.to_timestamp(F.lit(split_at))
    day = split_at[:10]
    for period, rows in ((f"before-{day}", observations.where(early)), (f"from-{day}", observations.where(~early))):
        star.load(period, rows, tables.devices(spark, base), tables.cameras(spark, base))
    columns = ["device_key", "camera_key", "date_key", "event_ts", "deviceID", "cameraID", "device_known"]
    return star.described().select(*columns, F.coalesce("camera_known", F.lit(False)).alias("camera_known"), *MEASURES)
