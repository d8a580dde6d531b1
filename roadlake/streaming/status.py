"""Hourly indicators of the city, kept current from new messages alone.

Every batch of messages adds its part to the hours that it touches.  Sums and
counts can be added up as they are.  Distinct vehicles and incidents can be,
too, once those are left out that their hour has counted before.  What was
counted is kept beside the table: the ids of records, so that a repeated
delivery adds nothing, and the members of each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.catalog import Feed
from roadlake.functions.payload import is_incident
from roadlake.operators.dedup import dedup_records
from roadlake.operators.observations import EMERGENCY, VEHICLE, WEATHER
from roadlake.operators.records import decode_records
from roadlake.session import materialize
from roadlake.sources import fs
from roadlake.streaming.tables import KeyedTable

COLUMNS = ["id", "deviceID", "timestamp", "speed", "temperature", "airQualityIndex", "incidentID", "type"]

# Averages of the table: their name, and the topic and field that they are taken over.
AVERAGES = {
    "avg_speed": (VEHICLE, "speed"),
    "avg_temperature": (WEATHER, "temperature"),
    "avg_air_quality": (WEATHER, "airQualityIndex"),
}
COUNTS = ["records", "vehicles", "incidents"]


def add_up(parts: DataFrame) -> DataFrame:
    """One row per hour from the parts of several batches."""
    return parts.groupBy("hour").agg(*[F.sum(c).alias(c) for c in parts.columns if c != "hour"])


class CityStatus:
    def __init__(self, spark: SparkSession, root: str, feeds: dict[str, Feed]):
        self.spark, self.root, self.feeds = spark, root, feeds
        self.table = KeyedTable(spark, f"{root}/table", add_up)

    def _new(self, rows: DataFrame, ledger: str, batch_id: int) -> DataFrame:
        """The rows that no earlier batch has entered in the ledger; they are entered now."""
        path = f"{self.root}/{ledger}"
        if fs.exists(self.spark, path):
            entered = self.spark.read.parquet(path).where(F.col("batch") < batch_id)
            keys = [c for c in entered.columns if c != "batch"]
            rows = rows.join(entered.select(*keys), keys, "left_anti")
        return materialize(rows)

    def _enter(self, rows: DataFrame, ledger: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{ledger}/batch={batch_id}")

    def refresh(self, messages: DataFrame, batch_id: int) -> None:
        """Add one batch of messages; a batch that is tried again adds nothing twice."""
        if messages.isEmpty():
            return
        records = self._new(dedup_records(decode_records(messages, self.feeds, COLUMNS)), "ids", batch_id)
        self._enter(records.select("topic", "id"), "ids", batch_id)
        timed = records.where("timestamp IS NOT NULL").withColumn("hour", F.date_trunc("hour", "timestamp"))
        incident = F.when((F.col("topic") == EMERGENCY) & is_incident("type"), F.col("incidentID"))
        kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), name.alias("name")) for kind, name in (("vehicles", F.col("deviceID")), ("incidents", incident))])
        members = timed.select("hour", F.explode(kinds).alias("m")).select("hour", "m.*").where("name IS NOT NULL").distinct()
        members = self._new(members, "members", batch_id)
        self._enter(members, "members", batch_id)
        measured = []
        for name, (topic, field) in AVERAGES.items():
            value = F.when(F.col("topic") == topic, F.col(field))
            measured += [F.sum(value).alias(f"{name}_sum"), F.count(value).alias(f"{name}_count")]
        hours = timed.groupBy("hour").agg(F.count("*").alias("records"), *measured)
        added = members.groupBy("hour").agg(*[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in COUNTS[1:]])
        parts = hours.join(added, "hour", "left").fillna(0, COUNTS[1:])
        self.table.merge(parts, f"batch {batch_id}")

    def read(self) -> DataFrame:
        """The table as it is now, one row per hour."""
        averages = [(F.col(f"{name}_sum") / F.nullif(F.col(f"{name}_count"), F.lit(0))).alias(name) for name in AVERAGES]
        return self.table.read().select("hour", "records", "vehicles", *averages, "incidents")

    def start(self, messages: DataFrame, trigger: dict | None = None):
        """Start the stream that keeps the table current; stopped and started again, it reads new messages only."""
        writer = messages.writeStream.foreachBatch(self.refresh).option("checkpointLocation", f"{self.root}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()
