"""Values that plain decoding loses, recovered: quoted numbers, keys in another case, missing positions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.catalog import Feed
from roadlake.functions.payload import as_column, decode_json, instant, location_pair, payload_text, vehicle_name
from roadlake.operators.dedup import ARRIVAL, dedup_records
from roadlake.operators.observations import EMERGENCY, TRAFFIC, VEHICLE, WEATHER
from roadlake.session import materialize

# A number as JSON writes it.
NUMBER = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"

# Feeds whose positions are lent to records without one, the most trusted first.
LENDERS = (VEHICLE, TRAFFIC, WEATHER, EMERGENCY)


def _sent_as(sent: Column, name: str) -> Column:
    """The value of the key ``name`` in a map or, where that is missing, of the only key equal to it but for case."""
    alike = F.map_values(F.map_filter(sent, lambda key, _: F.lower(key) == name.lower()))
    return F.when(F.map_contains_key(sent, name), sent[name]).when(F.size(alike) == 1, F.get(alike, 0))


def _number(text: Column, dtype: T.DataType) -> Column:
    """Text that is a JSON number, white space around it aside, in a numeric type; whole types take no fraction."""
    plain = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    whole = isinstance(dtype, T.IntegralType)
    return F.when(plain.rlike(r"^-?(0|[1-9]\d*)$" if whole else f"^{NUMBER}$"), plain.try_cast(dtype))


def position(location) -> Column:
    """``location_pair`` that also reads two numbers parted by a comma, without brackets."""
    text = as_column(location)
    bare = text.rlike(rf"^\s*{NUMBER}\s*,\s*{NUMBER}\s*$")
    return location_pair(F.when(bare, F.concat(F.lit("["), text, F.lit("]"))).otherwise(text))


def repaired_records(messages: DataFrame, feed: Feed) -> DataFrame:
    """One record per id of the feed, the earliest delivered, with its declared columns repaired and ``place``.

    A value that decodes as declared is taken as it is.  ``place`` is the
    record's own position, NULL if it has none.
    """
    rows = messages.where(F.col("topic") == feed.topic)
    rows = rows.select("topic", "partition", "offset", F.col("timestamp").alias("broker_ts"), payload_text("value").alias("text"))
    rows = rows.select(
        "topic", *ARRIVAL, decode_json("text", feed.schema).alias("data"),
        F.from_json("text", "map<string,string>").alias("texts"), F.from_json("text", "map<string,variant>").alias("values"),
    ).where("data.id IS NOT NULL")

    def column(field: T.StructField) -> Column:
        found = _sent_as(F.col("texts"), field.name)
        if isinstance(field.dataType, T.TimestampType):
            found = instant(_sent_as(F.col("values"), field.name))
        elif isinstance(field.dataType, T.NumericType):
            found = _number(found, field.dataType)
        return F.coalesce(F.col("data")[field.name], found).alias(field.name)

    rows = rows.select("topic", *ARRIVAL, *[column(f) for f in feed.schema]).withColumn("deviceID", vehicle_name("deviceID"))
    place = position("location") if feed.has_location else F.lit(None).cast("struct<latitude:double,longitude:double>")
    return dedup_records(rows.withColumn("place", place)).select("topic", *feed.columns, "place")


def repair_feeds(messages: DataFrame, feeds: dict[str, Feed]) -> dict[str, DataFrame]:
    """Per topic, its repaired records with ``latitude``, ``longitude`` and whether they are ``borrowed``.

    A record without a position borrows that of another feed's record of the
    same vehicle at the same time.
    """
    clean = {topic: materialize(repaired_records(messages, feed)) for topic, feed in feeds.items()}
    moment = ["deviceID", "timestamp"]
    placed = [
        clean[topic].where("place IS NOT NULL AND deviceID IS NOT NULL AND timestamp IS NOT NULL").select(*moment, F.struct(F.lit(rank).alias("rank"), "id", "place").alias("lent"))
        for rank, topic in enumerate(LENDERS)
        if topic in clean
    ]
    lent = materialize(reduce(DataFrame.unionAll, placed).groupBy(*moment).agg(F.min("lent").alias("lent")))
    out = {}
    for topic, feed in feeds.items():
        own, lost = clean[topic].where("place IS NOT NULL"), clean[topic].where("place IS NULL")
        found = lost.drop("place").join(lent, moment, "left").withColumn("place", F.col("lent.place")).withColumn("borrowed", F.col("place").isNotNull())
        rows = own.withColumn("borrowed", F.lit(False)).unionByName(found.drop("lent"))
        out[topic] = rows.select(*feed.columns, "place.latitude", "place.longitude", "borrowed")
    return out
