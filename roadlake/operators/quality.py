"""Data-quality checks on payloads and decoded records.

All checks are column expressions over one pass of the log followed by a
grouped count, so they run at scan speed and aggregate partially per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.catalog import Feed, union_schema
from roadlake.operators.records import type_groups
from roadlake.functions.payload import decode_json, location_pair, payload_problem, payload_text

# Validation reason codes, in alphabetical order.
DEVICE_NULL = "device_null"
ID_NULL = "id_null"
LOCATION_BAD = "location_bad"
TIME_NULL = "time_null"


def quarantine_reasons(messages: DataFrame) -> DataFrame:
    """Messages with their text and why the payload is not a JSON object (NULL when it is one)."""
    text = payload_text("value")
    return messages.select("topic", "partition", "offset", payload_problem(text).alias("reason"), text.alias("value_text"))


def declared_columns_map(feeds: dict[str, Feed]):
    """A map column from topic to the array of its declared column names."""
    pairs = []
    for topic in sorted(feeds):
        pairs += [F.lit(topic), F.array(*[F.lit(c) for c in feeds[topic].columns])]
    return F.create_map(*pairs)


def schema_drift(messages: DataFrame, feeds: dict[str, Feed]) -> DataFrame:
    """Per topic and key: objects carrying an undeclared key, or lacking a declared one."""
    # read as the elements of an array, like every decoder, so that text after the object shows;
    # explode keeps the filter below from running the parse a second time
    found = F.from_json(F.concat(F.lit("["), payload_text("value"), F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    objs = messages.where(F.col("topic").isin(sorted(feeds))).select("topic", F.explode(F.array(found)).alias("found"))
    objs = objs.where(F.size("found") == 1).select("topic", F.map_keys(F.get("found", F.lit(0))).alias("k")).where(F.col("k").isNotNull())
    declared = declared_columns_map(feeds)[F.col("topic")]
    keys = F.array_distinct(F.col("k"))
    drift = objs.select(
        "topic",
        F.explode(
            F.concat(
                F.transform(F.array_except(keys, declared), lambda k: F.struct(k.alias("json_key"), F.lit("undeclared").alias("status"))),
                F.transform(F.array_except(declared, keys), lambda k: F.struct(k.alias("json_key"), F.lit("missing").alias("status"))),
            )
        ).alias("d"),
    )
    return drift.groupBy("topic", F.col("d.json_key").alias("json_key"), F.col("d.status").alias("status")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def type_mismatches(messages: DataFrame, feeds: dict[str, Feed], catalog: DataFrame) -> DataFrame:
    """Per catalog column: values present (non-null) in JSON objects, and those not readable as the declared type.

    Each object is decoded twice in one projection: under the declared types
    and with every field as text.  A field is present when its text is
    non-NULL and mismatched when its typed value is nevertheless NULL.  Each
    object yields one entry per declared column of its topic, summed per
    (topic, column) with partial aggregation.
    """
    groups = type_groups(feeds)
    names = sorted({c for f in feeds.values() for c in f.columns})
    # every JSON value reads into a string field; what is not an object has no field and counts nowhere
    as_text = T.StructType([T.StructField(c, T.StringType(), True) for c in names])
    text = payload_text("value")
    group_of = {t: i for i, members in enumerate(groups) for t in members}
    decoded = F.struct(
        *[decode_json(text, union_schema({t: feeds[t] for t in members})).alias(f"typed{i}") for i, members in enumerate(groups)],
        decode_json(text, as_text).alias("raw"),
    )
    # explode keeps the filter below from running the parse a second time
    objs = messages.where(F.col("topic").isin(sorted(feeds))).select("topic", F.explode(F.array(decoded)).alias("d")).select("topic", "d.*")
    objs = objs.where(F.col("raw").isNotNull())
    # one (column, present, mismatched) entry per declared column of the
    # object's own topic, then a small two-sum aggregation per column
    checks = None
    for topic in sorted(feeds):
        entries = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col("raw")[c].isNotNull().cast("long").alias("present"),
                    (F.col("raw")[c].isNotNull() & F.col(f"typed{group_of[topic]}")[c].isNull()).cast("long").alias("mismatched"),
                )
                for c in feeds[topic].columns
            ]
        )
        checks = F.when(F.col("topic") == topic, entries) if checks is None else checks.when(F.col("topic") == topic, entries)
    long = (
        objs.select("topic", F.explode(checks).alias("c"))
        .groupBy("topic", F.col("c.column_name").alias("column_name"))
        .agg(F.sum("c.present").alias("present"), F.sum("c.mismatched").alias("mismatched"))
    )
    declared = catalog.select("topic", "column_name").distinct()
    return declared.join(long, ["topic", "column_name"], "left").select(
        "topic",
        "column_name",
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        F.coalesce("mismatched", F.lit(0)).cast("bigint").alias("mismatched"),
    )


def valid_location(location_text) -> F.Column:
    pair = location_pair(location_text)
    lat, lon = pair["latitude"], pair["longitude"]
    return F.coalesce(pair.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0), F.lit(False))


def validation_reasons(records: DataFrame, feeds: dict[str, Feed]) -> DataFrame:
    """Adds ``reasons`` (sorted codes that apply) and ``valid`` (no reason applies) to decoded records."""
    located = sorted(t for t, f in feeds.items() if f.has_location)
    codes = F.array(
        F.when(F.col("deviceID").isNull() | (F.trim("deviceID") == ""), F.lit(DEVICE_NULL)),
        F.when(F.col("id").isNull(), F.lit(ID_NULL)),
        F.when(F.col("topic").isin(located) & ~valid_location(F.col("location")), F.lit(LOCATION_BAD)),
        F.when(F.col("timestamp").isNull(), F.lit(TIME_NULL)),
    )
    reasons = F.filter(codes, lambda c: c.isNotNull())
    return records.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def lag_summary(records: DataFrame) -> DataFrame:
    """Per topic: records, NULL event times, largest lag, lags over 2 minutes and negative lags."""
    lag = (F.unix_micros("broker_ts") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return (
        records.select("topic", "timestamp", lag.alias("lag_s"))
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("timestamp").isNull(), True)).alias("null_time"),
            F.max("lag_s").alias("max_lag_s"),
            F.count(F.when(F.col("lag_s") > 120, True)).alias("over_2min"),
            F.count(F.when(F.col("lag_s") < 0, True)).alias("negative"),
        )
    )
