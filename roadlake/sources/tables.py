"""Batch readers for the registry and trip tables.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Readers return
plain DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when it yields fewer partitions than the cluster has cores.

    A file stored as a few large row groups scans in a few tasks, which
    leaves most cores idle during CPU-heavy steps such as JSON decoding.  A
    large table scans in many splits and is returned unchanged, with no
    shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def messages(spark: SparkSession, base: str, spread_rows: bool = False) -> DataFrame:
    """The message log: Kafka's columns (key, value, topic, partition, offset, timestamp, timestampType).

    ``spread_rows`` spreads a scan that yields too few partitions over all
    cores, for jobs that decode every payload.
    """
    df = read_table(spark, base, "feed_messages")
    return spread(df) if spread_rows else df


def catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_catalog")


def cameras(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cameras")


def devices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "devices")


def trips(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trips")


def trip_steps(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trip_steps")
