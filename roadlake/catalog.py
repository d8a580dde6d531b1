"""Feed descriptors: the declared schema of every feed, read from the catalog.

A feed is one message topic whose JSON payloads share a declared record
schema.  The catalog table (``topic, feed, ordinal, column_name, data_type,
event_time``) is the single place where those schemas are declared; writers,
readers, database loaders and validators all take their columns from it.

The catalog is schema metadata with one row per declared column, so it is
read to the Spark driver once to build ``StructType`` objects.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadlake.sources import fs

# Catalog type names and the Spark types they declare.
CATALOG_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}

# Watermark delay used by every feed.
DEFAULT_DELAY = "2 minutes"


@dataclass(frozen=True)
class Feed:
    """One feed: its topic, short name, declared record schema and event-time column."""

    topic: str
    name: str
    schema: T.StructType
    time_col: str = "timestamp"
    delay: str = DEFAULT_DELAY
    columns: tuple[str, ...] = field(default=())

    def __post_init__(self):
        if not self.columns:
            object.__setattr__(self, "columns", tuple(f.name for f in self.schema.fields))

    @property
    def has_location(self) -> bool:
        return "location" in self.columns

    def with_schema(self, schema: T.StructType) -> "Feed":
        """The same feed decoded under another declared schema."""
        return Feed(self.topic, self.name, schema, self.time_col, self.delay)


def spark_type(name: str) -> T.DataType:
    key = name.strip().lower()
    if key in CATALOG_TYPES:
        return CATALOG_TYPES[key]
    return T._parse_datatype_string(key)


def feeds_from_rows(rows) -> dict[str, Feed]:
    """Build feed descriptors, keyed by topic, from catalog rows."""
    by_topic: dict[str, list] = {}
    for r in rows:
        by_topic.setdefault(r["topic"], []).append(r)
    feeds = {}
    for topic, cols in sorted(by_topic.items()):
        cols = sorted({(c["ordinal"], c["column_name"]): c for c in cols}.values(), key=lambda c: c["ordinal"])
        schema = T.StructType([T.StructField(c["column_name"], spark_type(c["data_type"]), True) for c in cols])
        time_cols = [c["column_name"] for c in cols if c["event_time"]]
        feeds[topic] = Feed(topic, cols[0]["feed"], schema, time_cols[0] if time_cols else "timestamp")
    return feeds


def load_feeds(catalog: DataFrame) -> dict[str, Feed]:
    """Read the catalog table (a few dozen rows of metadata) into feed descriptors."""
    rows = catalog.select("topic", "feed", "ordinal", "column_name", "data_type", "event_time").distinct().collect()
    return feeds_from_rows([r.asDict() for r in rows])


def catalog_path(base: str) -> str:
    return f"{base.rstrip('/')}/feed_catalog.parquet"


_FEEDS_CACHE: dict[tuple, dict[str, Feed]] = {}


def read_feeds(spark: SparkSession, base: str) -> dict[str, Feed]:
    """Feed descriptors from ``<base>/feed_catalog.parquet``.

    The parsed catalog is kept in this process, keyed by its path and file
    signature, so jobs that consult it several times read it once; a
    changed catalog has a new signature and is read again.
    """
    path = catalog_path(base)
    key = (path, fs.signature(spark, path))
    if key not in _FEEDS_CACHE:
        _FEEDS_CACHE[key] = load_feeds(spark.read.parquet(path))
    return _FEEDS_CACHE[key]


def union_schema(feeds: dict[str, Feed]) -> T.StructType:
    """One struct holding every declared column of every feed, for a single-pass decode.

    Raises when two feeds declare the same column name with different types.
    """
    fields: dict[str, T.StructField] = {}
    for feed in feeds.values():
        for f in feed.schema.fields:
            seen = fields.get(f.name)
            if seen is not None and seen.dataType != f.dataType:
                raise ValueError(f"column {f.name} is declared as {seen.dataType} and {f.dataType}")
            fields.setdefault(f.name, f)
    return T.StructType(list(fields.values()))


# The five city feeds as declared by the standard catalog: topic, short name
# and record columns (name, catalog type) in declared order.  humidity is a
# double, as it is sent.
STANDARD_FEED_COLUMNS = {
    "vehicle_data": ("vehicle", [
        ("id", "string"), ("deviceID", "string"), ("timestamp", "timestamp"), ("location", "string"),
        ("speed", "double"), ("direction", "string"), ("make", "string"), ("model", "string"),
        ("year", "int"), ("fuelType", "string"),
    ]),
    "gps_data": ("gps", [
        ("id", "string"), ("deviceID", "string"), ("timestamp", "timestamp"), ("speed", "double"),
        ("direction", "string"), ("vehicleType", "string"),
    ]),
    "traffic_data": ("traffic", [
        ("id", "string"), ("deviceID", "string"), ("cameraID", "string"), ("location", "string"),
        ("timestamp", "timestamp"), ("snapshot", "string"),
    ]),
    "weather_data": ("weather", [
        ("id", "string"), ("deviceID", "string"), ("timestamp", "timestamp"), ("location", "string"),
        ("temperature", "double"), ("weatherCondition", "string"), ("precipitation", "double"),
        ("windSpeed", "double"), ("humidity", "double"), ("airQualityIndex", "double"),
    ]),
    "emergency_data": ("emergency", [
        ("id", "string"), ("deviceID", "string"), ("incidentID", "string"), ("type", "string"),
        ("timestamp", "timestamp"), ("location", "string"), ("status", "string"), ("description", "string"),
    ]),
}


def standard_feeds() -> dict[str, Feed]:
    """The five city feeds without reading a catalog table."""
    rows = [
        {"topic": topic, "feed": name, "ordinal": i, "column_name": c, "data_type": t, "event_time": c == "timestamp"}
        for topic, (name, cols) in STANDARD_FEED_COLUMNS.items()
        for i, (c, t) in enumerate(cols, start=1)
    ]
    return feeds_from_rows(rows)
