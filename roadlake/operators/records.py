"""Messages to typed records.

``decode_feed`` decodes one topic under its declared schema, the shape every
landed dataset has.  ``decode_records`` decodes messages of all catalog topics
in one pass over the log: a single ``from_json`` under the union of the
declared schemas, with each column kept only for the topics that declare it.
That reads the log once for multi-feed analyses instead of once per feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.catalog import Feed, union_schema
from roadlake.functions.payload import decode_json, payload_text

# Message columns kept beside a decoded record to identify its delivery.
DELIVERY_COLUMNS = ("topic", "partition", "offset")


def decode_feed(messages: DataFrame, feed: Feed, keep=()) -> DataFrame:
    """One row per message of ``feed.topic``: ``keep`` columns, then the declared columns in order."""
    rows = messages.where(F.col("topic") == feed.topic)
    data = decode_json(payload_text("value"), feed.schema).alias("data")
    return rows.select(*keep, data).select(*keep, *[F.col("data")[c].alias(c) for c in feed.columns])


def type_groups(feeds: dict[str, Feed]) -> list[list[str]]:
    """Groups of topics whose declared columns agree on type, in topic order."""
    groups: list[tuple[list[str], dict]] = []
    for topic in sorted(feeds):
        types = {f.name: f.dataType for f in feeds[topic].schema.fields}
        for members, seen in groups:
            if all(seen.get(c, t) == t for c, t in types.items()):
                members.append(topic)
                seen.update(types)
                break
        else:
            groups.append(([topic], dict(types)))
    return [members for members, _ in groups]


def _common_type(types: list[T.DataType]) -> T.DataType:
    if all(t == types[0] for t in types):
        return types[0]
    if all(isinstance(t, T.NumericType) for t in types):
        return T.DoubleType()
    return T.StringType()


def decode_records(messages: DataFrame, feeds: dict[str, Feed], columns=None, topics=None) -> DataFrame:
    """Every message of a catalog topic (or of ``topics`` only) as a record, in one pass.

    Columns: ``topic, partition, offset, broker_ts`` and each declared column
    (or only ``columns``), NULL for topics that do not declare it.  Topics
    whose declarations agree share one ``from_json``.  A column declared with
    different types by different topics is decoded under each topic's own
    type, then widened to one type (double for numbers, else string).
    """
    if topics is not None:
        feeds = {t: f for t, f in feeds.items() if t in set(topics)}
    wanted = None if columns is None else set(columns)
    groups = type_groups(feeds)
    topic_list = sorted(feeds)
    rows = messages.where(F.col("topic").isin(topic_list))
    text = payload_text("value")
    parsed, schemas = [], []
    for i, members in enumerate(groups):
        schema = union_schema({t: feeds[t] for t in members})
        if wanted is not None:
            schema = T.StructType([f for f in schema.fields if f.name in wanted])
        schemas.append(schema)
        parsed.append(decode_json(text, schema).alias(f"_d{i}"))
    # passing through explode keeps later filters on decoded columns from
    # being pushed below the parse, which would then run twice
    record = F.explode(F.array(F.struct(*parsed))).alias("_d")
    rows = rows.select("topic", "partition", "offset", F.col("timestamp").alias("broker_ts"), record)
    names: list[str] = []
    for topic in topic_list:
        for c in feeds[topic].columns:
            if c not in names and (wanted is None or c in wanted):
                names.append(c)
    cols = []
    for c in names:
        parts = [(i, members) for i, members in enumerate(groups) if c in {f.name for f in schemas[i].fields}]
        out_type = _common_type([schemas[i][c].dataType for i, _ in parts])
        value = None
        for i, members in parts:
            declaring = [t for t in members if c in feeds[t].columns]
            v = F.col(f"_d._d{i}")[c].cast(out_type)
            cond = F.col("topic").isin(declaring)
            value = F.when(cond, v) if value is None else value.when(cond, v)
        if len(parts) == 1 and len([t for t in parts[0][1] if c in feeds[t].columns]) == len(topic_list):
            value = F.col(f"_d._d{parts[0][0]}")[c]
        cols.append(value.alias(c))
    return rows.select("topic", "partition", "offset", "broker_ts", *cols)
