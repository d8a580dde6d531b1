"""Topics to lake: land every feed topic in its own checkpointed Parquet dataset.

For each feed one streaming query reads the topic from its earliest offset,
decodes payloads under the feed's declared schema, marks ``timestamp`` as
event time with a 2-minute watermark and appends every micro-batch to
``<root>/data/<topic>`` with its checkpoint at ``<root>/checkpoints/<topic>``.

The watermark sits in front of a stateless sink, so it removes nothing: late,
repeated, future-dated and unparsable rows are all landed.  It is declared so
that any stateful step added downstream (windows, joins, deduplication) gets
bounded state.  Each query is a single stage with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadlake.catalog import Feed
from roadlake.operators.records import decode_feed
from roadlake.sources.topics import TopicLog, read_topics_stream
from roadlake.streaming.sinks import await_all, to_parquet


@dataclass(frozen=True)
class Lake:
    """Dataset and checkpoint paths of a lake rooted at a folder or bucket."""

    root: str

    def data_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/data/{name}"

    def checkpoint_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"


def with_event_time(df: DataFrame, feed: Feed) -> DataFrame:
    """Declare the feed's event-time column with its watermark delay; no row is removed."""
    return df.withWatermark(feed.time_col, feed.delay)


def feed_stream(spark: SparkSession, log: TopicLog, feed: Feed, keep=()) -> DataFrame:
    """The decoded, watermarked stream of one feed."""
    return with_event_time(decode_feed(read_topics_stream(spark, log, feed.topic), feed, keep=keep), feed)


def start_feed(
    spark: SparkSession,
    log: TopicLog,
    feed: Feed,
    lake: Lake,
    *,
    trigger: dict | None = None,
    partition_by=(),
    name: str | None = None,
) -> StreamingQuery:
    name = name or feed.topic
    return to_parquet(
        feed_stream(spark, log, feed),
        lake.data_path(name),
        lake.checkpoint_path(name),
        trigger=trigger,
        partition_by=partition_by,
        query_name=None,
    )


def ingest(
    spark: SparkSession,
    log: TopicLog,
    feeds: dict[str, Feed],
    lake: Lake,
    *,
    trigger: dict | None = None,
    partition_by=(),
    wait: bool = True,
    timeout_s: float | None = None,
) -> list[StreamingQuery]:
    """Start one landing query per feed; with ``wait``, supervise them until they stop.

    ``partition_by`` names columns to partition every dataset by (none by
    default).  If any feed's query fails, the others are stopped and the
    error is raised.
    """
    queries = []
    try:
        for topic in sorted(feeds):
            queries.append(start_feed(spark, log, feeds[topic], lake, trigger=trigger, partition_by=partition_by))
    except Exception:
        for q in queries:
            q.stop()
        raise
    if wait:
        await_all(queries, timeout_s=timeout_s)
    return queries


def read_landed(spark: SparkSession, lake: Lake, feed: Feed, name: str | None = None) -> DataFrame:
    """A landed feed dataset read back in batch under the feed's declared schema."""
    return spark.read.schema(feed.schema).parquet(lake.data_path(name or feed.topic))
