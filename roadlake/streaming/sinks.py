"""Streaming sinks and the supervision of running queries.

``to_parquet`` appends each micro-batch to a Parquet dataset with its own
checkpoint.  Spark's file sink commits a batch's files in ``_spark_metadata``
and the checkpoint's commit log, so a stopped query restarted on the same
checkpoint neither repeats nor loses rows.  A *new* checkpoint pointed at a
dataset that already holds rows would silently skip batches, so it is refused.

``await_all`` watches every query a job started: when one fails, the others
are stopped and the failure is raised.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadlake.sources import fs

log = logging.getLogger(__name__)


class CheckpointMismatch(RuntimeError):
    """A fresh checkpoint was given for a dataset that already holds committed rows."""


def _has_commits(spark, checkpoint: str) -> bool:
    return bool(fs.list_names(spark, f"{checkpoint}/commits")) or bool(fs.list_names(spark, f"{checkpoint}/offsets"))


def _has_rows(spark, path: str) -> bool:
    if fs.list_names(spark, f"{path}/_spark_metadata"):
        return True
    return any(not n.startswith(("_", ".")) for n in fs.list_names(spark, path))


def check_checkpoint(spark, path: str, checkpoint: str) -> None:
    """Refuse a new checkpoint on a dataset that already holds rows."""
    if _has_rows(spark, path) and not _has_commits(spark, checkpoint):
        raise CheckpointMismatch(
            f"dataset {path} already holds rows but checkpoint {checkpoint} is new; "
            "restart on the dataset's own checkpoint or write to a new dataset"
        )


def to_parquet(
    df: DataFrame,
    path: str,
    checkpoint: str,
    *,
    partition_by=(),
    trigger: dict | None = None,
    query_name: str | None = None,
    options: dict | None = None,
) -> StreamingQuery:
    """Start appending a stream to a Parquet dataset; returns the running query.

    ``trigger`` takes ``DataStreamWriter.trigger`` keywords, e.g.
    ``{"availableNow": True}`` to consume what is there and stop, or
    ``{"processingTime": "1 minute"}``; by default Spark starts each
    micro-batch as soon as the previous one ends.
    """
    check_checkpoint(df.sparkSession, path, checkpoint)
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def await_all(queries: list[StreamingQuery], timeout_s: float | None = None, poll_s: float = 0.2) -> None:
    """Wait until every query has stopped; if one fails, stop the rest and raise its error."""
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    pending = list(queries)
    while pending:
        for q in list(pending):
            err = q.exception()
            if err is not None:
                for other in queries:
                    if other is not q and other.isActive:
                        other.stop()
                raise RuntimeError(f"streaming query {q.name or q.id} failed") from err
            if not q.isActive:
                pending.remove(q)
                progress = q.lastProgress or {}
                log.info(
                    "query %s finished: last batch %s, %s input rows",
                    q.name or q.id,
                    progress.get("batchId"),
                    progress.get("numInputRows"),
                )
        if pending:
            if deadline is not None and time.monotonic() > deadline:
                for q in pending:
                    q.stop()
                raise TimeoutError("streaming queries did not finish in time")
            time.sleep(poll_s)


def run_until_done(query: StreamingQuery) -> None:
    """Block until a query started with an ``availableNow`` trigger has consumed its input."""
    await_all([query])
