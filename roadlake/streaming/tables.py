"""Datasets that are replaced as a whole, with an atomic swap for readers.

A ``VersionedDataset`` keeps each version in its own folder
(``<root>/v=<n>-<attempt>``) and a small pointer file per version
(``<root>/_versions/<n>.json``).  A writer fills a new folder completely and
then adds the next pointer; no pointer is ever changed or removed, and the
highest one is current.  A reader therefore sees either the old or the new
version, at every moment, and a writer that dies half way leaves only a folder
that no pointer names.  The pointer also records the latest batches that have
been merged, which makes replayed batches harmless.

``KeyedTable`` builds merge-by-key (upsert) tables on top of it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadlake.sources import fs

POINTERS = "_versions"

# How many of the latest batches a pointer remembers; older ones must not be replayed.
KEPT_BATCHES = 1000


class VersionedDataset:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _state(self) -> dict:
        names = [n for n in fs.list_names(self.spark, f"{self.root}/{POINTERS}") if n.endswith(".json") and not n.startswith(".")]
        if not names:
            return {"version": 0, "batches": []}
        return json.loads(fs.read_text(self.spark, f"{self.root}/{POINTERS}/{max(names)}"))

    @property
    def version(self) -> int:
        return int(self._state()["version"])

    def applied(self, batch_key: str) -> bool:
        return batch_key in self._state().get("batches", [])

    def current_path(self) -> str | None:
        state = self._state()
        return state.get("path") if state["version"] else None

    def read(self, schema=None) -> DataFrame | None:
        path = self.current_path()
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def commit(self, df: DataFrame, partition_by=(), batch_key: str | None = None) -> str:
        """Write ``df`` as the next version, then publish it atomically."""
        state = self._state()
        nxt = int(state["version"]) + 1
        path = f"{self.root}/v={nxt}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        batches = list(state.get("batches", []))
        if batch_key is not None:
            batches.append(batch_key)
        pointer = {"version": nxt, "path": path, "batches": batches[-KEPT_BATCHES:]}
        fs.publish_text(self.spark, f"{self.root}/{POINTERS}/{nxt:012d}.json", json.dumps(pointer))
        return path


class KeyedTable:
    """A table with one row per key, merged batch by batch.

    ``combine(union_of_old_and_new)`` must reduce rows of the same key to one
    and be associative, e.g. keep the latest row or merge partial aggregates.
    Each merge is tagged with a batch key; a batch already merged is skipped,
    so replays and reruns change nothing.
    """

    def __init__(self, spark: SparkSession, root: str, combine: Callable[[DataFrame], DataFrame]):
        self.data = VersionedDataset(spark, root)
        self.combine = combine

    def merge(self, updates: DataFrame, batch_key: str) -> bool:
        if self.data.applied(batch_key):
            return False
        current = self.data.read(updates.schema)
        merged = updates if current is None else current.unionByName(updates)
        self.data.commit(self.combine(merged), batch_key=batch_key)
        return True

    def read(self) -> DataFrame | None:
        return self.data.read()
