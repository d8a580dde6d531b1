"""Session settings shared by every job.

Event times in the feeds are UTC instants, and zoneless payload timestamps are
read as UTC, so every job pins the session time zone to UTC before planning.

Jobs that land data (lakes, checkpoints, state tables, side outputs) write
under the shared folder that the cluster names in ``spark.checkpoint.dir``.
On a cluster that setting must be present; only a local-mode session without
it gets a fresh private folder, since there is no other machine to share with.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadlake.sources import fs


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; hours and days are UTC hours and days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and landed datasets.

    Read from the session's checkpoint directory (``spark.checkpoint.dir``).
    Only a local-mode session without one gets a new private folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not _is_local(spark):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadlake-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/roadlake/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and continue from the written copy.

    Used where a plan reads the same input more than once: the input is
    computed once, each reader fetches only the columns it needs, and a lost
    executor costs a re-read of the written copy, not a replay of the whole
    lineage.
    """
    path = work_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def written_once(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written once like ``materialize``, for use inside the block only; the copy is removed at its end."""
    spark = df.sparkSession
    path = work_dir(spark, "step")
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs.remove_folder(spark, path)
