"""Large repeated texts moved out of a dataset into an archive that holds each of them once.

The slim dataset keeps a text's SHA-256 in its place.  Every micro-batch writes
to folders of its own, first in the archive and then in the slim dataset.  A
batch that is tried again replaces what its first try wrote, and a row never
shows before its text does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.session import materialize
from roadlake.sources import fs


@dataclass(frozen=True)
class Archive:
    """The archive of one text column and the dataset that refers to it."""

    root: str
    column: str

    @property
    def key(self) -> str:
        return f"{self.column}_key"

    def texts(self, spark: SparkSession) -> DataFrame:
        """(key, text, batch): every archived text once, with the batch that brought it."""
        schema = T.StructType([T.StructField(self.key, T.StringType()), T.StructField(self.column, T.StringType()), T.StructField("batch", T.LongType())])
        path = f"{self.root}/texts"
        return spark.read.schema(schema).parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], schema)

    def rows(self, spark: SparkSession) -> DataFrame:
        """The slim dataset."""
        return spark.read.parquet(f"{self.root}/rows").drop("batch")

    def whole_rows(self, spark: SparkSession) -> DataFrame:
        """The slim dataset with the texts looked up again."""
        return self.rows(spark).join(self.texts(spark).drop("batch"), self.key, "left")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Archive the batch's new texts, then add its rows without them."""
        spark = batch.sparkSession
        rows = materialize(batch.withColumn(self.key, F.sha2(self.column, 256)))
        texts = rows.where(F.col(self.key).isNotNull()).groupBy(self.key).agg(F.min(self.column).alias(self.column))
        known = self.texts(spark).where(F.col("batch") < batch_id).select(self.key)
        texts.join(known, self.key, "left_anti").write.mode("overwrite").parquet(f"{self.root}/texts/batch={batch_id}")
        rows.drop(self.column).write.mode("overwrite").parquet(f"{self.root}/rows/batch={batch_id}")

    def start(self, stream: DataFrame, trigger: dict | None = None):
        """Start the stream that archives what arrives; its checkpoint lies beside the archive."""
        writer = stream.writeStream.foreachBatch(self.store).option("checkpointLocation", f"{self.root}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()
