"""Helpers shared by the text operators: written copies, column names and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roadlake.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    Cuts the lineage before a table is read several times: a lost executor
    costs a new read of the written files, and later reads fetch only the
    columns they need.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same_as(left: str, right: str):
    """Equality of two columns in which NULL equals NULL."""
    return F.col(left).eqNullSafe(F.col(right))


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str | T.StructType) -> DataFrame:
    """Apply ``fn`` to every Arrow batch; it returns the output columns by name.

    A batch's values may be Arrow arrays, numpy arrays or lists.
    """
    names = df.columns
    struct = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    target = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = fn(batch.rename_columns(names))
            arrays = [
                out[f.name].cast(f.type) if isinstance(out[f.name], (pa.Array, pa.ChunkedArray)) else pa.array(out[f.name], f.type)
                for f in target
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=target.names)

    # mapInArrow cannot read columns whose names hold dots
    return df.toDF(*[f"c{i}" for i in range(len(names))]).mapInArrow(run, struct)


def hashed_sample(df: DataFrame, rows: int, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of ``df``, the same on every run: those whose hashed key falls below a threshold."""
    buckets = 1 << 30
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(buckets)) < int(buckets * rows / total))


def excerpt(text: str, most_chars: int, slices: int = 16) -> Column:
    """A text of at most ``most_chars`` characters; of a longer one, equal slices from its beginning to its end."""
    size, length = most_chars // slices, F.char_length(text).cast("long")
    start = lambda i: (F.floor(i * (length - size) / (slices - 1)) + 1).cast("int")
    cut = F.transform(F.sequence(F.lit(0), F.lit(slices - 1)), lambda i: F.substring(F.col(text), start(i), F.lit(size)))
    return F.when(length > most_chars, F.array_join(cut, "")).otherwise(F.col(text))


def held_out(fold: int, folds: int) -> Column:
    """Whether a document belongs to the fold that models must not learn from, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))
