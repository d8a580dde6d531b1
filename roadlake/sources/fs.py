"""Small file-system helpers over Hadoop's FileSystem API.

They work for every URI scheme the cluster's Hadoop configuration knows
(``file:``, ``hdfs:``, ``s3a:``), so the same job code runs against a local
folder in tests and an object store in production.  Only metadata calls and
tiny marker files go through the Spark driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        return bytes(data).decode("utf-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that appears complete or not at all; an existing file is never replaced.

    The text goes to a hidden sibling first and is renamed to its name.
    """
    fs, p = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise FileExistsError(f"another writer has published {path}")


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds; only for folders that the caller has made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def signature(spark: SparkSession, path: str) -> tuple:
    """(newest modification time, total bytes, file count) of a file or folder; changes when its content does."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return (0, 0, 0)
    status = fs.getFileStatus(p)
    if status.isFile():
        return (int(status.getModificationTime()), int(status.getLen()), 1)
    files = fs.listFiles(p, True)
    newest, size, count = 0, 0, 0
    while files.hasNext():
        f = files.next()
        newest = max(newest, int(f.getModificationTime()))
        size += int(f.getLen())
        count += 1
    return (newest, size, count)


def replace(spark: SparkSession, source: str, path: str) -> None:
    """Move the file ``source`` to ``path``; a file that is there is replaced."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(path)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(_fs(spark, path)[0].getUri(), spark._jsparkSession.sessionState().newHadoopConf())
    how = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    how[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(old, new, how)


def copy(spark: SparkSession, source: str, path: str) -> None:
    """Copy one file to a new path."""
    fs, old = _fs(spark, source)
    to, new = _fs(spark, path)
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, old, to, new, False, False, fs.getConf())


def size_and_time(spark: SparkSession, path: str) -> tuple[int, int]:
    """Length in bytes and modification time in milliseconds of a file."""
    fs, p = _fs(spark, path)
    status = fs.getFileStatus(p)
    return int(status.getLen()), int(status.getModificationTime())
