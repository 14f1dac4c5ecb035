"""Files and folders wherever Spark can reach them: listing, renaming, copying, claiming.

All calls go through Hadoop's file systems, so paths may lie on any store that the
session can read.  They touch names only, apart from :func:`copy`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Name and size of the files directly in ``folder`` that readers of a table see; none if it is absent."""
    fs, where = _open(spark, folder)
    if not fs.exists(where):
        return {}
    found = ((s.getPath().getName(), s) for s in fs.listStatus(where))
    return {name: s.getLen() for name, s in found if s.isFile() and name[0] not in "._"}


def folders(spark: SparkSession, parent: str) -> list[str]:
    """Paths of the folders in ``parent``, ordered; none if it is absent."""
    fs, where = _open(spark, parent)
    return sorted(s.getPath().toString() for s in fs.listStatus(where) if s.isDirectory()) if fs.exists(where) else []


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _open(spark, path)
    return fs.exists(where)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a file another name.  Fails if it cannot be done."""
    fs, where = _open(spark, source)
    if not fs.rename(where, _open(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file.  Readers of the target's folder see it whole or not at all."""
    hidden = f"{target.rpartition('/')[0]}/_copy-{uuid.uuid4().hex}"
    (fs, a), (_, b) = _open(spark, source), _open(spark, hidden)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, a, fs, b, False, spark._jsc.hadoopConfiguration())
    rename(spark, hidden, target)


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file.  False if it is there already, so only one of several callers gets it."""
    fs, where = _open(spark, path)
    return not fs.exists(where) and fs.createNewFile(where)


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder.  Callers pass only folders that they have made themselves in the same run."""
    fs, where = _open(spark, folder)
    fs.delete(where, True)
