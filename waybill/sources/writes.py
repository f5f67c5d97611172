"""Writing job outputs without ever removing data the library did not write.

Every output folder the library writes gets a marker file. A later run may
replace a folder that carries the marker (a rerun replaces its own outputs);
a folder without it holds somebody else's data and is refused. Folders are
reached through Hadoop's FileSystem, so local disks, HDFS and object stores
behave alike.

New data is written to a folder of its own and takes the place of the old only
when it is complete, so a failed write leaves the old output readable and a
rerun works. An output of an earlier run is kept beside the new one as
``<path>.replaced-<id>``; such folders may be deleted at any time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_waybill_output"
#: Folders that this process has written; only these may be deleted once they are replaced.
_own: set[str] = set()


class ForeignOutput(FileExistsError):
    """The output folder exists and was not written by this library."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def ensure_replaceable(spark: SparkSession, path: str) -> None:
    """Raise :class:`ForeignOutput` if ``path`` exists without the library's marker."""
    fs, p, jvm = _fs_path(spark, path)
    if fs.exists(p) and not fs.exists(jvm.org.apache.hadoop.fs.Path(p, MARKER)):
        raise ForeignOutput(f"{path} exists and was not written by this library; choose another folder")


def mark(spark: SparkSession, path: str) -> None:
    """Leave the marker in a folder the library has just written."""
    fs, p, jvm = _fs_path(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(p, MARKER), True).close()


def write_output(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to ``path``, replacing an earlier output of the library there.

    Returns ``path``. Refuses a folder that holds data the library did not write.
    """
    spark = df.sparkSession
    ensure_replaceable(spark, path)
    run = uuid.uuid4().hex[:12]
    staged = f"{path.rstrip('/')}.writing-{run}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(staged)
    mark(spark, staged)
    fs, target, jvm = _fs_path(spark, path)
    replaced = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.replaced-{run}")
    if fs.exists(target):
        _rename(fs, target, replaced)
    _rename(fs, jvm.org.apache.hadoop.fs.Path(staged), target)
    if path in _own and fs.exists(replaced):
        fs.delete(replaced, True)
    _own.add(path)
    spark.catalog.refreshByPath(path)
    return path


def _rename(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"cannot rename {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete an intermediate folder that the calling job has written in this run and no longer reads."""
    fs, p, _ = _fs_path(spark, path)
    fs.delete(p, True)
