"""File-system helpers that work for any Hadoop-compatible path (local, HDFS, S3)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files directly inside ``path`` (hidden and marker files skipped)."""
    fs, jpath = _fs(spark, path)
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append(status.getPath().toString())
    return sorted(out)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders directly inside ``path``."""
    fs, jpath = _fs(spark, path)
    return sorted(s.getPath().toString() for s in fs.listStatus(jpath) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def full_path(spark: SparkSession, path: str) -> str:
    """The path with the scheme and folder that Spark reports for its files."""
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toString()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders that they made in the same run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)
