"""File-system checks through Hadoop's FileSystem, so they work on any store Spark reads
(local disk, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and authority, the same from any working directory for any
    path that isn't relative."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def mark(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path``."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, False).close()


def first_line(spark: SparkSession, path: str) -> str | None:
    """First line of a text file, unpacked if its name says that it is compressed; None if empty."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration())
    codec, stream = codecs.getCodec(hpath), fs.open(hpath)
    try:
        reader = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        return jvm.java.io.BufferedReader(reader).readLine()
    finally:
        stream.close()


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def subfolders(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Fully qualified paths of the folders directly under ``path`` whose names start with
    ``prefix``; empty when ``path`` does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [
        status.getPath().toString()
        for status in fs.listStatus(hpath)
        if status.isDirectory() and status.getPath().getName().startswith(prefix)
    ]
