"""The corpus tables and the shared folders that corpus jobs write to."""

from __future__ import annotations

import uuid

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fieldbook.session import checkpoint_root, warehouse_root
from fieldbook.sources.tables import raw_path, read_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Corpus table ``name`` of ``base_dir``, with its declared columns. A file that Spark can't
    split is dealt out, so that work on its rows takes all cores."""
    rows, cores = read_table(spark, raw_path(base_dir, name), T._parse_datatype_string(SCHEMAS[name])), spark.sparkContext.defaultParallelism
    return rows if rows.rdd.getNumPartitions() >= cores else rows.repartition(cores)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder, so that nothing after it computes it again."""
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """Address of a folder for one run's files of ``name``, in the shared warehouse."""
    root = warehouse_root(spark)
    if root.startswith("file:") and not root.startswith("file://"):
        root = "file://" + root.removeprefix("file:")
    return f"{root.rstrip('/')}/{name}/run-{uuid.uuid4().hex}"


def file_system(address: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of ``address``, which may use Hadoop's names for S3."""
    scheme, separator, rest = address.partition("://")
    return pafs.FileSystem.from_uri({"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + separator + rest)


def open_for_writing(folder: str, name: str) -> tuple[str, pafs.FileSystem, str]:
    """A new file's address, file system and path. The name gets a part of its own, so
    repeated attempts of one task never write to the same file."""
    address = f"{folder}/{uuid.uuid4().hex[:12]}-{name}"
    system, path = file_system(address)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return address, system, path
