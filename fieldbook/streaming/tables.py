"""Keyed tables maintained by streaming jobs.

A streaming aggregation in update mode emits, each micro-batch, the new value of every key
that changed. ``append_changes`` stores those rows under their batch id (append only, so
a replayed batch never deletes anything), and ``current_rows`` reads the table back as one
row per key: the row of the key's latest batch. A replayed batch writes identical rows
under the same batch id, so either copy is the current one.

``compact`` writes the current rows as a snapshot next to the table; readers then start
from the newest snapshot and read only the batches after it, so reads stay proportional to
the keys and recent changes rather than to the whole history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.sources.files import mark, path_exists, qualified, subfolders

BATCH = "batch_id"
#: Written last into a folder that is complete.
_COMPLETE = "_COMPLETE"


def append_changes(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows under ``batch_id``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(BATCH).parquet(path)

    return write


def _write_folder(df: DataFrame, root: str, prefix: str, number: int) -> str:
    folder = f"{root}/{prefix}{number:020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(folder)
    mark(df.sparkSession, f"{folder}/{_COMPLETE}")
    return qualified(df.sparkSession, folder)


def _complete_folders(spark: SparkSession, root: str, prefix: str) -> dict[int, str]:
    """One complete folder per number."""
    return {
        int(folder.rsplit("/", 1)[-1][len(prefix):].split("-")[0]): folder
        for folder in subfolders(spark, root, prefix)
        if path_exists(spark, f"{folder}/{_COMPLETE}")
    }


def add_batches(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for rows that are added up on reading, so each batch has to
    count once. Every attempt at a batch has a folder of its own, of which :func:`all_batches`
    reads one."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_folder(batch, path.rstrip("/"), "batch-", batch_id)

    return write


def all_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of every batch stored by :func:`add_batches`: those of the latest summary, which
    stands for all batches up to its own number, and those of later batches."""
    summaries = _complete_folders(spark, path, _UPTO)
    last = max(summaries, default=-1)
    folders = [folder for number, folder in _complete_folders(spark, path, "batch-").items() if number > last]
    folders += [summaries[last]] if summaries else []
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def summarize_batches(spark: SparkSession, path: str, add_up: Callable[[DataFrame], DataFrame], schema: T.StructType) -> None:
    """Store the rows of all batches so far as one summary, added up by ``add_up``."""
    batches = _complete_folders(spark, path, "batch-")
    if max(batches, default=-1) > max(_complete_folders(spark, path, _UPTO), default=-1):
        _write_folder(add_up(all_batches(spark, path, schema)), path.rstrip("/"), _UPTO, max(batches))


SNAPSHOTS = "_snapshots"
_UPTO = "upto-"


def _snapshot_root(path: str) -> str:
    return path.rstrip("/") + SNAPSHOTS


def _latest_snapshot(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """(folder, last batch id it covers) of the newest committed snapshot, if any."""
    found = _complete_folders(spark, _snapshot_root(path), _UPTO)
    return (found[max(found)], max(found)) if found else None


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    parts = []
    snapshot = _latest_snapshot(spark, path)
    after = -1
    if snapshot is not None:
        folder, after = snapshot
        parts.append(spark.read.schema(schema).parquet(folder).withColumn(BATCH, F.lit(after).cast("long")))
    if path_exists(spark, path):
        parts.append(spark.read.schema(with_batch).parquet(path).filter(F.col(BATCH) > after))
    if not parts:
        return spark.createDataFrame([], with_batch)
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """One row per key (NULL keys included): the row written by the key's latest batch."""
    latest = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return (
        _stored(spark, path, schema)
        .withColumn("__pos", F.row_number().over(latest))
        .filter(F.col("__pos") == 1)
        .select(*schema.fieldNames())
    )


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> str | None:
    """Write the current rows, as of the newest stored batch, as a new snapshot folder and
    return it (None when there is nothing to compact). Earlier files stay where they are."""
    if not path_exists(spark, path):
        return None
    upto = spark.read.parquet(path).agg(F.max(BATCH)).first()[0]
    if upto is None:
        return None
    snapshot = _latest_snapshot(spark, path)
    if snapshot is not None and snapshot[1] >= upto:
        return snapshot[0]
    rows = current_rows(spark, path, keys, schema)
    return _write_folder(rows, _snapshot_root(path), _UPTO, upto)


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows committed by a file sink (its metadata log hides uncommitted files)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
