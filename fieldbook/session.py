"""Session helpers: a recommended session for scripts and the shared folders jobs write to."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from fieldbook.sources.files import qualified


def build_session(
    master: str | None = None,
    app_name: str = "fieldbook",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and partition counts from runtime sizes, splits
    skewed join partitions, and the session time zone is UTC because every day and month
    bucket in the jobs is a UTC calendar bucket. Streaming state lives in RocksDB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # streaming state (latest reading per patient, running campaign totals, open
        # windows) grows with the keys; RocksDB keeps it on local disk rather than the heap
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Make the session time zone UTC, so text times parse as UTC and dates are UTC days."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _join(root: str, *parts: str) -> str:
    root = root.rstrip("/")
    return "/".join([root, *parts])


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where jobs publish their tables."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for streaming checkpoints and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset, checkpoints go to a
    ``_checkpoints`` folder under the warehouse, which a cluster keeps on shared storage too.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return _join(warehouse_root(spark), "_checkpoints")


def source_tag(spark: SparkSession, path: str) -> str:
    """A short stable tag for an input folder, so that state kept for one input is never
    mixed with state kept for another."""
    return hashlib.sha1(qualified(spark, path).encode("utf-8")).hexdigest()[:10]


def stream_paths(spark: SparkSession, job: str, source_dir: str) -> tuple[str, str]:
    """(table folder, checkpoint folder) of a streaming job reading ``source_dir``."""
    tag = source_tag(spark, source_dir)
    table = _join(warehouse_root(spark), f"{job}_{tag}")
    checkpoint = _join(checkpoint_root(spark), f"{job}_{tag}")
    return table, checkpoint


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    Used where a plan would otherwise be computed twice (for example once to sample cut
    points and once to rank), and before overwriting a table that the plan reads. The
    checkpoint is reliable storage, so a lost executor does not force a recomputation.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_join(checkpoint_root(spark), "lineage"))
    return df.checkpoint(eager=True)
