"""Typed readers for raw tables (Parquet or CSV) and the overwrite-on-rerun table sink."""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.sources.files import first_line, mark, path_exists, subfolders
from fieldbook.sources.schemas import RAW_SCHEMAS


@dataclass(frozen=True)
class RawFile:
    """A raw table at a path of its own, with its schema if that isn't the declared one."""

    path: str
    schema: T.StructType | None = None


#: The folder that holds all raw tables, or the file of each table by name.
RawTables = str | Mapping[str, RawFile]


def raw_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of raw table ``name`` inside ``base_dir`` (one file or folder per table)."""
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read ``path`` with a declared schema, never by inference.

    Columns are bound by name: columns that the schema lacks are left out, and declared ones
    that the file lacks are NULL. CSV needs a header row in every file, and turns values that do
    not fit the declared type into NULL instead of failing (PERMISSIVE mode).
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return read_csv(spark, path, schema, **options).select(*(f"`{name}`" for name in schema.fieldNames()))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Read the CSV files of ``path``, each by its own header row, whatever the order and number
    of its columns.

    The result has the columns of ``schema``, NULL where a file lacks one, and then all others
    that any file has, as text. Files with the same header are read together; to find them, the
    first line of each file is read when the job is planned.
    """
    by_header: dict[str, list[str]] = {}
    for file in sorted(spark.read.text(path).inputFiles()):
        line = first_line(spark, file)
        if line:
            by_header.setdefault(line, []).append(file)
    rows = spark.createDataFrame([], schema)
    declared = {field.name: field for field in schema}
    for number, files in enumerate(by_header.values()):
        header = spark.read.options(**options).option("header", "true").csv(files[0]).columns
        stored = T.StructType([declared.get(name, T.StructField(name, T.StringType())) for name in header])
        reader = spark.read.schema(stored).option("header", "true").option("mode", "PERMISSIVE")
        part = reader.options(**options).csv(files)
        missing = {name: F.lit(None).cast(field.dataType) for name, field in declared.items() if name not in header}
        extra = [name for name in header if name not in declared]
        part = part.withColumns(missing).select(*(f"`{name}`" for name in [*declared, *extra]))
        rows = rows.unionByName(part, allowMissingColumns=True) if number else part
    return rows


def csv_mode(fmt: str, strict: bool) -> dict[str, str]:
    """Read options under which CSV values that don't fit their type fail the job."""
    return {"mode": "FAILFAST"} if strict and fmt == "csv" else {}


def read_raw(
    spark: SparkSession, tables: RawTables, name: str, fmt: str = "parquet", strict: bool = False
) -> DataFrame:
    """Read raw table ``name`` with its declared schema or that of its ``RawFile``.

    With ``strict``, CSV text in a column of numbers that isn't one fails the job.
    """
    file = RawFile(raw_path(tables, name, fmt)) if isinstance(tables, str) else tables[name]
    return read_table(spark, file.path, file.schema or RAW_SCHEMAS[name], fmt, **csv_mode(fmt, strict))


def _table_root(spark: SparkSession, name: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def _versions(spark: SparkSession, name: str) -> Iterator[str]:
    """Folders of the committed versions of table ``name``, the newest first."""
    for path in sorted(subfolders(spark, _table_root(spark, name), _VERSION_PREFIX), reverse=True):
        if path_exists(spark, f"{path}/{_COMPLETE}"):
            yield path


def latest_version(spark: SparkSession, name: str) -> str | None:
    """Folder of the newest committed version of published table ``name``, if any."""
    return next(_versions(spark, name), None)


def read_published(spark: SparkSession, name: str, fmt: str = "parquet") -> DataFrame | None:
    """The newest committed version of published table ``name`` (None if never published)."""
    path = latest_version(spark, name)
    return None if path is None else spark.read.format(fmt).load(path)


_VERSION_PREFIX = "run-"
#: Written last into each version; the writer's own success marker can be switched off.
_COMPLETE = "_COMPLETE"


def _new_version(spark: SparkSession, name: str) -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{_table_root(spark, name)}/{_VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


#: For ``write_table``: replace whatever version is there.
ANY_VERSION = "any"


def _commit(spark: SparkSession, name: str, path: str, replaces: str | None) -> None:
    """Make version ``path`` count, unless the newest one is no longer ``replaces``."""
    if replaces != ANY_VERSION and latest_version(spark, name) != replaces:
        raise RuntimeError(f"table {name} has changed since this run read it; run the job again")
    mark(spark, f"{path}/{_COMPLETE}")


def write_table(
    df: DataFrame, name: str, fmt: str = "parquet", replaces: str | None = ANY_VERSION
) -> DataFrame:
    """Publish ``df`` as table ``name`` in the session's warehouse and return it.

    Every run writes a new version folder, ``<warehouse>/<name>/run-<time>-<id>``, and
    points the catalog name at it, so a rerun replaces what the table shows instead of
    appending to it, a failed run leaves the previous version in place, and no earlier
    file is ever deleted. ``read_published`` finds the newest version from any session.

    A job that builds on the table's ``latest_version`` passes it as ``replaces`` (None if there
    was none). If another run has published meanwhile, the write fails and changes nothing.
    """
    spark = df.sparkSession
    path = _new_version(spark, name)
    df.write.format(fmt).save(path)
    _commit(spark, name, path, replaces)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source=fmt)
    return spark.read.format(fmt).load(path)


#: Parts of a table that is merged into. A table keeps the number that it was begun with.
MERGE_PARTS = 256
_PART = "key_part"


def _newest_parts(spark: SparkSession, name: str) -> dict[int, str]:
    """The newest folder of each part of a table that is merged into."""
    newest: dict[int, str] = {}
    for version in _versions(spark, name):
        for folder in subfolders(spark, version, f"{_PART}="):
            newest.setdefault(int(folder.rpartition("=")[2]), folder)
    return newest


def read_merged(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """The current rows of a table that is merged into; none if it doesn't exist yet."""
    folders = _newest_parts(spark, name).values()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_table(
    incoming: DataFrame, name: str, key: str, combine: Callable[[DataFrame], DataFrame], parts: int = MERGE_PARTS
) -> DataFrame:
    """Merge ``incoming`` rows into table ``name`` and return all of its current rows.

    The table is kept in ``parts`` by a hash of ``key``. Only the parts that have new rows are
    read and written again: ``combine`` gets their old and new rows and returns what is to stay,
    in the same columns. The version folder of a merge holds the parts that it wrote, and readers
    take the newest folder of each part, so a merge that stops halfway changes nothing. If
    another merge publishes first, this one fails rather than lose its rows. In the session the
    table is a temporary view; ``read_merged`` finds it from any other.
    """
    spark, schema = incoming.sparkSession, incoming.schema
    before, held = latest_version(spark, name), _newest_parts(spark, name)
    part = F.pmod(F.xxhash64(key), F.lit(parts))
    touched = [row[0] for row in incoming.select(part).distinct().collect()]
    older = [held[number] for number in touched if number in held]
    rows = spark.read.schema(schema).parquet(*older).unionByName(incoming) if older else incoming
    path = _new_version(spark, name)
    # adaptive execution splits large parts and keeps small ones in one file
    combine(rows).withColumn(_PART, part).hint("rebalance", F.col(_PART)).write.partitionBy(_PART).parquet(path)
    _commit(spark, name, path, before)
    merged = read_merged(spark, name, schema)
    merged.createOrReplaceTempView(name)
    return merged
