"""Summary helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def single_row(df: DataFrame, default: dict[str, object]) -> DataFrame:
    """Exactly one row: the first row of ``df`` (which holds at most one), or ``default``.

    A global aggregate always yields one row, even over empty input, so the default is
    chosen inside Spark by the row count rather than on the driver. A NULL in a real row is
    kept as NULL; only a missing row becomes the default.
    """
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.first(F.col(c)).alias(c) for c in cols],
    )
    out = []
    for c in cols:
        dtype = df.schema[c].dataType
        fallback = F.lit(default[c]).cast(dtype)
        out.append(F.when(F.col("__rows") == 0, fallback).otherwise(F.col(c)).alias(c))
    return agg.select(*out)
