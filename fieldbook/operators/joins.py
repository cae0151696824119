"""Join operators: enrich a fact table from a dimension, find unmatched rows, flag members.

No join here forces a broadcast. Spark broadcasts a side when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-checks that against the
real shuffle size at runtime; larger sides get a sort-merge join whose skewed partitions
adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    columns: Sequence[str],
    defaults: dict[str, object] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``dim``'s ``columns`` onto ``fact`` by exact equality of ``key``.

    NULL keys never match. A key listed k times in ``dim`` gives k rows per fact row, as an
    equi-join does. ``defaults`` replaces NULLs in the attached columns. Only ``key`` and
    ``columns`` are read from the dimension, so its other columns are pruned at the scan.
    """
    joined = fact.join(dim.select(key, *columns), on=key, how=how)
    if defaults:
        joined = joined.withColumns(
            {name: F.coalesce(F.col(name), F.lit(value)) for name, value in defaults.items()}
        )
    return joined


def unmatched_rows(left: DataFrame, right_keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` equals no value of ``right_keys[key]``.

    The right side is reduced to distinct keys first; that aggregation is partial, so each
    map task drops its repeats before the shuffle, and a hot key costs one row, not many.
    """
    return left.join(right_keys.select(key).distinct(), on=key, how="left_anti")


def flag_members(df: DataFrame, members: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: true when ``key`` equals a value in ``members[key]``, else NULL.

    ``members`` must hold each key at most once (for example, the output of a GROUP BY),
    so the left join keeps one output row per input row. A NULL key never matches.
    """
    marked = members.select(key).withColumn(flag, F.lit(True))
    return df.join(marked, on=key, how="left")
