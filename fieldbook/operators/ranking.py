"""Ranking operators: top-k, best row, latest row per key, top-k per group, and a rank that
scales past one task.

``Window.orderBy(...)`` with no partition puts every row in a single task, and
``Window.partitionBy(k)`` puts each group in one task, which fails for a few huge groups.
``rank_by_value`` avoids both: it condenses rows to distinct values, range-partitions those
by group and value, ranks them inside each partition, adds the count of rows or values in
earlier partitions, and joins the ranks back to the rows. Equal values always share a
partition, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.session import cut_lineage

_VALUE = "__rank_value"
_BUCKET = "__rank_bucket"
_COUNT = "__rank_count"
_OFFSET = "__rank_offset"


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows by ``order``; planned as a partial top-k on every task
    (``TakeOrderedAndProject``), never as a full sort."""
    if n < 0:
        raise ValueError(f"n must be >= 0, got {n}")
    return df.orderBy(*order).limit(n)


def best_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The single first row by ``order``, or no row on empty input."""
    return top_n(df, 1, order)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order: Sequence[Column], n: int, position: str
) -> DataFrame:
    """Rows numbered 1..n within each group by ``order`` (positions are never shared).

    Spark plans ``row_number() <= n`` with a partial group limit before the shuffle, so a
    hot group sends at most ``n`` rows per map task across the network.
    """
    if n < 0:
        raise ValueError(f"n must be >= 0, got {n}")
    w = Window.partitionBy(*group_by).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], helper: str = "row_num"
) -> DataFrame:
    """One row per key: the first by ``order``. The helper column (always 1) is kept."""
    return top_n_per_group(df, keys, order, 1, helper)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, on=cond, how=how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def rank_by_value(
    df: DataFrame,
    value: Column | str,
    output: str,
    partition_by: Sequence[str] = (),
    descending: bool = True,
    dense: bool = False,
    buckets: int | None = None,
    materialize: bool = False,
) -> DataFrame:
    """Add int column ``output``: the rank (``dense=False``, gaps after ties) or dense rank of
    each row by ``value`` within ``partition_by`` groups (NULL group keys form groups).

    The order is ``value`` descending (or ascending), NULL values last; NaN is the largest
    number and all NaNs tie. The result equals ``rank()`` / ``dense_rank()`` over the same
    window, but no task ever holds a whole group, and a value shared by many rows costs
    one row:

    1. rows are counted per distinct (group, value) - a partial aggregation, so a value
       held by a third of all rows is condensed on every map task;
    2. these are range-partitioned by group and value into ``buckets`` partitions (default:
       the session's shuffle partitions) and checkpointed with their partition number;
    3. per (group, partition): rows (rank) or values (dense rank), turned into offsets by a
       running sum over partitions. Ranges are contiguous, so this table has at most one row
       per group and one more per partition;
    4. values are ranked inside each (group, partition) in parallel, plus the offset;
    5. the value ranks are joined back to the rows on (group, value). In that join a hot
       value has one row on the rank side, the case adaptive execution splits.

    ``materialize`` checkpoints the input first; use it when ``df`` ends in a shuffle (an
    aggregate), so that it isn't computed again for the join. For a plain scan reading the
    needed columns twice costs less than writing all of them.
    """
    parts = list(partition_by)
    v = F.col(_VALUE)
    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    base = df.withColumn(_VALUE, F.col(value) if isinstance(value, str) else value)
    if materialize:
        base = cut_lineage(base)
    values = base.groupBy(*parts, _VALUE).agg(F.count(F.lit(1)).alias(_COUNT))
    ranges = [*(F.col(part).asc() for part in parts), order]
    values = values.repartitionByRange(*([buckets] if buckets else []), *ranges)
    bucketed = cut_lineage(values.withColumn(_BUCKET, F.spark_partition_id()))

    keys = [*parts, _BUCKET]
    sizes = bucketed.groupBy(*keys).agg((F.count(F.lit(1)) if dense else F.sum(_COUNT)).alias("__rank_size"))
    running = Window.partitionBy(*parts).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("__rank_size").over(running), F.lit(0)).alias(_OFFSET))
    with_offsets = _null_safe_join(bucketed, offsets, keys, "inner")

    within = Window.partitionBy(*keys).orderBy(order)
    if dense:
        local = F.row_number().over(within)
    else:
        before = F.sum(_COUNT).over(within.rowsBetween(Window.unboundedPreceding, -1))
        local = F.coalesce(before, F.lit(0)) + 1
    value_ranks = with_offsets.select(*parts, _VALUE, (F.col(_OFFSET) + local).cast("int").alias(output))

    ranked = _null_safe_join(base, value_ranks, [*parts, _VALUE], "inner")
    return ranked.drop(_VALUE)


__all__ = [
    "best_row",
    "latest_per_key",
    "rank_by_value",
    "top_n",
    "top_n_per_group",
]
