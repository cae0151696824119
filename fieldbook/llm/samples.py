"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label`` (all, if it has fewer).

    Rows are chosen by a hash of ``key``, so the same table gives the same sample. The counts
    of the labels are the only rows that reach the driver. Nothing is sorted or shuffled but
    the counts.
    """
    counts = {row[label]: row["count"] for row in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    share = F.create_map(*[
        F.lit(x) for value, n in counts.items() if value is not None for x in (value, per_label / n)
    ])[F.col(label)]
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(place < share)
