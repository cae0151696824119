"""Reusable DataFrame operators shared by the jobs in ``fieldbook.plans``."""

from fieldbook.operators.components import connected_components
from fieldbook.operators.joins import attach_dimension, flag_members, unmatched_rows
from fieldbook.operators.ranking import (
    best_row,
    latest_per_key,
    rank_by_value,
    top_n,
    top_n_per_group,
)
from fieldbook.operators.summaries import single_row

__all__ = [
    "attach_dimension",
    "best_row",
    "connected_components",
    "flag_members",
    "latest_per_key",
    "rank_by_value",
    "single_row",
    "top_n",
    "top_n_per_group",
    "unmatched_rows",
]
