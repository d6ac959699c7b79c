"""Relational operators reused by the models: projection, latest row
per key, delimited-list unnest, top-k per group, exact medians and size-checked
broadcast."""

from qastar.operators.core import (
    checked_broadcast,
    delimited_tokens,
    latest_per_key,
    number_rows,
    project_columns,
    sort_key,
    total_order,
    top_per_group,
)
from qastar.operators.medians import with_median

__all__ = [
    "checked_broadcast",
    "delimited_tokens",
    "latest_per_key",
    "number_rows",
    "project_columns",
    "sort_key",
    "total_order",
    "top_per_group",
    "with_median",
]
