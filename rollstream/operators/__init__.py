"""DataFrame operators: tokenising, aggregates, rolling aggregates, routing
and user-function wrappers."""

from rollstream.operators.aggregate import count_by, exact_sum, latest_per_key, sum_by
from rollstream.operators.rolling import (
    SkewSplit,
    first_value,
    rolling,
    running_arg_extreme,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from rollstream.operators.routing import co_map, connect, select_tagged, tag, union_all
from rollstream.operators.tokenize import tokenize_space, tokenize_whitespace, with_unit_weight

__all__ = [
    "count_by",
    "exact_sum",
    "latest_per_key",
    "sum_by",
    "SkewSplit",
    "first_value",
    "rolling",
    "running_arg_extreme",
    "running_count",
    "running_max",
    "running_min",
    "running_sum",
    "co_map",
    "connect",
    "select_tagged",
    "tag",
    "union_all",
    "tokenize_space",
    "tokenize_whitespace",
    "with_unit_weight",
]
