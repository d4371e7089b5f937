"""Helpers for writing business rules as CASE WHEN expressions or small lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import when

from wattmill.functions.numeric import as_column


def first_match(*cases: tuple[Column, Any], otherwise: Any = None) -> Column:
    """Return the value of the first matching (condition, value) case; null counts as false."""
    case_expr = when(*cases[0])
    for case in cases[1:]:
        case_expr = case_expr.when(*case)
    return case_expr.otherwise(otherwise)


def map_values(
    key: Column | str, mapping: Mapping[Any, Any], otherwise: Any = None
) -> Column:
    """Look up `key` in a small constant mapping, without a join."""
    key = as_column(key)
    cases = [(key == map_key, value) for map_key, value in mapping.items()]
    return first_match(*cases, otherwise=otherwise)


def label_rank(label: Column | str, ranking: Sequence[str]) -> Column:
    """Return the 1-based rank of `label` in `ranking`; unlisted labels share the next rank."""
    ranks = {name: rank for rank, name in enumerate(ranking, start=1)}
    return map_values(label, ranks, otherwise=len(ranking) + 1)
