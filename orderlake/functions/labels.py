"""Labelling codes: by value, by inclusive range and by set.

Each helper builds one CASE expression; the first matching rule wins and
everything else, NULL included, gets the default.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_by_value(c: Column, mapping: Mapping, default: str | None = None) -> Column:
    """`mapping[value]` for the first equal key, else `default`."""
    expr = None
    for value, label in mapping.items():
        cond = c == F.lit(value)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def label_by_range(c: Column, ranges: Sequence[tuple[float, float, str]], default: str | None = None) -> Column:
    """The label of the first (low, high, label) range holding the value,
    both ends inclusive, else `default`."""
    expr = None
    for low, high, label in ranges:
        cond = c.between(F.lit(low), F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def label_by_set(c: Column, sets: Sequence[tuple[Iterable, str]], default: str | None = None) -> Column:
    """The label of the first (values, label) set holding the value, else
    `default`."""
    expr = None
    for values, label in sets:
        cond = c.isin(list(values))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
