"""Keeping rows whose value stays under a cap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_up_to(df: DataFrame, value: Column, cap: float, inclusive: bool = True) -> DataFrame:
    """Rows whose `value` is at most `cap` (below it when not inclusive).

    Rows without a value are dropped too, since they cannot be compared.
    """
    return df.where(value <= F.lit(cap) if inclusive else value < F.lit(cap))
