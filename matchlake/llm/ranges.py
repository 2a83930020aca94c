"""Blocks of consecutive ids, for work that needs the order of all documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_bounds(df: DataFrame, column: str, blocks: int) -> list:
    """Values that cut ``column`` into at most ``blocks`` ranges of about equal row counts."""
    cuts = [i / blocks for i in range(1, blocks)]
    found = df.agg(F.percentile_approx(column, cuts, 10 * blocks)).first()[0] if cuts else None
    return sorted(set(found or []))


def block_of(column: str, bounds: list) -> Column:
    """Number of ``bounds`` below ``column``, by binary search; 0 for null."""
    if not bounds:
        return F.lit(0)
    values = F.array(*map(F.lit, bounds))
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda at, step: F.when(F.try_element_at(values, at + step) < F.col(column), at + step).otherwise(at))


def default_blocks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
