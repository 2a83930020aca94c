"""Positions in an order over all rows, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.storage import saved

_ROW_BITS = 33  # monotonically_increasing_id counts the rows of a partition in these bits


def numbered(rows: DataFrame, order: list, name: str) -> DataFrame:
    """``rows`` with their position in ``order`` from 0, as the column ``name``.

    Rows are sorted by range. Each partition counts its own, and only the counts,
    one per partition, are summed up in one place.
    """
    placed = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id()), "ordered-rows")
    piece = F.shiftright(name, _ROW_BITS)
    sizes = placed.groupBy(piece.alias("_piece")).agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("_piece", (before - F.shiftleft("_piece", _ROW_BITS)).alias("_shift")))
    return placed.join(starts, piece == F.col("_piece")).withColumn(name, F.col(name) + F.col("_shift")).drop("_piece", "_shift")
