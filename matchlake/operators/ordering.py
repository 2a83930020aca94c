"""Ordered computations per match that never put a whole match in one task.

A window ``partitionBy(match)`` sends every row of a match to one task; one
long-running server demo can hold a large share of all rows. These helpers
split each match into buckets that are monotone in the sort order (tick
ranges of bounded length), compute the ordered result inside each bucket,
and correct it with per-bucket totals from a small summary table whose size
is the number of buckets, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake import schemas

# Null ticks sort after every tick; they are bucketed by seq above this base.
_NULL_TICK_BASE = 1 << 62


def tick_bucket(tick: str | Column = "tick", seq: str | Column = "seq",
                bits: int = schemas.TICK_BUCKET_BITS) -> Column:
    """Bucket id monotone in (tick ascending with nulls last, seq)."""
    t = F.col(tick) if isinstance(tick, str) else tick
    s = F.col(seq) if isinstance(seq, str) else seq
    return F.when(t.isNull(), F.lit(_NULL_TICK_BASE) + F.shiftright(s, bits)).otherwise(
        F.shiftright(t.cast("long"), bits))


def running_sum(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column],
                value: Column, out: str) -> DataFrame:
    """``sum(value) over (partition by keys order by order rows unbounded preceding)``.

    ``bucket`` must be monotone in ``order`` within each key. Rows are
    windowed per (keys, bucket) and offset by the totals of earlier buckets.
    """
    keys = list(keys)
    with_b = df.withColumn("_b", bucket).withColumn("_v", value)
    local_w = (Window.partitionBy(*keys, "_b").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = with_b.withColumn("_local", F.sum("_v").over(local_w))
    totals = with_b.groupBy(*keys, "_b").agg(F.sum("_v").alias("_t"))
    before_w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_b", F.coalesce(F.sum("_t").over(before_w), F.lit(0)).alias("_off"))
    return (local.join(offsets, [*keys, "_b"])
            .withColumn(out, F.col("_off") + F.col("_local"))
            .drop("_b", "_v", "_local", "_off"))


def number_rows(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column],
                out: str) -> DataFrame:
    """``row_number() over (partition by keys order by order)`` as an int column.

    ``order`` must be a total order within each key.
    """
    numbered = running_sum(df, keys, bucket, order, F.lit(1).cast("long"), out)
    return numbered.withColumn(out, F.col(out).cast("int"))
