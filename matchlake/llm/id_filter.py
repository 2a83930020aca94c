"""A bitmap of fixed size that keeps most unneeded rows out of a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
_SLICE = 1 << 15


def likely_in(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` occurs in ``ids``, and a few others.

    Ids are hashed to the bits of one bitmap of 8 MB, whatever their number, so
    it can always be sent to every task. The more ids, the more other rows pass;
    a join must follow.
    """
    bit = F.pmod(F.xxhash64(column), F.lit(BITS))
    slices = ids.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / _SLICE).alias("slice")).agg(F.bitmap_construct_agg(F.col("bit") % _SLICE).alias("bits"))
    bitmap = np.zeros(BITS // 8, np.uint8)
    for row in slices.toLocalIterator():
        at = row["slice"] * _SLICE // 8
        bitmap[at:at + _SLICE // 8] = np.frombuffer(row["bits"], np.uint8)
    shared = df.sparkSession.sparkContext.broadcast(bitmap)

    def select(batches):
        known = shared.value
        for batch in batches:
            bits = batch.column("bit").to_numpy()
            yield batch.take(np.flatnonzero(known[bits >> 3] >> (bits & 7).astype(np.uint8) & 1)).drop_columns(["bit"])

    return df.withColumn("bit", bit).mapInArrow(select, df.schema)
