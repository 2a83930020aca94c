"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchlake.session import new_output_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run, and
    values that depend on how rows were dealt out (row numbers) are frozen.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
