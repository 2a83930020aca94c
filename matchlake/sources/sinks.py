"""Writers for tables, CSV exchange files and JSON reports.

Partitioned writers overwrite only the partitions present in the data they
write (dynamic partition overwrite), so rerunning one batch or one match
replaces exactly its own output; writers without partitions never replace
an existing folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.session import shared_dir
from matchlake.sources.tables import path_exists

# CSV options that keep text exactly: no whitespace trimming, quotes escaped
# by doubling, and an empty string written as "" so it differs from null.
CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


CSV_READ = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def _writer(df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()):
    """Partitioned writes replace only the partitions present in ``df``; a write
    without partitions never replaces anything and fails if the folder exists.

    Rows of one partition are brought together first, so the number of files follows
    the partitions and not partitions times tasks; Spark splits the large ones.
    """
    if not partition_by:
        return df.write.mode("errorifexists")
    df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *sort_by)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> str:
    """Parquet table, replacing only the partitions present in ``df``; files of a partition are sorted by ``sort_by``."""
    _writer(df, partition_by, sort_by).parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """CSV with a header row, text kept exactly as it is."""
    _writer(df, partition_by).options(**CSV_WRITE).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ).csv(path)


def write_json(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """JSON Lines with every field written, nulls included."""
    _writer(df, partition_by).option("ignoreNullFields", "false").json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_replacing(df: DataFrame, path: str, schema: T.StructType, file_format: str = "parquet",
                    key: str = "demo_name", buckets: int = 256) -> str:
    """A table in ``buckets`` hash partitions of ``key``; rows of the written keys are replaced.

    Rows of other keys that share a touched bucket are read back and written
    again with the new rows (materialised in the checkpoint folder first, so
    nothing is read from a partition while it is being replaced). Untouched
    buckets are not read or rewritten.
    """
    spark = df.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    new = df.withColumn("bucket", bucket)
    if path_exists(spark, path):
        shared_dir(spark)
        new = new.checkpoint(eager=True)
        touched = sorted(r[0] for r in new.select("bucket").distinct().collect())
        stored = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
        old = spark.read.schema(stored).options(**(CSV_READ if file_format == "csv" else {})).format(file_format).load(path).where(F.col("bucket").isin(touched))
        kept = old.join(new.select(key).distinct(), key, "left_anti")
        new = new.unionByName(kept.select(*new.columns)).checkpoint(eager=True)
    {"json": write_json, "csv": write_csv, "parquet": write_table}[file_format](new, path, ["bucket"])
    return path


def write_json_replacing(df: DataFrame, path: str, schema: T.StructType, key: str = "demo_name",
                         buckets: int = 256) -> str:
    """JSON Lines in hash partitions of ``key``; rows of the written keys are replaced."""
    return write_replacing(df, path, schema, "json", key, buckets)
