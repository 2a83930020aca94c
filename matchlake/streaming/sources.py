"""Streaming sources: files landing in a folder, and decoded batches arriving as Parquet.

The file source remembers every file it has taken in its checkpoint, so a
restarted query resumes where it stopped and never takes a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake import schemas


def demo_file_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Demo files as they land in ``folder`` (binary-file rows, one per file)."""
    reader = (spark.readStream.format("binaryFile").option("pathGlobFilter", "*.dem")
              .option("recursiveFileLookup", "true"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder).withColumnRenamed("modificationTime", "modification_time")


# What one micro-batch reads at most. Every batch has fixed costs and looks up earlier
# records, so a backlog of many small files is taken in few batches.
BATCH_BYTES = 4 << 30


def parquet_stream(spark: SparkSession, paths: str, schema, max_bytes: int | None = BATCH_BYTES) -> DataFrame:
    """Rows of Parquet files arriving under ``paths``, oldest file first.

    ``paths`` may match single files and tables that are folders of part files.
    Each trigger takes new files of ``max_bytes`` together, but at least one, so
    batches are processed in arrival order. Without it a trigger takes all new files.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(paths)


def demo_listing_stream(spark: SparkSession, root: str) -> DataFrame:
    """The landing-folder listing table of ``root`` read as a stream of arriving files."""
    return parquet_stream(spark, f"{root}/demo_files*.parquet", schemas.DEMO_FILES)


def game_event_stream(spark: SparkSession, root: str, max_bytes: int | None = BATCH_BYTES) -> DataFrame:
    """The decoded event table(s) of ``root`` read as a stream of arriving batches."""
    return parquet_stream(spark, f"{root}/game_events*.parquet", schemas.GAME_EVENTS, max_bytes)


def game_event_files(spark: SparkSession, root: str) -> DataFrame:
    """The same decoded-batch files as ``game_event_stream``, read once as a batch."""
    return spark.read.schema(schemas.GAME_EVENTS).parquet(f"{root}/game_events*.parquet")
