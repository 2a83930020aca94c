"""The input tables: landing-folder files, the server listing and decoded demos.

Each table is one Parquet dataset named after the table inside a folder.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.sources.files import current_manifest, demo_manifest, match_id_lookup

TABLE_NAMES = ("demo_files", "server_listing", "players", "match_headers", "game_events")
# Optional table a folder may hold: the demo manifest written by the manifest jobs.
MANIFEST_TABLE = "demo_manifest"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table without rows. Unlike one made from an empty list, it starts no Python workers."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark finds it in."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


@dataclass(frozen=True)
class MatchTables:
    """Lazy handles on the five input tables of one folder."""

    spark: SparkSession
    root: str

    @property
    def demo_files(self) -> DataFrame:
        return read_table(self.spark, self.root, "demo_files")

    @property
    def server_listing(self) -> DataFrame:
        return read_table(self.spark, self.root, "server_listing")

    @property
    def players(self) -> DataFrame:
        return read_table(self.spark, self.root, "players")

    @property
    def match_headers(self) -> DataFrame:
        return read_table(self.spark, self.root, "match_headers")

    @property
    def game_events(self) -> DataFrame:
        return read_table(self.spark, self.root, "game_events")

    @property
    def manifest(self) -> DataFrame | None:
        """The written demo manifest of this folder, if it has one, brought up to date."""
        if path_exists(self.spark, table_path(self.root, MANIFEST_TABLE)):
            return current_manifest(self.demo_files, read_table(self.spark, self.root, MANIFEST_TABLE))
        return None

    def demo_manifest(self) -> DataFrame:
        """The written manifest, or one derived from the landing-folder files (reads their bytes)."""
        written = self.manifest
        return written if written is not None else demo_manifest(self.demo_files)

    def match_ids(self) -> DataFrame:
        """``demo_name -> match_id`` (see ``files.match_id_lookup``)."""
        return match_id_lookup(self.demo_files, self.manifest)


def load_tables(spark: SparkSession, root: str) -> MatchTables:
    return MatchTables(spark, root)
