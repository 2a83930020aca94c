"""Checks on the landing folder and the decoded inputs, as jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators import profile, quality
from matchlake.sources import files as demo_files
from matchlake.sources.tables import load_tables


def duplicate_demos(spark: SparkSession, root: str) -> DataFrame:
    return demo_files.duplicate_demos(load_tables(spark, root).demo_manifest())


def pending_demos(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return demo_files.pending_demos(t.server_listing, t.demo_files)


def partial_downloads(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return demo_files.partial_downloads(t.server_listing, t.demo_files)


def duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_records(load_tables(spark, root).game_events)


def late_batches(spark: SparkSession, root: str, lateness: str = "24 hours") -> DataFrame:
    return quality.late_batches(load_tables(spark, root).game_events, lateness)


def demo_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return quality.demo_coverage(t.demo_files, t.game_events, t.players, t.match_headers)


def roster_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.roster_conflicts(load_tables(spark, root).players)


def event_field_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.field_profile(load_tables(spark, root).game_events)
