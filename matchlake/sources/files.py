"""Demo files in the landing folder and on the remote server.

The landing folder is read as a binary-file listing (``path``,
``modification_time``, ``length``, ``content``): in production with
``spark.read.format("binaryFile")``; any DataFrame of that shape works. Each
file becomes one manifest row with its fingerprint (``match_id``, a CRC-32),
a SHA-256 digest, and the date embedded in its name.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions import crc32_hex, date_slice, file_name, parse_date, sha256_hex, strip_suffix

DEMO_SUFFIX = ".dem"

MANIFEST_COLUMNS = ["path", "file_name", "stem", "match_id", "sha256", "length",
                    "modification_time", "match_date_raw", "match_date"]


def local_uri(uri: str) -> str:
    """A path as Spark lists it, in the form that Arrow's file systems open."""
    quoted = uri.replace("%", "%25").replace(" ", "%20")
    return re.sub("^(file:)?/+", "file:///", quoted)


def list_demo_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """The ``.dem`` files of a folder as a binary-file listing.

    The glob is case-sensitive and Spark's file listing skips names starting
    with ``_`` or ``.``; ``demo_manifest`` re-applies the suffix test so any
    listing gives the same manifest.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", f"*{DEMO_SUFFIX}")
            .option("recursiveFileLookup", str(recursive).lower()).load(folder)
            .withColumnRenamed("modificationTime", "modification_time"))


def demo_files_only(files: DataFrame) -> DataFrame:
    """Rows whose path ends with ``.dem``, compared case-sensitively."""
    return files.where(F.col("path").endswith(DEMO_SUFFIX))


def demo_manifest(files: DataFrame) -> DataFrame:
    """One manifest row per demo file.

    ``content`` is read once per file for both digests and then dropped; the
    date slice is kept raw and parsed to a nullable date.
    """
    demos = demo_files_only(files)
    name = file_name("path")
    return demos.select(
        "path", name.alias("file_name"), strip_suffix(name, DEMO_SUFFIX).alias("stem"),
        crc32_hex("content").alias("match_id"), sha256_hex("content").alias("sha256"),
        "length", "modification_time", date_slice("path").alias("match_date_raw"),
    ).withColumn("match_date", parse_date("match_date_raw"))


def current_manifest(files: DataFrame, written: DataFrame) -> DataFrame:
    """The manifest of ``files``, with digests taken from ``written`` where it has them.

    A file is known by path, length and modification time. File bytes are read
    only when some file is new or changed, and digests are computed before the
    join, so bytes never travel through a shuffle.
    """
    key = ["path", "length", "modification_time"]
    listed = demo_files_only(files).select(*key)
    written = written.select(*MANIFEST_COLUMNS)
    kept = written.join(listed, key, "left_semi").select(*MANIFEST_COLUMNS)
    known = written.select(*key).distinct()
    if listed.join(known, key, "left_anti").isEmpty():
        return kept
    hashed = demo_manifest(files).join(known.withColumn("_known", F.lit(True)), key, "left")
    return kept.unionByName(hashed.where("_known is null").select(*MANIFEST_COLUMNS))


def match_ids(files: DataFrame) -> DataFrame:
    """``demo_name -> match_id`` for every file name; the smallest path wins a tie.

    Any file (not only ``.dem``) whose name equals a demo's name identifies it.
    """
    named = files.select(file_name("path").alias("demo_name"), "path", "content")
    best = named.groupBy("demo_name").agg(F.min(F.struct("path", crc32_hex("content").alias("m"))).alias("b"))
    return best.select("demo_name", F.col("b.m").alias("match_id"))


def match_id_lookup(files: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """``demo_name -> match_id`` for stamping decoded tables.

    With a written manifest the ``.dem`` names come from it, two small
    columns, so no file bytes are read again; only files with other names
    (which the manifest leaves out) are fingerprinted directly. Without one,
    every file is fingerprinted.
    """
    if manifest is None:
        return match_ids(files)
    dem = manifest_by_name(manifest).select("demo_name", "match_id")
    others = match_ids(files.where(~F.col("path").endswith(DEMO_SUFFIX)))
    return dem.unionByName(others)


def manifest_by_name(manifest: DataFrame) -> DataFrame:
    """``demo_name -> (match_id, match_date)`` from the ``.dem`` files, smallest path first."""
    best = manifest.groupBy(F.col("file_name").alias("demo_name")).agg(
        F.min(F.struct("path", "match_id", "match_date")).alias("b"))
    return best.select("demo_name", F.col("b.match_id").alias("match_id"),
                       F.col("b.match_date").alias("match_date"))


def duplicate_demos(manifest: DataFrame) -> DataFrame:
    """Fingerprints held by two or more demo files, and whether contents differ.

    Works on the manifest: contents are compared by their SHA-256 digests, so
    whole files never travel through a shuffle; ``paths`` lists every path of
    the fingerprint, sorted.
    """
    m = manifest.select("path", "match_id", "sha256")
    g = m.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n_files"), F.count_distinct("sha256").alias("n_contents"),
        F.array_sort(F.collect_list("path")).alias("paths"))
    return (g.where(F.col("n_files") >= 2)
            .select("match_id", "n_files", "n_contents", (F.col("n_contents") > 1).alias("collision"), "paths"))


def pending_demos(listing: DataFrame, files: DataFrame) -> DataFrame:
    """Listed ``.dem`` names that no landing-folder file carries yet."""
    held = files.select(file_name("path").alias("file_name"))
    listed = listing.where(F.col("file_name").endswith(DEMO_SUFFIX))
    return (listed.join(held, "file_name", "left_anti")
            .groupBy("file_name")
            .agg(F.max("size").alias("listed_size"), F.min("listed_at").alias("first_listed"),
                 F.max("listed_at").alias("last_listed")))


def partial_downloads(listing: DataFrame, files: DataFrame) -> DataFrame:
    """Held demo files shorter than the largest size the server lists for their name."""
    sizes = (listing.where(F.col("size").isNotNull())
             .groupBy("file_name").agg(F.max("size").alias("listed_size")))
    held = demo_files_only(files).select("path", file_name("path").alias("file_name"), "length")
    return held.join(sizes, "file_name").where(F.col("length") < F.col("listed_size")).select(
        "path", "file_name", "length", "listed_size")
