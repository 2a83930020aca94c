"""Streaming jobs: incremental manifest, event-log ingest, live scoreboard, hourly counts.

Each job runs a query to the end of the available input
(``trigger(availableNow=True)``) and can be started again on the same output
and checkpoint folders to take in what arrived since. Exactly-once output
comes from two mechanisms:

* the Parquet file sink, whose commit log ignores a replayed batch, and
* ``foreachBatch`` writers that put each micro-batch in its own
  ``batch_id`` partition with dynamic overwrite, so a batch replayed after a
  crash replaces its own partial output instead of adding to it.

Records already taken in are recognised by an anti-join on (demo_name, seq)
against the keys of earlier batches, read only from the hash buckets of the
demos present in the new batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake import schemas
from matchlake.operators import combat, events
from matchlake.functions import is_json_object, seq_bits
from matchlake.plans import ingest
from matchlake.session import new_output_dir
from matchlake.sources import files as demo_files
from matchlake.sources.sinks import write_table
from matchlake.sources.tables import empty_table, load_tables, path_exists
from matchlake.streaming import sources


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _table_or_empty(spark: SparkSession, path: str, columns: list[str], schema) -> DataFrame:
    """The table at ``path``; empty only when nothing has been written there yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*columns)
    return empty_table(spark, schema).select(*columns)


# ---------------------------------------------------------------- manifest


def run_manifest_stream(files_stream: DataFrame, out: str, checkpoint: str) -> None:
    """Appends a manifest row for every newly arrived demo file, exactly once."""
    q = (demo_files.demo_manifest(files_stream).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start(out))
    _run(q)


def incremental_demo_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Takes each arriving demo file into the manifest once; returns the manifest."""
    out = out or new_output_dir(spark, "manifest_stream")
    run_manifest_stream(sources.demo_listing_stream(spark, root), f"{out}/manifest", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/manifest").select(*demo_files.MANIFEST_COLUMNS)


# ---------------------------------------------------------------- event log


def demo_bucket(buckets: int) -> Column:
    """Hash bucket of the demo name; partitions the key index and the record log."""
    return F.pmod(F.xxhash64("demo_name"), F.lit(buckets)).cast("int")


def _touched_buckets(records: DataFrame, buckets: int) -> list[int]:
    """The buckets a batch's demos fall in: at most ``buckets`` small integers."""
    return sorted(r[0] for r in records.select(demo_bucket(buckets).alias("b")).distinct().collect())


def _earlier(spark: SparkSession, path: str, columns: list[str], schema: T.StructType,
             touched: list[int], batch_id: int, inclusive: bool = False) -> DataFrame:
    """Rows of earlier batches in the touched buckets; both filters prune partitions."""
    df = _table_or_empty(spark, path, [*columns, "bucket", "batch_id"], schema)
    upto = F.col("batch_id") <= batch_id if inclusive else F.col("batch_id") < batch_id
    return df.where(F.col("bucket").isin(touched) & upto).select(*columns)


_KEY_SCHEMA = T.StructType([T.StructField("demo_name", T.StringType()), T.StructField("seq", T.LongType()),
                            T.StructField("bucket", T.IntegerType()), T.StructField("batch_id", T.LongType())])


def event_log_batch_writer(out: str, ids: DataFrame, buckets: int = 512):
    """``foreachBatch`` function that appends clean and quarantined records of a batch.

    Keys already taken in are looked up in a key index partitioned by
    (demo bucket, batch); a batch reads only the buckets of its own demos, and
    the first batch looks up nothing. The new records are kept with the result of
    their check, so each payload is parsed once for all three tables. Everything a batch writes sits in its own ``batch_id`` partitions, so a
    replayed batch overwrites its partial output.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        new = events.earliest_records(batch)
        if path_exists(spark, f"{out}/_keys"):
            earlier = _earlier(spark, f"{out}/_keys", ["demo_name", "seq"], _KEY_SCHEMA, _touched_buckets(batch, buckets), batch_id)
            new = new.join(earlier, ["demo_name", "seq"], "left_anti")
        new = new.withColumn("readable", is_json_object("attrs")).persist()
        good, bad = new.where("readable").drop("readable"), new.where("not readable").drop("readable")
        stamped = ingest.stamp_match_id(good, ids)
        write_table(stamped.withColumn("batch_id", F.lit(batch_id)), f"{out}/events",
                    ["batch_id", "event_name"])
        write_table(bad.withColumn("batch_id", F.lit(batch_id)), f"{out}/quarantine", ["batch_id"])
        keys = new.select("demo_name", "seq", demo_bucket(buckets).alias("bucket"),
                          F.lit(batch_id).cast("long").alias("batch_id"))
        write_table(keys, f"{out}/_keys", ["bucket", "batch_id"])
        new.unpersist()

    return write


def _with_batch(schema):
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


def run_event_log_stream(event_stream: DataFrame, ids: DataFrame, out: str, checkpoint: str) -> None:
    q = (event_stream.writeStream.foreachBatch(event_log_batch_writer(out, ids))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)


def event_stream_ingest(spark: SparkSession, root: str, out: str | None = None,
                        batch_bytes: int = sources.BATCH_BYTES) -> DataFrame:
    """Ingests decoded batches as they arrive; returns the clean event table."""
    out = out or new_output_dir(spark, "event_stream")
    ids = load_tables(spark, root).match_ids()
    run_event_log_stream(sources.game_event_stream(spark, root, batch_bytes), ids, out, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/events").select(*ingest.EVENT_COLUMNS)


# ---------------------------------------------------------------- live scoreboard

_SCOREBOARD_EVENTS = [schemas.DEATH_EVENT, schemas.MATCH_START_EVENT]


def scoreboard_batch_writer(out: str, players: DataFrame, buckets: int):
    """``foreachBatch`` function keeping the scoreboard of every touched match current.

    New kill and start-marker records go to a record log partitioned by
    (demo bucket, batch); every match in a bucket touched by the batch is
    recomputed from that bucket's log and the bucket's partition of the
    scoreboard table is replaced. Only the touched buckets are read.
    """
    log_schema = T.StructType([*schemas.GAME_EVENTS.fields, T.StructField("bucket", T.IntegerType()),
                               T.StructField("batch_id", T.LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cols = events.RECORD_COLUMNS
        log_path = f"{out}/log"
        recs = events.earliest_records(batch, _SCOREBOARD_EVENTS).persist()
        touched = _touched_buckets(recs, buckets)
        if not touched:
            recs.unpersist()
            return
        earlier = _earlier(spark, log_path, ["demo_name", "seq"], log_schema, touched, batch_id)
        new = recs.join(earlier, ["demo_name", "seq"], "left_anti")
        write_table(new.withColumn("bucket", demo_bucket(buckets))
                    .withColumn("batch_id", F.lit(batch_id).cast("long")), log_path, ["bucket", "batch_id"])
        recs.unpersist()
        log = _earlier(spark, log_path, cols, log_schema, touched, batch_id, inclusive=True)
        starts = events.match_start_ticks(log)
        board = combat.scoreboard(events.live_deaths(log, starts, events.SCORED_FIELDS), players, starts)
        write_table(board.withColumn("bucket", demo_bucket(buckets)), f"{out}/scoreboard", ["bucket"])

    return write


def live_scoreboard_stream(spark: SparkSession, root: str, out: str | None = None,
                           buckets: int = 64, batch_bytes: int = sources.BATCH_BYTES) -> DataFrame:
    """Keeps every match's scoreboard current while records stream in; returns the table."""
    out = out or new_output_dir(spark, "live_scoreboard")
    players = load_tables(spark, root).players
    q = (sources.game_event_stream(spark, root, batch_bytes).writeStream
         .foreachBatch(scoreboard_batch_writer(out, players, buckets))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    _run(q)
    return _table_or_empty(spark, f"{out}/scoreboard", combat.SCOREBOARD_COLUMNS,
                           _scoreboard_schema())


def _scoreboard_schema():
    return T.StructType([T.StructField("demo_name", T.StringType()), *schemas.SCOREBOARD.fields])


# ---------------------------------------------------------------- hourly feed monitor


def hourly_counts(event_stream: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Rows and distinct records per event type in each UTC hour of arrival.

    The rows of an hour are first counted per 64 neighbouring ``seq`` values of a
    demo, with one bit for each value seen, and these counts are added up. The state
    is then far smaller than one entry per record. In append mode an hour is emitted
    once the watermark passes its end. The watermarked hour is part of both keys, so
    its state is dropped then.
    """
    s = event_stream.withWatermark("ingested_at", delay).select(
        F.window("ingested_at", "1 hour").alias("window"), "demo_name", "event_name", *seq_bits("seq"))
    blocks = s.groupBy("window", "event_name", "demo_name", "block").agg(
        F.count("*").alias("n"), F.bit_count(F.bit_or("bit")).alias("seqs"))
    agg = blocks.groupBy("window", "event_name").agg(
        F.sum("n").alias("n_rows"), F.sum("seqs").alias("distinct_seqs"))
    return agg.select(F.col("window.start").alias("window_start"), "event_name", "n_rows", "distinct_seqs")


def hourly_counts_batch(events_df: DataFrame) -> DataFrame:
    """The same counts computed in one batch query (used for hours still open at the end)."""
    hour = F.date_trunc("hour", "ingested_at").alias("window_start")
    return events_df.groupBy(hour, "event_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("demo_name", "seq").alias("distinct_seqs"))


def hourly_event_counts_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streams the decode feed and returns the hourly counts.

    Hours closed by the watermark come from the streaming sink; the hours
    still open when the input ends are completed by a batch query over just
    those hours. All files waiting are one batch, so their order doesn't matter. Rows
    of later runs arrive in ingest order, so the open hours are the ones
    after the last closed hour, and that time filter reaches the file scan.
    """
    out = out or new_output_dir(spark, "hourly_counts")
    q = (hourly_counts(sources.game_event_stream(spark, root, max_bytes=None)).writeStream.format("parquet")
         .outputMode("append").option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).start(f"{out}/closed"))
    _run(q)
    cols = ["window_start", "event_name", "n_rows", "distinct_seqs"]
    closed = spark.read.parquet(f"{out}/closed").select(*cols)
    last_closed = closed.agg(F.max("window_start")).first()[0]
    open_rows = sources.game_event_files(spark, root)
    if last_closed is not None:
        open_rows = open_rows.where(F.col("ingested_at") >= F.lit(last_closed) + F.expr("INTERVAL 1 HOUR"))
    return closed.unionByName(hourly_counts_batch(open_rows).select(*cols))
