"""One flat, typed table per event type, with the types taken from the data.

A field gets the narrowest type that holds all its values over all matches, so
64-bit and longer ids stay exact and a field's type doesn't differ between matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions import STRICT_JSON
from matchlake.operators.events import earliest_records, readable_split
from matchlake.session import new_output_dir
from matchlake.sources.sinks import write_table
from matchlake.sources.tables import load_tables

OWN = ["demo_name", "seq", "tick"]


def json_values(attrs: str | Column) -> Column:
    """The members of a JSON object as ``array<struct<field, text, kind>>``.

    Strings are kept without quotes, numbers with all digits that count (1.50 as 1.5);
    ``kind`` is the value's JSON type, ``VOID`` for null. Of a repeated key the last
    value counts.
    """
    texts = F.map_entries(F.from_json(attrs, "map<string,string>", STRICT_JSON))
    kinds = F.map_values(F.from_json(attrs, "map<string,variant>", STRICT_JSON))
    members = F.zip_with(texts, kinds, lambda e, v: F.struct(
        e["key"].alias("field"), e["value"].alias("text"), F.coalesce(F.schema_of_variant(v), F.lit("VOID")).alias("kind")))
    # The one-item array binds the parsed members, which would otherwise be parsed again for every member.
    last = lambda found: F.filter(found, lambda m, i: ~F.exists(F.slice(found, i + 2, F.size(found)), lambda later: later["field"] == m["field"]))
    return F.transform(F.array(members), last)[0]


def field_types(values: DataFrame) -> DataFrame:
    """``event_name, field, field_type, filled`` from rows of ``event_name, field, text, kind``: one aggregate over all."""
    kind, text = F.col("kind"), F.col("text")
    number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    whole = number & text.rlike("^-?[0-9]+$")
    every = lambda c: F.coalesce(F.bool_and(F.when(kind != "VOID", c)), F.lit(False))
    fits = whole & text.try_cast("long").isNotNull()
    short = whole & (F.length(F.ltrim(text, F.lit("-"))) <= 20)
    found = values.groupBy("event_name", "field").agg(
        F.count_if(kind != "VOID").alias("filled"), every(kind == "BOOLEAN").alias("_boolean"), every(fits).alias("_bigint"),
        every(short).alias("_decimal"), every(number).alias("_double"))
    return found.select("event_name", "field", F.when(F.col("_boolean"), "boolean").when(F.col("_bigint"), "bigint")
                        .when(F.col("_decimal"), "decimal(20,0)").when(F.col("_double"), "double").otherwise("string").alias("field_type"), "filled")


def column_names(fields: Sequence[str]) -> list[str]:
    """A column name for each field: the field itself, numbered where an earlier column differs at most by case."""
    taken, names = {c.lower() for c in [*OWN, "event_name"]}, []
    for field in fields:
        name, n = field or "_", 2
        while name.lower() in taken:
            name, n = f"{field}_{n}", n + 1
        taken.add(name.lower())
        names.append(name)
    return names


def write_typed_tables(events: DataFrame, out: str, writers: int = 8) -> DataFrame:
    """Writes ``out/event_name=<type>``, one Parquet table per event type, and returns the fields found.

    The payloads are parsed once. A type's table is replaced as a whole. The lists of
    types and fields are bounded by what the game's decoder can write.
    """
    spark = events.sparkSession
    readable, _ = readable_split(earliest_records(events))
    parsed = new_output_dir(spark, "parsed-events")
    write_table(readable.select(*OWN, "event_name", json_values("attrs").alias("values")), parsed, ["event_name"])
    rows = spark.read.schema("demo_name string, seq long, tick int, values array<struct<field:string,text:string,kind:string>>, event_name string").parquet(parsed)
    sizes = rows.groupBy("event_name").agg(F.count("*").alias("records"))
    fields = field_types(rows.select("event_name", F.inline("values"))).join(sizes, "event_name").select(
        "event_name", "field", "field_type", "filled", "records").checkpoint()
    by_type: dict[str, list] = {r.event_name: [] for r in sizes.collect()}
    for r in fields.orderBy("event_name", "field").collect():
        by_type[r.event_name].append(r)

    def write(event_name: str) -> None:
        found = by_type[event_name]
        text = F.map_from_entries(F.transform("values", lambda m: F.struct(m["field"], m["text"])))
        columns = [F.try_element_at("text", F.lit(r.field)).cast(r.field_type).alias(name) for r, name in zip(found, column_names([r.field for r in found]))]
        table = rows.where(F.col("event_name") == event_name).withColumn("text", text).select(*OWN, *columns, "event_name")
        write_table(table, out, ["event_name"])

    with ThreadPoolExecutor(writers) as pool:
        list(pool.map(write, by_type))
    return fields


def typed_event_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes one typed table per event type and lists every type's fields with type and fill."""
    return write_typed_tables(load_tables(spark, root).game_events, out or new_output_dir(spark, "typed-events"))
