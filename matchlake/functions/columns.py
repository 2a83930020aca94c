"""Column expressions used across the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation with no Python in the data path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake import schemas

# Options that make the JSON reader reject single quotes, NaN/Infinity and
# leading zeros, as strict JSON does.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
}


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def crc32_hex(content: str | Column) -> Column:
    """CRC-32 (zlib/IEEE) of binary content as 8 zero-padded lower-case hex digits."""
    return F.format_string("%08x", F.crc32(_c(content)))


def sha256_hex(content: str | Column) -> Column:
    return F.sha2(_c(content), 256)


def file_name(path: str | Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(_c(path), "/", -1)


def strip_suffix(name: str | Column, suffix: str) -> Column:
    """``name`` without a final ``suffix`` (unchanged when it does not end with it)."""
    c = _c(name)
    return F.when(c.endswith(suffix), c.substr(F.lit(1), F.length(c) - len(suffix))).otherwise(c)


def date_slice(path: str | Column) -> Column:
    """Characters ``[-17:-7]`` of a path in Python slice terms.

    For names ending ``YYYY-MM-DD_HH.dem`` this is the date. Shorter paths give
    whatever the slice gives (possibly an empty string).
    """
    c = _c(path)
    n = F.length(c)
    start = F.greatest(n - 17, F.lit(0))
    stop = n - 7
    return F.when(stop <= start, F.lit("")).otherwise(c.substr(start + 1, stop - start))


def parse_date(raw: str | Column) -> Column:
    """A ``yyyy-MM-dd`` string as a date; null when it is not a valid calendar date."""
    c = _c(raw)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def seq_bits(seq: str | Column) -> tuple[Column, Column]:
    """``block`` and ``bit`` of a number: its group of 64 neighbours and its bit in a mask of them.

    ``bit_count(bit_or(bit))`` per block counts distinct numbers without keeping each of them.
    """
    c = _c(seq)
    return F.shiftright(c, 6).alias("block"), F.call_function("shiftleft", F.lit(1).cast("long"), c.bitwiseAND(63).cast("int")).alias("bit")


def cap_hit(value: str | Column, cap: int = schemas.DAMAGE_CAP) -> Column:
    """Caps one hit's damage at ``cap``; no lower bound; null stays null."""
    c = _c(value)
    return F.when(c > cap, F.lit(cap)).otherwise(c)


def side_label(winner: str | Column, half: str | Column) -> Column:
    """Starting side credited for a round win.

    First half: 3 gives ``ct`` and 2 gives ``t``. From round 16 on the teams
    have swapped, so 2 gives ``ct`` and 3 gives ``t``. Other codes give null.
    """
    w, h = _c(winner), _c(half)
    first = h == F.lit("first")
    return (F.when(first & (w == schemas.SIDE_CT), "ct")
             .when(first & (w == schemas.SIDE_T), "t")
             .when(~first & (w == schemas.SIDE_T), "ct")
             .when(~first & (w == schemas.SIDE_CT), "t"))


def _in_array(attrs: str | Column) -> Column:
    """The text as the first of two array items: any text after its object breaks the array or adds items."""
    return F.concat(F.lit("["), _c(attrs), F.lit(",{}]"))


def with_json_fields(df: DataFrame, schema: T.StructType, attrs: str = "attrs", name: str = "_f") -> DataFrame:
    """Adds the declared fields of a JSON object as a struct column ``name``.

    A missing key, a JSON null or a value of another JSON type gives null for
    the field; text that is not exactly one JSON object gives null for the
    struct. Integers are exact (no double round trip), so 17-digit player ids
    survive. Text fields are read as variants first, since the JSON reader
    turns numbers and objects into text.
    """
    is_text = lambda f: isinstance(f.dataType, T.StringType)
    read = T.StructType([T.StructField(f.name, T.VariantType() if is_text(f) else f.dataType) for f in schema.fields])
    parsed = df.withColumn(name, F.from_json(_in_array(attrs), T.ArrayType(read), STRICT_JSON))

    def value(f: T.StructField) -> Column:
        v = F.col(name)[0][f.name]
        return (F.when(F.schema_of_variant(v) == "STRING", v.cast("string")) if is_text(f) else v).alias(f.name)

    return parsed.withColumn(name, F.when(F.size(name) == 2, F.struct(*[value(f) for f in schema.fields])))


def with_event_fields(df: DataFrame, event_name: str, names: list[str] | None = None) -> DataFrame:
    """Adds ``_f``, the declared fields of ``event_name`` (optionally only ``names``) read from ``attrs``."""
    schema = schemas.EVENT_FIELDS[event_name]
    if names is not None:
        schema = T.StructType([f for f in schema.fields if f.name in names])
    return with_json_fields(df, schema)


def is_json_object(attrs: str | Column) -> Column:
    """True when the text is exactly one JSON object under strict JSON (RFC 8259); keys may repeat."""
    items = F.from_json(_in_array(attrs), "array<map<string,string>>", STRICT_JSON)
    return F.coalesce(_c(attrs).rlike(r"^[ \t\n\r]*\{") & (F.size(items) == 2), F.lit(False))
