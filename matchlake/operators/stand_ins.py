"""Stand-ins for player ids and names, computed from a secret.

An id goes through a keyed permutation of all numbers below 2^62, so different ids
get different stand-ins without a table of those given out. Stand-ins of ids start
at 2^62, far above any player id. A name's stand-in is a keyed digest. Both are the
same in every match and every run with the same secret, and can't be computed without it.
"""

from __future__ import annotations

import hmac
import json
import re
from decimal import Decimal, InvalidOperation
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF = 31  # bits of each half of an id
_MASK = (1 << _HALF) - 1

# A JSON string, and the plain value after it if the string is a key.
_FIELD = re.compile(r'("(?:[^"\\]|\\.)*")(?:(\s*:\s*)("(?:[^"\\]|\\.)*"|[^\s,{}\[\]"]+))?')
_ID_ENDINGS = ("steamid", "xuid")
# Fields that lead back to their owner and have no use in statistics.
_REMOVED, _REMOVED_ENDING = ("networkid", "address", "text"), "itemid"


def _digest(secret: str, kind: str, value: str) -> bytes:
    return hmac.digest(secret.encode(), f"{kind}:{value}".encode("utf-8", "surrogatepass"), "sha256")


@lru_cache(1 << 16)
def id_stand_in(secret: str, player: int) -> int:
    """A positive 64-bit number for an id; 0, which means nobody, stays 0."""
    if player == 0:
        return 0
    if not 0 < player < 1 << 2 * _HALF:  # not a player id of any known form
        return 1 << 61 | int.from_bytes(_digest(secret, "other id", str(player))[:8]) >> 3
    left, right = player >> _HALF, player & _MASK
    for step in range(6):
        left, right = right, left ^ (int.from_bytes(_digest(secret, f"id {step}", str(right))[:4]) & _MASK)
    return 1 << 2 * _HALF | left << _HALF | right


@lru_cache(1 << 16)
def name_stand_in(secret: str, name: str) -> str:
    """A text for a name; the empty name stays empty."""
    return f"player-{_digest(secret, 'name', name).hex()[:32]}" if name else name


def _id_value(secret: str, value: str) -> str:
    text = json.loads(value) if value.startswith('"') else value
    try:
        number = Decimal(text)
        whole = number.is_finite() and number.adjusted() < 40 and number == number.to_integral_value()
    except InvalidOperation:
        whole = False
    found = id_stand_in(secret, int(number)) if whole else 1 << 61 | int.from_bytes(_digest(secret, "other id", text)[:8]) >> 3
    return f'"{found}"' if value.startswith('"') else str(found)


def record_with_stand_ins(secret: str, attrs: str) -> str:
    """A record's JSON with stand-ins for ids and names; all other text stays as it is.

    0, null and empty text stay in every field. Fields of nested objects are treated
    alike; a list of plain values has no keys and stays.
    """
    def replaced(field: re.Match) -> str:
        key, colon, value = field.groups()
        if value is None or value in ("null", "0", '""'):
            return field[0]
        name = json.loads(key) if "\\" in key else key[1:-1]
        if name.endswith(_ID_ENDINGS):
            return key + colon + _id_value(secret, value)
        if name in _REMOVED or name.endswith(_REMOVED_ENDING):
            return key + colon + "null"
        if name.endswith("name"):
            return key + colon + json.dumps(name_stand_in(secret, json.loads(value) if value.startswith('"') else value))
        return field[0]
    return _FIELD.sub(replaced, attrs)


def _mapped(column: str, secret: str, change, sql_type: str, arrow_type: pa.DataType) -> Column:
    @F.arrow_udf(sql_type)
    def change_all(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else change(secret, v) for v in values.to_pylist()], arrow_type)
    return change_all(F.col(column))


def ids(column: str, secret: str) -> Column:
    return _mapped(column, secret, id_stand_in, "long", pa.int64())


def names(column: str, secret: str) -> Column:
    return _mapped(column, secret, name_stand_in, "string", pa.string())


def records(column: str, secret: str) -> Column:
    return _mapped(column, secret, record_with_stand_ins, "string", pa.string())
