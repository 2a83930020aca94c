"""The tables folder, and small invented inputs built as DataFrames with the input schemas."""

from __future__ import annotations

import datetime as dt
import json
import os

from matchlake import schemas

BASE_ID = 76561197960265728
T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def data_dir(sf: str) -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{sf}"


def pid(offset: int) -> int:
    """Invented player id: offset from a 17-digit base; 0 stays 0 (nobody)."""
    return 0 if offset == 0 else BASE_ID + offset


def events_df(spark, rows):
    """rows: (demo, seq, event_name, tick, attrs dict or raw str or None[, ingested_at])."""
    out = []
    for r in rows:
        demo, seq, name, tick, attrs = r[:5]
        ing = r[5] if len(r) > 5 else T0
        text = attrs if (attrs is None or isinstance(attrs, str)) else json.dumps(attrs)
        out.append((demo, seq, name, tick, text, ing))
    return spark.createDataFrame(out, schemas.GAME_EVENTS)


def players_df(spark, rows):
    """rows: (demo, steamid, name, user_id, starting_side)."""
    full = [(d, s, n, u, None, 0, None, None, 0, side) for d, s, n, u, side in rows]
    return spark.createDataFrame(full, schemas.PLAYERS)
