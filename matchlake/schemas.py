"""Declared schemas, codes and constants of the match data model.

Decoded events carry their type-specific fields as a JSON object (``attrs``).
The field types below are declared per known event type so that fields are
bound by name and 64-bit player ids stay exact; unknown types keep raw JSON.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Side codes used by events: 2 is the terrorist side, 3 the counter-terrorist side.
SIDE_T = 2
SIDE_CT = 3
# Attacker and assister id 0 means "nobody"; bots also carry steamid 0.
NOBODY = 0

# Statistic parameters: rounds per half, per-hit damage cap, team-kill weight.
HALF_LENGTH = 15
DAMAGE_CAP = 100
TEAM_KILL_WEIGHT = 2

MATCH_START_EVENT = "round_announce_match_start"
DEATH_EVENT = "player_death"
HURT_EVENT = "player_hurt"
ROUND_END_EVENT = "round_end"

# Ticks are bucketed (tick >> TICK_BUCKET_BITS) to split per-match work into
# bounded pieces; 2^15 ticks is about 4 to 8 minutes of play.
TICK_BUCKET_BITS = 15

_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_PLAYER = (("player_name", _S), ("player_steamid", _L))
_POSITION = (("entityid", _I), ("x", _D), ("y", _D), ("z", _D))

# Field types of the JSON payload of each known event type.
EVENT_FIELDS: dict[str, T.StructType] = {
    "player_death": _struct(("attacker_steamid", _L), ("attacker_name", _S),
                            ("player_steamid", _L), ("player_name", _S),
                            ("assister", _I), ("headshot", _B), ("weapon", _S),
                            ("distance", _D), ("penetrated", _I), ("noscope", _B)),
    "player_hurt": _struct(("attacker_steamid", _L), ("player_steamid", _L),
                           ("health", _I), ("armor", _I), ("weapon", _S),
                           ("dmg_health", _I), ("dmg_armor", _I), ("hitgroup", _I)),
    "round_end": _struct(("reason", _I), ("nomusic", _I), ("winner", _I),
                         ("player_count", _I), ("message", _S)),
    "round_mvp": _struct(*_PLAYER, ("reason", _I), ("nomusic", _I)),
    "round_start": _struct(("objective", _S), ("timelimit", _D), ("fraglimit", _D)),
    "cs_win_panel_round": _struct(("show_timer_defend", _B), ("show_timer_attack", _B),
                                  ("timer_time", _I), ("final_event", _I),
                                  ("funfact_token", _S), ("funfact_player", _I),
                                  ("funfact_data1", _I), ("funfact_data2", _I)),
    "bomb_pickup": _struct(*_PLAYER),
    "weapon_reload": _struct(*_PLAYER),
    "weapon_zoom": _struct(*_PLAYER),
    "bomb_beginplant": _struct(*_PLAYER, ("site", _I)),
    "bomb_planted": _struct(*_PLAYER, ("site", _I)),
    "bomb_defused": _struct(*_PLAYER, ("site", _I)),
    "bomb_exploded": _struct(*_PLAYER, ("site", _I)),
    "bomb_begindefuse": _struct(*_PLAYER, ("haskit", _B)),
    "bomb_dropped": _struct(*_PLAYER, ("entindex", _I)),
    "decoy_started": _struct(*_PLAYER, *_POSITION),
    "decoy_detonate": _struct(*_PLAYER, *_POSITION),
    "flashbang_detonate": _struct(*_PLAYER, *_POSITION),
    "hegrenade_detonate": _struct(*_PLAYER, *_POSITION),
    "smokegrenade_detonate": _struct(*_PLAYER, *_POSITION),
    "smokegrenade_expired": _struct(*_PLAYER, *_POSITION),
    "inferno_startburn": _struct(*_POSITION),
    "inferno_expire": _struct(*_POSITION),
    "other_death": _struct(("otherid", _I), ("othertype", _S), ("attacker_name", _S),
                           ("attacker_steamid", _L), ("weapon", _S), ("weapon_itemid", _L),
                           ("weapon_fauxitemid", T.DecimalType(20, 0)),
                           ("weapon_originalowner_xuid", _L), ("penetrated", _I)),
    "player_connect": _struct(*_PLAYER, ("index", _I), ("address", _S), ("name", _S),
                              ("networkid", _S)),
    "player_connect_full": _struct(*_PLAYER, ("index", _I)),
    "player_disconnect": _struct(("player_name", _S), ("reason", _S), ("name", _S),
                                 ("networkid", _S)),
    "player_falldamage": _struct(*_PLAYER, ("damage", _D)),
    "player_spawn": _struct(*_PLAYER, ("teamnum", _I)),
    "player_team": _struct(*_PLAYER, ("team", _I), ("oldteam", _I), ("disconnect", _B),
                           ("silent", _B), ("isbot", _B)),
    "hltv_chase": _struct(("target1", _I), ("target2", _I), ("distance", _I),
                          ("theta", _I), ("phi", _I), ("ineye", _I)),
    "hltv_fixed": _struct(("posx", _I), ("posy", _I), ("posz", _I), ("theta", _I),
                          ("phi", _I), ("fov", _D)),
    "hltv_message": _struct(("text", _S)),
    "hltv_status": _struct(("slots", _I), ("master", _S)),
}

GAME_EVENTS = _struct(("demo_name", _S), ("seq", _L), ("event_name", _S), ("tick", _I),
                      ("attrs", _S), ("ingested_at", T.TimestampType()))

PLAYERS = _struct(("demo_name", _S), ("steamid", _L), ("name", _S), ("user_id", _I),
                  ("entity_id", _I), ("rank_id", _I), ("rank_name", _S),
                  ("crosshair_code", _S), ("comp_wins", _I), ("starting_side", _S))

MATCH_HEADERS = _struct(("demo_name", _S), ("demo_file_stamp", _S), ("demo_protocol", _I),
                        ("network_protocol", _I), ("server_name", _S), ("client_name", _S),
                        ("map_name", _S), ("game_directory", _S), ("playback_time", _D),
                        ("playback_ticks", _I), ("playback_frames", _I),
                        ("signon_length", _I))

DEMO_FILES = _struct(("path", _S), ("modification_time", T.TimestampType()),
                     ("length", _L), ("content", T.BinaryType()))

SERVER_LISTING = _struct(("file_name", _S), ("size", _L), ("listed_at", T.TimestampType()))

SCOREBOARD = _struct(("steamid", _L), ("name", _S), ("user_id", _I),
                     ("kill_teammates", _L), ("headshot_kills", _L), ("kills", _L),
                     ("death", _L), ("headshot_deaths", _L), ("assist", _L))

HALF_SCORE = _struct(("winner_starting_side", _S), ("rounds", _L))

MATCH_REPORT = _struct(("match_id", _S), ("demo_name", _S), ("match_map", _S),
                       ("match_date", T.DateType()),
                       ("score_first_half", T.ArrayType(HALF_SCORE)),
                       ("score_second_half", T.ArrayType(HALF_SCORE)),
                       ("data", T.ArrayType(SCOREBOARD)))
