"""Field names and types of the match payload and of the history tables.

The names below must equal the keys the match API sends and the columns the
history files carry, so they are written out as plain text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Section fields of one participant, in payload and history column order.
MATCH_DETAIL_FIELDS = [
    "seasonId", "matchResult", "matchEndType", "systemPause", "foul", "injury",
    "redCards", "yellowCards", "dribble", "cornerKick", "possession",
    "offsideCount", "averageRating", "controller",
]
SHOOT_FIELDS = [
    "shootTotal", "effectiveShootTotal", "shootOutScore", "goalTotal",
    "goalTotalDisplay", "ownGoal", "shootHeading", "goalHeading",
    "shootFreekick", "goalFreekick", "shootInPenalty", "goalInPenalty",
    "shootOutPenalty", "goalOutPenalty", "shootPenaltyKick", "goalPenaltyKick",
]
PASS_FIELDS = [
    "passTry", "passSuccess", "shortPassTry", "shortPassSuccess", "longPassTry",
    "longPassSuccess", "bouncingLobPassTry", "bouncingLobPassSuccess",
    "drivenGroundPassTry", "drivenGroundPassSuccess", "throughPassTry",
    "throughPassSuccess", "lobbedThroughPassTry", "lobbedThroughPassSuccess",
]
DEFENCE_FIELDS = ["blockTry", "blockSuccess", "tackleTry", "tackleSuccess"]

# Payload section key -> its fields.
SECTIONS = {
    "matchDetail": MATCH_DETAIL_FIELDS,
    "shoot": SHOOT_FIELDS,
    "pass": PASS_FIELDS,
    "defence": DEFENCE_FIELDS,
}

# Element keys that are expected besides the four sections.
ELEMENT_EXTRA_KEYS = ["ouid", "shootDetail"]

# Earlier payloads and the history files spell this shoot key with a lower-case k.
GOAL_PENALTY_KICK = "goalPenaltyKick"
GOAL_PENALTY_KICK_ALT = "goalPenaltykick"

ALL_FIELDS = MATCH_DETAIL_FIELDS + SHOOT_FIELDS + PASS_FIELDS + DEFENCE_FIELDS
TEXT_FIELDS = {"matchResult", "controller"}
DOUBLE_FIELDS = {"averageRating"}
NUMERIC_FIELDS = [f for f in ALL_FIELDS if f not in TEXT_FIELDS]
# The 46 numeric statistics, used by profiles.
NUMERIC_STATS = NUMERIC_FIELDS

# Longest text each warehouse column accepts.
TEXT_LIMITS = {"matchId": 100, "matchResult": 32, "controller": 64}

# Result labels as the API sends them, and what the history stores instead.
RESULT_RECODE = {"승": "win", "패": "lose", "무": "draw"}
HISTORY_RESULTS = ["win", "lose", "draw"]

# Participants with this end type are not stored by the ingest.
EXCLUDED_END_TYPE = 4

# The two controllers the match-detail mart counts.
MART_CONTROLLERS = ["gamepad", "keyboard"]

# History tables: name -> payload section, and the stored column names.
HISTORY_TABLES = {
    "hist_match_detail": "matchDetail",
    "hist_shoot": "shoot",
    "hist_pass": "pass",
    "hist_defence": "defence",
}


def history_field_names(table: str) -> list[str]:
    """Stored section columns of a history table, after line and matchId."""
    fields = SECTIONS[HISTORY_TABLES[table]]
    return [GOAL_PENALTY_KICK_ALT if f == GOAL_PENALTY_KICK else f for f in fields]


def history_columns(table: str) -> list[str]:
    return ["line", "matchId"] + history_field_names(table)


def history_schema(table: str) -> T.StructType:
    """History table as stored: line bigint, everything else text."""
    return T.StructType(
        [T.StructField("line", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in history_columns(table)[1:]]
    )


def field_type(name: str) -> T.DataType:
    if name in TEXT_FIELDS:
        return T.StringType()
    if name in DOUBLE_FIELDS:
        return T.DoubleType()
    return T.LongType()


PARTICIPANT_KEY_COLUMNS = ["response_id", "batch_id", "fetch_pos", "matchId", "slot"]
PARTICIPANT_COLUMNS = PARTICIPANT_KEY_COLUMNS + ALL_FIELDS


def participant_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.StringType() if c == "matchId" else T.LongType())
         for c in PARTICIPANT_KEY_COLUMNS]
        + [T.StructField(f, field_type(f)) for f in ALL_FIELDS]
    )


RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("fetch_pos", T.LongType()),
    T.StructField("matchId", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.LongType()),
    T.StructField("body", T.StringType()),
])

MATCH_INDEX_SCHEMA = T.StructType([
    T.StructField("matchId", T.StringType()),
    T.StructField("matchType", T.LongType()),
    T.StructField("matchDate", T.TimestampType()),
    T.StructField("listed_at", T.TimestampType()),
])
