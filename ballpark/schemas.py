"""Schemas of the source and published tables."""

from collections.abc import Iterable
from typing import NamedTuple

Schema = dict[str, str]

# Lineage labels stored in ``source_system``: the pitch feed and the season history.
FEED_SOURCE = "statcast"
HISTORY_SOURCE = "lahman"

PITCH_KEY = ("game_pk", "at_bat_number", "pitch_number")
APPEARANCE_KEY = ("game_pk", "at_bat_number")
MONTH_KEY = ("season", "month")

# Flight and contact measurements from the tracking system.
MEASURES = (
    "release_speed",
    "release_spin_rate",
    "release_pos_x",
    "release_pos_z",
    "pfx_x",
    "pfx_z",
    "plate_x",
    "plate_z",
    "vx0",
    "vy0",
    "vz0",
    "ax",
    "ay",
    "az",
    "sz_top",
    "sz_bot",
    "effective_speed",
    "launch_speed",
    "launch_angle",
    "hit_distance_sc",
    "hc_x",
    "hc_y",
)

# Counting stats and rate stats of a batting line, in published column order.
COUNTS = (
    "plate_appearances",
    "at_bats",
    "hits",
    "singles",
    "doubles",
    "triples",
    "home_runs",
    "walks",
    "strikeouts",
    "sac_flies",
)
RATES = (
    "avg",
    "obp",
    "slg",
    "ops",
    "bb_rate",
    "k_rate",
    "k_bb_ratio",
    "iso",
    "xbh_rate",
    "hr_rate",
    "bb_minus_k_rate",
    "babip",
    "contact_rate",
    "runs_created",
)


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def select_fields(schema: Schema, names: Iterable[str]) -> Schema:
    """Return a schema with only the named columns, in the given order."""
    return {name: schema[name] for name in names}


LANDED_PITCHES: Schema = {
    "game_pk": "bigint",
    "at_bat_number": "int",
    "pitch_number": "int",
    "game_date": "string",
    "game_year": "int",
    "inning": "int",
    "inning_topbot": "string",
    "outs_when_up": "int",
    "balls": "int",
    "strikes": "int",
    "batter": "bigint",
    "pitcher": "bigint",
    "player_name": "string",
    "stand": "string",
    "home_team": "string",
    "away_team": "string",
    "pitch_type": "string",
    "pitch_name": "string",
    "events": "string",
    "bb_type": "string",
    "des": "string",
    "zone": "string",
    **{
        name: "string" if name in ("release_speed", "launch_speed") else "double"
        for name in MEASURES
    },
    "window_start": "date",
    "fetched_at": "timestamp_ntz",
}
DOWNLOADS: Schema = {"download_id": "bigint", "window_start": "date", "body": "string"}
HISTORY_BATTING: Schema = {
    "playerid": "string",
    "yearid": "int",
    "teamid": "string",
    "stint": "int",
    **dict.fromkeys(
        ("ab", "h", "h2", "h3", "hr", "bb", "so", "hbp", "sh", "sf"), "bigint"
    ),
}
HISTORY_MANAGERS: Schema = {
    "playerid": "string",
    "yearid": "int",
    "teamid": "string",
    **dict.fromkeys(("g", "w", "l"), "bigint"),
}
HISTORY_PEOPLE: Schema = {
    **dict.fromkeys(("playerid", "namefirst", "namelast"), "string"),
    "birthyear": "int",
}
RUN_MANIFESTS: Schema = dict.fromkeys(
    ("manifest_path", "dataset_prefix", "snapshot_id", "body"), "string"
)

GAME_CONTEXT: Schema = {
    "game_date": "date",
    "game_pk": "bigint",
    "at_bat_number": "smallint",
    "pitch_number": "tinyint",
    "season": "smallint",
    "month": "string",
    "inning": "tinyint",
    "outs_when_up": "tinyint",
    "balls": "tinyint",
    "strikes": "tinyint",
    "batter": "bigint",
    "pitcher": "bigint",
}

# Normalized pitch schema that every job starts from.
PITCHES: Schema = {
    **GAME_CONTEXT,
    **dict.fromkeys(
        ("player_name", "stand", "batting_team", "pitch_type", "events", "bb_type"),
        "string",
    ),
    "zone": "tinyint",
    **dict.fromkeys(MEASURES, "float"),
}


class CodeDimension(NamedTuple):
    """A small dimension table that maps values of the pitch column ``source`` to a one-byte ``code``."""

    table: str
    source: str
    fact_code: str
    code: str
    value: str


CODE_DIMENSIONS = (
    CodeDimension("teams", "batting_team", "batting_team_id", "team_id", "team"),
    CodeDimension("event_types", "events", "event_code", "event_code", "event"),
    CodeDimension(
        "pitch_types", "pitch_type", "pitch_type_code", "pitch_type_code", "pitch_type"
    ),
    CodeDimension(
        "batted_ball_types", "bb_type", "bb_type_code", "bb_type_code", "bb_type"
    ),
)

FACTS: dict[str, Schema] = {
    "detail": {
        **GAME_CONTEXT,
        **{dim.fact_code: "tinyint" for dim in CODE_DIMENSIONS},
        "zone": "tinyint",
    },
    "detail_tracking": select_fields(PITCHES, (*PITCH_KEY, *MONTH_KEY, *MEASURES)),
}
DIMENSIONS: dict[str, Schema] = {
    "players": select_fields(PITCHES, ("batter", "player_name", "stand")),
    **{
        dim.table: {dim.code: "tinyint", dim.value: "string"} for dim in CODE_DIMENSIONS
    },
}

_BATTING_LINE: Schema = {
    **dict.fromkeys(COUNTS, "bigint"),
    **dict.fromkeys(RATES, "double"),
}
_SEASON_LINE: Schema = {
    "season": "smallint",
    **_BATTING_LINE,
    "source_system": "string",
}
_CAREER_LINE: Schema = {
    "seasons": "bigint",
    **{f"career_{name}": dtype for name, dtype in _BATTING_LINE.items()},
    "career_hits_rank": "bigint",
    "source_system": "string",
}
_MANAGER: Schema = {"manager_id": "string", "manager_name": "string"}
_MANAGER_RECORD: Schema = {
    **dict.fromkeys(
        ("teams_managed", "games", "wins", "losses", "games_above_500"), "bigint"
    ),
    "win_pct": "double",
}

METRICS: dict[str, Schema] = {
    "player_season_metrics": {
        "batter": "string",
        "player_name": "string",
        **_SEASON_LINE,
    },
    "player_career_metrics": {
        "batter": "string",
        "player_name": "string",
        **_CAREER_LINE,
    },
    "team_season_metrics": {"team": "string", **_SEASON_LINE},
    "team_career_metrics": {"team": "string", **_CAREER_LINE},
    "manager_season_metrics": {
        **_MANAGER,
        "season": "smallint",
        **_MANAGER_RECORD,
        "source_system": "string",
    },
    "manager_career_metrics": {
        **_MANAGER,
        "seasons": "bigint",
        **{f"career_{name}": dtype for name, dtype in _MANAGER_RECORD.items()},
        "career_wins_rank": "bigint",
        "source_system": "string",
    },
}

PUBLISHED: dict[str, Schema] = {**FACTS, **DIMENSIONS, **METRICS}

# Primary key of each table. Fact tables have none because they retain duplicate pitches.
KEYS: dict[str, tuple[str, ...]] = {
    "players": ("batter",),
    **{dim.table: (dim.code,) for dim in CODE_DIMENSIONS},
    "player_season_metrics": ("batter", "season"),
    "player_career_metrics": ("batter", "player_name"),
    "team_season_metrics": ("team", "season"),
    "team_career_metrics": ("team",),
    "manager_season_metrics": ("manager_id", "season"),
    "manager_career_metrics": ("manager_id",),
}
