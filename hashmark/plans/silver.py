"""Silver table definitions: each source at its original grain, typed, validated and deduplicated by key."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size, when

from hashmark.functions.parsing import (
    ID_SEPARATOR,
    clock_seconds,
    id_set,
    iso_date,
    contains_any_id,
    zoned_timestamp,
)
from hashmark.operators.curation import TableSpec
from hashmark.operators.lookups import translate
from hashmark.sources import feeds

KICKOFF_TIMEZONE = "America/New_York"

# 0/1 flag columns in the play feed. They arrive as doubles and stay numeric so that they can be summed.
PLAY_FLAGS = """
    aborted_play assist_tackle complete_pass defensive_extra_point_attempt defensive_extra_point_conv
    defensive_two_point_attempt defensive_two_point_conv drive_ended_with_score drive_inside20 extra_point_attempt
    field_goal_attempt first_down first_down_pass first_down_penalty first_down_rush fourth_down_converted
    fourth_down_failed fumble fumble_forced fumble_lost fumble_not_forced fumble_out_of_bounds goal_to_go
    home_opening_kickoff incomplete_pass interception kickoff_attempt kickoff_downed kickoff_fair_catch
    kickoff_in_endzone kickoff_inside_twenty kickoff_out_of_bounds lateral_reception lateral_recovery lateral_return
    lateral_rush no_huddle out_of_bounds own_kickoff_recovery own_kickoff_recovery_td pass pass_attempt
    pass_touchdown penalty play play_deleted punt_attempt punt_blocked punt_downed punt_fair_catch punt_in_endzone
    punt_inside_twenty punt_out_of_bounds qb_dropback qb_hit qb_kneel qb_scramble qb_spike quarter_end
    replay_or_challenge return_touchdown rush rush_attempt rush_touchdown sack safety series_success shotgun
    solo_tackle sp special special_teams_play success tackle_with_assist tackled_for_loss third_down_converted
    third_down_failed timeout touchback touchdown two_point_attempt
""".split()

# Integer columns in the play feed, which also arrive as doubles.
PLAY_INTEGER_COLUMNS = """
    air_yards away_timeouts_remaining defteam_score defteam_score_post defteam_timeouts_remaining down drive
    drive_first_downs drive_play_count drive_play_id_ended drive_play_id_started drive_quarter_end
    drive_quarter_start drive_yards_penalized fixed_drive fumble_recovery_1_yards fumble_recovery_2_yards
    game_seconds_remaining half_seconds_remaining home_timeouts_remaining kick_distance lateral_receiving_yards
    lateral_rushing_yards passing_yards penalty_yards posteam_score posteam_score_post posteam_timeouts_remaining
    qtr quarter_seconds_remaining receiving_yards return_yards rushing_yards score_differential
    score_differential_post series total_away_score total_home_score yardline_100 yards_after_catch yards_gained
    ydsnet ydstogo
""".split()

# Source columns selected by play-level queries. The stored tables keep every column.
MAIN_PLAY_COLUMNS = """
    game_id play_id season week season_type game_date home_team away_team posteam defteam play_type
    passer_player_id rusher_player_id receiver_player_id down ydstogo yardline_100 yards_gained passing_yards
    rushing_yards receiving_yards air_yards yards_after_catch posteam_timeouts_remaining defteam_timeouts_remaining
    pass rush sack success complete_pass incomplete_pass interception fumble_lost two_point_attempt pass_touchdown
    rush_touchdown first_down first_down_pass first_down_rush third_down_converted third_down_failed goal_to_go
    epa qb_epa cpoe comp_air_epa comp_yac_epa home_wp_post away_wp_post xyac_median_yardage
    drive_time_of_possession play_desc ingest_date
""".split()

PLAY_TEAM_IDS = {
    "posteam": "posteam_team_id",
    "defteam": "defteam_team_id",
    "home_team": "home_team_id",
    "away_team": "away_team_id",
}
MAIN_CLEAN_PLAY_COLUMNS = [
    *MAIN_PLAY_COLUMNS,
    "drive_time_of_possession_sec",
    *PLAY_TEAM_IDS.values(),
]

CALENDAR_TYPES = {"season": "int", "week": "int"}
WEEK_RULE = {"week_in_range": "week BETWEEN 1 AND 23"}
CALENDAR_RULES = {"season_in_range": "season BETWEEN 1999 AND 2100", **WEEK_RULE}

# Valid ranges, as (column, min, max). Out-of-range values are counted but kept,
# since the source may use them as sentinels for "unknown".
PLAY_RANGES = {
    "posteam_timeouts_sane": ("posteam_timeouts_remaining", 0, 3),
    "defteam_timeouts_sane": ("defteam_timeouts_remaining", 0, 3),
    "home_wp_post_in_range": ("home_wp_post", 0, 1),
    "away_wp_post_in_range": ("away_wp_post", 0, 1),
    "down_in_range": ("down", 1, 4),
    "yardline_100_in_range": ("yardline_100", 1, 99),
    "ydstogo_in_range": ("ydstogo", 0, 99),
}
PLAY_WARNINGS = {
    **{
        rule: f"{name} IS NULL OR {name} BETWEEN {low} AND {high}"
        for rule, (name, low, high) in PLAY_RANGES.items()
    },
    "scrimmage_play_has_distance": "down IS NULL OR ydstogo >= 1",
    "game_date_parsed": "game_date IS NOT NULL",
}
GAME_WARNINGS = {
    "gameday_parsed": "gameday IS NOT NULL",
    "kickoff_parsed": "gametime IS NULL OR kickoff_ts IS NOT NULL",
}


@dataclass(frozen=True)
class SilverTable:
    """A silver table definition. ``team_ids`` maps each abbreviation column to its added franchise ID column.

    Plays use current abbreviations while other feeds use historical ones, so the ID is the join key.
    """

    name: str
    feed: str
    spec: TableSpec
    team_ids: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()

    @property
    def quarantine_name(self) -> str:
        return f"{self.name}_quarantine"

    def with_team_ids(self, df: DataFrame, teams: DataFrame) -> DataFrame:
        """Add the franchise ID columns. Rows with an unknown abbreviation are kept with a null ID."""
        return translate(df, teams, "team_abbr", "team_id", self.team_ids)


def get_stored_names(tables: Iterable[SilverTable]) -> list[str]:
    """Return the names of the given tables and their quarantine tables."""
    return [name for table in tables for name in (table.name, table.quarantine_name)]


def _parse_play_text(plays: DataFrame) -> DataFrame:
    possession_sec = clock_seconds(col("drive_time_of_possession"))
    return plays.withColumns(
        {
            "game_date": iso_date(col("game_date")),
            "drive_time_of_possession_sec": possession_sec,
        }
    )


def _parse_game_text(games: DataFrame) -> DataFrame:
    kickoff_ts = zoned_timestamp(col("gameday"), col("gametime"), KICKOFF_TIMEZONE)
    return games.withColumns(
        {"gameday": iso_date(col("gameday")), "kickoff_ts": kickoff_ts}
    )


def _clean_lineups(plays: DataFrame) -> DataFrame:
    for unit in ("offense", "defense"):
        raw_ids = col(f"{unit}_players")
        normalized_ids = when(
            contains_any_id(raw_ids), array_join("_ids", ID_SEPARATOR)
        )
        plays = plays.withColumn("_ids", id_set(raw_ids))
        plays = plays.withColumns(
            {f"{unit}_players": normalized_ids, f"n_{unit}": size("_ids")}
        ).drop("_ids")
    return plays


TEAMS = SilverTable("teams", feeds.TEAMS.name, TableSpec(keys=["team_abbr"]))
PLAYERS = SilverTable("players", feeds.PLAYERS.name, TableSpec(keys=["gsis_id"]))
PLAYS = SilverTable(
    "plays",
    feeds.PBP.name,
    TableSpec(
        keys=["game_id", "play_id"],
        scope=feeds.PBP.scope,
        blanks=list(PLAY_TEAM_IDS),
        casts={
            "play_id": "bigint",
            **CALENDAR_TYPES,
            **dict.fromkeys(PLAY_FLAGS, "tinyint"),
            **dict.fromkeys(PLAY_INTEGER_COLUMNS, "int"),
        },
        rules=CALENDAR_RULES,
        warnings=PLAY_WARNINGS,
        derive=_parse_play_text,
        bulky=True,
    ),
    team_ids=PLAY_TEAM_IDS,
    partition_by=["season"],
)
GAMES = SilverTable(
    "games",
    feeds.SCHEDULES.name,
    TableSpec(
        keys=["game_id"],
        scope=feeds.SCHEDULES.scope,
        casts=CALENDAR_TYPES,
        rules=CALENDAR_RULES,
        warnings=GAME_WARNINGS,
        derive=_parse_game_text,
    ),
    team_ids={"home_team": "home_team_id", "away_team": "away_team_id"},
)
PARTICIPATION = SilverTable(
    "participation",
    feeds.PARTICIPATION.name,
    TableSpec(
        keys=["game_id", "play_id"],
        scope=feeds.PARTICIPATION.scope,
        casts={"play_id": "bigint"},
        derive=_clean_lineups,
        bulky=True,
    ),
    partition_by=["season"],
)
TRACKING = SilverTable(
    "tracking",
    feeds.TRACKING.name,
    TableSpec(
        keys=["stat_type", "season", "week", "player_gsis_id"],
        scope=feeds.TRACKING.scope,
        blanks=["player_gsis_id", "team_abbr"],
        rules=CALENDAR_RULES,
    ),
    team_ids={"team_abbr": "team_id"},
)
CHARTING = SilverTable(
    "charting",
    feeds.CHARTING.name,
    TableSpec(
        keys=["stat_type", "game_id", "pfr_player_id"],
        scope=feeds.CHARTING.scope,
        rules=WEEK_RULE,
    ),
)

# The star schema is built from these four tables; a refresh writes the others only on request.
CORE_TABLES = (TEAMS, PLAYERS, PLAYS, GAMES)
TABLES = {
    table.name: table for table in (*CORE_TABLES, PARTICIPATION, TRACKING, CHARTING)
}
