"""Dimension tables and the play fact table of the star schema, keyed by the sources' stable natural keys."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hashmark.functions.expressions import with_column_exprs
from hashmark.operators.dedupe import keep_first_per_key
from hashmark.operators.lookups import lookup, enable_skew_join

GAME_KEYS = ("season", "season_type", "week", "game_id")
REGULAR_SEASON = "season_type = 'REG'"
NOT_TWO_POINT = "coalesce(two_point_attempt, 0) = 0"
EXPLOSIVE_PASS_YARDS = 20
EXPLOSIVE_RUSH_YARDS = 10

# Every aggregate reads these flags from the fact table, so a change here affects all of them.
PLAY_CLASS_CONDITIONS = {
    "is_scrimmage_play": f"play_type IN ('pass', 'run') AND {NOT_TWO_POINT}",
    "is_explosive": f"""
        (play_type IN ('pass', 'run') OR play_type IS NULL) AND {NOT_TWO_POINT}
        AND (pass = 1 AND yards_gained >= {EXPLOSIVE_PASS_YARDS}
             OR rush = 1 AND yards_gained >= {EXPLOSIVE_RUSH_YARDS})""",
}

# Output columns of each dimension, and source-to-output column renames.
TEAM_COLUMNS = """
    team_abbr team_id team_name team_nick team_conf team_division team_color team_color2
    team_logo_espn team_logo_squared team_wordmark
""".split()
PLAYER_COLUMNS = """
    player_id player_name first_name last_name position position_group latest_team_abbr jersey_number headshot_url
    height weight birth_date college_name rookie_season years_of_experience
    draft_year draft_round draft_pick draft_team status
""".split()
PLAYER_RENAMES = {
    "gsis_id": "player_id",
    "display_name": "player_name",
    "latest_team": "latest_team_abbr",
    "headshot": "headshot_url",
}
GAME_COLUMNS = """
    game_id season game_type week gameday weekday kickoff_ts home_team_id home_team_abbr home_score
    away_team_id away_team_abbr away_score result total overtime spread_line total_line div_game
    location roof surface temp wind stadium home_coach away_coach home_qb_name away_qb_name referee
""".split()
GAME_RENAMES = {"home_team": "home_team_abbr", "away_team": "away_team_abbr"}


def filter_seasons(df: DataFrame, seasons: Collection[int] | None) -> DataFrame:
    """Filter to the given seasons, or return all rows if ``seasons`` is None."""
    return df if seasons is None else df.filter(col("season").isin(list(seasons)))


def build_dim_team(teams: DataFrame, plays: DataFrame) -> DataFrame:
    """Deduplicate teams by franchise, preferring abbreviations seen in ``posteam``, then alphabetical order."""
    # Unlike an outer join, a semi-join tells the planner that the result is no larger than the teams table.
    used_teams = lookup(
        teams, plays.select("posteam").distinct(), {"team_abbr": "posteam"}, "left_semi"
    )
    candidates = used_teams.selectExpr("*", "1 AS preference").union(
        teams.selectExpr("*", "2")
    )
    return enable_skew_join(
        keep_first_per_key(candidates, ["team_id"], ["preference", "team_abbr"]).select(
            TEAM_COLUMNS
        )
    )


def build_dim_player(players: DataFrame) -> DataFrame:
    """Build the player dimension with one row per player, including those who never played."""
    return players.withColumnsRenamed(PLAYER_RENAMES).select(PLAYER_COLUMNS)


def build_dim_game(games: DataFrame) -> DataFrame:
    """Build the game dimension with one row per scheduled game. ``is_completed`` requires both scores."""
    is_completed = "home_score IS NOT NULL AND away_score IS NOT NULL AS is_completed"
    return games.withColumnsRenamed(GAME_RENAMES).selectExpr(
        *GAME_COLUMNS, is_completed
    )


def build_fact_play(plays: DataFrame) -> DataFrame:
    """Build the play fact table: all plays and columns, plus a 0/1 flag for each of ``PLAY_CLASS_CONDITIONS``."""
    return with_column_exprs(
        plays,
        {
            name: f"tinyint(({condition}) IS TRUE)"
            for name, condition in PLAY_CLASS_CONDITIONS.items()
        },
    )


def filter_scrimmage_plays(fact: DataFrame) -> DataFrame:
    """Filter to passes and runs, excluding spikes, kneels and two-point attempts."""
    return fact.filter("is_scrimmage_play = 1")
