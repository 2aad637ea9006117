from hashmark.analytics.players import (
    rank_season_leaders,
    find_teammate_networks,
    player_stints,
)
from hashmark.runtime import literal_table
from tests.support.compare import rows_of
from tests.support.league import DEFAULT_ROWS, carry, make_team, write_archive


def test_season_leaders_include_ties_at_cutoff(spark):
    yards = {"a": 90, "b": 80, "c": 80, "d": 70}
    rushing_df = literal_table(
        spark, yards.items(), "player_id string, rushing_yards long"
    )
    other_stat_exprs = [
        "0L AS passing_yards",
        "-5L AS receiving_yards",
        "0L AS total_tds",
    ]
    seasons_df = rushing_df.selectExpr(
        "*",
        "2024 AS season",
        "'REG' AS season_type",
        "'01' AS team_id",
        *other_stat_exprs,
    )
    assert rows_of(
        rank_season_leaders(seasons_df, size=2), "player_id", "leader_rank"
    ) == [("a", 1), ("b", 2), ("c", 2)]


def test_new_stint_starts_on_return_to_team_but_not_on_abbreviation_change(
    spark, tmp_path
):
    offenses = ["OLD", "AAA", "BBB", "unknown", "AAA"]
    plays = [
        carry(1, game_id=f"G{week}", week=week, posteam=team_abbr)
        for week, team_abbr in enumerate(offenses, start=1)
    ]
    location = write_archive(
        tmp_path, pbp=plays, teams=[*DEFAULT_ROWS["teams"], make_team("OLD", "01")]
    )
    stints = rows_of(
        player_stints(spark, location),
        "stint",
        "team_id",
        "first_week",
        "last_week",
        "scrimmage_yards",
    )
    assert stints == [(1, "01", 1, 2, 6), (2, "02", 3, 3, 3), (3, "01", 5, 5, 3)]


def test_teammate_networks_link_players_only_through_shared_lineups(spark):
    lineups = {
        ("G1", "01"): "dc",
        ("G2", "02"): "cb",
        ("G1", "02"): "a",
        ("G3", "01"): "e",
        ("G3", None): "ae?",
    }
    rows = [
        (*lineup_key, player_id)
        for lineup_key, player_ids in lineups.items()
        for player_id in player_ids
    ]
    player_games_df = literal_table(
        spark, rows, "game_id string, team_id string, player_id string"
    )
    expected = [
        ("a", "a", 1),
        ("b", "b", 3),
        ("c", "b", 3),
        ("d", "b", 3),
        ("e", "e", 1),
    ]
    assert rows_of(find_teammate_networks(player_games_df)) == expected
