from pyspark.sql.functions import spark_partition_id

from hashmark.analytics import lineups
from hashmark.runtime import literal_table
from tests.support.compare import rows_of, collect_values


def test_count_snaps_partitions_plays_by_game(spark, monkeypatch):
    game_exprs = ["2024 AS season", "'REG' AS season_type", "string(id % 5) AS game_id"]
    lineup_exprs = [
        "'01' AS posteam_team_id",
        "'02' AS defteam_team_id",
        "'Q;R' AS offense_players",
        "'D' AS defense_players",
    ]
    plays_df = spark.range(400, numPartitions=8).selectExpr(*game_exprs, *lineup_exprs)
    empty_players_df = literal_table(
        spark, [], "player_id string, player_name string, position string"
    )
    captured_dfs = []
    original_appearances = lineups._appearances
    monkeypatch.setattr(
        lineups,
        "_appearances",
        lambda df: captured_dfs.append(df) or original_appearances(df),
    )

    snaps_df = lineups.count_snaps(plays_df, empty_players_df)
    assert rows_of(snaps_df, "player_id", "games", "snaps") == [
        ("D", 5, 400),
        ("Q", 5, 400),
        ("R", 5, 400),
    ]
    partition_counts_df = (
        captured_dfs[0]
        .select("game_id", spark_partition_id())
        .distinct()
        .groupBy("game_id")
        .count()
    )
    assert collect_values(partition_counts_df, "count") == [1] * 5
