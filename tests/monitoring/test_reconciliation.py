import pytest

from hashmark.monitoring.reconciliation import reconcile_published, score_reconciliation
from hashmark.runtime import literal_table
from tests.support.compare import rows_of
from tests.support.league import make_game, make_play, write_archive

TOTALS_SCHEMA = (
    "season int, season_type string, player_id string, carries long, rushing_epa double"
)


def test_reconciliation_requires_exact_counts_and_epa_within_tolerance(spark):
    computed_rows = [
        ("agrees", 4, 1.0),
        ("agrees", 6, 1.0),
        ("differs", 5, 0.0),
        ("unpublished", 1, 0.0),
    ]
    published_rows = [("agrees", 10, 3.9), ("differs", 6, 2.1), ("unseen", 2, 0.0)]
    totals_dfs = [
        literal_table(spark, [(2024, "REG", *row) for row in rows], TOTALS_SCHEMA)
        for rows in (computed_rows, published_rows)
    ]
    assert rows_of(
        reconcile_published(*totals_dfs), "player_id", "statistic", "status"
    ) == [
        ("agrees", "carries", "match"),
        ("agrees", "rushing_epa", "match"),
        ("differs", "carries", "mismatch"),
        ("differs", "rushing_epa", "mismatch"),
        ("unpublished", "carries", "only_plays"),
        ("unseen", "carries", "only_published"),
    ]


def test_rejects_published_table_without_known_measures(spark):
    totals_df = literal_table(spark, [], TOTALS_SCHEMA)
    with pytest.raises(ValueError, match="none of the player measures"):
        reconcile_published(totals_df, totals_df.drop("carries", "rushing_epa"))


def test_assigns_first_matching_score_status_to_each_game(spark, tmp_path):
    def make_play_with_score(game_id, home_score):
        return make_play(
            1, game_id=game_id, total_home_score=home_score, total_away_score=17
        )

    plays = [
        make_play_with_score("match", 24),
        make_play(2, game_id="match"),
        make_play_with_score("mismatch", 21),
        make_play_with_score("unscheduled", 24),
    ]
    games = [
        make_game(game_id=game_id) for game_id in ("match", "mismatch", "no_plays")
    ]
    archive_path = write_archive(
        tmp_path,
        pbp=plays,
        schedules=[*games, make_game(game_id="not_final", home_score=None)],
    )
    statuses = ["match", "mismatch", "no_plays", "not_final", "unscheduled"]
    assert rows_of(score_reconciliation(spark, archive_path), "game_id", "status") == [
        (status, status) for status in statuses
    ]
