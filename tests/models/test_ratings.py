import math
import random
from collections import defaultdict
from itertools import groupby
from statistics import fmean

import pytest

from hashmark.models.ratings import adjust_for_opponents, compute_weekly_elo
from hashmark.runtime import literal_table

TEAMS = ["hot", "hot", "hot", "a", "b", "c", "d", None]


def reference_adjusted_epa(plays, sweeps):
    """Compute opponent-adjusted team effects from one season's (offense, defense, epa) plays."""
    mean_epa = fmean(epa for _, _, epa in plays)
    teams = {team for play in plays for team in play[:2]}
    effects = [dict.fromkeys(teams, 0.0), dict.fromkeys(teams, 0.0)]
    for side in [0, 1] * sweeps:
        for team in teams:
            residuals = [
                play[2] - mean_epa - effects[1 - side][play[1 - side]]
                for play in plays
                if play[side] == team
            ]
            effects[side][team] = sum(residuals) / (len(residuals) + 100)
    play_counts = {
        team: [sum(play[side] == team for play in plays) for side in (0, 1)]
        for team in teams
    }
    return {
        team: (*play_counts[team], mean_epa, effects[0][team], effects[1][team])
        for team in teams
    }


def reference_ratings(games):
    ratings, history = defaultdict(lambda: 1500.0), {}
    for (season, week), weekly_games in groupby(sorted(games), lambda game: game[:2]):
        residuals = defaultdict(list)
        for _, _, home, away, home_score, away_score in weekly_games:
            outcome = (
                0.5 if home_score == away_score else float(home_score > away_score)
            )
            residual = outcome - 1 / (
                1 + 10 ** ((ratings[season, away] - ratings[season, home]) / 400)
            )
            residuals[home].append(residual)
            residuals[away].append(-residual)
        for team, team_residuals in residuals.items():
            previous_rating = ratings[season, team]
            ratings[season, team] += 20 * fmean(team_residuals)
            history[season, week, team] = (
                len(team_residuals),
                previous_rating,
                ratings[season, team],
            )
    return history


def test_opponent_adjustment_matches_play_level_reference(spark):
    rng = random.Random(1)
    plays = [
        (rng.choice([2023, 2024]), *rng.sample(TEAMS, 2), rng.gauss())
        for _ in range(2000)
    ]
    plays += [
        (2024, "offense only", "a", 3.0),
        (2024, "a", "b", math.nan),
        (2024, "a", "b", None),
    ]
    plays_df = literal_table(
        spark,
        plays,
        "season int, posteam_team_id string, defteam_team_id string, epa double",
    )
    adjusted_df = adjust_for_opponents(
        plays_df.selectExpr("*", "1 AS is_scrimmage_play", "'REG' AS season_type"),
        sweeps=6,
    )

    valid_plays = [
        play for play in plays if None not in play and math.isfinite(play[3])
    ]
    expected = {
        (season, team): pytest.approx(metrics)
        for season in (2023, 2024)
        for team, metrics in reference_adjusted_epa(
            [play[1:] for play in valid_plays if play[0] == season], sweeps=6
        ).items()
    }
    assert {row[:2]: row[2:] for row in adjusted_df.collect()} == expected


def test_weekly_elo_matches_game_level_reference(spark):
    rng = random.Random(2)
    games = [
        (
            rng.choice([2023, 2024]),
            rng.choice([1, 2, 5, 9]),
            *rng.sample(TEAMS, 2),
            *scores,
        )
        for scores in rng.choices([(24, 17), (3, 10), (7, 7), (None, 7)], k=50)
    ]
    schema = "season int, week int, home_team_id string, away_team_id string, home_score int, away_score int"
    ratings_df = compute_weekly_elo(
        literal_table(spark, games, schema).selectExpr(
            "*", "home_score IS NOT NULL is_completed"
        )
    )

    history = reference_ratings(
        game for game in games if None not in game and game[2] != game[3]
    )
    expected = {key: pytest.approx(metrics) for key, metrics in history.items()}
    assert {row[:3]: row[3:] for row in ratings_df.collect()} == expected
