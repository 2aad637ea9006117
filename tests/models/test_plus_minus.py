import math
import random
from collections import defaultdict
from statistics import fmean

from hashmark.models.plus_minus import RIDGE_PENALTY, TOLERANCE, fit_player_effects
from hashmark.runtime import literal_table


def test_effects_converge_to_zero_gradient_and_identify_best_player(spark):
    rng = random.Random(4)
    plays = []
    for _ in range(1500):
        offense, defense = (sorted(rng.sample("abcdefgh", 4)) for _ in range(2))
        plays.append(
            (
                rng.choice([2023, 2024]),
                offense,
                defense,
                rng.gauss() + 2 * ("a" in offense),
            )
        )
    valid_rows = [
        (season, ";".join(offense), ";".join(defense), epa)
        for season, offense, defense, epa in plays
    ]
    invalid_rows = [
        (2024, "x", None, 1.0),
        (2024, "x", "y", math.inf),
        (2024, "x", "y", None),
    ]
    schema = "season int, offense_players string, defense_players string, epa double"
    effects = {
        row[:3]: row
        for row in fit_player_effects(
            literal_table(spark, valid_rows + invalid_rows, schema)
        ).collect()
    }

    season_means = {
        season: fmean(play[3] for play in plays if play[0] == season)
        for season in (2023, 2024)
    }
    residuals = defaultdict(list)
    for season, offense, defense, epa in plays:
        player_keys = [(season, "off", player) for player in offense] + [
            (season, "def", player) for player in defense
        ]
        residual = (
            epa - season_means[season] - sum(effects[key].effect for key in player_keys)
        )
        for key in player_keys:
            residuals[key].append(residual)

    assert effects.keys() == residuals.keys()
    for key, row in effects.items():
        assert row.plays == len(residuals[key])
        assert abs(sum(residuals[key]) - RIDGE_PENALTY * row.effect) <= TOLERANCE * (
            row.plays + RIDGE_PENALTY
        )
    assert max(effects.values(), key=lambda row: row.effect)[1:3] == ("off", "a")
