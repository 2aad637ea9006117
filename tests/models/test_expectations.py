import numpy as np
import pytest

from hashmark.models import expectations
from hashmark.models.expectations import PASS_TENDENCY, fit_and_score, with_next_score
from hashmark.plans.model import open_model
from tests.support.compare import rows_of, collect_values
from tests.support.league import carry, create_feed_df, make_play, write_archive

SITUATION = {"down": 1, "ydstogo": 10, "yardline_100": 75}


@pytest.mark.parametrize(
    ("query", "model", "least_gain"),
    [
        (expectations.expected_points_model, expectations.EXPECTED_POINTS, 0.03),
        (expectations.win_probability_model, expectations.WIN_PROBABILITY, 0.12),
        (expectations.completion_model, expectations.COMPLETION, 0.04),
        (expectations.pass_tendency_model, expectations.PASS_TENDENCY, 0.05),
    ],
)
def test_model_beats_mean_baseline_on_holdout_season(
    spark, rough_warehouse, query, model, least_gain
):
    plays_pdf = query(spark, rough_warehouse).toPandas()
    assert (
        plays_pdf[model.estimate]
        .between(*((0, 1) if model.is_probability else (-7, 7)))
        .all()
    )
    assert plays_pdf.is_holdout.equals(plays_pdf.season == plays_pdf.season.max())

    holdout_pdf = plays_pdf[plays_pdf.is_holdout]
    train_mean = plays_pdf[~plays_pdf.is_holdout][model.label].mean()
    model_mse, baseline_mse = (
        np.mean((holdout_pdf[model.label] - prediction) ** 2)
        for prediction in (holdout_pdf[model.estimate], train_mean)
    )
    assert model_mse <= (1 - least_gain) * baseline_mse


def test_holdout_labels_do_not_leak_into_training(spark):
    def fit_and_predict(holdout_label):
        train_plays = [
            make_play(play_id, season=2023, down=play_id % 4 + 1)
            | {"pass": play_id % 4 // 2}
            for play_id in range(20)
        ]
        plays_df = create_feed_df(
            spark, "pbp", [*train_plays, make_play(99) | {"pass": holdout_label}]
        )
        return collect_values(
            fit_and_score(plays_df, PASS_TENDENCY), "pass_probability"
        )

    assert fit_and_predict(0) == pytest.approx(fit_and_predict(1))


@pytest.mark.parametrize(
    ("iterations", "is_reported"), [(1, True), (expectations.MAX_ITERATIONS, False)]
)
def test_logs_non_convergence_at_max_iterations(
    spark, monkeypatch, caplog, iterations, is_reported
):
    monkeypatch.setattr(expectations, "MAX_ITERATIONS", iterations)
    train_plays = [
        make_play(play_id, season=2023, down=play_id % 4 + 1)
        | {"pass": play_id % 4 // 2}
        for play_id in range(20)
    ]
    fit_and_score(
        create_feed_df(spark, "pbp", [*train_plays, make_play(99)]), PASS_TENDENCY
    )
    assert ("had not converged" in caplog.text) == is_reported


@pytest.mark.parametrize(
    ("seasons", "expected"), [([2024, 2024], None), ([2023, 2024], 0.0)]
)
def test_predicts_null_without_training_rows_and_constant_for_constant_label(
    spark, seasons, expected
):
    plays_df = create_feed_df(
        spark, "pbp", [make_play(1, season=season) for season in seasons]
    )
    assert (
        collect_values(fit_and_score(plays_df, PASS_TENDENCY), "pass_probability")
        == [expected] * 2
    )


def test_next_score_is_relative_to_offense_and_resets_at_halftime(spark, tmp_path):
    away_possession = {"posteam": "BBB", "defteam": "AAA"}
    plays = [
        carry(1, qtr=1, **SITUATION),
        make_play(
            2, qtr=2, field_goal_attempt=1, posteam_score=0, posteam_score_post=0
        ),
        make_play(
            3,
            qtr=2,
            field_goal_attempt=1,
            posteam_score=0,
            posteam_score_post=3,
            **away_possession
        ),
        carry(4, qtr=2, **SITUATION),
        carry(5, qtr=3, touchdown=1, **SITUATION),
        carry(6, qtr=4, safety=1, **SITUATION, **away_possession),
    ]
    next_score_df = with_next_score(
        open_model(spark, write_archive(tmp_path, pbp=plays)).fact_play
    )
    assert rows_of(next_score_df, "play_id", "next_score") == [
        (1, -3),
        (4, 0),
        (5, 7),
        (6, -2),
    ]
