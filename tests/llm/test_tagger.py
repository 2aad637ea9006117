from dataclasses import astuple
from itertools import pairwise, product

import numpy as np
import pytest

from hashmark.llm.tagger import CORE, OUTSIDE_TAG, Tagger, viterbi_decode, fit_tagger


def score_path(emissions, transitions, path):
    return sum(
        transitions[tag_pair] + step_scores[tag_pair[1]]
        for step_scores, tag_pair in zip(
            emissions, pairwise([OUTSIDE_TAG, *path]), strict=True
        )
    )


def sequential_viterbi(emissions, transitions):
    best_paths = {OUTSIDE_TAG: (0.0, [])}
    for step_scores in emissions:
        best_paths = {
            tag: max(
                (path_score + transitions[prev_tag, tag] + score, [*path, tag])
                for prev_tag, (path_score, path) in best_paths.items()
            )
            for tag, score in enumerate(step_scores)
        }
    return max(best_paths.values())[1]


def test_gradients_match_finite_differences_of_brute_force_loss():
    rng = np.random.default_rng(1)
    symbols = rng.integers(4, size=(5, 2))
    tags = rng.integers(3, size=(5, 2))
    shapes = [
        values.shape for values in astuple(fit_tagger(symbols.T, tags.T, 3, steps=0))
    ]
    parameters = [rng.normal(0, 0.4, shape) for shape in shapes]

    def compute_loss(tagger):
        emissions, total = tagger.tag_scores(symbols), 0
        for window in range(2):
            path_scores = [
                score_path(emissions[..., window], tagger.transitions, path)
                for path in product(range(3), repeat=5)
            ]
            total += np.logaddexp.reduce(path_scores) - score_path(
                emissions[..., window], tagger.transitions, tags[:, window]
            )
        return total / tags.size

    for index, gradient in enumerate(Tagger(*parameters).gradients(symbols, tags)):
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                Tagger(
                    *parameters[:index],
                    parameters[index] + sign * perturbation,
                    *parameters[index + 1 :]
                )
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


@pytest.mark.parametrize("stickiness", [0, 3, 30])
def test_windowed_decoding_matches_sequential_viterbi(stickiness):
    rng = np.random.default_rng(stickiness)
    emissions = rng.normal(size=(4, 3, 12))
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    emissions[-1, 1, 8] += 2 * stickiness
    paths = viterbi_decode(emissions, transitions, ~np.isin(np.arange(12), [0, 8, 11]))
    for start, stop in pairwise([0, 1, 9, 12]):
        text_emissions = emissions[..., start:stop].transpose(2, 0, 1).reshape(-1, 3)
        assert paths[:, start:stop].T.ravel().tolist() == sequential_viterbi(
            text_emissions, transitions
        )


def test_tags_are_independent_of_adjacent_texts(pii_model):
    # Synthetic phone numbers. The first is split so that it could only match across a text boundary.
    texts = [
        "x" * (CORE - 9) + " (415) 55",
        "5-0134 and more",
        "",
        "call (415) 555-0134",
    ]
    batch_tags = pii_model.tagger.tag(texts)
    assert [tags.tolist() for tags in batch_tags] == [
        pii_model.tagger.tag([text])[0].tolist() for text in texts
    ]
