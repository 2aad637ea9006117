"""A small character-level bidirectional LSTM with CRF transitions (Lample et al., 2016), for use inside tasks.

A recurrence cannot be vectorized along a text, so texts are cut into overlapping windows that advance side by side.
Each character takes its tag scores from the window in which it has context on both sides. The windows are decoded
in parallel and then reconciled, which gives the best path through each whole text.

Arrays have the windows on their last axis, so that every operation runs over contiguous memory.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields
from typing import NamedTuple

import numpy as np

from hashmark.llm.training import Adam, minibatches

# ASCII characters are their own symbols, but all digits are one symbol and so are all other characters.
OTHER, PADDING = 127, 128
SYMBOLS = np.array(
    [ord("0") if chr(code).isdigit() else code for code in range(OTHER + 1)], np.uint8
)
OUTSIDE_TAG = 0

EMBEDDING, HIDDEN = 8, 10
# A window decides the tags of its core, and reads a margin on either side for context.
CORE, MARGIN = 280, 20
PARALLEL_WINDOWS = 768
STEPS = 500
BATCH_ROWS = 48
RATE = 0.02
MAX_GRADIENT_NORM = 0.5


class _StepState(NamedTuple):
    """What both directions computed for one character."""

    inputs: np.ndarray
    gates: np.ndarray
    previous_cell: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


@dataclass(frozen=True)
class Tagger:
    """The first axis of ``gates`` and ``output`` is the direction. ``transitions`` go from row to column."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The most likely tag of each character, for each text as a whole."""
        windows = [max(1, -(-len(text) // CORE)) for text in texts]
        first = np.cumsum([0, *windows])
        owners = np.repeat(np.arange(len(texts)), windows)
        # Texts lie on one tape, each starting a core, with enough padding between them to keep them apart.
        origins = CORE * np.arange(len(owners)) + MARGIN * owners
        tape = np.full(origins[-1] + CORE + 2 * MARGIN, PADDING, np.uint8)
        for text, start in zip(texts, origins[first[:-1]] + MARGIN, strict=True):
            tape[start : start + len(text)] = encode_symbols(text)

        scores = np.empty((CORE, len(self.transitions), len(owners)), np.float32)
        framed = np.lib.stride_tricks.sliding_window_view(tape, CORE + 2 * MARGIN)
        for part in np.array_split(
            np.arange(len(owners)), -(-len(owners) // PARALLEL_WINDOWS)
        ):
            scores[:, :, part[0] : part[-1] + 1] = self.tag_scores(
                framed[origins[part]].T
            )[MARGIN:-MARGIN]
        paths = viterbi_decode(
            scores, self.transitions, np.append(owners[1:] == owners[:-1], False)
        ).T.ravel()
        return [
            paths[CORE * window :][: len(text)]
            for text, window in zip(texts, first[:-1], strict=True)
        ]

    def tag_scores(self, symbols: np.ndarray) -> np.ndarray:
        """The score of each tag as (position, tag, window), for symbols given as (position, window)."""
        return self._projected(
            (step.hidden for step in self._steps(symbols)), *symbols.shape
        )

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Of the negative log-likelihood of ``tags`` per character, by each field in order."""
        steps = list(self._steps(symbols))
        inputs, gates, previous_cells, squashed, hidden = map(
            np.stack, zip(*steps, strict=True)
        )
        by_score, by_transition = _compute_crf_gradients(
            self._projected(hidden, *symbols.shape), self.transitions, tags
        )
        by_score = _stack_bidirectional(by_score)
        by_hidden = self.output.mT @ by_score

        # How each gate's input moves the cell, or for the output gate the hidden state, needs no recurrence.
        admit, keep, emit, offer = _split_gates(gates)
        slopes = [
            offer * admit * (1 - admit),
            previous_cells * keep * (1 - keep),
            squashed * emit * (1 - emit),
        ]
        by_gate = np.stack(
            [*(2 * slope for slope in slopes), admit * (1 - offer**2)], axis=2
        )
        through_cell = emit * (1 - squashed**2)
        from_hidden = 0
        by_cell = 0
        for at in reversed(range(len(steps))):
            by_state = by_hidden[at] + from_hidden
            by_cell = by_cell + by_state * through_cell[at]
            by_gate[at] *= np.stack([by_cell, by_cell, by_state, by_cell], axis=1)
            from_hidden = self.gates[:, :, EMBEDDING:].mT @ by_gate[at].reshape(
                gates.shape[1:]
            )
            by_cell = by_cell * keep[at]

        by_gate = by_gate.reshape(gates.shape)
        by_input = self.gates[:, :, :EMBEDDING].mT @ by_gate
        read = _stack_bidirectional(symbols).ravel()
        by_symbol = [
            np.bincount(read, by_input[:, :, unit].ravel(), PADDING + 1)
            for unit in range(EMBEDDING)
        ]
        totals = [
            np.transpose(by_symbol),
            (by_gate @ inputs.mT).sum(0),
            (by_score @ hidden.mT).sum(0),
            by_transition,
        ]
        return [total / tags.size for total in totals]

    def _steps(self, symbols: np.ndarray) -> Iterator[_StepState]:
        hidden = cell = np.zeros((2, HIDDEN, symbols.shape[1]), self.gates.dtype)
        for read in _stack_bidirectional(symbols):
            inputs = np.concatenate(
                [self.embedding.take(read, axis=0).mT, hidden], axis=1
            )
            gates = self.gates @ inputs
            # One tanh serves all four gates, since (1 + tanh) / 2 is a logistic function.
            np.tanh(gates, out=gates)
            logistic = gates[:, : 3 * HIDDEN]
            logistic *= 0.5
            logistic += 0.5
            admit, keep, emit, offer = _split_gates(gates)
            previous, cell = cell, keep * cell
            cell += admit * offer
            squashed = np.tanh(cell)
            hidden = emit * squashed
            yield _StepState(inputs, gates, previous, squashed, hidden)

    def _projected(
        self, states: Iterable[np.ndarray], length: int, windows: int
    ) -> np.ndarray:
        scores = np.zeros((length, len(self.transitions), windows), self.output.dtype)
        for at, hidden in enumerate(states):
            forward, backward = self.output @ hidden
            scores[at] += forward
            scores[-1 - at] += backward
        return scores


def encode_symbols(text: str) -> np.ndarray:
    return SYMBOLS.take(np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip")


def fit_tagger(
    symbols: np.ndarray, tags: np.ndarray, tag_count: int, steps: int = STEPS
) -> Tagger:
    """Train on passages of one length, given with one row per passage. Equal input gives an equal model."""
    random = np.random.default_rng(0)
    shapes = {
        (PADDING + 1, EMBEDDING): 0.3,
        (2, 4 * HIDDEN, EMBEDDING + HIDDEN): 0.15,
        (2, tag_count, HIDDEN): 0.15,
    }
    parameters = [
        random.normal(0, spread, shape).astype(np.float32)
        for shape, spread in shapes.items()
    ]
    tagger = Tagger(*parameters, 4 * np.eye(tag_count, dtype=np.float32) - 4)
    # The first unit of the embedding starts as a bias, which at first tells the cells to keep what they hold.
    tagger.embedding[:, 0] = 1
    tagger.gates[:, HIDDEN : 2 * HIDDEN, 0] = 0.5

    optimizer = Adam(
        [getattr(tagger, field.name) for field in fields(tagger)], RATE, steps
    )
    for batch in minibatches(len(symbols), BATCH_ROWS, steps, random):
        gradients = tagger.gradients(symbols[batch].T, tags[batch].T)
        norm = sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5
        optimizer.step(
            [gradient / max(1.0, norm / MAX_GRADIENT_NORM) for gradient in gradients]
        )
    return tagger


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, continued: np.ndarray
) -> np.ndarray:
    """Viterbi decoding of ``scores`` (position, tag, window), where a ``continued`` window runs on into the next.

    Every window is first decoded as if it began a text. One whose predecessor hands over something else is decoded
    again until it falls in with its earlier pass, which takes a few characters (Maleki et al., 2014). Paths are
    traced back in the same manner. The result is that of one sequential pass over each text.
    """
    length, tag_count, windows = scores.shape
    # best[t + 1] scores the best path to each tag at position t, relative to that of OUTSIDE.
    best = np.full((length + 1, tag_count, windows), np.nan, scores.dtype)
    best[0] = np.where(np.arange(tag_count) == OUTSIDE_TAG, 0, -np.inf)[:, None]
    stale = slice(None)
    later = np.flatnonzero(continued) + 1
    while best[0][:, stale].size:
        for at in range(length):
            reached = (best[at][:, None, stale] + transitions[:, :, None]).max(
                axis=0
            ) + scores[at][:, stale]
            reached -= reached[OUTSIDE_TAG].copy()
            if np.array_equal(reached, best[at + 1][:, stale]):
                break
            best[at + 1][:, stale] = reached
        stale = later[(best[0][:, later] != best[-1][:, later - 1]).any(axis=0)]
        best[0][:, stale] = best[-1][:, stale - 1]

    paths = np.empty((length + 1, windows), np.uint8)
    paths[-1], stale = best[-1].argmax(axis=0), slice(None)
    while paths[-1, stale].size:
        for at in reversed(range(length)):
            paths[at, stale] = (
                best[at][:, stale] + transitions.take(paths[at + 1, stale], axis=1)
            ).argmax(axis=0)
        stale = later[paths[0, later] != paths[-1, later - 1]] - 1
        paths[-1, stale] = paths[0, stale + 1]
    return paths[1:]


def _compute_crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expected less observed counts of tags and of transitions, by the scaled forward-backward algorithm."""
    odds = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    moves = np.exp(transitions)
    path = np.concatenate([np.full_like(tags[:1], OUTSIDE_TAG), tags])
    observed = (path[:, None] == np.arange(len(moves))[:, None]).astype(np.float64)
    before = observed.copy()
    after = np.ones_like(observed)
    for at, step in enumerate(odds):
        arriving = moves.T @ before[at]
        step /= (arriving * step).sum(axis=0)
        before[at + 1] = arriving * step
    for at in reversed(range(len(odds))):
        after[at] = moves @ (odds[at] * after[at + 1])
    by_transition = (
        moves * (before[:-1] @ (odds * after[1:]).mT) - observed[:-1] @ observed[1:].mT
    )
    return (before * after - observed)[1:].astype(scores.dtype), by_transition.sum(
        axis=0
    )


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    """The input, forget and output gates, and the value that is offered to the cell."""
    return [
        gates[..., start : start + HIDDEN, :] for start in range(0, 4 * HIDDEN, HIDDEN)
    ]
