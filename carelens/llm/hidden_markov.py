"""A hidden Markov model over symbol numbers: scaled recursions on many texts at once.

Texts are arrays of symbol numbers, laid end to end. The recursions walk all texts
of a batch in step, longest first, so that each step is one small matrix product
over the texts that are still going on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Training cuts texts into pieces of at most this many symbols, which bounds memory.
PIECE = 256


@dataclass(frozen=True)
class Model:
    """Start (document, piece inside one), transition and emission probabilities."""

    start: np.ndarray       # (2, states): row 0 at a text's start, row 1 inside a text
    moves: np.ndarray       # (states, states)
    emissions: np.ndarray   # (symbols, states), each column sums to 1

    @property
    def states(self) -> int:
        return len(self.moves)


def first_model(counts: np.ndarray, states: int, seed: int = 7) -> Model:
    """A model near the symbol frequencies, with states that differ at random."""
    rng = np.random.default_rng(seed)
    weights = (counts[:, None] + 1.0) * rng.gamma(0.5, size=(len(counts), states)) + 1e-9
    moves = np.full((states, states), 0.2 / states) + np.eye(states) * 0.8
    return Model(np.full((2, states), 1 / states), moves.astype(np.float32),
                 (weights / weights.sum(0)).astype(np.float32))


def _by_step(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of texts by falling size, how many go on at each step, and the places of
    their symbols step by step."""
    order = np.argsort(-sizes, kind="stable")
    going = (len(sizes) - np.cumsum(np.bincount(sizes, minlength=1)))[:-1]
    first, steps = (np.cumsum(sizes) - sizes)[order], np.repeat(np.arange(len(going)), going)
    text = np.arange(len(steps)) - np.repeat(np.cumsum(going) - going, going)
    return order, going, first[text] + steps


def log_likelihoods(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log probability of each text by the scaled forward recursion."""
    order, going, places = _by_step(lengths)
    symbols, at = symbols[places], 0
    logs = np.zeros(len(lengths))
    ahead = np.broadcast_to(model.start[0].astype(np.float32), (len(lengths), model.states))
    for n in going:
        now = ahead[:n] * model.emissions[symbols[at:at + n]]
        scale = now.sum(1)
        logs[:n] += np.log(scale)
        now /= scale[:, None]
        ahead, at = now @ model.moves, at + n
    found = np.empty_like(logs)
    found[order] = logs
    return found


def pieces(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the pieces that texts are cut into for training, and which begin a text."""
    count = -(-lengths // PIECE)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.minimum(np.repeat(lengths, count) - place * PIECE, PIECE), place == 0


def expected_counts(model: Model, symbols: np.ndarray, sizes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Baum-Welch counts of a batch of pieces, by state.

    One row per symbol, then two for the starts and one per state for the moves. A
    piece from inside a text starts from the usual mix of states.
    """
    order, going, places = _by_step(sizes)
    symbols, begins, states = symbols[places], begins[order], model.states
    emitted = model.emissions[symbols]
    forward, scales = np.empty_like(emitted), np.empty((len(symbols), 1), np.float32)
    ahead = np.where(begins[:, None], model.start[0], model.start[1]).astype(np.float32)
    at = 0
    for n in going:
        now = np.multiply(ahead[:n], emitted[at:at + n], out=forward[at:at + n])
        now /= np.sum(now, 1, keepdims=True, out=scales[at:at + n])
        ahead, at = now @ model.moves, at + n
    emitted /= scales
    moves, back = np.zeros((states, states)), model.moves.T.copy()
    backward = np.ones_like(forward)
    for before, n in zip(going[-2::-1], going[:0:-1]):
        at -= n
        rest = emitted[at:at + n] * backward[at:at + n]
        moves += forward[at - before:at - before + n].T @ rest
        np.matmul(rest, back, out=backward[at - before:at - before + n])
    belief = np.multiply(forward, backward, out=forward)
    emissions = np.stack([np.bincount(symbols, belief[:, s], len(model.emissions)) for s in range(states)], 1)
    return np.vstack([emissions, belief[:len(sizes)][begins].sum(0), belief.sum(0), moves * model.moves])


def next_model(counts: np.ndarray) -> Model:
    """The model that fits expected counts best, smoothed by the symbols' frequencies."""
    states = counts.shape[1]
    emissions, starts, moves = counts[:-states - 2], counts[-states - 2:-states] + 1.0, counts[-states:] + 1.0
    usual = emissions.sum(1, keepdims=True) + 1.0
    emissions = emissions + 50.0 * usual / usual.sum()
    return Model(starts / starts.sum(1, keepdims=True), (moves / moves.sum(1, keepdims=True)).astype(np.float32),
                 (emissions / emissions.sum(0)).astype(np.float32))
