"""Language-model scores against plain sums over all paths and words."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm import hidden_markov as hm
from carelens.llm import lm_scoring as lm


def _model(symbols: int = 5, states: int = 3) -> hm.Model:
    rng = np.random.default_rng(3)

    def shares(shape: tuple[int, int], axis: int) -> np.ndarray:
        drawn = rng.random(shape)
        return (drawn / drawn.sum(axis, keepdims=True)).astype(np.float32)

    return hm.Model(shares((2, states), 1), shares((states, states), 1), shares((symbols, states), 0))


def _paths(model: hm.Model, text: list[int]) -> dict[tuple[int, ...], float]:
    """The probability of a text together with every possible path of states."""
    found = {}
    for path in itertools.product(range(model.states), repeat=len(text)):
        p = model.start[0][path[0]]
        for i, (state, symbol) in enumerate(zip(path, text)):
            p *= model.emissions[symbol, state] * (model.moves[path[i - 1], state] if i else 1)
        found[path] = float(p)
    return found


TEXTS = [[0, 1, 2, 3], [4], [2, 2], [1, 0, 4, 4, 3]]


def test_recursions_equal_sums_over_all_paths():
    model, flat, sizes = _model(), np.concatenate(TEXTS), np.array([len(t) for t in TEXTS])
    logs = hm.log_likelihoods(model, flat, sizes)
    counts = hm.expected_counts(model, flat, *hm.pieces(sizes))
    emissions, starts, moves = np.zeros((5, 3)), np.zeros(3), np.zeros((3, 3))
    for text, log in zip(TEXTS, logs):
        paths = _paths(model, text)
        total = sum(paths.values())
        assert log == pytest.approx(math.log(total), rel=1e-5)
        for path, p in paths.items():
            starts[path[0]] += p / total
            for i, (state, symbol) in enumerate(zip(path, text)):
                emissions[symbol, state] += p / total
                if i:
                    moves[path[i - 1], state] += p / total
    assert np.allclose(counts[:5], emissions, atol=1e-4)
    assert np.allclose(counts[5], starts, atol=1e-4) and np.allclose(counts[7:], moves, atol=1e-4)


def test_training_raises_the_likelihood():
    rng = np.random.default_rng(5)
    # Made-up texts that keep to one half of the symbols for 100 at a time: knowing which
    # leaves four choices, 12,000 * log(4) = 16,636, otherwise there are eight, 24,953.
    texts = [[int(rng.integers(0, 4)) + 4 * (i // 100 % 2) for i in range(600)] for _ in range(20)]
    flat, sizes = np.concatenate(texts), np.array([600] * 20)
    model, logs = hm.first_model(np.bincount(flat).astype(float), 3), []
    for _ in range(60):
        logs.append(hm.log_likelihoods(model, flat, sizes).sum())
        model = hm.next_model(hm.expected_counts(model, flat, *hm.pieces(sizes)))
    assert all(b > a - 1 for a, b in zip(logs, logs[1:])) and logs[-1] > -18_000


# Made-up texts: rare and unseen words, white space that isn't ASCII, nothing at all.
WORDS = ["the cat sat", "The  CAT\n ran", "a dog barks", "Ünseen words", "", None, "the " * 500, "the cat sat"]


@pytest.mark.parametrize("known,words", [(lm.KNOWN, lm.WORDS), (3, 2)])
def test_base_scores_equal_plain_sums(spark, monkeypatch, known, words):
    monkeypatch.setattr(lm, "KNOWN", known)
    monkeypatch.setattr(lm, "WORDS", words)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(WORDS)], "doc_id long, text string, row long")
    rows = {r.doc_id: r for r in lm.score_texts(docs, F.col("doc_id") != 3, states=2, steps=2).collect()}
    cut = {i: lm.tokens(t.encode() if t is not None else None) for i, t in enumerate(WORDS)}
    counts = Counter(w for i, t in cut.items() if i != 3 for w in t)
    total = counts.total()
    assert len(rows) == len(WORDS)
    for i, found in cut.items():
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in found)
        assert rows[i].base_score == pytest.approx(expected)
        assert (rows[i].n_tokens, rows[i].train_tokens) == (len(found), total)
        assert rows[i].n_known == sum(counts[w] > 0 for w in found)
        assert -math.inf < rows[i].score < 0
    assert rows[0].score == rows[7].score


def test_tables_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    row = lm.score_texts(docs, F.lit(None).cast("boolean")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert math.isfinite(row.score)
    assert lm.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_held_out_texts_are_likelier_than_by_word_counts(spark):
    from ..conftest import release
    rows = lm.document_scores(spark, release("sf0.01")).where("held_out").collect()
    assert rows and sum(r.score for r in rows) > sum(r.base_score for r in rows)
