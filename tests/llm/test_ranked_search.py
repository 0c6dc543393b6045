"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from carelens.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _plain(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]], k: int = 10) -> list[tuple]:
    found = {i: Counter(_terms(t)) for i, t in docs}
    full = [c for c in found.values() if c]
    size, length = len(full), sum(c.total() for c in full)
    rows = []
    for item, text in items:
        scores = []
        for doc, counts in found.items():
            score = 0
            for term in _terms(text):
                df = sum(term in c for c in full)
                w = math.floor(1000 * math.log((2 * size + 2) / (2 * df + 1)))
                if counts[term]:
                    m = 100 - 75 + 75 * counts.total() * size // length
                    score += w * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def _made_up(seed: int, texts: int, longest: int) -> list[str]:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Ünï", "the", "THE", "x-ray", "日本"]
    return [" ".join(rng.choices(words, k=rng.randint(1, longest))) for _ in range(texts)]


@pytest.mark.parametrize("tree_terms,all_terms,cells", [(rs.TREE_TERMS, rs.TERMS, rs.CELLS), (20, 30, 600)])
def test_ranking_equals_scoring_everything(spark, monkeypatch, tree_terms, all_terms, cells):
    monkeypatch.setattr(rs, "TREE_TERMS", tree_terms)
    monkeypatch.setattr(rs, "TERMS", all_terms)
    monkeypatch.setattr(rs, "CELLS", cells)
    texts = _made_up(1, 700, 40)
    # Copies tie with each other, and odd texts have no terms or very many.
    docs = list(enumerate([*texts, *texts[:30], None, "", " -- !", "w1 " * 20_000]))
    items = list(enumerate([*_made_up(2, 25, 12), None, "", "nowhere", "w3 w3 w3 The", texts[5]]))
    found = rs.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                              spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, item int"))
    assert sorted(map(tuple, found.collect())) == _plain(docs, items)


def test_whole_node_pairs_are_dropped(monkeypatch):
    import numpy as np
    # Eight items on one term each; after documents that are full of it, poor ones are
    # dropped before any of their own scores are worked out.
    tree = rs.ItemTree.build([(i, {i: 1}) for i in range(8)], np.ones(8, int))
    best = rs.Best(8, 2)
    rs.search(tree, np.arange(512), np.full((512, 8), 9.0), best)
    added = []
    monkeypatch.setattr(rs.Best, "add", lambda *_: added.append(1))
    rs.search(tree, np.arange(512), np.full((512, 8), 5.0), best)
    assert not added and (best.scores == 9).all() and (best.docs == [0, 1]).all()


def test_empty_tables_null_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "one two"), (7, "one two"), (7, "one two"), (8, "three")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one"), (1, "one")], "item_id long, text string")
    rows = [tuple(r)[:3] for r in rs.rank_documents(docs, items).collect()]
    assert sorted(rows, key=str) == [(1, 1, 7)] * 2 + [(1, 2, 7)] * 2 + [(1, 3, None)] * 2
    assert rs.rank_documents(docs.limit(0), items).count() == 0
    assert rs.rank_documents(docs, items.limit(0)).count() == 0
