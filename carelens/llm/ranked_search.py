"""The highest-scoring documents for each item of a query set, by dual-tree search.

Scores are BM25-like sums over an item's terms, in whole numbers. Every node of the
document tree holds the greatest contribution of each term among its documents, every
node of the item tree the greatest number of times one of its items has the term. The
product of two nodes bounds the scores of all their pairs, and if it falls short of the
weakest of the items' best scores so far, the pair of nodes is dropped as a whole. What
is left at the bottom are exact scores.

The documents are read once for their terms and once more, reduced to the terms that
items have, for the search. Each task searches its own documents and passes on the best
of each item, which Spark then merges.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.storage import Workspace
from carelens.llm.workers import tidy
from carelens.operators.ranking import top_k_per_group

#: Weight of a document's length, in hundredths.
LENGTH = 75
#: Terms that one reading of the documents looks for, terms of one item tree, children of
#: a node, and numbers in a task's table of documents and terms.
TERMS, TREE_TERMS, FAN, CELLS = 262_144, 8_192, 8, 8_388_608
_LEVELS = 3
#: Letters and digits of ASCII, A-Z in lower case, and every other character are kept.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
_NO_ID = 2 ** 63 - 1


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LETTERS).split()


@dataclass
class ItemTree:
    """Items over the terms they have, similar ones side by side, with maxima at each level."""

    items: np.ndarray
    columns: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def build(cls, items: list[tuple[int, dict[int, int]]], weights: np.ndarray) -> ItemTree:
        """``items`` pairs each item's number with how often it has each term."""
        items = sorted(items, key=lambda i: max(((weights[t], t) for t in i[1]), default=(0, 0)))
        columns = np.array(sorted(set().union(*[found for _, found in items])), np.int64)
        times = np.zeros((_padded(len(items)), len(columns)))
        for row, (_, found) in enumerate(items):
            times[row, np.searchsorted(columns, list(found))] = list(found.values())
        return cls(np.array([number for number, _ in items]), columns, _maxima(times))


def _padded(n: int) -> int:
    return -(-n // FAN ** _LEVELS) * FAN ** _LEVELS


def _maxima(rows: np.ndarray) -> list[np.ndarray]:
    """The rows, then the maxima of every ``FAN`` of them, and so on."""
    levels = [rows]
    for _ in range(_LEVELS):
        levels.append(levels[-1].reshape(-1, FAN, rows.shape[1]).max(1))
    return levels


class Best:
    """The ``k`` best documents of each item so far; equal scores go by document."""

    def __init__(self, items: int, k: int):
        self.scores, self.docs = np.zeros((items, k), np.int64), np.full((items, k), _NO_ID)

    def add(self, item: int, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.append(self.docs[item], docs), np.append(self.scores[item], scores)
        best = np.lexsort((docs, -scores))[:self.scores.shape[1]]
        self.docs[item], self.scores[item] = docs[best], scores[best]


def search(tree: ItemTree, docs: np.ndarray, given: np.ndarray, best: Best) -> None:
    """Take documents into the items' best. ``given`` has their contribution by term."""
    order = np.argsort(given.argmax(1), kind="stable")
    rows = np.zeros((_padded(len(docs)), given.shape[1]))
    rows[:len(docs)] = given[order]
    docs, doc_levels = docs[order], _maxima(rows)
    weakest = np.full(len(tree.levels[0]), np.inf)
    weakest[:len(tree.items)] = np.maximum(best.scores[:, -1], 1)
    limits = [weakest]
    for _ in range(_LEVELS):
        limits.append(limits[-1].reshape(-1, FAN).min(1))
    open_pairs = np.ones((len(doc_levels[-1]), len(tree.levels[-1])), bool)
    for level in range(_LEVELS, -1, -1):
        if level < _LEVELS:
            open_pairs = open_pairs.repeat(FAN, 0).repeat(FAN, 1)
        left, right = np.flatnonzero(open_pairs.any(1)), np.flatnonzero(open_pairs.any(0))
        if not len(left) or not len(right):
            return
        bounds = doc_levels[level][left] @ tree.levels[level][right].T
        # Sums beyond 2**53 are rounded, so a bound gets a little more than it needs.
        kept = open_pairs[np.ix_(left, right)] & (bounds * (1 + 1e-9) >= limits[level][right])
        open_pairs[np.ix_(left, right)] = kept
    for column, item in enumerate(right):
        found = left[np.flatnonzero(kept[:, column])]
        if len(found):
            scores = bounds[kept[:, column], column]
            if scores.max() >= 2 ** 53:
                scores = rows[found].astype(np.int64) @ tree.levels[0][item].astype(np.int64)
            best.add(item, docs[found], scores.astype(np.int64))


def find_terms(docs: DataFrame, wanted: dict[bytes, int]) -> DataFrame:
    """Documents as counts of the wanted terms: ``doc_id, n, terms, times``.

    ``n`` counts all terms of the document with repeats.
    """
    known = docs.sparkSession.sparkContext.broadcast(wanted)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            sizes, found, times = [], [], []
            for text in batch.column(1).cast(pa.large_binary()).to_pylist():
                every = terms(text)
                numbers = np.fromiter((i for i in map(number, every) if i is not None), np.int32)
                distinct, repeats = np.unique(numbers, return_counts=True)
                sizes.append(len(every))
                found.append(distinct.tobytes())
                times.append(repeats.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.binary()),
                 pa.array(times, pa.binary())], ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(tidy(counted), "doc_id long, n long, terms binary, times binary")


def document_frequencies(found: DataFrame, size: int) -> np.ndarray:
    """How many documents have each wanted term."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "df"])

    # One row per wanted term comes to the driver.
    summed = found.select("terms").mapInArrow(counts, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    frequencies, rows = np.zeros(size, np.int64), summed.toArrow()
    frequencies[rows["term"].to_numpy()] = rows["df"].to_numpy()
    return frequencies


def _trees(items: list[tuple[int, dict[int, int]]], weights: np.ndarray) -> list[ItemTree]:
    """Item trees of at most ``TREE_TERMS`` terms; a longer item has a tree of its own."""
    groups, held = [[]], set()
    for item in items:
        if groups[-1] and len(held | item[1].keys()) > TREE_TERMS:
            groups.append([])
            held = set()
        groups[-1].append(item)
        held |= item[1].keys()
    return [ItemTree.build(group, weights) for group in groups if any(found for _, found in group)]


def _search_all(found: DataFrame, items: list[tuple[int, dict[int, int]]], size: int, k: int) -> DataFrame:
    """The ``k`` best documents of each item within every task: ``item, doc_id, score``."""
    documents, length = found.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1)))
                        for df in document_frequencies(found, size)], np.int64)
    shared = found.sparkSession.sparkContext.broadcast((_trees(items, weights), weights))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, weights = shared.value
        kept = [Best(len(tree.items), k) for tree in trees]
        for batch in batches:
            docs = batch.column(0).fill_null(_NO_ID - 1).to_numpy()
            n = batch.column(1).to_numpy()
            ids = [np.frombuffer(b, np.int32) for b in batch.column(2).to_pylist()]
            times = [np.frombuffer(b, np.int32).astype(np.int64) for b in batch.column(3).to_pylist()]
            for tree, found_so_far in zip(trees, kept):
                column = np.full(size, -1)
                column[tree.columns] = np.arange(len(tree.columns))
                step = max(1, CELLS // len(tree.columns))
                for start in range(0, len(docs), step):
                    part = slice(start, start + step)
                    lengths = [len(i) for i in ids[part]]
                    term, tf = np.concatenate(ids[part]), np.concatenate(times[part])
                    row = np.repeat(np.arange(len(lengths)), lengths)
                    m = 100 - LENGTH + LENGTH * n[part][row] * documents // length
                    given = np.zeros((len(lengths), len(tree.columns)))
                    here = column[term] >= 0
                    value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
                    given[row[here], column[term[here]]] = value[here]
                    search(tree, docs[part], given, found_so_far)
        for tree, found_so_far in zip(trees, kept):
            real = found_so_far.scores > 0
            ids = found_so_far.docs[real]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(tree.items, real.sum(1)), pa.int64()), pa.array(ids, mask=ids >= _NO_ID - 1),
                 pa.array(found_so_far.scores[real])], ["item", "doc_id", "score"])

    return found.where("n > 0").mapInArrow(tidy(best), "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, text_col: str = "text",
                   id_col: str = "doc_id", item_col: str = "item_id") -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item_id, rank, doc_id, score``.

    Documents with a score of 0 are left out, so an item that shares no term with any
    document has no rows. Equal scores are ranked by document id, which is a whole number;
    null ids come last. Null texts have no terms. Repeated rows count as documents or items
    of their own; other columns are ignored. Items are taken in groups of bounded size.
    """
    space = Workspace(docs.sparkSession, "ranked-search")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = space.save(items.select(F.col(item_col).alias("item_id"), F.col("text"))
                            .withColumn("item", F.monotonically_increasing_id()), "items")
    best, group, wanted = None, [], {}

    def searched(so_far: DataFrame | None) -> DataFrame:
        found = space.save(find_terms(texts, wanted), "terms")
        ranked = space.save(_search_all(found, group, len(wanted), k), "best")
        return ranked if so_far is None else so_far.union(ranked)

    for row in items.select("item", "text").toLocalIterator():
        counts = Counter(terms(row.text and row.text.encode()))
        if group and len(wanted) + len(counts) > TERMS:
            best, group, wanted = searched(best), [], {}
        group.append((row.item, {wanted.setdefault(t, len(wanted)): n for t, n in counts.items()}))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    return (top_k_per_group(searched(best), ["item"], order, k).join(items.select("item", "item_id"), "item")
            .select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of a folder that are most like each of its benchmark items."""
    root = folder.rstrip("/")
    return rank_documents(spark.read.parquet(f"{root}/documents.parquet"),
                          spark.read.parquet(f"{root}/benchmark.parquet"))
