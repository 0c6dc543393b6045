"""Scoring texts with a hidden Markov language model trained on the corpus itself.

Words are counted over all training texts. The most frequent ones are symbols of the
model; every other word is emitted through the class of its last letters, where it has
the share that its own count gives it. Tasks know the counts of the next most frequent
words; those of all others stay in a table that Spark joins with the texts, so the
vocabulary may grow with the corpus while the model keeps its size.

Latent states are trained by Baum-Welch steps. Each step reads another share of the
training texts, and the shares together are all of them. Every task sums the expected
counts of its texts, Spark adds them up, and they outweigh those of earlier steps. The
exact likelihood of a text comes from the scaled forward recursion.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import hidden_markov as hm
from carelens.llm.storage import Workspace
from carelens.llm.workers import tidy

#: Words that are symbols of their own, classes that stand for all others, and words
#: whose counts are known to every task.
WORDS, CLASSES, KNOWN = 32_768, 256, 196_608
#: Latent states, Baum-Welch steps, and what the counts of earlier steps still weigh in each.
STATES, STEPS, MEMORY = 12, 8, 0.5
#: Distinct words a task counts, and symbols it holds, before it passes results on.
_COUNTED, _HELD = 400_000, 400_000
#: Ends every text. No word is empty.
END = b""


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and the end of the text."""
    return [*(text or b"").lower().split(), END]


def _texts(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.large_binary()).to_pylist()


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of every distinct token in a table of one text column: ``word, n``."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()),
                                                pa.array(found.values(), pa.int64())], ["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for text in _texts(batch.column(0)):
                found.update(tokens(text))
                if len(found) > _COUNTED:
                    yield rows()
        yield rows()

    return texts.mapInArrow(tidy(counts), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """The symbols of the model: frequent words with their counts, then classes.

    ``shares`` is what a class's words divide among themselves: their counts, each plus
    one, and one for all unseen words.
    """

    def __init__(self, words: DataFrame):
        total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
        self.tokens, self.distinct = int(total[0]), int(total[1])
        # At most KNOWN and CLASSES rows come to the driver.
        known = words.orderBy(F.desc("n"), "word").limit(KNOWN).toArrow()
        self.words, self.counts = known["word"].to_pylist(), known["n"].to_numpy()
        frequent = self.counts[:WORDS]
        ending = F.expr(f"CAST(crc32(substring(word, -2)) % {CLASSES} AS INT)")
        self.shares, class_counts = np.ones(CLASSES), np.zeros(CLASSES)
        for r in words.groupBy(ending.alias("c")).agg(F.sum("n").alias("n"), F.count("n").alias("v")).collect():
            self.shares[r.c] += r.n + r.v
            class_counts[r.c] += r.n
        for word, n in zip(self.words, frequent):
            self.shares[word_class(word)] -= n + 1
            class_counts[word_class(word)] -= n
        self.frequencies = np.concatenate([frequent, class_counts])
        #: The symbol of each known word, then those of the classes.
        others = [len(frequent) + word_class(word) for word in self.words[WORDS:]]
        self.symbols = np.concatenate([np.arange(len(frequent)), others, len(frequent) + np.arange(CLASSES)]).astype(np.int32)


def word_class(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % CLASSES


class _Numbers(dict):
    """Numbers of the known words. Others are noted in ``rare`` and get their class's number."""

    def __init__(self, words: list[bytes]):
        super().__init__(zip(words, range(len(words))))
        self.classes, self.rare = len(words), []

    def __missing__(self, word: bytes) -> int:
        self.rare.append(word)
        return self.classes + word_class(word)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts as symbol numbers, with what their known words add to either score.

    ``docs`` ends with the text column; all other columns are kept. ``logs`` sums up the
    log10 of the words' counts plus one, and ``own`` only those of words that have no
    symbol of their own. ``rare`` lists the distinct words that aren't known.
    """
    words = docs.sparkSession.sparkContext.broadcast((vocabulary.words, vocabulary.counts, vocabulary.symbols))

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, symbol = words.value
        numbers, frequent = _Numbers(known), min(WORDS, len(known))
        logs = np.append(np.log10(counts + 1.0), np.zeros(CLASSES))
        rare_type = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int32())]))
        for batch in batches:
            sizes, seen, total, own, encoded, rare = [], [], [], [], [], []
            for text in _texts(batch.column(batch.num_columns - 1)):
                found = tokens(text)
                places = np.fromiter(map(numbers.__getitem__, found), np.int32, len(found))
                sizes.append(len(found))
                seen.append(len(found) - len(numbers.rare))
                total.append(float(logs[places].sum()))
                own.append(float(logs[places[places >= frequent]].sum()))
                encoded.append(symbol[places].tobytes())
                rare.append([{"word": word, "n": n} for word, n in Counter(numbers.rare).items()])
                numbers.rare.clear()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sizes, pa.int64()), pa.array(seen, pa.int64()),
                 pa.array(total, pa.float64()), pa.array(own, pa.float64()), pa.array(encoded, pa.binary()),
                 pa.array(rare, rare_type)],
                [*batch.schema.names[:-1], "n_tokens", "known", "logs", "own", "symbols", "rare"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields[:-1])
    return docs.mapInArrow(tidy(symbols), f"{kept}, n_tokens long, known long, logs double, own double, symbols binary, "
                                    "rare array<struct<word: binary, n: int>>")


def train(encoded: DataFrame, vocabulary: Vocabulary, states: int = STATES, steps: int = STEPS) -> hm.Model:
    """Baum-Welch steps over the ``symbols`` of training texts, each over another ``share``."""
    model, counts = hm.first_model(vocabulary.frequencies, states), 0.0
    names = [f"s{i}" for i in range(states)]
    for step in range(steps):
        current = encoded.sparkSession.sparkContext.broadcast(model)

        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for symbols, lengths in _held(batches, _HELD):
                sizes, begins = hm.pieces(lengths)
                # A very long text is taken a run of pieces at a time.
                ends = np.cumsum(sizes)
                cuts = np.searchsorted(ends, np.arange(_HELD, ends[-1], _HELD)) + 1
                for part in np.split(np.arange(len(sizes)), cuts):
                    if len(part):
                        window = slice(ends[part[0]] - sizes[part[0]], ends[part[-1]])
                        total = total + hm.expected_counts(current.value, symbols[window], sizes[part], begins[part])
            if np.ndim(total):
                seen = np.flatnonzero(total.sum(1))
                yield pa.RecordBatch.from_arrays([pa.array(seen), *[pa.array(c) for c in total[seen].T]],
                                                 ["row", *names])

        sums = (encoded.where(F.col("share") % steps == step).select("symbols")
                       .mapInArrow(tidy(expected), "row long, " + ", ".join(f"{n} double" for n in names))
                       .groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toArrow())
        added = np.zeros((len(vocabulary.frequencies) + 2 + states, states))
        added[sums["row"].to_numpy()] = np.stack([sums[n].to_numpy() for n in names], 1)
        counts = MEMORY * counts + added
        model = hm.next_model(counts)
        current.unpersist()
    return model


def _held(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Symbols and lengths of texts laid end to end, about ``most`` symbols at a time.

    The texts are the last column of the batches.
    """
    texts, size = [], 0
    for batch in batches:
        for text in batch.column(batch.num_columns - 1):
            texts.append(text.as_py())
            size += len(texts[-1]) // 4
            if size >= most:
                yield np.frombuffer(b"".join(texts), np.int32), np.array([len(t) // 4 for t in texts])
                texts, size = [], 0
    if texts:
        yield np.frombuffer(b"".join(texts), np.int32), np.array([len(t) // 4 for t in texts])


def likelihoods(encoded: DataFrame, model: hm.Model, shares: np.ndarray) -> DataFrame:
    """``row`` and the log10 probability of its symbols; words without one lack their own counts."""
    emissions = model.emissions.copy()
    emissions[-CLASSES:] /= shares[:, None]
    scoring = encoded.sparkSession.sparkContext.broadcast(hm.Model(model.start, model.moves, emissions))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hm.log_likelihoods(scoring.value, *texts) / math.log(10) for texts in _held([batch], 4 * _HELD)]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found))], ["row", "score"])

    return encoded.select("row", "symbols").mapInArrow(tidy(scores), "row long, score double")


def score_texts(docs: DataFrame, training: Column, text_col: str = "text", id_col: str = "doc_id",
                states: int = STATES, steps: int = STEPS) -> DataFrame:
    """Score every text with a model learnt from the texts where ``training`` is true.

    Returns ``doc_id, training, n_tokens, n_known, train_tokens, base_score, score``, one
    row per row of ``docs``. ``base_score`` is the log10 probability under word counts
    alone, each plus one; ``score`` that of the trained model. A null text counts as empty
    and has only its end. A null ``training`` is false. Repeated rows and ids are scored
    one by one; other columns are ignored. Without training texts, every word is unseen.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "lm-scoring")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"),
                       F.col(text_col).alias("text"))
    words = space.save(count_words(docs.where("training").select("text")), "words")
    vocabulary = Vocabulary(words)
    numbered = encode(docs, vocabulary).withColumn("row", F.monotonically_increasing_id())
    encoded = space.save(numbered.withColumn("share", F.col("row") % steps), "symbols")
    model = train(encoded.where("training"), vocabulary, states, steps)
    # Words that no task knows make up a small part of the texts.
    rare = (encoded.selectExpr("row", "inline(rare)")
                   .join(words.withColumnRenamed("n", "seen"), "word", "left")
                   .groupBy("row")
                   .agg(F.expr("sum(n * log10(coalesce(seen, 0) + 1))").alias("rare_log"),
                        F.expr("sum(CASE WHEN seen > 0 THEN n ELSE 0 END)").alias("rare_known")))
    scored = likelihoods(encoded, model, vocabulary.shares).join(rare, "row", "left").na.fill(0)
    everything = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
    return (encoded.drop("symbols", "rare", "share").join(scored, "row")
                   .select("doc_id", "training", "n_tokens", (F.col("known") + F.col("rare_known")).alias("n_known"),
                           F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                           (F.col("logs") + F.col("rare_log") - F.col("n_tokens") * everything).alias("base_score"),
                           (F.col("score") + F.col("own") + F.col("rare_log")).alias("score")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of a folder's documents; a seventh of them is held out."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return (score_texts(docs, training).withColumn("held_out", ~F.col("training"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
