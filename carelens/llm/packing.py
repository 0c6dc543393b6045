"""Packing documents into fixed-length training sequences by cutting stock.

Sequences are the stock, document pieces the orders. Documents longer than a
sequence first fill whole sequences; what remains of each is one more piece.
Piece lengths are rounded up to a grid, and a linear program over the length
histogram finds how often to use each *pattern*, a set of lengths that fits one
sequence. Patterns are made on demand (column generation): the program's prices
go into a knapsack, whose best filling is the next pattern. Fractional uses are
rounded down and the few lengths left over are packed largest first.

The histogram has one row per grid length whatever the corpus holds, so the
program's size is fixed. Pieces then take their places by rank within their
length, in Spark: no task sees more than one block of one length.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.storage import Workspace
from carelens.llm.workers import tidy

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: Lengths are rounded up to a multiple of this many tokens.
GRID = 16
#: Rows of one length that are numbered in one task, about.
BLOCK_ROWS = 100_000


class WordTokens(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers.

    The tokenizer cuts a text into words, marks and digits and merges each on
    its own, so a text's ids are those of its words in a row. Words recur; the
    first ones seen are remembered.

    Western European texts are cut here, by the tokenizer's own pattern, and
    only its merging step runs. Others take the whole way, chunk by chunk: it
    drops white space and never joins what that separates.
    """

    LIMIT = 250_000
    PLAIN = re.compile(r"[ \t\n\v\f\r!-~À-ÖØ-öø-ÿ]*")
    #: What stands apart from the letters around it, and a run of such things.
    APART = re.compile(r"('(?:s|t|re|ve|m|ll|d)|[0-9]|[^\sa-z0-9ß-öø-ÿ]+)")
    RUN = re.compile(r"[!-/:-@\[-`{-~0-9]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.chunks: dict[bytes, bytes] = {}
        self.runs: dict[str, str] = {}
        # Byte-level models spell each byte as a printable character.
        letters = "".join(ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0]
                          for c in map(chr, range(0xC0, 0x100)))
        self.spelling = {0xC3: letters[0]} | {0x80 + k: letters[2 * k + 1] for k in range(64)}

    def __missing__(self, word: str) -> bytes:
        spelled = word if word.isascii() else word.encode("utf-8").decode("latin-1").translate(self.spelling)
        found = [t.id for t in self.tokenizer.model.tokenize(spelled)]
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) < self.LIMIT:
            self[word] = ids
        return ids

    def forget(self) -> None:
        """Free the remembered words; the worker process may go on to other work."""
        for held in (self, self.chunks, self.runs):
            held.clear()

    def chunk(self, chunk: bytes) -> bytes:
        ids = self.chunks.get(chunk)
        if ids is None:
            found = self.tokenizer.encode(chunk.decode("utf-8"), add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
            if len(self.chunks) < self.LIMIT // 10:
                self.chunks[chunk] = ids
        return ids

    def spaced(self, match: re.Match) -> str:
        """A run of marks and digits with spaces where words end; most runs recur."""
        run = match[0]
        out = self.runs.get(run)
        if out is None:
            out = self.APART.sub(r" \1 ", run)
            if len(self.runs) < self.LIMIT // 10:
                self.runs[run] = out
        return out

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.PLAIN.fullmatch(text) and "<|" not in text:
            text = text.lower()
            # Only an apostrophe can take letters along.
            text = self.APART.sub(r" \1 ", text) if "'" in text else self.RUN.sub(self.spaced, text)
            return b"".join(map(self.__getitem__, text.split()))
        return b"".join(map(self.chunk, text.encode("utf-8", "replace").split()))


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    return WordTokens(path)


PIECES = "id {}, start long, length long, ids_crc32 long, doc_tokens long"


def tokenize(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
             text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """The pieces of every document: all but its last are as long as a sequence.

    ``ids_crc32`` is the checksum of a piece's token ids; ``with_ids`` adds the
    ids themselves. Every document ends with an end token, so a null or empty
    text has one piece of length 1.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(tokenizer_path)
        for batch in batches:
            of, rows, ids = [], [], []
            for k, text in enumerate(batch.column(1)):  # one text at a time in memory
                data = tokens.encode(text.as_py()) + end
                for at in range(0, len(data), 4 * capacity):
                    piece = data[at:at + 4 * capacity]
                    of.append(k)
                    rows.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(data) // 4))
                    if with_ids:
                        ids.append(np.frombuffer(piece, "<u4").astype(np.int32))
            numbers = np.array(rows, np.int64).reshape(-1, 4)
            columns = [batch.column(0).take(pa.array(of, pa.int64())), *(pa.array(c) for c in numbers.T)]
            names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)
        tokens.forget()

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return (docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
                .mapInArrow(tidy(cut), PIECES.format(kind) + (", ids array<int>" if with_ids else "")))


def best_filling(price: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size make the most valuable filling (unbounded knapsack)."""
    value, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room], pick[room] = value[room - 1], -1
        fits = np.searchsorted(sizes, room, "right")
        if fits:
            gains = price[:fits] + value[room - sizes[:fits]]
            best = int(np.argmax(gains))
            if gains[best] > value[room] + 1e-12:
                value[room], pick[room] = gains[best], best
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if pick[room] < 0:
            room -= 1
        else:
            pattern[pick[room]] += 1
            room -= sizes[pick[room]]
    return pattern


def plan_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int,
                  tolerance: float = 1e-6) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that all ``demand`` has a place.

    Solves the linear relaxation by the revised simplex method with columns from
    ``best_filling``, then rounds.
    """
    m = len(sizes)
    if not m:
        return []
    columns = np.diag(capacity // sizes).astype(float)  # one pattern per size
    inverse = np.diag(1.0 / np.diag(columns))
    cost = np.ones(m)
    use = inverse @ demand
    for _ in range(200 * m):
        price = cost @ inverse
        if price.min() < -tolerance:  # more places than pieces of that size
            entering, entering_cost = np.zeros(m), 0.0
            entering[int(np.argmin(price))] = -1.0
        else:
            entering, entering_cost = best_filling(price, sizes, capacity).astype(float), 1.0
            if price @ entering <= 1 + tolerance:
                break
        step = inverse @ entering
        ratio = np.where(step > 1e-9, use / np.where(step > 1e-9, step, 1), np.inf)
        leave = int(np.argmin(ratio))
        use = use - ratio[leave] * step
        use[leave] = ratio[leave]
        use = np.maximum(use, 0)
        pivot = inverse[leave] / step[leave]
        inverse = inverse - np.outer(step, pivot)
        inverse[leave] = pivot
        columns[:, leave], cost[leave] = entering, entering_cost
    plan, left = [], demand.astype(np.int64).copy()
    for k in np.argsort(-use):
        pattern = columns[:, k].astype(np.int64)
        if cost[k] and use[k] >= 1:
            plan.append((pattern, int(use[k] + tolerance)))
            left = np.maximum(0, left - pattern * plan[-1][1])
    return plan + _largest_first(sizes, left, capacity)


def _largest_first(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Fill sequences greedily with what rounding left over, equal ones together."""
    plan, left = [], left.copy()
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, times))
        left -= pattern * times
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, grid: int = GRID) -> DataFrame:
    """``pieces`` with the columns ``sequence_id`` and ``offset``.

    Needs the columns of :func:`tokenize`, saved: the rows are read several
    times. Equal pieces take places in any order. No pieces give no rows.
    """
    spark, work = pieces.sparkSession, Workspace(pieces.sparkSession, "packing")
    pieces = (pieces.withColumn("_size", F.ceil(F.col("length") / grid).cast("int"))
                    .withColumn("_block", F.xxhash64("id", "start", "ids_crc32")))
    histogram = {r["_size"]: r["n"] for r in pieces.groupBy("_size").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = np.array(sorted(histogram), np.int64)
    plan = plan_patterns(sizes, np.array([histogram[s] for s in sizes], np.int64), capacity // grid)

    # Ranks within a length: count per block, add up the blocks, number inside.
    blocks = 1 + max(histogram.values(), default=0) // BLOCK_ROWS
    pieces = pieces.withColumn("_block", F.pmod("_block", F.lit(blocks)))
    before = Window.partitionBy("_size").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (pieces.groupBy("_size", "_block").agg(F.count(F.lit(1)).alias("_n"))
                     .select("_size", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("_size", "_block").orderBy("id", "start", "ids_crc32")
    ranked = (pieces.withColumn("_at", F.row_number().over(inside) - 1)
                    .join(work.save(offsets, "offsets"), ["_size", "_block"])
                    .withColumn("_rank", F.col("_at") + F.col("_before")))

    # One row per pattern and length: the ranks it takes and its sequences.
    places, taken, sequence = [], dict.fromkeys(sizes.tolist(), 0), 0
    for pattern, times in plan:
        for k in np.flatnonzero(pattern):
            size, each = int(sizes[k]), int(pattern[k])
            places.append((size, taken[size], taken[size] + each * times, each, sequence))
            taken[size] += each * times
        sequence += times
    table = spark.createDataFrame(places, "_size int, _from long, _to long, _each long, _first long")
    # At most a few hundred lengths with a few patterns each.
    placed = ranked.join(F.broadcast(table), "_size").where("_rank >= _from AND _rank < _to")
    placed = placed.withColumn("sequence_id", F.expr("_first + (_rank - _from) DIV _each"))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_rank")
    earlier = F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (placed.withColumn("offset", F.coalesce(earlier, F.lit(0)))
                  .drop("_size", "_block", "_at", "_before", "_rank", "_from", "_to", "_each", "_first"))


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize ``docs`` once and plan their sequences.

    One row per piece: the id, where the piece starts in its document and in
    its sequence, its length and the checksum of its token ids. Rows that
    repeat an id are packed as documents of their own.
    """
    work = Workspace(docs.sparkSession, "tokens")
    pieces = work.save(tokenize(docs, tokenizer_path, id_col=id_col, text_col=text_col), "pieces")
    return pack(pieces).withColumnRenamed("id", id_col)


def build_sequences(docs: DataFrame, packed: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The token ids of every planned sequence: ``sequence_id`` and ``ids``, not padded."""
    once = docs.select(id_col, text_col).dropDuplicates([id_col])
    pieces = tokenize(once, tokenizer_path, id_col=id_col, text_col=text_col, with_ids=True).select("id", "start", "ids")
    placed = packed.select(F.col(id_col).alias("id"), "start", "sequence_id", "offset").join(pieces, ["id", "start"])
    # A sequence has at most as many pieces as tokens.
    return placed.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])).alias("ids"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's path in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of a folder into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"), tokenizer_file())
