"""Aligning the tokens of two tokenizers, and how common each pair of tokens is.

A text is encoded by a byte-level vocabulary (A) and by a SentencePiece model (B). Two
tokens are linked where their bytes overlap, and groups end where both have a token end.

Neither tokenizer joins a character that isn't white space with a space after it, so a
text splits there into segments that are encoded and aligned on their own. Worker
processes remember the segments they have met, also from one task to the next, which makes
most of a text a matter of looking up.

The first pass counts the documents of each linked pair of ids, see ``pair_counts``. The
second aligns the texts again and looks the counts up. Counts are held in slices of
bounded size; if there are more pairs, the second pass runs once for each slice.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import pair_counts as pc
from carelens.llm.storage import Workspace
from carelens.llm.workers import tidy

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
#: How a byte-level vocabulary of this kind splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Segments that a worker remembers, characters it aligns at once, pairs that it counts before
#: it passes them on, and pairs in a slice.
REMEMBERED, CHARACTERS, COUNTED, SLICE = 800_000, 2_000_000, 6_000_000, 16_777_216
_SEGMENT = re.compile(r"(?<=\S)(?= )")
_NOT_PLAIN = re.compile(r"\s |\0")
_NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: its own if it prints."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Aligned:
    """Segments under both tokenizers: numbers for each, and what belongs to all end to end.

    ``links`` holds A's id times B's vocabulary size plus B's id for each linked pair, and
    ``groups`` the ids of each segment's groups as text, every group ending in a semicolon.
    """

    segments: list[str]
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    links: np.ndarray
    groups: list[str]


class Tokenizers:
    """Both tokenizers, with the bytes that each token stands for."""

    def __init__(self, folder: str, files: tuple[str, str] = FILES):
        with open(os.path.join(folder, files[0]), encoding="utf-8") as handle:
            stored = json.load(handle)
        special = {t["id"] for t in stored["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): number
                 for token, number in stored["model"]["vocab"].items() if number not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        numbered = {number: token for token, number in ranks.items()}
        self.a_bytes = [numbered.get(i, b"") for i in range(max(numbered) + 1)]
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, files[1]))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        self._lengths = [np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes)]
        self._texts = [f"{i}{end}" for side, last in ((self.a_bytes, "|"), (self.b_bytes, ";"))
                       for end in (",", last) for i in range(len(side))]

    def _encode(self, segments: list[str]) -> tuple[list[str], list[int], list[int]]:
        """Segments that both tokenizers keep as they are, and their ids end to end.

        Many segments are encoded as one text. Where the joined tokens of either side
        differ from it, its segments are encoded one by one.
        """
        kept, a_ids, b_ids = [], [], []
        whole = [s for s in segments if not s[-1].isspace()]
        units = [whole[i:i + 256] for i in range(0, len(whole), 256)] + [[s] for s in segments if s[-1].isspace()]
        while units:
            again, texts = [], ["".join(unit) for unit in units]
            # Every segment starts with a space; B puts the first one there itself.
            for unit, text, b in zip(units, texts, self.b.encode([t[1:] for t in texts], num_threads=1)):
                if text == " ":
                    b = [self.b.piece_to_id("▁")]
                a, data = self.a.encode_ordinary(text), text.encode()
                if (b"".join(map(self.a_bytes.__getitem__, a)) == data
                        and b"".join(map(self.b_bytes.__getitem__, b)) == data):
                    kept += unit
                    a_ids += a
                    b_ids += b
                elif len(unit) > 1:
                    again += [[segment] for segment in unit]
            units = again
        return kept, a_ids, b_ids

    def align(self, segments: list[str], with_groups: bool = True) -> Aligned:
        """Align distinct segments; those that a tokenizer changes are left out."""
        kept, *ids = self._encode(segments)
        a, b = (np.array(side, np.int64) for side in ids)
        a_ends, b_ends = (np.cumsum(lengths[side]) for lengths, side in zip(self._lengths, (a, b)))
        ends = np.cumsum([len(s.encode()) for s in kept], dtype=np.int64)
        # Flags and running totals over all bytes: where tokens of A, of B and of both end.
        flags = np.zeros((2, (ends[-1] if kept else 0) + 1), bool)
        flags[0, a_ends] = flags[1, b_ends] = True
        both, either = flags[0] & flags[1], flags[0] | flags[1]
        so_far = [np.cumsum(f, dtype=np.int64) for f in (*flags, both, either)]
        numbers = [np.diff(total[ends], prepend=0) for total in so_far]
        # Between two neighbouring ends lies one token of A and one of B: a link.
        at = np.flatnonzero(either)
        links = a[so_far[0][at] - flags[0, at]] * len(self.b_bytes) + b[so_far[1][at] - flags[1, at]]
        groups = self._groups(a, b, a_ends, b_ends, both, so_far, ends) if with_groups else []
        return Aligned(kept, *numbers, links, groups)

    def _groups(self, a, b, a_ends, b_ends, both, so_far, ends) -> list[str]:
        """The text of each segment's groups: within a group, A's tokens come before B's."""
        cuts = np.flatnonzero(both)
        group_a, group_b = so_far[2][a_ends] - both[a_ends], so_far[2][b_ends] - both[b_ends]
        ordered = np.empty(len(a) + len(b), np.int64)
        ordered[np.arange(len(a)) + np.append(0, so_far[1][cuts])[group_a]] = a + both[a_ends] * len(self.a_bytes)
        ordered[np.arange(len(b)) + so_far[0][cuts][group_b]] = (
            b + 2 * len(self.a_bytes) + both[b_ends] * len(self.b_bytes))
        texts = list(map(self._texts.__getitem__, ordered.tolist()))
        last = (so_far[0][ends] + so_far[1][ends]).tolist()
        return ["".join(texts[start:end]) for start, end in zip([0, *last], last)]


@lru_cache(maxsize=1)
def _tokenizers(folder: str, files: tuple[str, str]) -> Tokenizers:
    """Loaded once in a worker process, which serves many tasks."""
    return Tokenizers(folder, files)


@lru_cache(maxsize=1)
def _memory(run: str) -> dict:
    """What a worker process keeps between the tasks of one pass; the next pass replaces it."""
    return {}


def _split(text: str) -> list[str]:
    """The segments of a text, with a space put before it."""
    text = " " + text
    # Where every space follows a character that isn't white space, cutting at spaces does it.
    return _SEGMENT.split(text) if _NOT_PLAIN.search(text) else text.replace(" ", "\0 ").split("\0")[1:]


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for whole numbers, sorting is faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[list[str]]]]:
    """Row numbers and segments of texts, some at a time; null and empty texts have none."""
    rows, found, size = [], [], 0
    for batch in batches:
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            rows.append(row)
            found.append(_split(text) if text else [])
            size += len(text or "")
            if size > CHARACTERS:
                yield rows, found
                rows, found, size = [], [], 0
    if rows:
        yield rows, found


def count_pairs(texts: DataFrame, folder: str, files: tuple[str, str] = FILES) -> DataFrame:
    """In how many texts each pair is linked, as partial counts: ``pair, n``.

    ``texts`` has the columns ``row, text``. A pair occurs once for each time a task
    passed its counts on.
    """
    run = uuid4().hex

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, memory = _tokenizers(folder, files), _memory(run)
        width = len(tokenizers.b_bytes)
        pairs = width * len(tokenizers.a_bytes)
        # Segments by number, with the place of their links; number 0 marks changed ones.
        # They leave the memory while they change, so a task that fails leaves nothing half done.
        numbers, links, sizes = memory.pop("links", ({}, np.zeros(0, np.int64), np.zeros(1, np.int64)))
        found, seen = [], []

        def rows() -> pa.RecordBatch:
            keys, at = np.unique(np.concatenate(found or [links[:0]]), return_inverse=True)
            n = np.bincount(at, np.concatenate(seen or [links[:0]])).astype(np.int64)
            found.clear()
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys // width << 32 | keys % width), pa.array(n)], ["pair", "n"])

        for _, texts in _segments(batches):
            if len(numbers) > REMEMBERED:
                numbers, links, sizes = {}, links[:0], sizes[:1]
            new = list(set().union(*texts) - numbers.keys())
            made = tokenizers.align(new, with_groups=False)
            numbers.update(dict.fromkeys(new, 0))
            numbers.update(zip(made.segments, range(len(sizes), len(sizes) + len(made.segments))))
            links, sizes = np.append(links, made.links), np.append(sizes, made.n_links)
            lengths = np.array([len(t) for t in texts])
            used = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, lengths.sum())
            text = np.repeat(np.arange(len(texts)), lengths)
            changed = np.bincount(text[used == 0], minlength=len(texts)) > 0
            # Distinct segments of each text, then the distinct pairs of these.
            text, used = np.divmod(_distinct((text * len(sizes) + used)[~changed[text]]), len(sizes))
            first, n = (np.cumsum(sizes) - sizes)[used], sizes[used]
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first, n)
            keys, n = np.unique(_distinct(np.repeat(text, n) * pairs + links[place]) % pairs, return_counts=True)
            found.append(keys)
            seen.append(n)
            if sum(map(len, found)) > COUNTED:
                yield rows()
        memory["links"] = numbers, links, sizes
        yield rows()

    return texts.mapInArrow(tidy(counts), "pair long, n long")


def look_up_pairs(texts: DataFrame, counts: pc.PairCounts, folder: str, files: tuple[str, str] = FILES) -> DataFrame:
    """Alignment of each text, with the counts of the pairs that ``counts`` holds.

    ``texts`` has the columns ``row, text``.
    """
    known, run = texts.sparkSession.sparkContext.broadcast(counts), uuid4().hex

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, memory, last = _tokenizers(folder, files), _memory(run), len(known.value.highest) - 1
        # Segments by number, with their figures and groups; number 0 marks changed ones.
        numbers, figures, groups = memory.pop("figures", ({}, np.zeros((len(_NUMBERS), 1), np.int64), [""]))
        for rows, texts in _segments(batches):
            if len(numbers) > REMEMBERED:
                numbers, figures, groups = {}, figures[:, :1], groups[:1]
            new = list(set().union(*texts) - numbers.keys())
            made = tokenizers.align(new)
            keys = made.links // len(tokenizers.b_bytes) << 32 | made.links % len(tokenizers.b_bytes)
            counts = known.value.look_up(keys)
            best = (counts > 0) & (counts == known.value.highest[np.minimum(keys >> 32, last)])
            ends = np.cumsum(made.n_links)
            sums = [np.diff(np.append(0, np.cumsum(c))[ends], prepend=0) for c in (best, counts)]
            numbers.update(dict.fromkeys(new, 0))
            numbers.update(zip(made.segments, range(len(groups), len(groups) + len(made.segments))))
            figures = np.hstack([figures, [made.n_a, made.n_b, made.n_groups, made.n_links, *sums]])
            groups += made.groups
            stops = np.append(0, np.cumsum([len(t) for t in texts]))
            used = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, stops[-1])
            whole = np.diff(np.append(0, np.cumsum(used == 0))[stops]) == 0
            columns = [np.diff(np.append(0, np.cumsum(row[used]))[stops]) * whole for row in figures]
            parts = list(map(groups.__getitem__, used.tolist()))
            digests = [sha256("".join(parts[start:stop])[:-1].encode()).hexdigest() if kept and stop > start else ""
                       for start, stop, kept in zip(stops.tolist(), stops[1:].tolist(), whole.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), *[pa.array(c, pa.int64()) for c in columns],
                 pa.array(digests, pa.string())], ["row", *_NUMBERS, "groups_sha256"])
        memory["figures"] = numbers, figures, groups

    numbers = ", ".join(f"{n} long" for n in _NUMBERS)
    return texts.mapInArrow(tidy(aligned), f"row {dict(texts.dtypes)['row']}, {numbers}, groups_sha256 string")


def _slices(hashes: DataFrame, most: int) -> list[list[int]]:
    """Parts in groups of at most ``most`` pairs; a larger part is a group of its own."""
    slices, size = [[]], 0
    for row in hashes.selectExpr("part", "length(keys) div 8 AS n").orderBy("part").collect():
        if slices[-1] and size + row.n > most:
            slices.append([])
            size = 0
        slices[-1].append(row.part)
        size += row.n
    return slices


def align_texts(docs: DataFrame, folder: str, text_col: str = "text", id_col: str = "doc_id",
                files: tuple[str, str] = FILES, slice_pairs: int = SLICE) -> DataFrame:
    """Align every text under both tokenizers; one row per row of ``docs``.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: the
    tokens of both sides, groups, linked token pairs, links whose pair is in as many
    documents as any pair of their A token, and the document counts of all links. Texts
    that are null, empty or changed by a tokenizer have zeros and an empty digest.
    Repeated rows count as documents of their own; other columns are ignored.
    """
    space = Workspace(docs.sparkSession, "token-alignment")
    texts = docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text"))
    partial = space.save(count_pairs(texts, folder, files), "pairs")
    rows, distinct, largest = partial.agg(F.count("pair"), F.approx_count_distinct("pair"), F.max("pair")).first()
    parts = max(1, -(-distinct // pc.PART))
    partial = pc.with_part(partial, parts)
    hashes = space.save(pc.hash_parts(partial.select("part", "pair"), parts), "hashes")
    slices = _slices(hashes, slice_pairs)
    if len(slices) > 1:
        ids = space.save(texts.withColumn("number", F.monotonically_increasing_id()), "texts")
        texts = ids.select(F.col("number").alias("row"), "text")
    found = []
    for held in slices:
        tables = {r.part: pc.read_hash(r) for r in hashes.where(F.col("part").isin(held)).toLocalIterator()}
        counts = pc.sum_counts(partial.where(F.col("part").isin(held)), tables, rows // len(slices))
        table = pc.PairCounts(parts, tables, counts, ((largest or 0) >> 32) + 1)
        found.append(look_up_pairs(texts, table, folder, files))
    if len(slices) > 1:
        # Each slice adds the counts of its own pairs; all else is the same in every slice.
        added = {n: F.sum if n in ("n_best", "count_sum") else F.max for n in [*_NUMBERS, "groups_sha256"]}
        found = [reduce(DataFrame.union, [space.save(f, "slice") for f in found]).groupBy("row")
                 .agg(*[of(n).alias(n) for n, of in added.items()])
                 .join(ids.select(F.col("number").alias("row"), F.col("row").alias("id")), "row")
                 .drop("row").withColumnRenamed("id", "row")]
    return found[0].select(F.col("row").alias("doc_id"), *_NUMBERS, "groups_sha256")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of a folder's documents, with the tokenizers in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    return align_texts(docs, os.environ["TOKENIZER_DIR"])
