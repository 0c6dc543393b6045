"""Line-first cleaning: judge every line, then the document by what is left.

Lines are removed for one of three reasons:

- *navigation*: at least a third of the words are separators such as ``|``;
- *boilerplate*: the line holds a stock phrase of web pages, such as a cookie
  notice, and no more than 40 words;
- *punctuation*: a line of five words or more without any mark that ends a
  sentence or a clause, or with more than one of ``#*$%&|<>`` for two words.

A document that loses more than half of its words this way is rejected.
Document-level counts (length, symbols, repeated lines and phrases) come with
the verdict, and texts that are very short or mostly repetition fail outright.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50
#: Stock phrases of web pages, in lower case.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "back to top", "click here", "cookie policy",
    "enable javascript", "follow us on", "lorem ipsum", "powered by", "privacy policy", "read more",
    "sign in", "sign up", "skip to content", "subscribe to our newsletter", "terms of service",
    "terms of use", "use cookies", "uses cookies",
)
_STOCK = re.compile("|".join(map(re.escape, BOILERPLATE)))
_MARK = re.compile(r"[.!?;:,…。！？]")
_SEPARATORS = {b"|", b">", b"<", "»".encode(), "«".encode(), "›".encode(), "·".encode(), "•".encode(), b"/", b"-"}

SCHEMA = pa.schema([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
                    ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("lost_words", pa.int64())])


def line_fault(line: str, words: list[bytes]) -> str | None:
    """Why a line with ``words`` is removed, or None if it stays."""
    if 3 * sum(word in _SEPARATORS for word in words) >= len(words):
        return "navigation"
    if len(words) <= 40 and _STOCK.search(line.lower()):
        return "boilerplate"
    if len(words) >= 5 and (not _MARK.search(line) or 2 * sum(map(line.count, SYMBOLS)) > len(words)):
        return "punctuation"
    return None


def clean_lines(text: str | None) -> str:
    """The text without the lines that fail a rule; empty lines stay."""
    lines = (text or "").split("\n")
    return "\n".join(x for x in lines if not (words := x.encode("utf-8", "replace").split())
                     or line_fault(x, words) is None)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    twice = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:k + len(twice)] |= twice
    return int(covered.sum())


def measure(text: str | None) -> tuple:
    """The values of ``SCHEMA`` for one text; null counts as empty."""
    text = text or ""
    n_words = n_dup = lost = 0
    seen, words = set(), []
    for line in text.split("\n"):
        own = line.encode("utf-8", "replace").split()  # bytes split at ASCII white space only
        if not own:
            continue
        n_dup += line in seen
        seen.add(line)
        words += own
        if line_fault(line, own):
            lost += len(own)
    n_words = len(words)
    repeats = repeated_words(words)
    failed = n_words < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n_words
    return (n_words, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), n_dup,
            repeats, failed, not failed and 100 * lost <= MAX_LOST_PERCENT * n_words, lost)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the counts, ``base_failed``, ``kept`` and ``lost_words``.

    Null and empty texts have no words and fail. Repeated rows are judged alike.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(text.as_py()) for text in batch.column(1)]
            columns = zip(*rows) if rows else [()] * len(SCHEMA)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, SCHEMA))],
                ["id", *SCHEMA.names])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return (docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
                .mapInArrow(judge, f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                   "n_repeat_words long, base_failed boolean, kept boolean, lost_words long")
                .withColumnRenamed("id", id_col))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of a folder."""
    return judge_documents(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
