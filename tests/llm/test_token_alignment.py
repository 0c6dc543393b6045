"""Token alignment against a plain version, and the hashed pair counts behind it."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from carelens.llm import pair_counts as pc
from carelens.llm import token_alignment as ta

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def _plain(texts: list[str | None]) -> list[tuple]:
    """Encodes whole texts and compares every token of one side with every token of the other."""
    a = Tokenizer.from_file(os.path.join(FOLDER, ta.FILES[0]))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, ta.FILES[1]))
    known = ta.Tokenizers(FOLDER)

    def spans(ids, parts):
        at, found = 0, []
        for i in ids:
            found.append((at, at + len(parts[i]), i))
            at += len(parts[i])
        return found

    aligned = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        data = (" " + text).encode() if text else None
        if data != b"".join(known.a_bytes[i] for i in ids_a) or data != b"".join(known.b_bytes[i] for i in ids_b):
            aligned.append(None)
            continue
        left, right = spans(ids_a, known.a_bytes), spans(ids_b, known.b_bytes)
        cuts = sorted({x[1] for x in left} & {x[1] for x in right})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(x[2]) for x in side if start <= x[0] and x[1] <= cut)
                                   for side in (left, right)))
            start = cut
        links = [(x[2], y[2]) for x in left for y in right if x[0] < y[1] and y[0] < x[1]]
        aligned.append((len(left), len(right), groups, links))
    counts = Counter(pair for found in aligned if found for pair in set(found[3]))
    highest = {}
    for (first, _), n in counts.items():
        highest[first] = max(n, highest.get(first, 0))
    return [(0, 0, 0, 0, 0, 0, "") if found is None else
            (found[0], found[1], len(found[2]), len(found[3]), sum(counts[x] == highest[x[0]] for x in found[3]),
             sum(counts[x] for x in found[3]), sha256(";".join(found[2]).encode()).hexdigest()) for found in aligned]


# Made-up texts with white space of all kinds, rare letters, lost characters and repeats.
TEXTS = ["The hospitals' ratings, re-checked: 3.75%!", "The hospitals'  ratings \n \n next\tline ", " leading", "   ",
         "\n", None, "", "naïve façade 東京 😀  x", "has ▁ the marker", "<|endoftext|> and </s>", "a\x00b \x1c c",
         "The hospitals' ratings, re-checked: 3.75%!", "it's we'll I'M \r\n\r\n end", "word " * 300, "x" * 3000]


@pytest.mark.parametrize("slice_pairs,part", [(ta.SLICE, pc.PART), (60, 40)])
def test_alignment_matches_a_plain_version(spark, monkeypatch, slice_pairs, part):
    monkeypatch.setattr(pc, "PART", part)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, row string")
    found = {r.doc_id: tuple(r)[1:] for r in
             ta.align_texts(docs.repartition(3), FOLDER, slice_pairs=slice_pairs).collect()}
    assert found == dict(enumerate(_plain(TEXTS)))


def test_empty_table_and_repeated_ids(spark):
    docs = spark.createDataFrame([("x", "same text"), ("x", "same text"), (None, None)], "doc_id string, text string")
    rows = [tuple(r) for r in ta.align_texts(docs, FOLDER).collect()]
    assert rows[0] == rows[1] and rows[0][6] == 2 * rows[0][4]
    assert rows[2] == (None, 0, 0, 0, 0, 0, 0, "")
    assert ta.align_texts(docs.limit(0), FOLDER).count() == 0


def test_perfect_hash_is_minimal_and_rejects_other_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 2 ** 60, 20_000))
    made = pc.PerfectHash.build(keys)
    assert sorted(made.slots(keys)) == list(range(len(keys)))
    assert (made.slots(np.setdiff1d(keys + 1, keys)) == -1).all()
    assert len(pc.PerfectHash.build(keys[:0]).slots(keys)) == len(keys)


def test_later_tasks_of_a_worker_do_not_encode_known_segments_again(monkeypatch):
    class Texts:
        """Stands in for a table: hands back the task function."""
        def mapInArrow(self, work, schema):
            return work

    encoded, align = [], ta.Tokenizers.align
    monkeypatch.setattr(ta.Tokenizers, "align", lambda self, new, *a, **k: encoded.append(len(new)) or align(self, new, *a, **k))
    task = ta.count_pairs(Texts(), FOLDER)
    batch = pa.RecordBatch.from_pydict({"row": [1, 2], "text": ["one two three", "two\n"]})
    first, second = ([b.to_pydict() for b in task(iter([batch]))] for _ in range(2))
    assert first == second and encoded == [4, 0]


def test_segments_start_at_spaces_after_other_characters():
    rng = random.Random(2)
    for text in ["", *("".join(rng.choices("ab  \n\0é", k=rng.randrange(1, 9))) for _ in range(2000))]:
        starts = [k for k in range(1, len(text) + 1) if (" " + text)[k] == " " and not (" " + text)[k - 1].isspace()]
        cuts = [0, *starts, len(text) + 1]
        assert ta._split(text) == [(" " + text)[i:j] for i, j in zip(cuts, cuts[1:])]
