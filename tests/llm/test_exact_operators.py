"""Exact dedup, sharding, mixing and packing on small made-up rows."""

import hashlib
import math
import struct
import uuid
import zlib
from collections import Counter, defaultdict

import pytest

from carelens.llm import exact_dedup, mixing, packing, sharding

SCHEMA = "doc_id long, text string, source string, digest string, cell string"
ROWS = [(1, "Same text", "a", "x", "1"), (2, "same TEXT", "a", None, None), (3, "Éa", "b", "x", "2"),
        (4, "éa", "b", "x", "2"), (5, None, None, None, None), (6, "", "b", "", ""), (7, "long " * 20_000, "a", "x", "3"),
        (8, "tie", "c", "x", "4"), (8, "tie", "c", "x", "4")]


@pytest.fixture
def docs(spark):
    """Made-up documents with nulls, ties, a repeated row and columns named like internal ones."""
    return spark.createDataFrame(ROWS, SCHEMA)


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_copies_match_brute_force(spark, docs, scratch_dir):
    index = exact_dedup.DigestIndex(spark, f"{scratch_dir}/{uuid.uuid4().hex}", 4)
    found = exact_dedup.deduplicate(docs, index).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[fold(text)].append(doc_id)
    assert len(found) == len(ROWS)
    for row in found:
        key = next(k for k, ids in groups.items() if row.doc_id in ids)
        assert (row.keep_id, row.group_size) == (max(groups[key]), len(groups[key]))
        assert row.text_sha256 == hashlib.sha256(key.encode()).hexdigest()
    assert Counter(r.keep_id for r in found if r.kept) == Counter(max(ids) for ids in groups.values())


def test_index_outlives_a_batch_and_a_reopening(spark, docs, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    first = exact_dedup.drop_copies(docs, exact_dedup.DigestIndex(spark, path, 4))
    assert first.columns == docs.columns
    assert sorted(r.doc_id for r in first.collect()) == [2, 3, 4, 6, 7, 8]
    later = spark.createDataFrame([(90, "SAME text", "z", None, None), (91, "new", "z", None, None)], SCHEMA)
    index = exact_dedup.DigestIndex(spark, path, 4)
    assert [r.doc_id for r in exact_dedup.drop_copies(later, index).collect()] == [91]
    assert index.read().count() == 7


def test_a_batch_can_run_again_after_its_result_was_lost(spark, docs, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    earlier = spark.createDataFrame([(70, "TIE", None, None, None)], SCHEMA)
    with exact_dedup.DigestIndex(spark, path, 4) as index:
        exact_dedup.deduplicate(earlier, index, batch="first")
        lost = exact_dedup.deduplicate(docs, index, batch="second").collect()
    assert not spark.catalog.tableExists(index.table)
    with exact_dedup.DigestIndex(spark, path, 4) as index:
        again = exact_dedup.deduplicate(docs, index, batch="second").collect()
        assert Counter(again) == Counter(lost)
        assert sorted(r.doc_id for r in again if r.kept) == [2, 3, 4, 6, 7]
        assert index.read().count() == 6
        assert not any(r.kept for r in exact_dedup.deduplicate(docs, index, batch="third").collect())


def test_empty_tables(spark, docs, scratch_dir):
    none = docs.limit(0)
    index = exact_dedup.DigestIndex(spark, f"{scratch_dir}/{uuid.uuid4().hex}", 4)
    assert exact_dedup.deduplicate(none, index).isEmpty()
    assert sharding.assign_shards(none).isEmpty()
    assert mixing.mix_sources(none).isEmpty()
    assert packing.pack_documents(none, packing.tokenizer_file()).isEmpty()


def test_every_shard_fits_and_only_large_ones_split(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', cast(id % 90 AS INT)) AS text")
    copies = spark.range(500).selectExpr("7L AS doc_id", "repeat('y', 100) AS text")
    found = sharding.assign_shards(rows.unionByName(copies), 4000).groupBy("shard").sum("n_bytes").collect()
    sizes = {shard: size for shard, size in found}
    assert sum(sizes.values()) == sum(k % 90 for k in range(3000)) + 50_000
    assert max(sizes.values()) <= 4000
    plain = {s for s in sizes if "-" not in s}
    for shard in plain:  # a split was needed: the parent is over the limit
        inside = sum(size for other, size in sizes.items() if other.startswith(shard[:-1]))
        assert inside > 4000
    assert sharding.assign_shards(rows, 10**9).select("shard").distinct().count() == 1


def test_shard_files_hold_every_row(docs, scratch_dir):
    written = sharding.write_shards(docs, f"{scratch_dir}/{uuid.uuid4().hex}", 50_000)
    assert Counter(r.doc_id for r in written.collect()) == Counter(r[0] for r in ROWS)


def test_shards_are_written_by_as_many_tasks(spark):
    rows = spark.range(2000).selectExpr("id AS doc_id", "repeat('x', 100) AS text")
    copies = spark.range(100).selectExpr("-1L AS doc_id", "repeat('y', 100) AS text")
    shards, count = sharding.counted_shards(rows.unionByName(copies), 5000)
    assert abs(shards.select("shard").distinct().count() - count) <= 1
    assert count >= 42


def test_poisson_counts_have_the_asked_mean(spark):
    for rate in (0.4, 3.0, 50.0):
        rows = spark.range(20_000).selectExpr("id", f"{rate}D AS rate")
        counts = [r[0] for r in rows.select(mixing.poisson_count("rate", ["id"], 3)).collect()]
        mean = sum(counts) / len(counts)
        assert abs(mean - rate) < 5 * math.sqrt(rate / len(counts))
        zero = sum(c == 0 for c in counts) / len(counts)
        assert abs(zero - math.exp(-rate)) < 0.02


def test_mixture_reaches_target_weights(spark):
    rows = spark.range(30_000).selectExpr("id AS doc_id", "IF(id % 10 = 0, 'small', 'large') AS source", "'abcdefghi' AS text")
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0), ("absent", 0.0)], "source string, weight double")
    mixed = mixing.mix_sources(rows, weights)
    counts = dict(mixed.groupBy("source").count().collect())
    assert counts["small"] == pytest.approx(15_000, rel=0.05)
    assert counts["large"] == pytest.approx(15_000, rel=0.05)
    assert mixed.select("doc_id", "copy").distinct().count() == mixed.count()


def test_null_sources_are_mixed(docs):
    assert set(mixing.mix_sources(docs, exponent=1.0, seed=5).columns) == {*docs.columns, "copy"}


def test_word_tokens_equal_the_tokenizer():
    tokens = packing.WordTokens(packing.tokenizer_file())
    texts = ["It's 'S a TEST: 12a3...", "naïve Größe ×÷ª½", "", " \n\t ", "a<|endoftext|>b 'x'", "你好，世界 ΣΑΣ İ 😀",
             "x\x1cy\x85z w", "don't'll!!''re", "a\x00b"]
    for text in texts:
        ids = tokens.tokenizer.encode(text, add_special_tokens=False).ids
        assert tokens.encode(text) == struct.pack(f"<{len(ids)}I", *ids), text


def test_packed_pieces_rebuild_every_document(spark, docs):
    packed = packing.pack_documents(docs, packing.tokenizer_file())
    tokens = packing.WordTokens(packing.tokenizer_file())
    pieces, used = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        pieces[r.doc_id].append(r)
        used[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in ROWS[:7]:
        ids = tokens.encode(text) + struct.pack("<I", packing.END_OF_DOCUMENT)
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids) // 4)
            assert r.ids_crc32 == zlib.crc32(ids[4 * at:4 * (at + r.length)])
            at += r.length
        assert at == len(ids) // 4
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    built = packing.build_sequences(docs, packed, packing.tokenizer_file())
    assert built.selectExpr("sum(size(ids))").first()[0] == sum(r.length for p in pieces.values() for r in p)


def test_patterns_cover_demand_with_little_waste():
    import numpy as np
    sizes, demand = np.array([3, 5, 7, 11, 40]), np.array([500, 300, 200, 100, 7])
    plan = packing.plan_patterns(sizes, demand, 40)
    made = sum(pattern * times for pattern, times in plan)
    assert (made >= demand).all() and all(pattern @ sizes <= 40 for pattern, _ in plan)
    assert sum(times for _, times in plan) <= math.ceil(sizes @ demand / 40) + len(sizes)
