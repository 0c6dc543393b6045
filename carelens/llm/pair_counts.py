"""Counts of number pairs behind minimal perfect hashing.

A pair is one 64-bit key, its first number in the upper half. Keys are dealt into parts
by their first number, so each part is built and counted by a task of its own and knows
the highest count of each first number it holds.

A part's hash gives its n keys the slots 0 to n-1. At each level the remaining keys
are hashed into bits; keys that are alone on a bit take the number of set bits before it
as their slot, the others go on to the next level. The keys are kept by slot, so that a
pair never counted is told apart, and so are the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pairs per part on average, and partial counts of one part that a task adds up at once.
PART, ADDED = 131_072, 4_000_000
#: Bits per remaining key at each level.
_ROOM = 2


def mix(keys: np.ndarray, level: int = 0) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit keys, other ones at each level."""
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def with_part(pairs: DataFrame, parts: int) -> DataFrame:
    """``pairs`` with the number of the part that each pair belongs to."""
    return pairs.withColumn("part", F.expr(f"shiftright(pair, 32) % {parts}"))


@dataclass
class PerfectHash:
    """``bits`` of all levels as 64-bit words, the words of each level, and the keys by slot."""

    sizes: np.ndarray
    bits: np.ndarray
    keys: np.ndarray

    def __post_init__(self):
        ones = np.bitwise_count(self.bits).astype(np.int64)
        self._before = np.cumsum(ones) - ones

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left, first = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            if not len(left):
                break
            place = mix(keys[left], level) % np.uint64(size * 64)
            word, bit = first + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63))
            found = (self.bits[word] & bit) != 0
            at = word[found]
            slots[left[found]] = self._before[at] + np.bitwise_count(self.bits[at] & (bit[found] - np.uint64(1)))
            left, first = left[~found], first + int(size)
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that the hash wasn't built for."""
        slots = self._slots(keys)
        if len(self.keys):
            slots[self.keys[slots] != keys] = -1
        return slots

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """A hash for distinct keys."""
        sizes, levels, left = [], [], keys
        while len(left):
            size = -(-len(left) * _ROOM // 64)
            place = (mix(left, len(sizes)) % np.uint64(size * 64)).astype(np.int64)
            alone = np.bincount(place, minlength=size * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            left = left[~alone[place]]
        bits = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
        made = cls(np.array(sizes, np.int64), bits, np.zeros(0, np.int64))
        by_slot = np.empty(len(keys), np.int64)
        by_slot[made._slots(keys)] = keys
        return cls(made.sizes, bits, by_slot)


class PairCounts:
    """Counts of the pairs of some parts, and the highest count of each first number."""

    def __init__(self, parts: int, hashes: dict[int, PerfectHash], counts: dict[int, np.ndarray], firsts: int):
        self.parts, self.hashes, self.counts = parts, hashes, counts
        self.highest = np.zeros(firsts, np.int64)
        for part, table in hashes.items():
            np.maximum.at(self.highest, table.keys >> 32, counts[part])

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The count of each pair, 0 for one that these parts don't hold."""
        found, part = np.zeros(len(keys), np.int64), (keys >> 32) % self.parts
        order = np.argsort(part, kind="stable")
        numbers, starts = np.unique(part[order], return_index=True)
        for number, at in zip(numbers, np.split(order, starts[1:])):
            if number in self.hashes:
                slots = self.hashes[number].slots(keys[at])
                found[at] = np.where(slots >= 0, self.counts[number][slots], 0)
        return found


def hash_parts(pairs: DataFrame, parts: int) -> DataFrame:
    """A perfect hash of the distinct pairs of every part: ``part, sizes, bits, keys``.

    ``pairs`` has the columns ``part, pair``.
    """
    def build(table: pa.Table) -> pa.Table:
        made = PerfectHash.build(table["pair"].to_numpy())
        return pa.table({"part": table["part"][:1], "sizes": [made.sizes.tobytes()],
                         "bits": [made.bits.tobytes()], "keys": [made.keys.tobytes()]})

    return (pairs.distinct().repartition(parts, "part").groupBy("part")
                 .applyInArrow(build, "part long, sizes binary, bits binary, keys binary"))


def read_hash(row) -> PerfectHash:
    return PerfectHash(np.frombuffer(row.sizes, np.int64), np.frombuffer(row.bits, np.uint64),
                       np.frombuffer(row.keys, np.int64))


def sum_counts(partial: DataFrame, hashes: dict[int, PerfectHash], rows: int) -> dict[int, np.ndarray]:
    """Total counts by part and slot, summed up a tree of tasks as dense vectors.

    ``partial`` has ``part, pair, n`` with a pair repeated as often as tasks counted it,
    ``rows`` rows in all. The leaves each take a bounded share of one part's rows.
    """
    known = partial.sparkSession.sparkContext.broadcast(hashes)
    leaves = max(1, -(-rows // max(1, len(hashes)) // ADDED))

    def add(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        found = known.value[part]
        total = np.zeros(len(found.keys), np.int64)
        np.add.at(total, found.slots(table["pair"].to_numpy()), table["n"].to_numpy())
        return pa.table({"part": [part], "leaf": table["leaf"][:1], "counts": [total.tobytes()]})

    def merge(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v, np.int64) for v in table["counts"].to_pylist())
        return pa.table({"part": table["part"][:1], "leaf": table["leaf"][:1], "counts": [total.tobytes()]})

    schema = "part long, leaf long, counts binary"
    sums = (partial.withColumn("leaf", F.expr(f"pmod(xxhash64(pair, n), {leaves})"))
                   .groupBy("part", "leaf").applyInArrow(add, schema))
    while leaves > 1:
        leaves = -(-leaves // 16)
        sums = (sums.withColumn("leaf", F.expr("leaf div 16")).groupBy("part", "leaf").applyInArrow(merge, schema))
    return {r.part: np.frombuffer(r.counts, np.int64) for r in sums.toLocalIterator()}
