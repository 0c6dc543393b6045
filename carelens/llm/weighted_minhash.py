"""Weighted MinHash signatures of word-shingle multisets (BagMinHash).

Two documents agree in a signature component with probability equal to the
weighted Jaccard similarity of their shingle multisets: the sum of the
smaller counts over the sum of the larger ones.

Every shingle owns Poisson processes on strips of its weight axis, ``[0, 1)``,
``[1, 2)``, ``[2, 4)``, ``[4, 8)`` and so on. A point has a time, a signature
component and a whole-number level inside its strip; it counts for a document
whose shingle count exceeds that level, so a document with a larger count sees
every point that one with a smaller count sees. A component's value is the
earliest time of its points. Strips double in width, so a count of ``w`` costs
``log2(w) + 1`` processes instead of ``w``.

Points are produced in order of time and only up to a horizon by which every
component has a point with high probability; documents left with an open
component are repeated with a doubled horizon. The work per document is thus
one step per distinct shingle plus about ``m * log(m)`` points.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Ticks per unit of waiting time: whole numbers add up alike in any grouping.
_TICKS = 2.0 ** 44
#: Bytes of text whose words are hashed at once.
_CHUNK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser (SplitMix64): equal inputs agree, others look random."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POWERS = np.ones(1, np.uint64)


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd constant, modulo 2**64."""
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 1 << 16), _GOLDEN)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    return _POWERS[:n]


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word of the lower-cased text, in order.

    Words are separated by ASCII white space. A word's hash is a polynomial in
    its bytes, taken from running sums over the text, so no word is handled on
    its own. Long texts are hashed in chunks that end at white space.
    """
    data = np.frombuffer(text.lower().encode("utf-8", "replace") if text else b"", np.uint8)
    found, begin = [], 0
    while begin < len(data):
        end = begin + _CHUNK
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        part = data[begin:end]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~_SPACE[part]
        edge = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edge[::2], edge[1::2]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _powers(len(part)), out=total[1:])
        found.append(mix((total[last] - total[first]) * _inverse_powers(len(part))[first]
                         + (last - first).astype(np.uint64)))
        begin = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


_INVERSE = np.ones(1, np.uint64)


def _inverse_powers(n: int) -> np.ndarray:
    global _INVERSE
    if len(_INVERSE) < n:
        steps = np.full(max(n, 1 << 16), np.uint64(pow(int(_GOLDEN), -1, 1 << 64)))
        steps[0] = 1
        _INVERSE = np.multiply.accumulate(steps)
    return _INVERSE[:n]


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all ``size``-word windows of a text, repeats included.

    A text with fewer words than ``size`` has one shingle of all its words; one
    without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = words[:n].copy()
    for k in range(1, size):
        out = out * _GOLDEN + words[k:k + n]
    return mix(out + np.uint64(size))


def signatures(bags: list[np.ndarray], m: int) -> np.ndarray:
    """One row of ``m`` component values for each non-empty bag of shingle hashes."""
    parts = [np.unique(bag, return_counts=True) for bag in bags]
    item = np.concatenate([p[0] for p in parts])
    count = np.concatenate([p[1] for p in parts])
    doc = np.repeat(np.arange(len(bags)), [len(p[0]) for p in parts])
    horizon = (np.log(m) + 4) * m * _TICKS / np.bincount(doc, count, len(bags))
    none = np.uint64(2 ** 64 - 1)
    out = np.full((len(bags), m), none)
    todo = np.ones(len(bags), bool)
    while todo.any():
        use = todo[doc]
        _earliest(out, item[use], count[use], doc[use], horizon.astype(np.uint64), m)
        todo = (out == none).any(axis=1)
        horizon = np.where(todo, horizon * 2, horizon)
        out[todo] = none
    return out


def _earliest(out: np.ndarray, item: np.ndarray, count: np.ndarray, doc: np.ndarray,
              horizon: np.ndarray, m: int) -> None:
    """Lower ``out`` to the earliest point before the horizon of each component."""
    flat = out.reshape(-1)
    start, width, strip = 0, 1, 1
    while len(item):
        seed, who, most = mix(item + np.full(1, strip, np.uint64) * _GOLDEN), doc, count
        time, drawn = np.zeros(len(item), np.uint64), np.zeros(len(item), np.int64)
        while len(seed):
            # As many points as the time left lets expect, for all processes at once.
            block = ((horizon[who] - time) * (width / _TICKS)).astype(np.int64) + 1
            block = np.minimum(block, 1024)
            ends = np.cumsum(block)
            of = np.repeat(np.arange(len(seed)), block)
            turn = np.arange(ends[-1]) - (ends - block)[of] + drawn[of] + 1
            draw = mix(seed[of] + turn.astype(np.uint64) * _GOLDEN)
            # 53 bits in (0, 1] give the waiting time, a second draw the mark.
            wait = np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) * (-_TICKS / width)
            run = np.cumsum(wait.astype(np.uint64))
            before = np.concatenate((np.zeros(1, np.uint64), run[ends[:-1] - 1]))
            at = run + (time - before)[of]
            here = np.flatnonzero(at < horizon[who][of])
            mark, of_here = mix(draw[here] ^ _M1), of[here]
            if width > 1 or start:
                level = start + ((mark >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)).astype(np.int64)
                hit = level < most[of_here]
                here, mark, of_here = here[hit], mark[hit], of_here[hit]
            slot = who[of_here] * m + (mark & np.uint64(0xFFFFFFFF)).astype(np.int64) % m
            np.minimum.at(flat, slot, at[here])
            time, drawn = at[ends - 1], drawn + block
            live = time < horizon[who]
            seed, time, drawn, who, most = seed[live], time[live], drawn[live], who[live], most[live]
        start, width, strip = start + width, start + width, strip + 1
        deep = count > start
        item, count, doc = item[deep], count[deep], doc[deep]


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """Hash each run of ``rows`` components to one signed 64-bit key per band."""
    parts = signature.reshape(len(signature), -1, rows)
    key = np.arange(1, parts.shape[1] + 1, dtype=np.uint64)[None, :] * _GOLDEN
    for k in range(rows):
        key = mix(key + parts[:, :, k])
    return key.view(np.int64)


def sketches(signature: np.ndarray) -> np.ndarray:
    """Four bits of every component, packed into signed 64-bit numbers.

    Components that differ disagree in two of their bits on average.
    """
    bits = (mix(signature) & np.uint64(15)).reshape(len(signature), -1, 16)
    return (bits << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(axis=2, dtype=np.uint64).view(np.int64)


def numbered(bag: np.ndarray) -> np.ndarray:
    """The bag as a sorted set: equal shingles differ by their number of occurrence."""
    bag = np.sort(bag)
    turn = np.arange(len(bag)) - np.searchsorted(bag, bag)
    return np.sort(mix(bag + turn.astype(np.uint64) * _GOLDEN))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two ``numbered`` bags; 0 if either is empty."""
    if not len(a) or not len(b):
        return 0.0
    merged = np.sort(np.concatenate((a, b)))
    both = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return both / (len(merged) - both)
