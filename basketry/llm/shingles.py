"""Word shingles of texts as sorted sets of 64-bit hashes, computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: ASCII white space separates words; every other byte belongs to one.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def shingle_sets(texts: Sequence[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text its distinct ``size``-word shingles, as a sorted uint64 array.

    Only A-Z are lower-cased.  A text of fewer words has its whole sequence as one
    shingle; a null text, or one without words, has an empty set.  Texts are hashed
    about a megabyte at a time, so memory follows the longest text.
    """
    some, held = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if some and held + len(data) > _CHUNK_BYTES:
            yield from _hash_chunk(some, size)
            some, held = [], 0
        some.append(data)
        held += len(data) + 1
    if some:
        yield from _hash_chunk(some, size)


def _hash_chunk(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    # A word's hash is a difference of prefix sums, shifted back to position 0.
    sums = np.concatenate(([np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)))))
    back = _powers(pow(_BASE, -1, 1 << 64), len(data))
    words = mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in texts)]))
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        own = words[lo:hi]
        width = min(size, len(own))
        if not width:
            yield own
            continue
        total = np.full(len(own) - width + 1, width, np.uint64)
        for k in range(width):
            total = mix(total + own[k : len(own) - width + 1 + k])
        yield np.unique(total)
