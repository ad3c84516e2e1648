"""Word shingles of texts as 64-bit hashes, computed for a whole batch of texts at once.

A word is a maximal run of bytes other than ASCII white space, after A-Z are lower-cased.  A text's
shingles are its runs of ``size`` consecutive words; a shorter text is one shingle of all its words, and
a text without words has none.  Two different shingles get the same hash with a chance of about 2**-64.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15 | 1
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    lowered = np.frombuffer(bytes(range(256)).lower(), np.uint8)
    return mix(lowered.astype(np.uint64) + np.uint64(1))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """MULTIPLIER**i and MULTIPLIER**-i modulo 2**64 for i below length."""
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    tables = []
    for base in (MULTIPLIER, inverse):
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables[0], tables[1]


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of every word of one byte array."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.diff(np.concatenate(([1], space.view(np.int8), [1])))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    length = max(CHUNK_BYTES, 1 << int(len(data)).bit_length())
    powers, inverses = _powers(length)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * powers[:len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def _chunks(texts: list[bytes]):
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) + 1 > CHUNK_BYTES:
            yield first, texts[first:i]
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, texts[first:]


def shingle_sets(texts: list[str | None], size: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; an empty array for a null or blank text."""
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    found = []
    for _, chunk in _chunks(encoded):
        data = np.frombuffer(b"\n".join(chunk) + b"\n", np.uint8)
        bounds = np.cumsum([0, *(len(text) + 1 for text in chunk)])
        starts, words = _word_hashes(data)
        firsts = np.searchsorted(starts, bounds)
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            runs = runs * np.uint64(MULTIPLIER) + words[k:len(words) - size + 1 + k]
        runs = mix(runs)
        for low, high in zip(firsts[:-1], firsts[1:]):
            if high - low >= size:
                found.append(np.unique(runs[low:high - size + 1]))
            elif high > low:
                whole = np.full(1, high - low, np.uint64)
                for k in range(low, high):
                    whole = mix(whole * np.uint64(MULTIPLIER) + words[k:k + 1])
                found.append(whole)
            else:
                found.append(np.zeros(0, np.uint64))
    return found
