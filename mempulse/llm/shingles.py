"""Sets of hashed word shingles, and what their similarity join needs of them.

Everything is computed for a whole text at once from its UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
SKETCH_BITS = 512
SMALL_SET = 64
BAND_RATIO = 16 / 9
MOST_BLOCKS = 84

_random = np.random.default_rng(5)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, np.uint64)
_SPACES = [0x20, *range(0x09, 0x0E)]
_BYTE_VALUES[_SPACES] = 0
_PLACE = _random.integers(1, 1 << 63, WORDS, np.uint64) | np.uint64(1)
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)  # 2**64 / golden ratio


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value with its bits spread over the whole width."""
    values = (values ^ (values >> np.uint64(32))) * _BASE
    values = (values ^ (values >> np.uint64(29))) * _BASE
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """One hash per word; A-Z count as a-z, and only ASCII white space separates words."""
    data = np.frombuffer(text.encode("utf-8", "replace").translate(_LOWER), np.uint8)
    values = _BYTE_VALUES[data]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    return mixed(np.add.reduceat(values[starts[0] :] * powers[place], starts - starts[0]))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of five words, or of the whole shorter text."""
    words = word_hashes(text or "")
    size = min(len(words), WORDS)
    if not size:
        return words
    count = len(words) - size + 1
    hashes = np.full(count, np.uint64(size))
    for place in range(size):
        hashes += words[place : place + count] * _PLACE[place]
    return np.unique(mixed(hashes))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """512 bits (8 integers), each the parity of the shingles hashed to it.

    Every shingle that only one of two sets has flips one bit, so the sketches' Hamming distance
    is at most the size of the sets' symmetric difference.
    """
    counts = np.bincount((shingles >> np.uint64(55)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Values of which two sets with a Jaccard similarity of 0.75 or more share at least one.

    Sizes are divided into bands; a set also enters the next band if a set there could be similar.
    In a band of sets of up to ``u`` shingles, similar sets differ in at most ``2 * u / 7``. So of one
    more blocks of the hash space than that, one has the same shingles in both sets, and the XOR of
    its shingles is a signature. Long texts would have thousands; there 84 blocks do, and only those
    that hold several shingles: a block with a single one is shared by all texts that quote the same
    common phrase. Each of the 84 serves with a chance of at least 0.26, and all of them fail less than
    once in 10**11 similar pairs.

    Blocks of small sets are often empty. There the smallest quarter of the hashes is used, which
    always shares a shingle with that of a similar set.
    """
    size = len(shingles)
    found = []
    if 0 < size <= SMALL_SET * 4 / 3:
        found.append(mixed(shingles[: size // 4 + 1]))
    if size > SMALL_SET:
        band = int(np.log(size / SMALL_SET) / np.log(BAND_RATIO))
        for number in (band, band + 1):
            lowest = SMALL_SET * BAND_RATIO**number
            if number > band and size < 0.75 * lowest:
                break
            blocks = int(2 * lowest * BAND_RATIO / 7) + 1
            block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            used = int(np.searchsorted(block, MOST_BLOCKS))
            firsts = np.flatnonzero(np.diff(block[:used], prepend=np.uint64(1 << 63)))
            if len(firsts):
                sums = np.bitwise_xor.reduceat(mixed(shingles[:used]), firsts)
                if blocks > MOST_BLOCKS:
                    several = np.diff(firsts, append=used) > 1
                    firsts, sums = firsts[several], sums[several]
                found.append(mixed(sums + (block[firsts] << np.uint64(8)) + np.uint64(number + 1)))
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


def are_similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets share at least three quarters of all their shingles."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= 75 * (len(a) + len(b) - shared)
