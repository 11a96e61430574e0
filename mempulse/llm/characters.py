"""Hashes of the character n-grams of a text, computed for all positions at once."""

from __future__ import annotations

import numpy as np

MIX = np.uint32(2654435761)  # 2**32 / golden ratio, the usual multiplier of hash tables


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def hashed_ngrams(codes: np.ndarray, longest: int, bits: int) -> list[np.ndarray]:
    """For each length from 1 to ``longest``, the ``bits``-bit hashes of the n-grams in order."""
    shift = np.uint32(32 - bits)
    hashes, found = codes * MIX, []
    for n in range(1, longest + 1):
        found.append((hashes ^ (hashes >> np.uint32(15))) * MIX >> shift)
        hashes = (hashes[:-1] + np.uint32(n)) * MIX + codes[n:]
    return found
