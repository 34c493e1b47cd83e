"""Hashed character n-grams of one text, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

MULTIPLIER = np.uint32(0x01000193)
SPREAD = np.uint32(0x9E3779B1)


def code_points(text: str) -> np.ndarray:
    """The code points of the lower-cased text; lone surrogates are kept."""
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")


def ngram_buckets(codes: np.ndarray, sizes: Iterable[int], bits: int) -> list[np.ndarray]:
    """For each n-gram size, the bucket (0 to 2**bits - 1) of the n-gram at every position."""
    wanted, out = set(sizes), []
    rolled = np.zeros(len(codes), dtype=np.uint32)
    for n in range(1, max(wanted) + 1):
        if len(codes) < n:
            break
        rolled = rolled[: len(codes) - n + 1] * MULTIPLIER + codes[n - 1 :]
        if n in wanted:
            mixed = (rolled ^ (rolled >> np.uint32(15))) * SPREAD
            out.append(mixed >> np.uint32(32 - bits))
    return out
