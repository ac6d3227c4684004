"""Character n-grams of whole texts as bucket numbers, computed with array operations."""

from __future__ import annotations

import numpy as np

#: Odd multipliers of a rolling hash modulo 2**64.
_STEP, _MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype("u8")


def gram_buckets(codes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The bucket, out of 2**bits, of every run of `n` code points; empty for shorter texts."""
    if len(codes) < n:
        return np.empty(0, "i8")
    mixed = np.full(len(codes) - n + 1, n, "u8")
    for k in range(n):
        mixed = mixed * _STEP + codes[k : len(codes) - n + 1 + k]
    return (mixed * _MIX >> np.uint64(64 - bits)).astype("i8")
