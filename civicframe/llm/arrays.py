"""Small helpers for whole-number arrays that travel through tables."""

from __future__ import annotations

import numpy as np


def ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + length, length)


def pack(values: np.ndarray) -> bytes:
    """Numbers from 0 on as bytes, each as narrow as the largest allows; the first byte is that width."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)
