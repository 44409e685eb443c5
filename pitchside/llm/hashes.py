"""64-bit hashes of many byte strings at once, for functions that Spark calls with Arrow batches."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A value for each byte.
LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
