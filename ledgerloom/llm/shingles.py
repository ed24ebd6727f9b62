"""Runs of consecutive words."""

from __future__ import annotations

import numpy as np


def word_runs(words: list[bytes], length: int) -> list[bytes]:
    """Every run of ``length`` words, joined by single spaces; none if there are fewer words."""
    if len(words) < length:
        return []
    joined = b" ".join(words)
    after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *after[: len(words) - length].tolist()]
    return [joined[a:b] for a, b in zip(starts, (after[length - 1 :] - 1).tolist(), strict=True)]
