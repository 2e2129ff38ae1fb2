"""Texts as one array of code points, so that numpy handles many documents at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Characters handled at once. A longer text is handled alone, as a whole.
SLICE_CHARS = 2_000_000


def slices(texts: Sequence[str | None], most: int = SLICE_CHARS) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``most`` characters; null becomes the empty text."""
    part, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if part and size + len(text) > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text) + 1
    if part:
        yield part


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points with a line feed after each text, and where each text starts (one more than texts)."""
    codes = np.frombuffer("".join([t + "\n" for t in texts]).encode("utf-32-le", "surrogatepass"), "<u4")
    starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts]))).astype(np.int64)
    return codes, starts


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from each start to the next (``starts`` ends with the length); 0 where they are equal."""
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)))
    return total[starts[1:]] - total[starts[:-1]]


def gram_hashes(codes: np.ndarray, bits: int) -> np.ndarray:
    """For each character a hash, below 2**bits, of it and its two neighbours."""
    padded = np.concatenate(([0], codes, [0])).astype(np.uint64)
    mixed = (padded[:-2] * np.uint64(0x9E3779B97F4A7C15) + padded[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
             + padded[2:] * np.uint64(0x165667B19E3779F9))
    mixed ^= mixed >> np.uint64(29)
    return ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - bits)).astype(np.int64)
