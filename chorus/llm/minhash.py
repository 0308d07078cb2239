"""Word shingles and MinHash bands of texts, vectorised over batches."""

from __future__ import annotations

import math

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)


def bands_for(threshold: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """Band and row counts that find a pair at ``threshold`` with probability ``recall``.

    Of the choices within ``most_hashes`` hashes, the one with most rows to a
    band: it lets the fewest dissimilar pairs collide.
    """
    found = None
    for rows in range(1, most_hashes + 1):
        bands = max(1, math.ceil(math.log1p(-recall) / math.log1p(-threshold ** rows)))
        if bands * rows > most_hashes:
            break
        found = bands, rows
    if found is None:
        raise ValueError("no band count within most_hashes reaches this recall")
    return found


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _HALF)) * _MIX
    x = (x ^ (x >> _HALF)) * _MIX
    return x ^ (x >> _HALF)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def plain_words(text: str) -> str:
    """The words of a text in lower case, with single spaces between."""
    return " ".join(text.lower().split())


class Shingler:
    """Hashes every run of ``words`` words of texts as :func:`plain_words` gives them.

    A text of fewer words has one shingle, all its words; one without words has
    none. ``hashes`` returns the shingles of all texts in a row and where each
    text's begin.
    """

    def __init__(self, words: int = 5):
        self.words = words
        self._up = self._down = np.ones(0, np.uint64)

    def hashes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        counts = np.array([text.count(" ") + 1 if text else 0 for text in texts], np.int64)
        data = np.frombuffer((" ".join(filter(None, texts)) + " ").encode("utf-8", "surrogatepass"), np.uint8)
        if len(self._up) <= len(data):
            self._up, self._down = _powers(_BASE, 2 * len(data) + 1), _powers(_INVERSE, 2 * len(data) + 1)
        ends = np.flatnonzero(data == 32) if counts.sum() else np.zeros(0, np.int64)
        begins = np.r_[0, ends[:-1] + 1][:len(ends)]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[:len(data)], out=sums[1:])
        word = _mixed((sums[ends] - sums[begins]) * self._down[begins])
        shingles = np.where(counts >= self.words, counts - self.words + 1, np.minimum(counts, 1))
        offsets = np.r_[0, np.cumsum(shingles)]
        text = np.repeat(np.arange(len(texts)), shingles)
        first = np.r_[0, np.cumsum(counts)][text] + np.arange(offsets[-1]) - offsets[text]
        length = np.minimum(counts, self.words)[text]
        out = length.astype(np.uint64)
        for k in range(self.words):
            out = np.where(k < length, out * _STEP + word[np.minimum(first + k, max(len(word) - 1, 0))], out)
        return _mixed(out), offsets


def band_hashes(shingles: np.ndarray, offsets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each text and band; texts without shingles must be left out."""
    factors = np.random.default_rng(7).integers(0, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(offsets) - 1, bands), np.uint64)
    for band in range(bands):
        own = np.full(len(offsets) - 1, band + 1, np.uint64)
        for factor in factors[band * rows:(band + 1) * rows]:
            own = _mixed(own * _STEP + np.minimum.reduceat(shingles * factor, offsets[:-1]))
        out[:, band] = own
    return out.view(np.int64)
