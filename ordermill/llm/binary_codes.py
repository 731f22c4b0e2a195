"""Learned binary codes for vectors, and an index that finds every code within a Hamming radius.

The codes follow Gong and Lazebnik, "Iterative Quantization" (2011). The index follows Norouzi, Punjani
and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from typing import NamedTuple

import numpy as np

from ordermill.llm.arrays import sizes_to_offsets, ranges

MAX_BITS = 64


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class BinaryEncoder(NamedTuple):
    """Encodes non-zero vectors as sign bits after normalising, centring and projecting them."""

    centre: np.ndarray
    projection: np.ndarray

    @property
    def bits(self) -> int:
        return self.projection.shape[1]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        signs = (_l2_normalise(vectors) - self.centre) @ self.projection > 0
        return signs.astype(np.uint64) @ (
            np.uint64(1) << np.arange(self.bits, dtype=np.uint64)
        )


def fit_binary_encoder(
    sample: np.ndarray, seed: int, iterations: int = 30
) -> BinaryEncoder:
    """Fit an ITQ encoder: run PCA on the sample, then learn a rotation that minimises quantization error."""
    unit_vectors = _l2_normalise(sample)
    centre = unit_vectors.mean(axis=0)
    centred = unit_vectors - centre
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -MAX_BITS:]
    projected = centred @ components
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(components.shape[1],) * 2)
    ).Q
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vt
    return BinaryEncoder(centre, components @ rotation)


class _SubstringIndex:
    """Buckets codes by the value of ``width`` contiguous bits."""

    def __init__(self, codes: np.ndarray, shift: int, width: int):
        self._shift, self._mask = shift, (1 << width) - 1
        bucket_ids = (codes >> shift & self._mask).astype(np.int64)
        self._members = np.argsort(bucket_ids)
        self._sizes = np.bincount(bucket_ids, minlength=1 << width)
        self._starts = sizes_to_offsets(self._sizes)
        popcounts = np.bitwise_count(np.arange(1 << width))
        self._flips = [
            np.flatnonzero(popcounts <= radius) for radius in range(width + 1)
        ]

    def probe(self, code: int, radius: int) -> np.ndarray:
        buckets = self._flips[min(radius, len(self._flips) - 1)] ^ (
            code >> self._shift & self._mask
        )
        return self._members.take(
            ranges(self._starts.take(buckets), self._sizes.take(buckets))
        )


class MultiIndex:
    """Indexes codes by substrings of about ``log2(len(codes))`` bits, so each bucket holds about one code."""

    def __init__(self, codes: np.ndarray, num_bits: int):
        parts = np.array_split(
            np.arange(num_bits), -(-num_bits // max(len(codes).bit_length(), 4))
        )
        self._codes = codes
        self._substrings = [
            _SubstringIndex(codes, int(part[0]), len(part)) for part in parts
        ]

    def within(self, code: int, radius: int) -> np.ndarray:
        """Return the indices of all codes within Hamming distance ``radius``, in ascending order.

        The substring radii, each plus one, sum to ``radius + 1``, so a code outside all of them exceeds ``radius``.
        """
        is_candidate = np.zeros(len(self._codes), bool)
        for i, substring_index in enumerate(self._substrings[: radius + 1]):
            is_candidate[
                substring_index.probe(code, (radius - i) // len(self._substrings))
            ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[
            np.bitwise_count(self._codes.take(candidates) ^ np.uint64(code)) <= radius
        ]
