"""NumPy helpers for ragged arrays: rows stored in one flat array, with ``offsets`` marking where each row starts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process rows in slices of about this many elements, so temporary arrays fit in the CPU cache.
SLICE_SIZE = 1 << 18

# The odd 64-bit constants of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def slices(sizes: np.ndarray, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Split texts into :func:`slices` by byte length."""
    return slices(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def positions_to_rows(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map positions in the flat array to row indices."""
    return np.searchsorted(offsets, positions, "right") - 1


def flat_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into values and offsets. Null lists are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and their offsets."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), sizes_to_offsets([len(text) for text in texts])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true flags within each row."""
    continues_run = np.zeros(len(flags) + 1, bool)
    continues_run[1:-1] = flags[1:] & flags[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(flags & ~continues_run[:-1]),
        np.flatnonzero(flags & ~continues_run[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uint64 with the SplitMix64 finalizer, a bijection with full avalanche."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return mixed ^ (mixed >> 31)


class SubstringHasher:
    """Computes the polynomial hash of any substring of a sequence in constant time."""

    def __init__(self):
        self._powers = self._inverse_powers = self._sums = np.zeros(0, np.uint64)

    def load(self, symbols: np.ndarray) -> None:
        """Precompute the prefix hashes of ``symbols``, replacing the previous sequence."""
        if len(symbols) >= len(self._powers):
            size = max(len(symbols), SLICE_SIZE) + 1
            self._powers = np.cumprod(np.full(size, GOLDEN_GAMMA, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(size, pow(GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
            )
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(self._powers[1 : len(symbols) + 1] * symbols, out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the unsigned hashes of the substrings ``[starts, ends)``. The high bits are the best mixed."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
