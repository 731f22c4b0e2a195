"""The merge queue of a SentencePiece BPE model, with the dropout of Provilkov et al., "BPE-Dropout" (2020).

A priority queue holds each pair of adjacent symbols that forms a piece. The best-ranked piece is popped first, with
ties going to the leftmost. A keyed hash of its position and piece id decides whether it is dropped; otherwise the pair
is merged and the new adjacent pairs are enqueued. An entry packs rank, position and piece id into one integer, from
the high bits to the low.

No piece crosses the boundary of a *run* of symbols, so each run has its own queue. Nearly all runs are short and are
vectorized as the columns of a matrix. Long runs use a heap. Both paths produce the same pieces.
"""

import heapq
from functools import cached_property

import numpy as np

from ordermill.llm.arrays import GOLDEN_GAMMA, mix64

PIECE_BITS = 19
NO_PIECE = (1 << PIECE_BITS) - 1
TOMBSTONE = -1

_POSITION_BITS = 24
_RANK_SHIFT = PIECE_BITS + _POSITION_BITS
_NO_MERGE = 1 << 62
_SLOT_BITS = 19
_MATRIX_HEIGHTS = (3, 5, 7, 10, 14, 20, 32, 64)
_MATRIX_COLUMNS = 1 << 13


def pair_key(left, right):
    """Pack two piece ids into one integer key. Works element-wise on arrays."""
    return left << PIECE_BITS | right


def pack_merge_entry(rank: int, piece: int) -> int:
    """Pack a merge's rank and piece id into a queue entry, leaving the position bits unset."""
    return rank << _RANK_SHIFT | piece


class BPEMerger:
    """Applies the merge ``entries`` for ``pairs`` (sorted ascending), skipping candidates at the rate ``dropout``."""

    def __init__(self, pairs: np.ndarray, entries: np.ndarray, dropout: float):
        self._pairs = pairs
        self._entries = entries
        self._skip_below = int(dropout * 2**53)
        slots = self._slots(pairs)
        self._is_shared = np.bincount(slots, minlength=1 << _SLOT_BITS) > 1
        self._at_slot = np.zeros(1 << _SLOT_BITS, np.int32)
        self._at_slot[slots] = np.arange(len(pairs))

    @staticmethod
    def _slots(pairs: np.ndarray) -> np.ndarray:
        return (
            pairs.view(np.uint64) * np.uint64(GOLDEN_GAMMA) >> 64 - _SLOT_BITS
        ).view(np.int64)

    def _look_up(self, pairs: np.ndarray) -> np.ndarray:
        slots = self._slots(pairs)
        indices = self._at_slot.take(slots).astype(np.int64)
        collisions = np.flatnonzero(self._is_shared.take(slots))
        indices[collisions] = np.searchsorted(self._pairs[:-1], pairs[collisions])
        return np.where(
            self._pairs.take(indices) == pairs, self._entries.take(indices), _NO_MERGE
        )

    @cached_property
    def _entry_of(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._entries.tolist()))

    def _is_applied(self, keys: np.ndarray, pieces: np.ndarray | int) -> np.ndarray:
        return mix64(keys + pieces) >> 11 >= self._skip_below

    def merge(
        self,
        symbols: np.ndarray,
        keys: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Merge each run of ``symbols`` in place. A piece replaces its first symbol; the rest become ``TOMBSTONE``.

        ``keys`` holds the hash key for each position. Keys within one text differ above their lowest ``PIECE_BITS``.
        """
        for prev_height, height in zip((1, *_MATRIX_HEIGHTS), _MATRIX_HEIGHTS):
            runs = np.flatnonzero((sizes > prev_height) & (sizes <= height))
            for offset in range(0, len(runs), _MATRIX_COLUMNS):
                batch = runs[offset : offset + _MATRIX_COLUMNS]
                self._merge_side_by_side(symbols, keys, starts[batch], sizes[batch])
        for run in np.flatnonzero(sizes > _MATRIX_HEIGHTS[-1]):
            span = slice(starts[run], starts[run] + sizes[run])
            symbols[span] = self._merge_alone(symbols[span].tolist(), keys[span])

    def _merge_side_by_side(
        self,
        symbols: np.ndarray,
        keys: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Merge runs as columns padded at both ends with ``NO_PIECE``. Each step pops every column's best entry."""
        n_cols = len(starts)
        rows = np.arange(-1, sizes.max() + 1)[:, None]
        filled = np.flatnonzero((rows >= 0) & (rows < sizes))
        source_idx = (starts + rows).ravel()
        cells = np.full(len(source_idx), NO_PIECE)
        cells[filled] = symbols.take(source_idx.take(filled))
        prev_idx = np.arange(-n_cols, len(cells) - n_cols)
        next_idx = np.arange(n_cols, len(cells) + n_cols)
        queue = np.full(len(cells), _NO_MERGE)

        def enqueue(left: np.ndarray, right: np.ndarray) -> None:
            queue[left] = (
                self._look_up(pair_key(cells.take(left), cells.take(right)))
                | left << PIECE_BITS
            )

        enqueue(filled[n_cols:] - n_cols, filled[n_cols:])
        while len(
            best := (col_min := queue.reshape(-1, n_cols).min(axis=0))[
                col_min < _NO_MERGE
            ]
        ):
            left, piece = (
                best >> PIECE_BITS & (1 << _POSITION_BITS) - 1,
                best & NO_PIECE,
            )
            queue[left] = _NO_MERGE
            applied = self._is_applied(keys.take(source_idx.take(left)), piece)
            left = left[applied]
            right = next_idx.take(left)
            cells[left], cells[right], queue[right] = (
                piece[applied],
                TOMBSTONE,
                _NO_MERGE,
            )
            next_idx[left] = successor = next_idx.take(right)
            prev_idx[successor] = left
            enqueue(
                np.concatenate([prev_idx.take(left), left]),
                np.concatenate([left, successor]),
            )
        symbols[source_idx.take(filled)] = cells.take(filled)

    def _merge_alone(self, run: list[int], keys: np.ndarray) -> list[int]:
        cells, queue = [*run, NO_PIECE], []
        prev_idx = list(range(-1, len(run)))
        next_idx = list(range(1, len(run) + 2))

        def enqueue(left: int, right: int) -> None:
            pair = pair_key(cells[left], cells[right])
            if (entry := self._entry_of.get(pair)) is not None:
                heapq.heappush(
                    queue, (entry >> _RANK_SHIFT, left, entry & NO_PIECE, pair)
                )

        for position in range(len(run) - 1):
            enqueue(position, position + 1)
        while queue:
            _, left, piece, pair = heapq.heappop(queue)
            right = next_idx[left]
            if (
                pair_key(cells[left], cells[right]) == pair
                and self._is_applied(keys[left : left + 1], piece)[0]
            ):
                cells[left], cells[right] = piece, TOMBSTONE
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                enqueue(prev_idx[left], left)
                enqueue(left, next_idx[left])
        return cells[:-1]
