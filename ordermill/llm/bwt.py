"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them without re-sorting their suffixes.

A BWT has one row per suffix, in sorted order, holding the symbol that precedes the suffix. Symbol 0 terminates a
string and symbol ``b + 1`` encodes byte ``b``. The first rows are the empty suffixes, in input string order.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), with blocks of
equal prefixes as in Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017). The blocks of
one pass serve as the buckets of the next, so the number of passes is logarithmic in the depth.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ordermill.llm.arrays import (
    changes,
    sizes_to_offsets,
    positions_to_rows,
    find_true_runs,
)

SYMBOL = np.uint16

_ALPHABET_SIZE = 257
_PACKED_SYMBOLS = 5


def _bucket_sort(
    buckets: np.ndarray, bucket_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort ``buckets``, and a mask of the bucket starts in that order."""
    index_bits = len(buckets).bit_length()
    if bucket_count << index_bits >= 1 << 63:
        order = np.argsort(buckets, kind="stable")
        return order, changes(buckets.take(order))
    # Sorting keys with the index packed into their low bits is several times faster than a stable argsort.
    packed = np.left_shift(buckets, index_bits, dtype=np.int64)
    packed |= np.arange(len(buckets))
    packed.sort()
    is_bucket_start = changes(packed >> index_bits)
    packed &= (1 << index_bits) - 1
    return packed, is_bucket_start


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by sorting on the first few symbols, then breaking ties with prefix doubling."""
    size, depth = len(symbols), _PACKED_SYMBOLS
    padded = np.append(symbols, np.zeros(depth, SYMBOL))
    keys = np.zeros(size, np.int64)
    in_string = np.ones(size, bool)
    for i in range(depth):
        in_string &= padded[i : i + size] != 0
        keys *= _ALPHABET_SIZE
        keys += padded[i : i + size] * in_string
    order, is_group_start = _bucket_sort(keys, _ALPHABET_SIZE**depth)
    # Equal suffixes that have reached their terminator are already in input string order, which is final.
    is_group_start |= ~in_string.take(order)
    suffixes = order
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    while True:
        ranks = np.maximum.accumulate(tied * is_group_start)
        rank[suffixes] = ranks
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        if not len(still_tied):
            return order
        tied = tied.take(still_tied)
        suffixes = suffixes.take(still_tied)
        by_key, is_group_start = _bucket_sort(
            ranks.take(still_tied) * size + rank[depth:].take(suffixes), size * size
        )
        order[tied] = suffixes = suffixes.take(by_key)
        depth *= 2


def transform(strings: Sequence[bytes]) -> np.ndarray:
    """Compute the BWT of one or more byte strings."""
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(SYMBOL) + 1
    symbols[sizes_to_offsets([len(string) + 1 for string in strings])[1:] - 1] = 0
    return symbols[_build_suffix_array(symbols) - 1]


class _PrefixRanks(NamedTuple):
    """Order-preserving ranks (``names``, below ``name_count``) of the first ``length`` symbols of each row's suffix.

    ``longer`` maps each row to the row of the suffix that starts ``length`` symbols earlier.
    """

    length: int
    names: np.ndarray
    name_count: int
    longer: np.ndarray


def _refine(
    rows: np.ndarray, blocks: np.ndarray, by: _PrefixRanks
) -> tuple[np.ndarray, np.ndarray]:
    """Run one merge pass, returning the interleave's rows and block IDs sorted by ``by.length`` more symbols."""
    extended_rows = by.longer.take(rows)
    order, is_block_start = _bucket_sort(by.names.take(extended_rows), by.name_count)
    is_block_start |= changes(blocks.take(order))
    return extended_rows.take(order), np.cumsum(is_block_start, dtype=np.int32)


def _compute_lcp(
    rows: np.ndarray, blocks: np.ndarray, depth: int, levels: Sequence[_PrefixRanks]
) -> np.ndarray:
    """Compute the longest common prefix (LCP) array: ``depth`` within a block, else the sum of matching ``levels``."""
    block_starts = np.flatnonzero(changes(blocks))[1:]
    left = rows.take(block_starts - 1)
    right = rows.take(block_starts)
    boundary_lcp = np.zeros(len(block_starts), np.int32)
    indices = np.arange(len(rows))
    shorter = np.empty_like(rows)
    for level in reversed(levels):
        matches = np.flatnonzero(level.names.take(left) == level.names.take(right))
        shorter[level.longer] = indices
        left[matches], right[matches] = shorter.take(left.take(matches)), shorter.take(
            right.take(matches)
        )
        boundary_lcp[matches] += level.length
    lcp = np.full(len(rows), depth, np.int32)
    lcp[0], lcp[block_starts] = 0, boundary_lcp
    return lcp


class ShardedBWT:
    """A collection of BWTs, with rows and strings numbered consecutively across shards."""

    def __init__(self, shards: Sequence[np.ndarray]):
        offsets = sizes_to_offsets([len(shard) for shard in shards])
        self.symbols = np.concatenate(shards)
        # Map each row to the suffix that is one symbol shorter (psi) and one symbol longer (LF mapping).
        self._shorter = np.concatenate(
            [
                np.argsort(shard, kind="stable") + offset
                for shard, offset in zip(shards, offsets)
            ]
        )
        self._longer = np.empty_like(self._shorter)
        self._longer[self._shorter] = np.arange(len(self.symbols))

    def _prefixes(self, length: int) -> _PrefixRanks:
        """Rank prefixes that are short enough to pack into a single integer."""
        first_symbols = self.symbols.take(self._shorter).astype(np.int64)
        ranks, longer = first_symbols, self._longer
        for i in range(1, length):
            ranks = first_symbols * _ALPHABET_SIZE**i + ranks.take(self._shorter)
            longer = self._longer.take(longer)
        return _PrefixRanks(length, ranks, _ALPHABET_SIZE**length, longer)

    def interleave(
        self, depth: int, stride: int = _PACKED_SYMBOLS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all rows sorted by their first ``depth`` symbols, and each row's LCP with the previous row.

        The interleave starts as the concatenated shards. Each pass stably bucket-sorts the rows by their preceding
        symbols, which sorts the extended suffixes by that many more symbols. A pass either adds ``stride`` symbols
        or doubles the sorted length, using the current blocks as bucket keys. Rows within a shard keep their
        relative order. An LCP is exactly ``depth`` if the true value is at least that, and is otherwise rounded
        down to a multiple of the stride. It may extend past the end of a string.
        """
        size = len(self.symbols)
        while _ALPHABET_SIZE**stride >= 1 << 63:
            stride -= 1
        num_strides, remainder = divmod(depth, stride)
        rows = np.arange(size)
        blocks = np.zeros(size, np.int32)
        levels = []
        if num_strides:
            current = base = self._prefixes(stride)
            rows, blocks = _refine(rows, blocks, base)
            for bit in f"{num_strides:b}"[1:]:
                levels.append(current)
                for by in (current, base) if bit == "1" else (current,):
                    rows, blocks = _refine(rows, blocks, by)
                    ranks = np.empty_like(blocks)
                    ranks[rows] = blocks
                    current = _PrefixRanks(
                        current.length + by.length,
                        ranks,
                        size + 1,
                        by.longer.take(current.longer),
                    )
                if bit == "1":
                    levels.insert(0, base)
            if remainder:
                levels.insert(0, base)
        if remainder:
            rows, blocks = _refine(rows, blocks, self._prefixes(remainder))
        return rows, _compute_lcp(rows, blocks, depth, levels)

    def locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's string index and suffix length, found by pointer jumping to the end of the string."""
        ends = self._longer[self.symbols == 0]
        target = self._shorter.copy()
        length = np.ones(len(self.symbols), np.int32)
        target[ends], length[ends] = ends, 0
        while (jump_length := length.take(target)).any():
            length += jump_length
            target = target.take(target)
        string_id_by_end = np.zeros(len(self.symbols), np.int64)
        string_id_by_end[ends] = np.arange(len(ends))
        return string_id_by_end.take(target), length

    def repeated_windows(
        self, width: int, copies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find duplicate substrings of ``width`` bytes, counting string i ``copies[i]`` times.

        Duplicates form intervals of the merged order that share ``width`` symbols. Returns the string index, first
        offset and last offset of each run of consecutive start positions.
        """
        rows, lcp = self.interleave(width)
        string_ids, length = (values.take(rows) for values in self.locate())
        interval_ids = np.cumsum(lcp < width)
        is_duplicate = (np.bincount(interval_ids, copies.take(string_ids)) > 1).take(
            interval_ids
        ) & (length >= width)

        offsets = sizes_to_offsets(np.bincount(string_ids))
        start_mask = np.zeros(len(rows), bool)
        start_mask[offsets.take(string_ids + 1) - 1 - length] = is_duplicate
        starts, ends = find_true_runs(start_mask, offsets)
        run_string_ids = positions_to_rows(starts, offsets)
        return (
            run_string_ids,
            starts - offsets[run_string_ids],
            ends - 1 - offsets[run_string_ids],
        )
