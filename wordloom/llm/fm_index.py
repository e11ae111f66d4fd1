"""A compressed full-text index over word IDs (Ferragina and Manzini, 2000), with vectorized search over many texts."""

import numpy as np

from wordloom.llm.arrays import run_offsets

SEPARATOR = 0


class WaveletTree:
    """A sequence stored level by level, with one bit vector per symbol bit (Claude and Navarro, 2012).

    Each block packs 32 bits of a level with the count of preceding ones, so a rank query takes one read per level.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = (symbols >> level & 1).astype(bool)
            bits = np.packbits(
                np.pad(is_set, (0, 32 - len(is_set) % 32)), bitorder="little"
            ).view("<u4")
            counts = np.bitwise_count(bits).astype(np.int64)
            self.levels.append(
                ((np.cumsum(counts) - counts) << 32 | bits, len(is_set) - counts.sum())
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the elements smaller than each symbol, plus the equal elements before the given position."""
        for level, (blocks, n_zeros) in enumerate(self.levels):
            block = blocks.take(positions >> 5)
            n_ones = (block >> 32) + np.bitwise_count(
                block & ((1 << (positions & 31)) - 1)
            )
            positions = positions - n_ones
            positions += (symbols >> level & 1) * (n_zeros + n_ones - positions)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of a text in a wavelet tree, for matches of up to ``depth`` symbols.

    The text consists of positive symbols, with ``SEPARATOR`` after each passage. Rows are text positions
    sorted by the ``depth`` symbols starting there. Neither the text nor the suffix array is stored: only
    the transform, the longest common prefix (LCP) length of each row with the previous one, and the first
    position of every sequence of ``depth`` symbols that occurs more than once.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.size = len(text)
        self.depth = depth
        self._largest = text.max()
        suffix_array, lcp = _sort_rotations(text, depth)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._shared = _MinSegmentTree(
            np.append(lcp, 0).astype(np.min_scalar_type(depth))
        )
        group_starts = np.flatnonzero(lcp < depth)
        is_repeated = np.diff(group_starts, append=self.size) > 1
        self._sampled_rows = group_starts[is_repeated].astype(np.int32)
        self._first_places = np.minimum.reduceat(suffix_array, group_starts)[
            is_repeated
        ].astype(np.int32)

    def matching_statistics(
        self, text: np.ndarray, occurrences: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and first row of the longest match starting at each position of ``text``.

        A match must appear at least ``occurrences`` times; use 2 to exclude self-matches of indexed text.
        Backward search runs on all passages in lockstep. Each step extends a match by the preceding symbol
        if possible, and otherwise truncates it on the right until it has more occurrences.
        """
        lengths = np.zeros(len(text), np.int32)
        first_rows = np.zeros(len(text), np.int32)
        position = np.flatnonzero(text == SEPARATOR) - 1
        length = np.zeros(len(position), np.int64)
        row_ranges = np.stack([length, length + self.size])
        while (active := text[position] != SEPARATOR).any():
            position = position[active]
            length = length[active]
            row_ranges = row_ranges.compress(active, axis=1)
            symbol = text[position]
            extended = self._transform.sorted_rank(symbol, row_ranges)
            matched = (extended[1] - extended[0] >= occurrences) & (
                symbol <= self._largest
            )
            row_ranges = np.where(matched, extended, row_ranges)
            length += matched
            lengths[position], first_rows[position] = length, row_ranges[0]
            position -= matched | (length == 0)

            next_length = np.where(
                matched,
                np.minimum(length, self.depth - 1),
                self._shared.at(row_ranges).max(axis=0),
            )
            to_widen = np.flatnonzero((next_length < length) & (next_length > 0))
            for side, step in enumerate((-1, 1)):
                row_ranges[side, to_widen] = self._shared.nearest_below(
                    row_ranges[side, to_widen], next_length[to_widen], step
                )
            row_ranges[:, next_length == 0] = [[0], [self.size]]
            length = next_length
        return lengths, first_rows

    def first_place(self, rows: np.ndarray) -> np.ndarray:
        """Return the first position in the indexed text of each repeated full-depth match, given its first row."""
        return self._first_places[np.searchsorted(self._sampled_rows, rows)]


class _MinSegmentTree:
    """A range-minimum segment tree over small integers. The first and last values must be zero."""

    def __init__(self, values: np.ndarray):
        self._leaves = 1 << (len(values) - 1).bit_length()
        self._nodes = np.pad(values, (self._leaves, self._leaves - len(values)))
        width = self._leaves
        while width := width // 2:
            children = self._nodes[2 * width : 4 * width]
            self._nodes[width : 2 * width] = np.minimum(children[::2], children[1::2])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._nodes[positions + self._leaves]

    def nearest_below(
        self, positions: np.ndarray, thresholds: np.ndarray, step: int
    ) -> np.ndarray:
        """Locate the first value below the threshold, searching from each position (inclusive) in direction ``step``."""
        nodes = positions + self._leaves
        near_side = int(step < 0)
        ascending = np.arange(len(nodes))
        while len(
            ascending := ascending[
                self._nodes[nodes[ascending]] >= thresholds[ascending]
            ]
        ):
            neighbour = nodes[ascending] + step
            nodes[ascending] = neighbour >> (neighbour & 1 == near_side)
        descending = np.arange(len(nodes))
        while len(descending := descending[nodes[descending] < self._leaves]):
            child = 2 * nodes[descending] + near_side
            nodes[descending] = child + step * (
                self._nodes[child] >= thresholds[descending]
            )
        return nodes - self._leaves


def _sort_rotations(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort rotations by at least ``depth`` symbols using prefix doubling; return the suffix and capped LCP arrays."""
    width, ranks = 1, {1: text.astype(np.int32)}
    while True:
        keys = ranks[width].astype(np.int64) << 32 | np.roll(ranks[width], -width)
        suffix_array = np.argsort(keys)
        width *= 2
        if width > depth:
            break
        group_offsets = run_offsets(keys[suffix_array])
        ranks[width] = np.empty(len(text), np.int32)
        ranks[width][suffix_array] = np.repeat(
            np.arange(len(group_offsets) - 1), np.diff(group_offsets)
        )
    lcp = np.zeros(len(text) - 1, np.int64)
    for width, rank in reversed(ranks.items()):
        lcp += width * (
            rank.take(suffix_array[1:] + lcp, mode="wrap")
            == rank.take(suffix_array[:-1] + lcp, mode="wrap")
        )
    return suffix_array, np.append(0, np.minimum(lcp, depth))
