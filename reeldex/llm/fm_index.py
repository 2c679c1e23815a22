"""FM-index (Ferragina and Manzini, 2000) over one shard of passages, with vectorised batch queries."""

import numpy as np

from reeldex.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

_LEAF = -1
_POSITION_SENTINEL = np.iinfo(np.int64).max


class WaveletTree:
    """Wavelet tree for rank queries over a sequence that contains each of the symbols 0, 1, ...

    Each node splits its symbol range by total frequency rather than at the midpoint. Frequent symbols
    get short paths, and the total bitmap size is close to the entropy of the sequence.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = cum_counts = lengths_to_offsets(np.bincount(sequence))
        bitmaps, sizes, pivots, children = [], [], [], []
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        while len(low):
            pivot = np.searchsorted(
                cum_counts, (cum_counts[low] + cum_counts[high]) // 2
            ).clip(low + 1, high - 1)
            pivots.append(pivot)
            sizes.append(cum_counts[high] - cum_counts[low])
            bitmaps.append(goes_right := sequence >= np.repeat(pivot, sizes[-1]))
            # The next level stores all left children, then all right children, excluding leaves.
            sequence = np.concatenate(
                (sequence.compress(~goes_right), sequence.compress(goes_right))
            )
            low = np.concatenate((low, pivot))
            high = np.concatenate((pivot, high))
            is_internal = high - low > 1
            node_ids = sum(map(len, pivots)) + np.cumsum(is_internal) - 1
            children.append(
                np.where(is_internal, node_ids, _LEAF).reshape(2, -1).T.ravel()
            )
            sequence = sequence[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low, high = low[is_internal], high[is_internal]

        packed = np.packbits(np.concatenate(bitmaps), bitorder="little")
        self.bits = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before_word = lengths_to_offsets(np.bitwise_count(self.bits))
        self._pivots = np.concatenate(pivots)
        self._children = np.concatenate(children)
        self._starts = lengths_to_offsets(np.concatenate(sizes))
        self._ones_before_node = self._ones_before(self._starts)

    def rank(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[j]`` before position ``bounds[i, j]``."""
        ranks = np.empty_like(bounds)
        query_ids = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(query_ids):
            goes_right = symbols >= self._pivots[nodes]
            ones = (
                self._ones_before(self._starts[nodes] + bounds)
                - self._ones_before_node[nodes]
            )
            zeros = bounds - ones
            bounds = zeros + goes_right * (ones - zeros)
            nodes = self._children[2 * nodes + goes_right]
            if len(done := np.flatnonzero(nodes == _LEAF)):
                ranks[:, query_ids[done]] = bounds.take(done, axis=1)
                active = np.flatnonzero(nodes != _LEAF)
                query_ids = query_ids[active]
                nodes = nodes[active]
                symbols = symbols[active]
                bounds = bounds.take(active, axis=1)
        return ranks

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        mask = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self._ones_before_word[word_indices] + np.bitwise_count(
            self.bits[word_indices] & mask
        )


class FMIndex:
    """Index over passages of symbols that tracks each symbol's global position in the corpus.

    Passages are passed as one concatenated array along with their ``lengths``. Symbols must be
    consecutive integers starting at 0, and queries may only use indexed symbols.
    """

    def __init__(self, symbols: np.ndarray, positions: np.ndarray, lengths: np.ndarray):
        ends = np.cumsum(lengths)
        text = np.insert(symbols.astype(np.int64) + 1, ends, 0)
        suffix_array = _build_suffix_array(text)
        self._rows = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        # Segment tree for range-minimum queries over the corpus positions of the sorted suffixes.
        self._minima = [np.insert(positions, ends, _POSITION_SENTINEL)[suffix_array]]
        while len(level := self._minima[-1]) > 1:
            self._minima.append(np.minimum(level[:-1:2], level[1::2]))

    def first_places(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the earliest corpus position at which each query passage occurs in full."""
        # Sort by descending length so that the active queries always form a prefix.
        order = np.argsort(-lengths)
        ends = (np.cumsum(lengths) - 1)[order]
        intervals = self._all_rows(len(order))
        for step in range(lengths.max()):
            active = slice(np.count_nonzero(lengths > step))
            intervals[:, active] = self._prepend(
                symbols[ends[active] - step], intervals[:, active]
            )
        return self._earliest(*intervals)[np.argsort(order)]

    def matching_statistics(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        min_length: int,
    ) -> np.ndarray:
        """Return the length of the longest match ending at each symbol of the query passages.

        A match is a substring of the passage that occurs in the index at an earlier corpus position.
        Lengths below ``min_length`` are reported as 0.
        """
        starts = lengths_to_offsets(lengths)[:-1]
        query_counts = np.maximum(lengths - min_length + 1, 0)
        ends = concat_ranges(starts + min_length - 1, query_counts)
        match_lengths = np.zeros(len(symbols), np.int64)
        match_lengths[ends] = self._search_backward(
            symbols, positions, ends, starts[parent_indices(query_counts)]
        )
        return match_lengths * (match_lengths >= min_length)

    def _search_backward(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        ends: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Count the matching symbols backward from each index in ``ends``, no further than ``starts``."""
        match_lengths = np.zeros(len(ends), np.int64)
        query_ids = np.arange(len(ends))
        intervals = self._all_rows(len(ends))
        while len(query_ids):
            cursors = ends[query_ids] - match_lengths[query_ids]
            intervals = self._prepend(symbols[cursors], intervals)
            found = self._earliest(*intervals) < positions[cursors]
            match_lengths[query_ids] += found
            active = np.flatnonzero(found & (cursors > starts[query_ids]))
            query_ids = query_ids[active]
            intervals = intervals.take(active, axis=1)
        return match_lengths

    def _all_rows(self, n_queries: int) -> np.ndarray:
        return np.repeat([[0], [self._rows]], n_queries, axis=1)

    def _prepend(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Run one backward search step: update each pattern's suffix array interval for a prepended symbol."""
        shifted = symbols + np.int64(1)
        return self._transform.smaller[shifted] + self._transform.rank(
            shifted, intervals
        )

    def _earliest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum corpus position in each suffix array interval ``[low, high)``."""
        earliest = np.full(len(low), _POSITION_SENTINEL)
        query_ids = np.arange(len(low))
        for level in self._minima:
            if not len(active := np.flatnonzero(low < high)):
                break
            query_ids = query_ids[active]
            low = low[active]
            high = high[active]
            earliest[query_ids] = np.minimum(
                earliest[query_ids], np.minimum(level[low], level[high - 1])
            )
            low, high = (low + 1) >> 1, high >> 1
        return earliest


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each 0 terminates a passage and sorts before later 0s."""
    terminator_counts = np.cumsum(text == 0)
    ranks = np.where(text == 0, terminator_counts, text + terminator_counts[-1])
    prefix_length = 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if ranks[order[-1]] == len(text):
            return order
        prefix_length *= 2
