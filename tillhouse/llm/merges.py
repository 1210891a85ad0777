"""Byte-pair encoding (BPE) merges: merge the lowest-ranked adjacent pair, leftmost first, until no merge applies."""

from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd

NO_RANK = np.iinfo(np.int32).max
# Words up to this many symbols are batched as rows of a matrix; longer words are merged individually with a heap.
MAX_MATRIX_LENGTH = 128
_REMOVED = -1


class MergeTable:
    """A ranked list of BPE merges, each a ``(left, right, result)`` tuple of token ids."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self._rank = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._results = np.array([result for _, _, result in merges], np.int32)
        self._pairs = pd.Index(list(self._rank), np.int64)
        self._ranks = np.array([*self._rank.values(), NO_RANK], np.int32)

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply the merges within each word ``symbols[offsets[i]:offsets[i + 1]]``.

        The result has the same length as ``symbols``. Each word's tokens stay in order within its original span, and
        unused positions are set to -1.
        """
        starts, lengths = offsets[:-1], np.diff(offsets)
        tokens = np.full(len(symbols), _REMOVED, np.int32)
        is_long = lengths > MAX_MATRIX_LENGTH
        for start, end in zip(starts[is_long], offsets[1:][is_long]):
            tokens[start:end] = self._merge_one(symbols[start:end].tolist())
        self._merge_many(symbols, starts[~is_long], lengths[~is_long], tokens)
        return tokens

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._ranks[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def _merge_many(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        """Merge words in batches of equal length, longest first, writing the results to ``tokens``.

        Each merge shortens a word by one symbol, which moves it into the next batch.
        """
        max_length = lengths.max(initial=0)
        word_starts = starts[:0]
        words = np.empty((0, max_length), np.int32)
        for length in range(max_length, 0, -1):
            new_starts = starts[lengths == length]
            positions = np.arange(length)
            word_starts = np.concatenate([word_starts, new_starts])
            words = np.vstack([words, symbols[new_starts[:, None] + positions]])
            ranks = self._ranks_of(words[:, :-1], words[:, 1:])
            min_ranks = ranks.min(axis=1, initial=NO_RANK)
            can_merge = min_ranks < NO_RANK
            tokens[word_starts[~can_merge, None] + positions] = words[~can_merge]
            if length > 1:
                word_starts = word_starts[can_merge]
                words = words[can_merge]
                merge_positions = ranks[can_merge].argmin(axis=1)
                words[np.arange(len(words)), merge_positions] = self._results[
                    min_ranks[can_merge]
                ]
                words = words[positions != merge_positions[:, None] + 1].reshape(
                    -1, length - 1
                )

    def _merge_one(self, word: list[int]) -> list[int]:
        """Merge a single word in O(n log n), using a linked list of symbols and a min-heap of adjacent pairs."""
        size = len(word)
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 1))

        def get_pair_rank(left: int) -> int | None:
            is_valid_pair = (
                left >= 0 and next_index[left] < size and word[left] != _REMOVED
            )
            return (
                self._rank.get(word[left] << 32 | word[next_index[left]])
                if is_valid_pair
                else None
            )

        heap = [
            (rank, left)
            for left in range(size)
            if (rank := get_pair_rank(left)) is not None
        ]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            if get_pair_rank(left) != rank:
                continue
            right = next_index[left]
            word[left], word[right] = int(self._results[rank]), _REMOVED
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for changed_index in (prev_index[left], left):
                if (rank := get_pair_rank(changed_index)) is not None:
                    heappush(heap, (rank, changed_index))
        return word
