"""Greedy string tiling with running Karp-Rabin matching (Wise 1993), on two sequences of words."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)
_FIRST_SEARCH_LENGTH = 32

Tile = tuple[int, int, int]


def word_hashes(words: Sequence[str]) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash, modulo 2 ** 64, of every sliding window of ``width`` words."""
    num_windows = max(len(hashes) - width + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), _BASE, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * np.full(
        num_windows, _INVERSE_BASE, np.uint64
    ).cumprod()


class _MarkedSequence:
    """A word sequence with a mask marking the words already covered by a tile."""

    def __init__(self, words: Sequence[str]):
        self.words = words
        self.hashes = word_hashes(words)
        self.marked = np.zeros(len(words), bool)

    def free_windows(self, width: int) -> Iterator[tuple[int, int]]:
        """Return the start index and hash of each window that contains no marked words."""
        marked_counts = np.append(0, np.cumsum(self.marked))
        starts = np.flatnonzero(marked_counts[width:] == marked_counts[:-width])
        return zip(
            starts.tolist(),
            window_hashes(self.hashes, width)[starts].tolist(),
            strict=True,
        )


def _find_maximal_matches(
    pattern: _MarkedSequence, text: _MarkedSequence, width: int
) -> Iterator[Tile]:
    """Yield maximal matches of at least ``width`` unmarked words, comparing words to rule out hash collisions."""

    def is_unmarked_match(i: int, j: int) -> bool:
        in_bounds = 0 <= i < len(pattern.words) and 0 <= j < len(text.words)
        return (
            in_bounds
            and pattern.words[i] == text.words[j]
            and not pattern.marked[i] | text.marked[j]
        )

    starts_by_hash = defaultdict(list)
    for pattern_start, window_hash in pattern.free_windows(width):
        starts_by_hash[window_hash].append(pattern_start)
    for text_start, window_hash in text.free_windows(width):
        for pattern_start in starts_by_hash.get(window_hash, ()):
            if not is_unmarked_match(pattern_start - 1, text_start - 1):
                length = 0
                while is_unmarked_match(pattern_start + length, text_start + length):
                    length += 1
                if length >= width:
                    yield pattern_start, text_start, length


def greedy_tiles(
    pattern_words: Sequence[str], text_words: Sequence[str], min_match: int
) -> list[Tile]:
    """Return non-overlapping ``(pattern start, text start, length)`` tiles, chosen longest first, then leftmost."""
    pattern = _MarkedSequence(pattern_words)
    text = _MarkedSequence(text_words)
    tiles = []
    width = max(_FIRST_SEARCH_LENGTH, min_match)
    while True:
        heap = sorted(
            (-length, i, j)
            for i, j, length in _find_maximal_matches(pattern, text, width)
        )
        while heap:
            neg_length, start, text_start = heapq.heappop(heap)
            pattern_span = slice(start, start - neg_length)
            text_span = slice(text_start, text_start - neg_length)
            unmarked = ~(pattern.marked[pattern_span] | text.marked[text_span])
            if unmarked.all():
                pattern.marked[pattern_span] = text.marked[text_span] = True
                tiles.append((start, text_start, -neg_length))
                continue
            for low, high in (
                np.flatnonzero(np.diff(unmarked, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if high - low >= width:
                    heapq.heappush(heap, (low - high, start + low, text_start + low))
        if width == min_match:
            return tiles
        width = max(width // 2, min_match)
