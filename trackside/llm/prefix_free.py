"""Prefix-free parsing (Boucher et al. 2019) and suffix array construction from the parse.

A trigger is a substring whose minimum rolling hash falls at its first or last position. This depends only on its bytes,
so identical texts get identical triggers. It also bounds the gap between triggers (Edgar 2021), even in periodic text.

A phrase extends from one trigger to the end of the next, so every corpus suffix is a phrase suffix followed by a suffix
of the parse. No phrase suffix is a prefix of another, so corpus suffixes can be sorted by the rank of the phrase suffix
in the dictionary, and then by the rank of the parse suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from trackside.llm.batches import get_bytes_and_offsets

_MAX_HASH_SPAN = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SIGNED_OFFSET = 2**63


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser that spaces triggers so that every window of ``min_length`` bytes contains a complete trigger."""

    min_length: int

    def __post_init__(self):
        if self.min_length < 3:
            raise ValueError("repeats must be at least 3 bytes long")

    @property
    def hash_span(self) -> int:
        return min(_MAX_HASH_SPAN, self.min_length // 3)

    @property
    def max_gap(self) -> int:
        return (self.min_length - self.hash_span) // 2

    @property
    def trigger_length(self) -> int:
        return self.max_gap + self.hash_span

    def triggers(self, text: bytes) -> np.ndarray:
        """Return the start offset of each trigger. ``text`` must be at least ``min_length`` bytes long."""
        data = np.frombuffer(text, np.uint8)
        hashes = np.ones(len(data) - self.hash_span + 1, np.uint32)
        for shift in range(self.hash_span):
            hashes += data[shift : shift + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        rolling_min, width = hashes, 1
        while width <= self.max_gap:
            shift = min(width, self.max_gap + 1 - width)
            rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
            width = width + shift
        return np.flatnonzero(
            (rolling_min == hashes[: len(rolling_min)])
            | (rolling_min == hashes[self.max_gap :])
        )

    def parse(self, text: bytes) -> Iterator[tuple[int, int, int, int, list[int]]]:
        """Yield the phrases of a text as ``(trigger, context, lead, windows, starts)`` tuples.

        Each window of ``min_length`` bytes is assigned to the phrase that ends with the window's first trigger.
        ``trigger`` is the hash of that trigger, and ``context`` is the hash of the bytes covered by the phrase's
        ``windows``. The first window starts ``lead`` bytes before the trigger. A context that repeats within the text
        is yielded once, with all of its offsets in ``starts``.
        """
        if len(text) < self.min_length:
            return
        phrases = {}
        first_start = 0
        max_start = len(text) - self.min_length
        trigger_length = self.trigger_length
        for trigger_start in self.triggers(text).tolist():
            last_start = min(trigger_start, max_start)
            context_hash = (
                xxh3_64_intdigest(text[first_start : last_start + self.min_length])
                - _SIGNED_OFFSET
            )
            if context_hash in phrases:
                phrases[context_hash][-1].append(first_start)
            else:
                trigger_hash = (
                    xxh3_64_intdigest(
                        text[trigger_start : trigger_start + trigger_length]
                    )
                    - _SIGNED_OFFSET
                )
                phrases[context_hash] = (
                    trigger_hash,
                    context_hash,
                    trigger_start - first_start,
                    last_start - first_start + 1,
                    [first_start],
                )
            if last_start == max_start:
                break
            first_start = trigger_start + 1
        yield from phrases.values()


def _to_padded_matrix(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return binary values as the rows of a zero-padded byte matrix, along with their lengths."""
    data, offsets = get_bytes_and_offsets(values)
    matrix = np.zeros((len(values), width), np.uint8)
    lengths = np.diff(offsets)
    matrix[np.arange(width) < lengths[:, None]] = data
    return matrix, lengths


def _compute_lcp_array(tails: pa.Array, max_depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each sorted tail and its predecessor."""
    matrix, lengths = _to_padded_matrix(tails, max_depth + 1)
    mismatches = matrix[1:] != matrix[:-1]
    mismatches[:, max_depth] = True
    return np.append(
        0, np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    )


def _dictionary_ranks(
    heads: pa.Array, trigger_ranks: np.ndarray, max_gap: int
) -> Iterator[np.ndarray]:
    """Yield each row's rank for the phrase suffix starting 0, 1, 2, ... bytes before the closing trigger.

    Each distinct phrase is ranked once per lead, by the prepended byte and then by its rank at the previous lead.
    """
    head_ids = heads.dictionary_encode().indices.to_numpy()
    _, first_rows, phrase_ids = np.unique(
        trigger_ranks << 32 | head_ids, return_index=True, return_inverse=True
    )
    reversed_heads, lengths = _to_padded_matrix(
        pc.binary_reverse(heads.take(first_rows)), max_gap
    )
    ranks = trigger_ranks[first_rows]
    for lead in range(lengths.max() + 1):
        yield ranks[phrase_ids]
        active_ids = np.flatnonzero(lengths > lead)
        sort_keys = (
            reversed_heads[active_ids, lead].astype(np.int64) << 32 | ranks[active_ids]
        )
        ranks[active_ids] = np.unique(sort_keys, return_inverse=True)[1]


def build_suffix_array(
    heads: pa.Array, tails: pa.Array, parser: PrefixFreeParser
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array of the phrases' windows, one slice per lead of 0, 1, 2, ... bytes before the trigger.

    Each row is a phrase's context, split into a head and a tail at its closing trigger. Rows must be sorted by tail,
    which gives the suffix array of the parse to a depth of ``min_length``. Each slice contains row indices in corpus
    suffix order and a mask of the adjacent pairs whose windows are identical. Identical windows have the same lead, so
    slices do not need to be merged.
    """
    lcp = _compute_lcp_array(tails, parser.min_length)
    max_leads = pc.binary_length(heads).to_numpy()
    min_leads = parser.min_length - pc.binary_length(tails).to_numpy()
    trigger_ranks = np.cumsum(lcp < parser.trigger_length)
    for lead, ranks in enumerate(
        _dictionary_ranks(heads, trigger_ranks, parser.max_gap)
    ):
        rows = np.flatnonzero((min_leads <= lead) & (lead <= max_leads))
        rows = rows[np.argsort(ranks[rows], kind="stable")]
        tail_ranks = np.cumsum(lcp < parser.min_length - lead)
        yield rows, (np.diff(ranks[rows]) == 0) & (np.diff(tail_ranks[rows]) == 0)
