"""Vectorized token counting for byte-level BPE tokenizers.

Each batch of texts is split into pre-tokens, which are deduplicated and stored as one ragged array of symbols. In each
iteration, every pre-token merges all occurrences of its lowest-ranked pair. Once no merge applies, the length of a
pre-token is its token count.
"""

import json
import sys
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from trackside.llm.batches import make_batch_udf, get_bytes_and_offsets
from trackside.llm.documents import text_column

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
# Suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SURROGATES = range(0xD800, 0xE000)
_NO_MERGE = np.iinfo(np.int32).max


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _character_classes() -> np.ndarray:
    """Classify every code point using ``tokenizers``, since its Unicode version may differ from Python's."""
    all_chars = (
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        classes[
            _code_points(
                normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
                    all_chars
                )
            )
        ] = char_class
    return classes


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its own character if that is in the alphabet, otherwise to the next unused one from U+0100."""
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    replacements = iter(
        sorted(character for character in alphabet if ord(character) > 0xFF)
    )
    return [
        chr(byte) if chr(byte) in alphabet else next(replacements)
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        config["normalizer"]
        or (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("ByteLevel", False, True)
        or model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers with the standard split pattern can be counted"
        )


@dataclass(frozen=True)
class TokenCounter:
    """A token counter that stores a tokenizer's merge rules as lookup arrays."""

    classes: np.ndarray
    byte_symbols: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_symbols: np.ndarray
    special_pattern: str

    @classmethod
    def load(cls, path: Path | str) -> "TokenCounter":
        """Build a counter from a ``tokenizers`` JSON file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        return cls(
            classes=_character_classes(),
            byte_symbols=np.array(
                [vocab[character] for character in _bytes_to_unicode()], np.int32
            ),
            sorted_pairs=np.append(np.sort(pairs), np.iinfo(np.int64).max),
            pair_ranks=np.append(np.argsort(pairs), _NO_MERGE).astype(np.int32),
            merged_symbols=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            special_pattern="|".join(rf"\Q{token}\E" for token in special_tokens),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. A special token counts as one and acts as a token boundary."""
        if not self.special_pattern:
            return self._count_ordinary(texts)
        parts = pc.split_pattern_regex(texts, self.special_pattern)
        return (
            np.add.reduceat(
                self._count_ordinary(parts.flatten()) + 1, parts.offsets.to_numpy()[:-1]
            )
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, text_offsets = get_bytes_and_offsets(texts)
        pre_token_offsets = np.append(
            self._pre_token_starts(data, text_offsets), len(data)
        )
        buffers = [None, pa.py_buffer(pre_token_offsets), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(pre_token_offsets) - 1, buffers
        ).dictionary_encode()
        counts = self._surviving_symbols(*get_bytes_and_offsets(pre_tokens.dictionary))[
            pre_tokens.indices.to_numpy()
        ]
        return np.diff(
            np.append(0, np.cumsum(counts))[
                np.searchsorted(pre_token_offsets, text_offsets)
            ]
        )

    def _pre_token_starts(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the byte offset of each standard split pattern match in the texts starting at ``text_offsets``."""
        is_lead_byte = (data & 0xC0) != 0x80
        code_points = _code_points(data.tobytes().decode())
        char_classes = self.classes[code_points]
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[
            text_offsets - np.searchsorted(np.flatnonzero(~is_lead_byte), text_offsets)
        ] = True

        # A run of one character class includes its leading space, so split off the last whitespace character before it.
        is_start = is_text_start.copy()
        is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_start[:-2] |= (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_text_start[1:-1]
        )

        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        is_lead_byte[is_lead_byte] = is_start[:-1]
        return np.flatnonzero(is_lead_byte)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.sorted_pairs, pairs)
        return np.where(
            self.sorted_pairs[indices] == pairs, self.pair_ranks[indices], _NO_MERGE
        )

    def _surviving_symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the symbols remaining in each pre-token after applying all BPE merges."""
        symbols = self.byte_symbols[data]
        lengths = np.diff(offsets)
        counts = lengths.copy()
        active = np.arange(len(lengths))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active):
            starts = np.cumsum(lengths) - lengths
            ranks[starts - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != _NO_MERGE
            counts[active] = lengths

            keep_mask = np.repeat(can_merge, lengths)
            merge_idx = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_idx] = self.merged_symbols[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1

            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[can_merge]
            active = active[can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            stale_idx = np.flatnonzero(ranks[:-1] < 0)
            ranks[stale_idx] = self._ranks(symbols[stale_idx], symbols[stale_idx + 1])
        return counts


def _drop_overlapping_merges(indices: np.ndarray) -> np.ndarray:
    """Keep every other index in each consecutive run, so that ``aaa`` merges only its first two symbols."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    )
    return indices[(indices - run_starts) % 2 == 0]


def count_tokens(docs: DataFrame, tokenizer_file: Path | str) -> DataFrame:
    """Add ``n_tokens``, the token count of each document's text without truncation or inserted special tokens.

    Requires no shuffle, and the tokenizer file is only needed on the driver. Null or empty text has zero tokens. Only
    ``text`` is read, so null IDs and duplicate rows are allowed. An existing ``n_tokens`` column is overwritten, and
    empty input produces empty output.
    """
    counter = TokenCounter.load(tokenizer_file)
    count_udf = make_batch_udf(
        lambda texts: pa.array(counter.count(texts), pa.int64()), "long"
    )
    return docs.withColumn("n_tokens", count_udf(text_column()))
