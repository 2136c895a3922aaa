"""Encode text as token IDs using a ``tokenizers`` file, with per-word caching where it gives identical results."""

from array import array
from pathlib import Path

from tokenizers import Tokenizer

ID_BYTES = 4

_MAX_CACHED_WORDS = 1_000_000
# A tokenizer is whitespace-insensitive if encoding this text whole and word by word gives the same IDs.
_WHITESPACE_PROBE = " the cat's\tend.  The\r\n\nend 12 3\x0b(a)\x0cb "
# These Latin blocks have no combining marks, so each character normalises independently of its neighbours.
_LATIN_CHARS = [chr(code_point) for code_point in range(0x21, 0x250)]


class Encoder(dict):
    """Encodes text as little-endian uint32 token IDs. The instance also serves as a word-to-IDs cache.

    Normalisation and pre-tokenization dominate the library's runtime, so each letter's normalised form and the
    punctuation split from words are precomputed. Words containing only those characters go directly to the model.
    """

    def __init__(self, tokenizer_file: Path | str):
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids(_WHITESPACE_PROBE) == b"".join(
            map(self._ids, _WHITESPACE_PROBE.split())
        )
        self._spellings, self._marks = {}, set()
        # Exclude the first character of each special token, so words on the fast path cannot contain one.
        reserved_chars = {
            token.content[0].lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }
        for char in (
            char for char in _LATIN_CHARS if char.lower() not in reserved_chars
        ):
            char_pieces = self._pieces(char)
            prefixed_pieces = self._pieces(f"a{char}")
            if (
                char.isalpha()
                and len(char_pieces) == 1
                and self._pieces(f"a{char}a") == [f"a{char_pieces[0]}a"]
            ):
                self._spellings[char] = char_pieces[0]
            elif prefixed_pieces == ["a", *char_pieces]:
                self._marks.add(char)

    def encode(self, text: str) -> bytes:
        """Return the token IDs for ``text`` without adding special tokens."""
        return (
            b"".join(map(self.__getitem__, text.encode().split()))
            if self._by_word
            else self._ids(text)
        )

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        self[word] = ids = self._word_ids(word.decode())
        return ids

    def _word_ids(self, word: str) -> bytes:
        normalised_chars = list(map(self._spellings.get, word))
        if all(normalised_chars):
            return array(
                "I",
                [
                    token.id
                    for token in self._tokenizer.model.tokenize(
                        "".join(normalised_chars)
                    )
                ],
            ).tobytes()
        if len(word) > 1 and word[-1] in self._marks and all(normalised_chars[:-1]):
            return self[word[:-1].encode()] + self[word[-1].encode()]
        return self._ids(word)

    def _ids(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )
