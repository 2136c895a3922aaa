"""License text detection using conditional compression.

The words around each keyword, such as "license" or "redistribution", form a candidate block. The block is compressed
once per template, using the template as a Zstandard raw dictionary, and the templates are ranked by bytes saved. The
top candidates are then aligned with the block word by word. A match is accepted if few words differ and none of the
differences changes the meaning.
"""

import re
from collections.abc import Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from trackside.llm.batches import make_batch_udf
from trackside.llm.documents import text_column
from trackside.llm.license_texts import TEMPLATES

MIN_SIMILARITY = 0.85

_KEYWORD_PATTERN = r"licen[sc]e|copyright|rights\W+reserved|permission|redistribut|public\W+domain|creative\W+commons|\bcc0?\b"
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W_]+")
# Adding or omitting one of these words indicates a different license or negates the text.
_DISTINGUISHING_WORDS = frozenset(
    "no not never only later lesser library affero nc nd sa noncommercial noderivatives sharealike".split()
)
_MAX_CANDIDATES = 8
_MIN_REDUCTION = 0.2
# Lower levels use hash tables too coarse to find the short matches that distinguish license notices.
_COMPRESSION_LEVEL = 12
_FINDINGS_SCHEMA = (
    "array<struct<license: string, start: long, end: long, reduction: double, similarity: double,"
    " missing: array<string>, added: array<string>>>"
)


class _Alignment(NamedTuple):
    matched: int
    first: int
    end: int
    missing: list[str]
    added: list[str]

    @property
    def similarity(self) -> float:
        return self.matched / (self.matched + max(len(self.missing), len(self.added)))

    @property
    def merit(self) -> int:
        return self.matched - len(self.missing) - len(self.added)


def _compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=raw_dict, write_content_size=False
    )


def _encode_for_compression(words: Sequence[str]) -> bytes:
    """Encode words as bytes, with trailing padding because the compressor does not match the last few bytes."""
    return f" {' '.join(words)} <>[]{{}}()|".encode()


class _Template:
    def __init__(self, name: str, license_text: str):
        if not re.search(_KEYWORD_PATTERN, license_text, re.IGNORECASE):
            raise ValueError(
                f"a wording of {name} holds no cue, so it could never be found"
            )
        self.name = name
        self.words = _WORD_PATTERN.findall(license_text.lower())
        encoded = _encode_for_compression(self.words)
        self._compressor = _compressor(encoded)
        self._unrelated_saving = self._saving(
            _encode_for_compression([]),
            len(_compressor().compress(_encode_for_compression([]))),
        )
        self._full_saving = self._saving(encoded, len(_compressor().compress(encoded)))

    def _saving(self, block: bytes, baseline_size: int) -> int:
        return baseline_size - len(self._compressor.compress(block))

    def reduction(self, block: bytes, baseline_size: int) -> float:
        """Return the bytes this dictionary saves on ``block``, relative to the bytes it saves on its own text."""
        net_saving = self._saving(block, baseline_size) - self._unrelated_saving
        return net_saving / max(self._full_saving - self._unrelated_saving, 1)

    def align(self, block: Sequence[str]) -> _Alignment | None:
        """Compute a word-level diff against the region of ``block`` around the longest match, if there is one."""
        anchor = SequenceMatcher(
            None, self.words, block, autojunk=False
        ).find_longest_match()
        if not anchor.size:
            return None
        margin = len(self.words) // 4 + 1
        start = max(anchor.b - anchor.a - margin, 0)
        window = block[start : anchor.b - anchor.a + len(self.words) + margin]
        matches = SequenceMatcher(
            None, self.words, window, autojunk=False
        ).get_matching_blocks()[:-1]
        template_indices = {
            i for match in matches for i in range(match.a, match.a + match.size)
        }
        block_indices = {
            start + i for match in matches for i in range(match.b, match.b + match.size)
        }
        missing = [
            word for i, word in enumerate(self.words) if i not in template_indices
        ]
        added = [
            block[i]
            for i in range(min(block_indices), max(block_indices))
            if i not in block_indices
        ]
        return _Alignment(
            len(template_indices),
            min(block_indices),
            max(block_indices) + 1,
            missing,
            added,
        )


class LicenseScanner:
    """Scans one text at a time for ``templates``, given as (name, license text) pairs."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_similarity: float = MIN_SIMILARITY,
    ):
        self._templates = [
            _Template(name, license_text) for name, license_text in templates
        ]
        self._plain = _compressor()
        self._min_similarity = min_similarity

    def scan(self, text: str) -> list[tuple]:
        """Return non-overlapping license matches, ordered by position."""
        tokens = list(_WORD_PATTERN.finditer(text))
        words = [token[0].lower() for token in tokens]
        findings, keyword_index, search_start = [], 0, 0
        for keyword in re.finditer(_KEYWORD_PATTERN, text, re.IGNORECASE):
            while tokens[keyword_index].end() <= keyword.start():
                keyword_index += 1
            if keyword_index >= search_start and (
                best_match := self._best_around(words, keyword_index, search_start)
            ):
                template, reduction, match = best_match
                span = tokens[match.first].start(), tokens[match.end - 1].end()
                findings.append(
                    (
                        template.name,
                        *span,
                        reduction,
                        match.similarity,
                        match.missing,
                        match.added,
                    )
                )
                search_start = match.end
        return findings

    def _best_around(
        self, words: list[str], keyword_index: int, search_start: int
    ) -> tuple[_Template, float, _Alignment] | None:
        """Rank templates by compression and return the highest-scoring valid match that covers the keyword."""
        block_cache, candidates, matches = {}, [], []
        for template in self._templates:
            radius = len(template.words) * 5 // 4
            bounds = (
                max(keyword_index - radius, search_start),
                keyword_index + radius + 1,
            )
            if bounds not in block_cache:
                encoded = _encode_for_compression(words[slice(*bounds)])
                block_cache[bounds] = encoded, len(self._plain.compress(encoded))
            candidates.append(
                (template.reduction(*block_cache[bounds]), template, bounds)
            )
        for reduction, template, (start, end) in sorted(
            candidates, key=lambda entry: -entry[0]
        )[:_MAX_CANDIDATES]:
            match = reduction >= _MIN_REDUCTION and template.align(words[start:end])
            if (
                match
                and match.first <= keyword_index - start < match.end
                and self._confirms(match)
            ):
                matches.append(
                    (
                        template,
                        reduction,
                        match._replace(
                            first=start + match.first, end=start + match.end
                        ),
                    )
                )
        return max(matches, key=lambda entry: entry[2].merit, default=None)

    def _confirms(self, match: _Alignment) -> bool:
        version_mismatch = any(word[0].isdigit() for word in match.missing)
        same_meaning = not version_mismatch and _DISTINGUISHING_WORDS.isdisjoint(
            [*match.missing, *match.added]
        )
        return same_meaning and match.similarity >= self._min_similarity


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add a ``findings`` column of license matches, ordered by position. Does not shuffle.

    Each finding has the ``license`` name, ``start`` and ``end`` offsets in code points, the size ``reduction`` used for
    ranking, the word-level ``similarity``, and the words ``missing`` from and ``added`` to the template.

    Null or empty text has no findings. Only ``text`` is read, so null ids and duplicate rows are allowed. An existing
    ``findings`` column is replaced. Empty input returns an empty DataFrame.
    """
    # Compressors cannot be serialized to executors. This driver-side instance only fails fast on invalid templates.
    LicenseScanner(templates, min_similarity)
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = LicenseScanner(templates, min_similarity)
        candidates = pc.if_else(
            pc.match_substring_regex(texts, _KEYWORD_PATTERN, ignore_case=True),
            texts,
            None,
        )
        return pa.array(
            [scanner.scan(text) if text else [] for text in candidates.to_pylist()],
            arrow_type,
        )

    return docs.withColumn(
        "findings", make_batch_udf(scan_batch, _FINDINGS_SCHEMA)(text_column())
    )
