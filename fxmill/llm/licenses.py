"""License notice detection using conditional compression.

Cue words mark candidate blocks. Each block is compressed with every template as a raw Zstandard dictionary, and
compresses best with the template it contains. Compression cannot distinguish version 2 from version 3, so candidate
templates are verified, best first, with a word-level diff. No shuffle is needed.

Words are compressed as eight-byte hashes. On raw text, the saving from a three-word notice would be masked by the
few bytes of noise that entropy coding introduces on the surrounding text.

SPDX tags bypass template matching: they are parsed as expressions, and every identifier is taken literally.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.llm.batches import split_arrays
from fxmill.llm.frames import sanitized_text, with_struct_fields
from fxmill.llm.license_templates import (
    CATEGORIES,
    UNKNOWN,
    LicenseTemplate,
    standard_templates,
)
from fxmill.llm.tables import read_table

# Every template must contain one of these cues.
CUE_PATTERN = (
    r"licen[sc]e|copyright|rights\W+reserved|public\W+domain|(?:released|distributed|published|available)\W+under"
    r"|creative\W+commons|cc\W+by"
)
# Minimum saving as a fraction of the template's own compressed size, and maximum fraction of its words that may differ.
MIN_SAVING = 0.2
MAX_DIFFERENCE = 0.1

# Synonyms to normalize, stop words to ignore, and words that change the meaning of a notice.
_SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "published": "licensed",
    "available": "licensed",
    "noderivs": "noderivatives",
    "noderivativeworks": "noderivatives",
    "gplv": "gpl",
    "lgplv": "lgpl",
    "agplv": "agpl",
}
_STOP_WORDS = {"a", "an", "the", "of", "terms", "v", "version"}
_DISTINGUISHING_WORDS = set(
    "no not never affero lesser nc nd sa noncommercial noderivatives sharealike".split()
)
_NEGATION = re.compile(
    r"\b(?:not|never) +(?:\w+ +)?(?:\w+ +under +(?:the +|an? +)?)?\Z", re.IGNORECASE
)
# Match compound terms first, since they may be written as one word or several.
_WORD = re.compile(
    r"non\W?commercial|share\W?alike|no\W?deriv(?:s|atives|ative\Wworks)|\d+(?:\.\d+)*|[^\W\d_]+",
    re.IGNORECASE,
)
_SEPARATOR = re.compile(r"[^\w.]")

_SPDX_ID = r"[A-Za-z0-9][\w.-]*\w\+?"
_SPDX_TAG = re.compile(
    rf"(?i:SPDX-License-Identifier):[ \t(]*+({_SPDX_ID}(?:[ )]++(?:AND|OR|WITH)[ (]++{_SPDX_ID})*)"
)
_SPDX_TERM = re.compile(rf"WITH +{_SPDX_ID}|\b(?:AND|OR)[ (]|({_SPDX_ID})")
_SPDX_SUFFIX = re.compile(r"(?:-only|-or-later|\+)\Z")

_COMPRESSION_LEVEL = 6
_MAX_SHORT_TEMPLATE_CHARS = 100
_NOTICE_SCHEMA = (
    "STRUCT<license: STRING, category: STRING, start: INT, end: INT, saved_bytes: INT, "
    "missing: ARRAY<STRING>, added: ARRAY<STRING>>"
)


class LicenseNotice(NamedTuple):
    license: str
    category: str
    start: int
    end: int
    saved_bytes: int
    missing: list[str]
    added: list[str]


class Word(NamedTuple):
    text: str
    start: int
    end: int


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices, detected licenses and most restrictive category."""
    scanned = with_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "category", "notices")


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    cue_pattern: str = CUE_PATTERN,
) -> DataFrame:
    """Add ``notices`` in text order, the sorted distinct ``licenses``, and their most restrictive ``category``.

    Each notice records its span in code points, the bytes saved by its template, and its word diff against it.
    Negated notices are ignored. Texts without a notice, including null and empty texts, get empty arrays and the
    category ``none``. Overlaps are resolved by longest span, then most bytes saved, then template order.
    Every license in an SPDX expression is reported, including alternatives; those without a template are
    ``unknown``. Each row is scanned independently and in full, and empty input returns an empty result.
    """
    templates = standard_templates() if templates is None else list(templates)
    if unreachable := [
        template.license
        for template in templates
        if not re.search(cue_pattern, template.wording, re.IGNORECASE)
    ]:
        raise ValueError(
            f"No cue would lead to these templates: {', '.join(unreachable)}."
        )

    @F.arrow_udf(f"STRUCT<notices: ARRAY<{_NOTICE_SCHEMA}>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(templates, cue_pattern)
        word_list_type = pa.list_(pa.string())
        field_types = (
            pa.string(),
            pa.string(),
            pa.int32(),
            pa.int32(),
            pa.int32(),
            word_list_type,
            word_list_type,
        )
        for texts in split_arrays(batches):
            notices_by_row = [[] for _ in range(len(texts))]
            has_cue = pc.match_substring_regex(
                texts, cue_pattern, ignore_case=True
            ).to_numpy(zero_copy_only=False)
            for row in np.flatnonzero(has_cue):
                notices_by_row[row] = [
                    notice._asdict() for notice in scanner.notices(texts[row].as_py())
                ]
            notices = pa.array(
                notices_by_row,
                pa.list_(pa.struct(zip(LicenseNotice._fields, field_types))),
            )
            yield pa.StructArray.from_arrays([notices], ["notices"])

    categories = list(
        dict.fromkeys([*CATEGORIES, *(template.category for template in templates)])
    )
    most_restrictive = F.get(
        F.array_intersect(F.lit(categories), F.col("notices.category")), 0
    )
    summary = {
        "licenses": F.sort_array(F.array_distinct("notices.license")),
        "category": F.coalesce(most_restrictive, F.lit("none")),
    }
    return with_struct_fields(docs, scan(sanitized_text()), ["notices"]).withColumns(
        summary
    )


def normalize_words(text: str, start: int = 0, end: int | None = None) -> list[Word]:
    """Tokenize and lowercase a span, mapping synonyms and dropping punctuation, stop words and ".0" version suffixes."""
    matches = _WORD.finditer(text, start, len(text) if end is None else end)
    words = (
        Word(_SEPARATOR.sub("", match[0]).lower().removesuffix(".0"), *match.span())
        for match in matches
    )
    return [
        word._replace(text=_SYNONYMS.get(word.text, word.text))
        for word in words
        if word.text not in _STOP_WORDS
    ]


class CompiledTemplate:
    """A template with its normalized words and dictionary compressor, used to match candidate blocks."""

    def __init__(
        self, template: LicenseTemplate, baseline_compressor: zstandard.ZstdCompressor
    ):
        self.template = template
        self.words = [word.text for word in normalize_words(template.wording)]
        content = _hash_words(self.words)
        raw_dict = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, raw_dict, write_dict_id=False
        )
        self.min_saving = MIN_SAVING * (
            len(baseline_compressor.compress(content))
            - len(self.compressor.compress(content))
        )

    def occurrences(
        self, words: list[str]
    ) -> Iterator[tuple[int, int, list[str], list[str]]]:
        """Yield the first index, last index, missing words and added words of each fuzzy match in ``words``."""
        max_edits = int(MAX_DIFFERENCE * len(self.words))
        # Any match within the edit limit shares at least one exact n-gram of this size with the template.
        ngram_size = max(1, (len(self.words) - max_edits) // (max_edits + 1))
        offsets = {
            tuple(self.words[i : i + ngram_size]): i
            for i in reversed(range(len(self.words) - ngram_size + 1))
        }
        starts = (
            i - offsets[ngram]
            for i in range(len(words))
            if (ngram := tuple(words[i : i + ngram_size])) in offsets
        )
        for start in dict.fromkeys(starts):
            window_start = max(0, start - max_edits)
            window = words[window_start : start + len(self.words) + max_edits]
            matches = SequenceMatcher(
                None, self.words, window, autojunk=False
            ).get_matching_blocks()[:-1]
            first, last = matches[0].b, matches[-1].b + matches[-1].size - 1
            matched_in_template = {
                block.a + offset for block in matches for offset in range(block.size)
            }
            matched_in_window = {
                block.b + offset for block in matches for offset in range(block.size)
            }
            missing = [
                word
                for i, word in enumerate(self.words)
                if i not in matched_in_template
            ]
            added = [
                window[i] for i in range(first, last) if i not in matched_in_window
            ]
            if len(missing) + len(added) <= max_edits and not _is_significant_diff(
                missing, added
            ):
                yield window_start + first, window_start + last, missing, added


class LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], cue_pattern: str = CUE_PATTERN
    ):
        self._cues = re.compile(cue_pattern, re.IGNORECASE)
        self._plain = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        self._by_identifier = {
            template.license.lower(): template for template in templates
        }
        # A short notice is only detectable in a short block, so short and long templates use separate block sizes.
        by_size = groupby(sorted(templates, key=_is_short), _is_short)
        self._sizes = [
            [CompiledTemplate(template, self._plain) for template in group]
            for _, group in by_size
        ]

    def notices(self, text: str) -> list[LicenseNotice]:
        cue_offsets = [match.start() for match in self._cues.finditer(text)]
        candidates = []
        for compiled_templates in self._sizes:
            context_chars = 2 * max(
                len(compiled.template.wording) for compiled in compiled_templates
            )
            for start, end in _find_context_spans(cue_offsets, context_chars):
                candidates += self._confirmed(
                    normalize_words(text, start, end), compiled_templates
                )
        return resolve_notices(text, candidates, list(self._tagged(text)))

    def _tagged(self, text: str) -> Iterator[LicenseNotice]:
        for tag in _SPDX_TAG.finditer(text):
            for term in _SPDX_TERM.finditer(text, *tag.span(1)):
                if name := _SPDX_SUFFIX.sub("", term[1] or ""):
                    name, category, _ = self._by_identifier.get(
                        name.lower(), (name, UNKNOWN, "")
                    )
                    yield LicenseNotice(name, category, *term.span(), 0, [], [])

    def _confirmed(
        self, block: list[Word], compiled_templates: list[CompiledTemplate]
    ) -> Iterator[LicenseNotice]:
        words = [word.text for word in block]
        content = _hash_words(words)
        baseline_size = len(self._plain.compress(content))
        savings = [
            (baseline_size - len(compiled.compressor.compress(content)), compiled)
            for compiled in compiled_templates
        ]
        for saved_bytes, compiled in sorted(savings, key=lambda saving: -saving[0]):
            if saved_bytes >= compiled.min_saving:
                name, category, _ = compiled.template
                for first, last, missing, added in compiled.occurrences(words):
                    yield LicenseNotice(
                        name,
                        category,
                        block[first].start,
                        block[last].end,
                        saved_bytes,
                        missing,
                        added,
                    )


def resolve_notices(
    text: str,
    candidates: list[LicenseNotice],
    spdx_notices: Sequence[LicenseNotice] = (),
) -> list[LicenseNotice]:
    """Return non-negated notices in text order, resolving overlaps in favour of SPDX tags and then longer spans."""
    covered = np.zeros(len(text), dtype=bool)
    notices = []
    for notice in [
        *spdx_notices,
        *sorted(
            candidates,
            key=lambda notice: (notice.start - notice.end, -notice.saved_bytes),
        ),
    ]:
        is_negated = _NEGATION.search(
            text, max(0, notice.start - _MAX_SHORT_TEMPLATE_CHARS), notice.start
        )
        if not is_negated and not covered[notice.start : notice.end].any():
            covered[notice.start : notice.end] = True
            notices.append(notice)
    return sorted(notices, key=lambda notice: notice.start)


def _find_context_spans(
    cue_offsets: list[int], context_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield spans covering each cue plus ``context_chars`` characters on either side. Nearby cues share a span."""
    for _, group in groupby(cue_offsets, lambda offset: offset // context_chars):
        group = list(group)
        yield max(0, group[0] - context_chars), group[-1] + context_chars


def _hash_words(words: list[str]) -> bytes:
    return b"".join(xxhash.xxh3_64_digest(word.encode()) for word in words)


def _is_short(template: LicenseTemplate) -> bool:
    return len(template.wording) <= _MAX_SHORT_TEMPLATE_CHARS


def _is_significant_diff(missing: list[str], added: list[str]) -> bool:
    """Check whether the diff drops a number or involves a distinguishing word.

    A missing number indicates a different version, whereas an added one is just clause numbering.
    """
    return any(
        word[0].isdigit() for word in missing
    ) or not _DISTINGUISHING_WORDS.isdisjoint(missing + added)
