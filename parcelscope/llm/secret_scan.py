"""Detect secrets in text using known formats and the guess cost of credential values.

Three formats are always reported: ``assign`` (an assignment to a secret-like name; the span is the
value), ``access`` (a cloud access key id) and ``hex`` (a long hex string). Any other value in a
credential context is reported as a ``credential`` if its guess cost is high. This detects
passwords in prose, URLs, flags and headers while skipping placeholders such as ``changeme``. The
attack dictionary is built from the corpus and ranked by frequency, so it adapts to the corpus's
languages. Each text's own credentials are excluded from the counts, so frequent leaks do not lower
a credential's guess cost.

Null text is treated as empty and has no secrets. Every input row produces one output row,
including duplicates and null ids. Spans of different kinds may overlap; they are sorted by start
offset and then in ``SECRET_KINDS`` order. Other columns are ignored. Text is never shuffled, and
secret values are never included in the output.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm import arrays, words
from parcelscope.llm.guess_cost import (
    Dictionary,
    min_cost_segmentation,
    build_ranked_dictionary,
)
from parcelscope.llm.vocabulary import frequent_tokens

# Maps each format to a regex that captures the secret and the minimum length of that capture.
SECRET_FORMATS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
SECRET_KINDS = (*SECRET_FORMATS, "credential")

# Contexts where credentials appear: after a keyword, or in a CLI flag, header or URL.
_KEYWORD_PATTERN = "pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private)[_-]?key"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
CONTEXT_PATTERNS = (
    rf"""(?i:{_KEYWORD_PATTERN})["']?[ \t]*(?::=|=>|[:=])[ \t]*{_VALUE_PATTERN}""",
    rf"(?i:pass(?:word|phrase|code) (?:is|was):? |--password |\bbearer ){_VALUE_PATTERN}",
    r"://[^\s:/@]*:([^\s/@]+)@",
)
_PATTERNS = (*(pattern for pattern, _ in SECRET_FORMATS.values()), *CONTEXT_PATTERNS)
_COMBINED_PATTERN = "|".join(_PATTERNS)

SECRETS_SCHEMA = (
    "doc_id long, secrets "
    "array<struct<kind string, start long, end long, log10_guesses double, patterns string,"
    " match_start long>>"
)


def build_corpus_dictionary(
    docs: DataFrame, min_share: float = 1e-6, min_count: int = 5
) -> Dictionary:
    """Build a ranked dictionary of common passwords, then up to ``1 / min_share`` corpus words."""
    return build_ranked_dictionary(
        frequent_tokens(docs, _hash_non_secret_words, min_share, min_count)
    )


def find_secrets(
    docs: DataFrame, dictionary: Dictionary, min_log10_guesses: float = 6
) -> DataFrame:
    """Return the ``secrets`` detected in each ``doc_id, text`` row.

    Each secret has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a guess
    cost, and the ``patterns`` in its minimum-cost segmentation. ``match_start`` is the offset of
    the full match: the keyword for an assignment, and ``start`` for all other kinds.
    """
    schema = arrays.arrow_schema(SECRETS_SCHEMA)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", 8 * arrays.SLICE_BYTES):
            findings = [[]] * len(batch)
            # Prefilter with one vectorized regex so only the few matching texts are scanned in Python.
            for row in np.flatnonzero(
                pc.match_substring_regex(batch["text"], _COMBINED_PATTERN)
            ):
                text = batch["text"][row].as_py().decode(errors="replace")
                findings[row] = _scan_text(text, dictionary, min_log10_guesses)
            yield pa.record_batch([batch["doc_id"], findings], schema)

    return docs.select(F.col("doc_id").cast("long"), words.utf8("text")).mapInArrow(
        scan_partition, SECRETS_SCHEMA
    )


def _hash_non_secret_words(texts: pa.Array) -> np.ndarray:
    """Hash each text's words, excluding every occurrence of a word from its credential values."""
    tokens = words.tokenize(texts, words.WORDS_ONLY)
    hashes = tokens.hashes()
    keep_mask = np.ones(len(hashes), bool)
    for row in np.flatnonzero(pc.match_substring_regex(texts, _COMBINED_PATTERN)):
        text, token_slice = texts[row].as_py(), slice(*tokens.bounds[row : row + 2])
        matches = (
            match
            for pattern in _PATTERNS
            for match in re.finditer(pattern.encode(), text)
        )
        values = pa.array([b" ".join(match[match.lastindex] for match in matches)])
        keep_mask[token_slice] = ~np.isin(
            hashes[token_slice], words.tokenize(values, words.WORDS_ONLY).hashes()
        )
    return hashes[keep_mask]


def _scan_text(text: str, dictionary: Dictionary, min_cost: float) -> list[tuple]:
    def find_matches(pattern: str) -> Iterator[re.Match]:
        return re.finditer(pattern, text, re.ASCII)

    def score_span(kind: str, start: int, end: int, match_start: int) -> tuple:
        segments = min_cost_segmentation(text[start:end].encode(), dictionary)
        patterns = "+".join(dict.fromkeys(segment.pattern for segment in segments))
        return (
            kind,
            start,
            end,
            sum(segment.cost for segment in segments),
            patterns,
            match_start,
        )

    findings, covered = [], np.zeros(len(text), bool)
    for kind, (pattern, min_length) in SECRET_FORMATS.items():
        for match in find_matches(pattern):
            start, end = match.span(1)
            if end - start >= min_length:
                findings.append(score_span(kind, start, end, match.start()))
                covered[start:end] = True
    value_spans = {
        match.span(match.lastindex)
        for pattern in CONTEXT_PATTERNS
        for match in find_matches(pattern)
    }
    candidates = (
        score_span("credential", a, b, a)
        for a, b in value_spans
        if not covered[a:b].all()
    )
    findings.extend(secret for secret in candidates if secret[3] >= min_cost)
    return sorted(
        findings,
        key=lambda secret: (secret[1], SECRET_KINDS.index(secret[0]), secret[2]),
    )
