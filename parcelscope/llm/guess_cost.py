"""Estimate the number of guesses needed to crack a password, based on zxcvbn (Wheeler, 2016).

The attacker is assumed to know common patterns and to combine dictionary words, dates, repeats,
keyboard walks and brute force. A value's cost is that of its minimum-cost segmentation into these
patterns. Costs are log10 guess counts, so segment costs are additive.
"""

import math
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from parcelscope.llm import words

# Common passwords and sample config placeholders, most likely first.
COMMON_WORDS = """
    password secret admin changeme example test your here token key api letmein welcome login pass
    default dummy sample placeholder redacted hidden none null true false undefined required
    incorrect invalid expired string value user root master monkey dragon iloveyou sunshine
    princess football summer winter
"""

# US keyboard rows, unshifted and shifted. Each is offset half a key to the right of the row above.
KEYBOARD = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    ord(key): (row, column)
    for row, layers in enumerate(KEYBOARD)
    for keys in layers
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_UNDO_LEET = bytes.maketrans(b"@4310$57", b"aaeiosst")

_YEAR = rb"(?:19|20)\d\d"
_MONTH = rb"(?:0[1-9]|1[0-2])"
_DAY = rb"(?:0[1-9]|[12]\d|3[01])"
_DATE_ORDERS = ((_YEAR, _MONTH, _DAY), (_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR))
_DATE_PATTERNS = (
    (re.compile(b"(?=(%s))" % _YEAR), 200),
    (
        re.compile(b"(?=(%s))" % b"|".join(map(b"[-./_]?".join, _DATE_ORDERS))),
        200 * 366,
    ),
)

BYTE_COST = 1.0
SEGMENT_COST = math.log10(2)
WORD_BYTES = range(3, 21)
REPEAT_UNITS = range(1, 17)


class PatternMatch(NamedTuple):
    """A pattern that matches ``value[start:end]``, with its guess cost."""

    start: int
    end: int
    cost: float
    pattern: str


class Dictionary(NamedTuple):
    """Sorted word hashes and each word's rank in the attacker's guessing order."""

    hashes: np.ndarray
    ranks: np.ndarray


def build_ranked_dictionary(
    extra_hashes: np.ndarray = np.empty(0, np.int64)
) -> Dictionary:
    """Rank ``COMMON_WORDS`` followed by ``extra_hashes``, which must be ordered most likely first."""
    common_hashes = words.tokenize(
        pa.array([COMMON_WORDS.encode()]), words.WORDS_ONLY
    ).hashes()
    hashes, first_indices = np.unique(
        np.concatenate([common_hashes, extra_hashes]), return_index=True
    )
    return Dictionary(hashes, first_indices + 1)


def min_cost_segmentation(value: bytes, dictionary: Dictionary) -> list[PatternMatch]:
    """Return the minimum-cost matches covering ``value``. Each cost includes ``SEGMENT_COST``."""
    return _select_min_cost_matches(len(value), find_pattern_matches(value, dictionary))


def find_pattern_matches(value: bytes, dictionary: Dictionary) -> list[PatternMatch]:
    """Find all dictionary word, date, keyboard walk and repeat matches in ``value``."""
    return [
        *_find_simple_matches(value, dictionary),
        *_match_repeats(value, dictionary),
    ]


def _select_min_cost_matches(
    length: int, matches: list[PatternMatch]
) -> list[PatternMatch]:
    matches_by_end = {}
    for match in matches:
        matches_by_end.setdefault(match.end, []).append(match)
    min_cost = [0.0]
    last_match = [None]
    brute_start = 0
    for end in range(1, length + 1):
        # Brute force has a constant cost per byte, so a running minimum gives its best start.
        if (
            min_cost[end - 1]
            < min_cost[brute_start] + (end - 1 - brute_start) * BYTE_COST
        ):
            brute_start = end - 1
        brute_match = PatternMatch(
            brute_start, end, (end - brute_start) * BYTE_COST, "brute"
        )
        match = min(
            [brute_match, *matches_by_end.get(end, ())],
            key=lambda m: min_cost[m.start] + m.cost,
        )
        last_match.append(match._replace(cost=match.cost + SEGMENT_COST))
        min_cost.append(min_cost[match.start] + last_match[-1].cost)
    selected = []
    while length:
        selected.append(last_match[length])
        length = selected[-1].start
    return selected[::-1]


def _find_simple_matches(value: bytes, dictionary: Dictionary) -> list[PatternMatch]:
    return list(
        chain(
            _match_words(value, dictionary),
            _match_dates(value),
            _match_keyboard_walks(value),
        )
    )


def _match_words(value: bytes, dictionary: Dictionary) -> Iterator[PatternMatch]:
    """Match dictionary words after normalizing case and leetspeak.

    Only runs of letters match, so a frequently leaked key is not scored as easy to guess.
    """
    normalized = value.lower().translate(_UNDO_LEET)
    data = np.frombuffer(normalized, np.uint8)
    cum_non_letters = np.cumsum(
        np.append(False, (data < ord("a")) | ((data > ord("z")) & (data < 128)))
    )
    cum_substitutions = np.cumsum(
        np.append(False, data != np.frombuffer(value, np.uint8))
    )
    for size in WORD_BYTES:
        starts = np.flatnonzero(cum_non_letters[size:] == cum_non_letters[:-size])
        if not len(starts):
            return
        hashes = words.hash_spans(data, starts, starts + size)
        indices = np.searchsorted(dictionary.hashes, hashes) % len(dictionary.hashes)
        is_known = dictionary.hashes[indices] == hashes
        for start, rank in zip(
            starts[is_known].tolist(), dictionary.ranks[indices[is_known]].tolist()
        ):
            substitutions = int(
                cum_substitutions[start + size] - cum_substitutions[start]
            )
            variations = 2 * math.comb(size, substitutions) if substitutions else 1
            yield PatternMatch(
                start, start + size, math.log10(rank * variations), "word"
            )


def _match_dates(value: bytes) -> Iterator[PatternMatch]:
    for pattern, guesses in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield PatternMatch(*match.span(1), math.log10(guesses), "date")


def _match_keyboard_walks(value: bytes) -> Iterator[PatternMatch]:
    """Match keyboard walks. The cost covers the first key, length and direction of each turn."""
    start, turns, direction = 0, 0, None
    for end in range(2, len(value) + 1):
        prev_pos = _KEY_POSITIONS.get(value[end - 2])
        pos = _KEY_POSITIONS.get(value[end - 1])
        offset = prev_pos and pos and (pos[0] - prev_pos[0], pos[1] - prev_pos[1])
        if offset not in _ADJACENT_KEY_OFFSETS:
            start, turns, direction = end - 1, 0, None
            continue
        turns = turns + (offset != direction)
        direction = offset
        if end - start >= 3:
            cost = math.log10(len(_KEY_POSITIONS) * (end - start)) + turns * math.log10(
                len(_ADJACENT_KEY_OFFSETS)
            )
            yield PatternMatch(start, end, cost, "walk")


def _match_repeats(value: bytes, dictionary: Dictionary) -> Iterator[PatternMatch]:
    """Match repeated substrings. The cost covers the repeated unit and the repeat count."""
    for size in REPEAT_UNITS:
        for match in re.finditer(rb"(?s)(.{%d})\1++" % size, value):
            unit_segments = _select_min_cost_matches(
                size, _find_simple_matches(match[1], dictionary) if size > 2 else []
            )
            cost = sum(segment.cost for segment in unit_segments) + math.log10(
                len(match[0]) // size
            )
            yield PatternMatch(*match.span(), cost, "repeat")
