"""Estimate the guesses needed to crack a password (based on Wheeler, USENIX Security 2016).

A value is split into segments: dictionary words, dates, repeats, keyboard walks and brute-force
spans. Guess counts multiply across segments, so their logarithms add, and dynamic programming
finds the minimum-cost segmentation. All costs are log10 guess counts.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

MAX_PATTERN_LENGTH = 32
BRUTE_FORCE_COST = 1.0
# For each additional segment, the attacker must also guess which of the five kinds it is.
SEGMENT_COST = math.log10(5)

# US keyboard rows as (unshifted keys, shifted keys, indent in key widths).
_KEYBOARD = (
    ("1234567890-=", "!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]", "QWERTYUIOP{}", 0.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.0),
    ("zxcvbnm,./", "ZXCVBNM<>?", 1.5),
)
_KEY_POSITIONS = {
    key: (row, indent + column)
    for row, (unshifted, shifted, indent) in enumerate(_KEYBOARD)
    for keys in (unshifted, shifted)
    for column, key in enumerate(keys)
}
_SHIFTED_KEYS = frozenset("".join(shifted for _, shifted, _ in _KEYBOARD))
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, -0.5), (-1, 0.5), (1, -0.5), (1, 0.5)}

# Maps common leetspeak characters back to the letters they replace.
_LEET_SUBSTITUTIONS = str.maketrans("4@310$57", "aaeiosst")

_YEARS, _DAYS = 150, 366
_YEAR = r"(?:19\d\d|20[0-4]\d)"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_ANY_YEAR = rf"(?:{_YEAR}|\d\d)"
_DATE_ORDERS = (
    (_ANY_YEAR, _MONTH, _DAY),
    (_DAY, _MONTH, _ANY_YEAR),
    (_MONTH, _DAY, _ANY_YEAR),
)
_DATE = re.compile("|".join(r"[-/._]?".join(order) for order in _DATE_ORDERS), re.ASCII)
_YEAR_ONLY = re.compile(_YEAR, re.ASCII)


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    cost: float


class RankedDictionary:
    """Maps lowercase words to their best 1-based rank across an attacker's word lists."""

    def __init__(self, *word_lists: Sequence[str]) -> None:
        self._ranks: dict[str, int] = {}
        for word_list in word_lists:
            for rank, word in enumerate(word_list, 1):
                self._ranks[word] = min(rank, self._ranks.get(word, rank))
        self._prefixes = {
            word[: end + 1] for word in self._ranks for end in range(len(word))
        }

    def words_in(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, rank) for each dictionary word of two or more letters in ``text``."""
        for start in range(len(text)):
            for end in range(start + 2, len(text) + 1):
                if (word := text[start:end]) not in self._prefixes:
                    break
                if word in self._ranks:
                    yield start, end, self._ranks[word]


def find_min_cost_segments(value: str, dictionary: RankedDictionary) -> list[Segment]:
    """Find the segmentation of ``value`` with the lowest ``total_cost``, in linear time."""
    patterns_by_end = defaultdict(list)
    for pattern in find_patterns(value, dictionary):
        patterns_by_end[pattern.end].append(pattern)

    costs, last_segments = [0.0], [None]
    brute_start = 0
    for end in range(1, len(value) + 1):
        if (
            costs[end - 1]
            < costs[brute_start] + (end - 1 - brute_start) * BRUTE_FORCE_COST
        ):
            brute_start = end - 1
        brute_force = Segment(
            "brute_force", brute_start, end, (end - brute_start) * BRUTE_FORCE_COST
        )
        best = min(
            [*patterns_by_end.pop(end, ()), brute_force],
            key=lambda s: costs[s.start] + s.cost,
        )
        costs.append(costs[best.start] + best.cost + SEGMENT_COST)
        last_segments.append(best)

    segments, end = [], len(value)
    while end:
        segments.append(last_segments[end])
        end = segments[-1].start
    return segments[::-1]


def total_cost(segments: list[Segment]) -> float:
    return sum(segment.cost for segment in segments) + SEGMENT_COST * max(
        len(segments) - 1, 0
    )


def find_patterns(value: str, dictionary: RankedDictionary) -> Iterator[Segment]:
    """Yield every dictionary word, date, repeat and keyboard walk in ``value``."""
    yield from _words(value, dictionary)
    yield from _match_dates(value)
    yield from _match_repeats(value, dictionary)
    yield from _match_keyboard_walks(value)


def _words(value: str, dictionary: RankedDictionary) -> Iterator[Segment]:
    """Match dictionary words, adding cost for uppercase letters, leetspeak and reversal."""
    lower = "".join(character.lower()[0] for character in value)
    length = len(value)
    matches = chain(
        dictionary.words_in(lower),
        (
            (a, b, 2 * rank)
            for a, b, rank in dictionary.words_in(lower.translate(_LEET_SUBSTITUTIONS))
        ),
        (
            (length - b, length - a, 2 * rank)
            for a, b, rank in dictionary.words_in(lower[::-1])
        ),
    )
    for start, end, guesses in matches:
        yield Segment(
            "word",
            start,
            end,
            math.log10(guesses * _count_case_variants(value[start:end])),
        )


def _count_case_variants(word: str) -> int:
    upper = sum(map(str.isupper, word))
    lower = sum(map(str.islower, word))
    if not upper:
        return 1
    if not lower or word.istitle():
        return 2
    return sum(
        math.comb(upper + lower, count) for count in range(1, min(upper, lower) + 1)
    )


def _match_dates(value: str) -> Iterator[Segment]:
    for match in re.finditer(r"[0-9](?=[-/._0-9]{3})", value):
        start = match.start()
        for end in range(start + 4, min(start + len("2000-01-01"), len(value)) + 1):
            if _YEAR_ONLY.fullmatch(value, start, end):
                yield Segment("date", start, end, math.log10(_YEARS))
            elif _DATE.fullmatch(value, start, end):
                separator_variants = 1 if value[start:end].isdigit() else 4
                yield Segment(
                    "date", start, end, math.log10(_YEARS * _DAYS * separator_variants)
                )


def _match_repeats(value: str, dictionary: RankedDictionary) -> Iterator[Segment]:
    """Match repeated substrings, multiplying the base string's guesses by the repeat count."""
    for width in range(1, min(MAX_PATTERN_LENGTH, len(value) // 2) + 1):
        for run in re.finditer(rf"(.{{{width}}})\1++", value, re.DOTALL):
            base = run[1]
            if base not in (base + base)[1:-1]:
                base_cost = total_cost(find_min_cost_segments(base, dictionary))
                yield Segment(
                    "repeat", *run.span(), base_cost + math.log10(len(run[0]) / width)
                )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Match runs of three or more adjacent keys, scored by start key, length and turns."""
    for start in range(len(value) - 2):
        turns, direction = 0, None
        for end in range(start + 2, min(start + MAX_PATTERN_LENGTH, len(value)) + 1):
            prev_pos = _KEY_POSITIONS.get(value[end - 2])
            pos = _KEY_POSITIONS.get(value[end - 1])
            step = prev_pos and pos and (pos[0] - prev_pos[0], pos[1] - prev_pos[1])
            if step not in _ADJACENT_KEY_OFFSETS:
                break
            turns = turns + (step != direction)
            direction = step
            length = end - start
            if length >= 3:
                num_paths = (
                    length
                    * math.comb(length - 2, turns - 1)
                    * len(_ADJACENT_KEY_OFFSETS) ** turns
                )
                num_start_keys = len(_KEY_POSITIONS) // (
                    2 if _SHIFTED_KEYS.isdisjoint(value[start:end]) else 1
                )
                yield Segment(
                    "keyboard_walk", start, end, math.log10(num_start_keys * num_paths)
                )
