"""Generate candidate PII segments and extract their features.

A candidate is a bounded run of tokens on one line that contains a trigger: a digit, an at sign, a
spelled-out dot, or the word after a cue such as a title. Ordinary prose has none and is skipped.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

from wordsway.llm.pii_patterns import extract_digits, is_ipv4, passes_luhn
from wordsway.llm.semi_crf import FEATURE_SLOTS, Lattice

# A match's last character is inside the trigger. The pattern behaves the same in RE2 and Python.
TRIGGER_PATTERN = (
    r"[0-9@]|\b(?:dot|DOT)\b"
    r"|\b(?:Mrs?|Ms|Dr|Prof|Dear|[Nn]ame(?: is)?|[Pp]assword(?: is)?)[ .:=\"]{1,4}[A-Za-z]"
)
MAX_TOKENS, MAX_WORDS, MAX_CHARS = 16, 7, 100

_TRIGGER = re.compile(TRIGGER_PATTERN, re.ASCII)
_TOKEN = re.compile(r"(\s*)([^\W_]+|\S)")
_CONTEXT_CHARS = 40
_LATTICE_SEGMENTS = 20_000


class Token(NamedTuple):
    """An alphanumeric run or a single symbol. ``gap`` is the normalized preceding whitespace."""

    start: int
    end: int
    word: str
    shape: str
    gap: str


_BOUNDARY_TOKEN = Token(0, 0, "", "", "\n")


def _word_shape(word: str) -> str:
    if word.isdigit():
        return f"9{min(len(word), 20)}"
    if word.isalpha():
        return (
            "a"
            if word.islower()
            else "A" if word.istitle() else "U" if word.isupper() else "m"
        )
    return f"x{min(len(word) // 4, 6)}" if word.isalnum() else word


def _find_trigger_regions(
    triggers: list[int], text_length: int
) -> Iterator[tuple[int, int]]:
    """Yield disjoint character ranges covering every possible candidate and its context."""
    radius = MAX_CHARS + _CONTEXT_CHARS
    first_trigger = triggers[0]
    for trigger, next_trigger in zip(triggers, [*triggers[1:], None]):
        if next_trigger is None or next_trigger - trigger > 2 * radius:
            yield max(first_trigger - radius, 0), min(trigger + radius, text_length)
            first_trigger = next_trigger


def _hash_features(*features: str) -> list[int]:
    return [zlib.crc32(feature.encode()) % FEATURE_SLOTS for feature in features]


def _start_features(tokens: list[Token], first_idx: int) -> list[int]:
    prev3, prev2, prev1, current = tokens[first_idx - 3 : first_idx + 1]
    cue = next((t.word for t in (prev1, prev2, prev3) if t.word.isalnum()), "")
    return _hash_features(
        f"first {current.shape}",
        f"cue {cue}",
        f"cue {cue} {current.shape[0]}",
        f"before {prev2.word} {prev1.word}",
        f"opens {prev1.shape[:1]}{bool(prev1.gap)}{bool(current.gap)}",
    )


def _end_features(tokens: list[Token], last_idx: int) -> list[int]:
    current, next1, next2 = tokens[last_idx : last_idx + 3]
    right_context = f"{bool(next1.gap)}{next1.shape[:1]}{bool(next2.gap)}"
    return _hash_features(
        f"last {current.shape}",
        f"closes {right_context}",
        f"closes {current.shape[0]}{right_context}",
    )


def _content_features(text: str, tokens: list[Token], num_words: int) -> list[int]:
    def get_short_shape(token: Token) -> str:
        return token.word if token.word in ("at", "dot") else token.shape[0]

    digits = extract_digits(text)
    unique_shapes = "".join(sorted(set(map(get_short_shape, tokens))))
    checks = 13 <= len(digits) <= 19 and passes_luhn(digits), is_ipv4(text)
    return _hash_features(
        "shape " + "".join(token.gap + token.shape for token in tokens).lstrip(),
        "outline "
        + "".join(token.gap + get_short_shape(token) for token in tokens).lstrip(),
        f"signs {unique_shapes} {num_words}",
        f"digits {min(len(digits), 20)} {unique_shapes}",
        f"checks {checks}",
        f"checks {checks} {unique_shapes}",
        f"prefix {text[:3] if text[:2].isalpha() and digits else text[0] in '0+('} {num_words == 1}",
        "segment",
    )


def _generate_candidates(
    text: str, tokens: list[Token], triggers: np.ndarray
) -> Iterator[list[int]]:
    """Yield each candidate's start, end and feature slots. ``tokens`` must be boundary-padded."""
    bounds = np.searchsorted(triggers, [token[:2] for token in tokens])
    is_trigger = (bounds[:, 0] < bounds[:, 1]).tolist()
    end_feature_cache = {}
    for first_idx, first_token in enumerate(tokens):
        can_start = first_token.word.isalnum() or first_token.word in ("+", "(")
        if not can_start or not any(is_trigger[first_idx : first_idx + MAX_TOKENS]):
            continue
        start_features = _start_features(tokens, first_idx)
        num_words = 1
        has_trigger = False
        for last_idx, last_token in enumerate(
            tokens[first_idx : first_idx + MAX_TOKENS], first_idx
        ):
            num_words += last_idx > first_idx and bool(last_token.gap)
            on_new_line = last_idx > first_idx and last_token.gap == "\n"
            if (
                on_new_line
                or num_words > MAX_WORDS
                or last_token.end - first_token.start > MAX_CHARS
            ):
                break
            has_trigger |= is_trigger[last_idx]
            if has_trigger and last_token.word.isalnum():
                if last_idx not in end_feature_cache:
                    end_feature_cache[last_idx] = _end_features(tokens, last_idx)
                content_features = _content_features(
                    text[first_token.start : last_token.end],
                    tokens[first_idx : last_idx + 1],
                    num_words,
                )
                yield [
                    first_token.start,
                    last_token.end,
                    *start_features,
                    *end_feature_cache[last_idx],
                    *content_features,
                ]


def build_lattices(text: str) -> Iterator[Lattice]:
    """Yield all candidate segments, with code point offsets, in lattices of bounded size."""

    def tokenize_region(start: int, stop: int) -> Iterator[Token]:
        for match in _TOKEN.finditer(text, start, stop):
            gap = (
                "\n"
                if "\n" in match[1]
                else " " if match[1] or not match.start() else ""
            )
            yield Token(*match.span(2), match[2].lower(), _word_shape(match[2]), gap)

    triggers = [match.end() - 1 for match in _TRIGGER.finditer(text)]
    if not triggers:
        return
    padding = [_BOUNDARY_TOKEN] * 3
    trigger_offsets = np.array(triggers)
    rows = (
        row
        for region in _find_trigger_regions(triggers, len(text))
        for row in _generate_candidates(
            text, [*padding, *tokenize_region(*region), *padding], trigger_offsets
        )
    )
    while batch := list(islice(rows, _LATTICE_SEGMENTS)):
        table = np.array(batch)
        yield Lattice(table[:, 0], table[:, 1], table[:, 2:])
