"""Text quality signals, computed per row without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordsway.llm.columns import WHITE_SPACE, bind, split_words

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5


def _window_hashes(words: Column) -> Column:
    def hash_windows(word_hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(word_hashes) - WINDOW_WORDS)
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(word_hashes[start + i] for i in range(WINDOW_WORDS))
            ),
        )

    return bind(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)


def _repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of windows that occur more than once, in ascending order."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            previous = F.get(sorted_windows, i - 1)
            following = F.get(sorted_windows, i + 1)
            return (window["hash"] == previous["hash"]) | (
                window["hash"] == following["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    indexed_windows = F.transform(
        windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
    )
    return bind(F.sort_array(indexed_windows), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows, clipping each at the start of the next."""
    widths = F.transform(
        starts,
        lambda start, i: F.least(F.lit(WINDOW_WORDS), F.get(starts, i + 1) - start),
    )
    return F.aggregate(widths, F.lit(0), lambda total, width: total + width)


def _count_repeated_words(words: Column) -> Column:
    def count_from_windows(windows: Column) -> Column:
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_distinct, 0).otherwise(
            bind(_repeated_window_starts(windows), _count_covered_words)
        )

    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(
        bind(_window_hashes(words), count_from_windows)
    )


def text_signals(text: Column) -> Column:
    """Return a struct of quality signals over the full text, which must not be null.

    - ``n_words``, ``n_symbols``, ``n_capitals``: word, symbol and uppercase letter counts.
    - ``word_chars``: total code points in the words.
    - ``n_lines``: non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by five-word windows that occur more than once.
    """

    def build_signals(words: Column, lines: Column) -> Column:
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    )
    return bind(
        split_words(text),
        lambda words: bind(non_blank_lines, lambda lines: build_signals(words, lines)),
    )
