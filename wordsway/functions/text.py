"""Column expressions for tokenization and text processing."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token characters, as the body of a Java regex character class: ASCII letters, digits and
# underscore (\w), plus Arabic letters.
ARABIC_LETTERS = r"ء-ي"
TOKEN_CHARS = rf"\w{ARABIC_LETTERS}"


def tokens_of(text: Column | str, token_chars: str = TOKEN_CHARS) -> Column:
    """Lowercase the text and extract maximal runs of ``token_chars``, in order.

    Null text gives an empty array.
    """
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(f"[{token_chars}]+"), 0)


def _to_sql_list(words: Collection[str]) -> str:
    """Format lowercased words as a SQL IN list, avoiding ``Column.isin``'s per-word JVM calls."""

    def quote(word: str) -> str:
        return "'" + re.sub(r"\W", lambda match: f"\\U{ord(match[0]):08x}", word) + "'"

    # Include the empty string so the IN list is never empty. It cannot match a token.
    return f"({', '.join(map(quote, sorted({'', *map(str.lower, words)})))})"


def is_in_words(token_col: str, words: Collection[str]) -> Column:
    """Check whether the token matches any of the lowercased ``words``."""
    return F.expr(f"`{token_col}` IN {_to_sql_list(words)}")


def remove_words(tokens_col: str, words: Collection[str]) -> Column:
    """Remove ``words`` from a token array, preserving order and duplicates."""
    return F.expr(
        f"filter(`{tokens_col}`, token -> token NOT IN {_to_sql_list(words)})"
    )


def has_arabic(text: Column | str) -> Column:
    """Check whether the text contains an Arabic letter."""
    return F.regexp_like(text, F.lit(f"[{ARABIC_LETTERS}]"))


def snippet(text: Column | str, max_chars: int = 120) -> Column:
    """Truncate the text and replace newlines with spaces for display."""
    return F.translate(F.substring(text, 1, max_chars), "\n", " ")
