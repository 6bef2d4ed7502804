"""Remove boilerplate lines shared by many documents, such as menus, footers and licences."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsway.llm.columns import (
    FINGERPRINT,
    ROW_KEY,
    WHITE_SPACE,
    fingerprint,
    row_key,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from wordsway.llm.grouping import aggregate_salted_groups, with_salt
from wordsway.llm.staging import hint_shuffle_hash, scratch, stage_table


def line_key(line: Column) -> Column:
    """Normalize a line by trimming whitespace and lowercasing ASCII letters only."""
    is_ascii = F.octet_length(line) == F.length(line)
    ascii_lower = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.btrim(
        F.when(is_ascii, F.lower(line)).otherwise(ascii_lower), F.lit(WHITE_SPACE)
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select(*row_key(), F.split(text_or_empty(), "\n").alias("lines"))
    keys = F.posexplode(F.transform("lines", line_key)).alias("position", "key")
    return (
        lines.select(*ROW_KEY, keys)
        .filter(F.length("key") >= min_chars)
        .select(*ROW_KEY, "position", *fingerprint(F.col("key")))
    )


def _find_common_line_positions(
    docs: DataFrame, min_docs: int, min_chars: int
) -> DataFrame:
    """Return the positions of common lines as ``dropped``, one row per affected document."""
    with scratch(docs.sparkSession, "line-hashes") as save:
        lines = with_salt(save(_hash_lines(docs, min_chars)), *ROW_KEY)
        # Each document has one salt, so a line's per-salt distinct counts sum to the exact total.
        doc_counts = aggregate_salted_groups(
            lines, FINGERPRINT, docs=(F.count_distinct(*ROW_KEY), F.sum)
        )
        common_lines = doc_counts.filter(F.col("docs") >= min_docs)
        positions = (
            lines.join(common_lines, [*FINGERPRINT, "salt"], "left_semi")
            .groupBy(ROW_KEY)
            .agg(F.collect_set("position").alias("dropped"))
        )
        return stage_table(positions, "common-lines")


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1
) -> DataFrame:
    """Drop every line whose :func:`line_key` occurs in at least ``min_docs`` documents.

    Texts are split on line feeds, and lines with keys shorter than ``min_chars`` are always kept.
    Counting shuffles only hashes; texts are shuffled once, to join with the positions to drop.

    Every row is returned, with its remaining lines as ``text``, plus ``n_lines`` (before dropping)
    and ``n_dropped``. A null or empty text counts as one empty line and is returned empty, as is a
    text whose lines are all dropped. Texts are never truncated. Rows with the same id and text
    count as one document, and a null id is treated like any other id. Other columns pass through
    unless their names collide with an output column. Empty input produces an empty result.
    """
    dropped_positions = F.coalesce("dropped", F.array().cast("array<int>"))
    split_docs = (
        wrap_rows(docs)
        .join(
            hint_shuffle_hash(_find_common_line_positions(docs, min_docs, min_chars)),
            ROW_KEY,
            "left",
        )
        .withColumns(
            {
                "lines": F.split(text_or_empty("row.text"), "\n"),
                "dropped": dropped_positions,
            }
        )
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return unwrap_rows(
        split_docs,
        text=F.array_join(
            F.transform(retained_positions, lambda pos: F.get("lines", pos)), "\n"
        ),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.size("dropped").cast("long"),
    )
