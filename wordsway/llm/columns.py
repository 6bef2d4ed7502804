"""Column expressions and join keys shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII whitespace, equivalent to \s in a Java regex.
WHITE_SPACE = " \t\n\x0b\x0c\r"
ROW_KEY = ["doc_no", "doc_tag"]
FINGERPRINT = ["hash_a", "hash_b"]


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column, F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def fingerprint(value: Column) -> list[Column]:
    """Return a 128-bit hash as ``hash_a`` and ``hash_b`` columns.

    A 64-bit hash would produce collisions across billions of values.
    """
    return [
        F.xxhash64(value).alias("hash_a"),
        F.xxhash64(F.lit(1), value).alias("hash_b"),
    ]


def doc_number() -> Column:
    """Return ``doc_id`` as ``doc_no``, replacing null with 0 so it can be used as a join key."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_no")


def row_key(*extra_cols: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns used to join results back to their documents.

    The key is never null and distinguishes rows that share an ID but differ in their text or in
    ``extra_cols``. Only duplicate rows have the same key.
    """
    exprs = [expr for name in extra_cols for expr in (F.col(name), F.isnull(name))]
    return [
        doc_number(),
        F.xxhash64(F.isnull("doc_id"), text_or_empty(), *exprs).alias("doc_tag"),
    ]


def wrap_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Nest each document in a ``row`` struct to avoid column name collisions, and add its key."""
    return docs.select(F.struct("*").alias("row"), *row_key(*extra_cols))


def unwrap_rows(wrapped_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by :func:`wrap_rows`, overwriting or appending ``result_cols``."""
    columns = []
    for name in wrapped_df.schema["row"].dataType.names:
        if name.lower() in result_cols:
            columns.append(result_cols.pop(name.lower()).alias(name.lower()))
        else:
            columns.append(F.col("row").getField(name).alias(name))
    return wrapped_df.select(
        *columns, *(col.alias(name) for name, col in result_cols.items())
    )
