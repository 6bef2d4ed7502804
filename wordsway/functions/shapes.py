"""Column expressions for reshaping rows and unpacking ML vectors."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode ``records`` into one output row each. Values can be columns or literals.

    Use this to unpivot a wide aggregate into a report that includes zero-count rows.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def vector_indices(vector: Column | str) -> Column:
    """Return a sparse ML vector's indices in ascending order, or null for a dense vector."""
    return F.unwrap_udt(vector)["indices"]


def vector_values(vector: Column | str) -> Column:
    """Return an ML vector's stored values, without converting sparse vectors to dense."""
    return F.unwrap_udt(vector)["values"]
