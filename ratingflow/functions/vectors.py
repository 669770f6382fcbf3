"""Column expressions for dense vectors stored as arrays. All use double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str) -> Column:
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (total, x) -> total + x)"
    )


def norm(vector: str) -> Column:
    return F.sqrt(dot(vector, vector))


def cosine(left: str, right: str, norm_product: Column) -> Column:
    """Return the cosine similarity of two vectors given the product of their norms; 0 if either is null or all zero."""
    similarity = F.coalesce(F.try_divide(dot(left, right), norm_product), F.lit(0.0))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), similarity))
