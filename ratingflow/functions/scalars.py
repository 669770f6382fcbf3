"""Column expressions for numbers and dates."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def is_finite(column: str) -> Column:
    """Check that a value is not null, NaN or infinite."""
    return F.expr(
        f"{column} IS NOT NULL AND {column} > double('-inf') AND {column} < double('inf')"
    )


def finite_or_null(column: str) -> Column:
    return F.when(is_finite(column), F.col(column))


def utc_date(epoch_seconds: str) -> Column:
    """Convert a SQL expression in epoch seconds to a UTC date, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(try_cast(floor(({epoch_seconds}) / {SECONDS_PER_DAY}) AS int))"
    )


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode a nested list or dict as a single literal, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def correlation_p_value(r: str, n: str) -> Column:
    """Return the two-sided p-value of correlation ``r`` over ``n`` pairs, or null if r is null or n < 3.

    Under Student's t with n - 2 degrees of freedom this is the regularised incomplete beta function
    I(1 - r^2; (n - 2) / 2, 1 / 2), computed with Commons Math, which is bundled with Spark.
    """
    return F.expr(f"""
        CASE WHEN {r} IS NOT NULL AND {n} >= 3 THEN double(reflect(
            'org.apache.commons.math3.special.Beta', 'regularizedBeta',
            (1D - {r}) * (1D + {r}), ({n} - 2) / 2D, 0.5D)) END""")
