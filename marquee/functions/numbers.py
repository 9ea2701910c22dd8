"""Numeric and vector expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are compared at this precision so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 9


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite; null stays null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(col_name), F.col(col_name))


def round_score(score: Column) -> Column:
    """Round ``score`` to ``SCORE_DECIMALS`` places, avoiding the per-row decimal conversion in ``round``."""
    scale = 10.0**SCORE_DECIMALS
    return F.rint(score * scale) / scale


def squared_norm(vector: Column | str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, value: acc + value * value)


def l2_normalize(vector: str) -> Column:
    """Scale a non-zero vector to unit length. The norm stays outside the lambda to avoid recomputing it per element."""
    norms = F.array_repeat(F.aggregate(vector, F.lit(0.0), F.hypot), F.size(vector))
    return F.zip_with(vector, norms, lambda value, norm: value / norm)


def is_finite_vector(vector: Column | str, size: int) -> Column:
    """Check that an array has exactly ``size`` elements, all finite."""
    return (F.size(vector) == size) & F.forall(vector, is_finite)


def root_mean_square(error: Column) -> Column:
    """Aggregate a column to its root mean square, ignoring nulls."""
    return F.sqrt(F.avg(F.pow(error, 2)))
