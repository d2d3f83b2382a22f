"""Column expressions for scaling and scoring numeric arrays.

Everything here is a built-in Spark expression, so it runs inside the JVM
and inside whole-stage code generation where Spark supports it.  The array
lambdas (``transform``, ``aggregate``, ``zip_with``) are evaluated row by row
by Spark itself; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 1e6


def truncate6(x: Column) -> Column:
    """Floor a double to six decimals: multiply by 1e6 in double, floor, divide.

    It does not round: 2/3 gives 0.666666 and 41/80 gives 0.512499, because
    41/80 * 1e6 is 512499.99999999994 in double.  The result is a double,
    never a decimal.
    """
    return (F.floor(x * F.lit(SCALE)) / F.lit(SCALE)).cast("double")


def minmax_scaled(values: Column, lo: Column, span: Column) -> Column:
    """Scale each element to (v - lo) / span, truncated to six decimals.

    ``lo`` and ``span`` must be columns already computed for the row (for
    example by a window aggregate); a flat array (span = 0) yields NULL.
    """
    return F.when(
        span > 0,
        F.transform(values, lambda v: truncate6((v - lo) / span)),
    )


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)


def array_sum_sq(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v * v)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def deviation_norm(total: Column, total_sq: Column, m: int) -> Column:
    """Norm of an array's deviations from its mean, from its sum and sum of squares.

    The lambdas above refer only to their own arguments, so Spark evaluates
    each array once; a per-row mean used inside a lambda would be
    re-evaluated for every element.  Scaled arrays lie in [0, 1] and a
    non-flat one holds a 0 and a 1, so the squared norm is at least 0.5 and
    the subtraction loses nothing that matters.
    """
    return F.sqrt(F.greatest(F.lit(0.0), total_sq - total * total / F.lit(float(m))))


def pearson_from_parts(q: Column, q_sum: Column, q_norm: Column, w: Column, w_sum: Column, w_norm: Column, m: int) -> Column:
    """Population Pearson correlation of two scaled arrays of length m.

    The centred cross-product is sum(q * w) - sum(q) * sum(w) / m.  NULL
    when either side is NULL (flat).  Clamped to [-1, 1] so an exact affine
    copy reports 1.
    """
    cross = dot(q, w) - q_sum * w_sum / F.lit(float(m))
    r = cross / (q_norm * w_norm)
    return F.when(q.isNotNull() & w.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def yyyymmdd(d: Column) -> Column:
    """A date written as an 8-character yyyyMMdd label."""
    return F.date_format(d, "yyyyMMdd")


def rank_key(similarity: Column) -> Column:
    """Score used for ranking: rounded to 9 decimals so float noise cannot break ties."""
    return F.round(similarity, 9)
