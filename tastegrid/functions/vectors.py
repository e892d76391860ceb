"""Column expressions over `ARRAY<DOUBLE>` vectors. Arguments are column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TERMS_PER_METHOD = 20


def is_valid_vector(vector: str, rank: int) -> Column:
    """Check that a vector has exactly `rank` elements, all finite. Never returns null."""
    # NaN sorts above infinity, and a null element makes array_contains null.
    return F.expr(
        f"(size({vector}) = {rank} AND array_max({vector}) < double('inf')"
        f" AND NOT array_contains({vector}, double('-inf'))) IS TRUE"
    )


def is_all_zero(vector: str) -> Column:
    """Check whether every element of a vector is zero."""
    return F.expr(f"array_min({vector}) = 0 AND array_max({vector}) = 0")


def dot(left: str, right: str, rank: int) -> Column:
    """Compute the dot product of two vectors of length `rank`, or null if either is null.

    The sum is unrolled because `aggregate` and `zip_with` are interpreted, at more than ten times
    the cost per row. Repeating each partial sum triggers subexpression elimination, so Spark
    generates a separate method for it; one method for all terms would be too large for the JIT.
    This does not apply inside a CASE branch, so compute the product before branching on it.
    """
    terms = [f"get({left}, {k}) * get({right}, {k})" for k in range(rank)]
    starts = range(0, rank, _TERMS_PER_METHOD)
    partial_sums = (
        " + ".join(terms[start : start + _TERMS_PER_METHOD]) for start in starts
    )
    return F.expr(" + ".join(f"greatest({part}, {part})" for part in partial_sums))


def norm(vector: str) -> Column:
    """Compute the L2 norm, using `hypot` to avoid overflow and underflow when squaring."""
    return F.expr(f"aggregate({vector}, 0D, (length, x) -> hypot(length, x))")


def distance(left: str, right: str) -> Column:
    """Compute the Euclidean distance between two vectors."""
    return norm(f"zip_with({left}, {right}, (a, b) -> a - b)")


def l2_normalize(vector: str) -> Column:
    """Scale a nonzero vector to unit length."""
    return F.expr(
        f"aggregate({vector}, 0D, (length, x) -> hypot(length, x),"
        f" length -> transform({vector}, x -> x / length))"
    )


def seeded_random_vector(side: str, key: str, rank: int, seed: int) -> Column:
    """Generate an initial vector, uniform on [0, 1), determined only by the seed, side and id.

    Component k is the first 32 bits of the MD5 of `seed:side:id:k`, divided by 2^32.
    """
    component = "bigint(conv(left(md5(concat(prefix, k)), 8), 16, 10)) / 4294967296D"
    vector = (
        f"transform(CAST(sequence(0, {rank - 1}) AS ARRAY<STRING>), k -> {component})"
    )
    # The outer lambda builds the prefix once per vector instead of once per component.
    prefix = f"concat('{seed}:', {side}, ':', {key}, ':')"
    return F.expr(f"transform(array({prefix}), prefix -> {vector})[0]")


def apply_gradient_step(
    vector: str, other: str, error: str, step_size: float, reg: float
) -> Column:
    """Apply one L2-regularized gradient step to `vector`. `error` is predicted minus actual."""
    gradient = f"{error} * b + {float(reg)}D * a"
    return F.expr(
        f"zip_with({vector}, {other}, (a, b) -> a - {2.0 * step_size}D * ({gradient}))"
    )
