"""Column expressions over ratings, predictions and their errors. Arguments are column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegrid.settings import MAX_RATING, MIN_RATING


def is_finite(value: str) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.expr(f"abs({value}) < double('inf')")


def is_observed(rating: str, min_abs: float = 1.0) -> Column:
    """Check that a rating is usable for training: finite and not a near-zero retraction."""
    return F.expr(
        f"abs({rating}) >= {float(min_abs)}D AND abs({rating}) < double('inf')"
    )


def clamp(value: str, low: float = MIN_RATING, high: float = MAX_RATING) -> Column:
    """Clamp a value to `[low, high]`. Null and NaN pass through unchanged."""
    return F.expr(
        f"CASE WHEN isnan({value}) THEN {value}"
        f" WHEN {value} < {float(low)}D THEN {float(low)}D"
        f" WHEN {value} > {float(high)}D THEN {float(high)}D ELSE {value} END"
    )


def round_to_star(value: str) -> Column:
    """Round half up to the nearest whole star on the rating scale."""
    return F.floor(clamp(value) + 0.5).cast("int")


def root_mean_square(error: str) -> Column:
    """Aggregate non-null errors into an RMSE. Returns null if there are none."""
    return F.expr(f"sqrt(avg({error} * {error}))")
