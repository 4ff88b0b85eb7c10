"""Statistical aggregates that return null when undefined, instead of raising or returning NaN."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def has_variation(value: Column, window: WindowSpec | None = None) -> Column:
    """Check whether a column is non-constant. A variance check would mistake floating-point noise for variation."""
    return _apply_window(F.min(value), window) < _apply_window(F.max(value), window)


def pair_count(x: Column, y: Column, window: WindowSpec | None = None) -> Column:
    """Count the rows where both ``x`` and ``y`` are non-null."""
    return _apply_window(F.count(F.when(y.isNotNull(), x)), window)


def pearson(
    x: Column, y: Column, min_pairs: int = 2, window: WindowSpec | None = None
) -> Column:
    """Return Pearson's r over non-null pairs, or null if there are fewer than ``min_pairs`` or a column is constant."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    is_defined = (
        (_apply_window(F.count(x), window) >= min_pairs)
        & has_variation(x, window)
        & has_variation(y, window)
    )
    stddev_product = _apply_window(F.stddev_pop(x), window) * _apply_window(
        F.stddev_pop(y), window
    )
    return F.when(
        is_defined,
        F.try_divide(_apply_window(F.covar_pop(x, y), window), stddev_product),
    )


def share(condition: Column) -> Column:
    """Return the fraction of rows where ``condition`` is true, ignoring rows where it is null."""
    return F.avg(condition.cast("double"))
