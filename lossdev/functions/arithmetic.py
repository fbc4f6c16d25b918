"""Null-propagating arithmetic.

Spark's ``sum``, ``least`` and ``greatest`` skip nulls, which would turn a missing premium into a reserve of zero.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

Operand = Column | str | float


def as_column(operand: Operand) -> Column:
    """Convert a column, column name or numeric literal to a Column."""
    return F.col(operand) if isinstance(operand, str) else F.lit(operand)


def safe_divide(numerator: Operand, denominator: Operand) -> Column:
    """Divide in double precision, returning null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def clip_lower(value: Column, lower_bound: Operand) -> Column:
    """Clip a value to a lower bound, returning null if either is null."""
    lower_bound = as_column(lower_bound)
    return F.when(value < lower_bound, lower_bound).when(lower_bound.isNotNull(), value)


def clip_upper(value: Column, upper_bound: Operand) -> Column:
    """Clip a value to an upper bound, returning null if either is null."""
    upper_bound = as_column(upper_bound)
    return F.when(value > upper_bound, upper_bound).when(upper_bound.isNotNull(), value)


def strict_sum(
    value: Operand, window: WindowSpec | None = None, where: Column | None = None
) -> Column:
    """Sum over a group or window, returning null if any term is null. ``where`` filters the rows to include."""
    value = as_column(value)
    is_null, term = value.isNull(), value
    if where is not None:
        is_null = where & is_null
        term = F.when(where, value)
    null_count = F.count_if(is_null)
    total = F.sum(term)
    if window is not None:
        null_count = null_count.over(window)
        total = total.over(window)
    return F.when(null_count == 0, total)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))
