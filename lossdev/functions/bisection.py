"""Root finding as a column expression, so that every row's equation is solved in the same pass."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Predicate = Callable[[Column], Column]


def bisect(predicate: Predicate, low: float, high: float, iterations: int) -> Column:
    """Bisect ``[low, high]`` to find where ``predicate`` becomes true, returning the final interval's midpoint."""

    def make_interval(start: Column, end: Column) -> Column:
        return F.struct(start.alias("low"), end.alias("high"))

    def midpoint(interval: Column) -> Column:
        return (interval["low"] + interval["high"]) / 2

    def halve_interval(interval: Column, _step: Column) -> Column:
        mid = midpoint(interval)
        return F.when(predicate(mid), make_interval(interval["low"], mid)).otherwise(
            make_interval(mid, interval["high"])
        )

    initial_interval = make_interval(F.lit(float(low)), F.lit(float(high)))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(iterations)),
        initial_interval,
        halve_interval,
        midpoint,
    )


def array_sum(array: Column, func: Callable[[Column], Column]) -> Column:
    """Sum ``func`` over an array's elements, returning null if any term is null."""
    return F.aggregate(array, F.lit(0.0), lambda acc, x: acc + func(x))
