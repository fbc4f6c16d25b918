"""Deterministic random draws derived from a hash of the record key.

A record gets the same draw regardless of row order, partitioning or task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import Operand, as_column

MANTISSA_BITS = 53

# The Poisson(1) tail probability above this count is smaller than the resolution of a uniform draw.
MAX_POISSON_COUNT = 18


def uniform(seed: int, *key_cols: Operand) -> Column:
    """Return a uniform draw in [0, 1) determined by the seed and key columns."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *map(as_column, key_cols)), 64 - MANTISSA_BITS
    )
    return bits / float(2**MANTISSA_BITS)


def uniform_to_poisson(draw: Column) -> Column:
    """Convert a uniform draw to a Poisson(1) count using the inverse CDF."""
    cdf = math.exp(-1)
    count = F.when(draw < cdf, 0)
    for k in range(1, MAX_POISSON_COUNT):
        cdf += math.exp(-1) / math.factorial(k)
        count = count.when(draw < cdf, k)
    return count.otherwise(MAX_POISSON_COUNT)
