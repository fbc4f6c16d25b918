"""Operators that turn raw pages and documents into a training corpus for language models.

Each operator takes a DataFrame and returns it with result columns added. A result column overwrites an input column
of the same name; all other columns pass through unchanged, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
