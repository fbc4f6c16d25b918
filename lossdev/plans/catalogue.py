"""Registry of predefined queries by name. Each takes a SparkSession, an input folder and optional settings."""

import inspect

from lossdev.plans import (
    cleaning,
    history,
    learning,
    marts,
    reporting,
    reserving,
    triangles,
    validation,
)

QUERIES = {
    name: query
    for module in (
        cleaning,
        validation,
        marts,
        triangles,
        reserving,
        history,
        reporting,
        learning,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
