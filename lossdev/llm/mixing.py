"""Mixing sources to target weights, using full epochs followed by a weighted sample without replacement.

Each document's sampling key is an exponential variate divided by its quality weight. Selecting documents in key order
is weighted sampling without replacement (Efraimidis and Spirakis, 2006), so a source's final, partial epoch is the
prefix of that order whose sizes add up to its remaining budget.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.llm.documents import with_doc_key, apply_text_udf, unpack_row
from lossdev.llm.frames import (
    Stage,
    skew_aware_join,
    number_rows,
    with_running_totals,
    staged,
    workspace,
)
from lossdev.llm.words import SPACE, SPACED

Weights = Mapping[str | None, float] | Sequence[float]

MIN_QUALITY = 1e-3
DRAW_BITS = 52
NON_PROSE_BYTES = bytes(
    byte for byte in range(128) if not (chr(byte).isalpha() or chr(byte) in " \n.,")
)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    quality: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in a mix with the given source weights.

    A null text has no words, and a null source is a separate source. Documents without words appear in full epochs
    only. Rows with the same id and text share a sampling key and are sampled together. Empty input gives empty output.

    Args:
        weights: A mapping from source to weight, where unlisted sources get zero; or a list of weights assigned
            cyclically to the sources, sorted by name with null last.
        budget: The target word count, as a multiple of the corpus's word count.
        max_epochs: The maximum number of passes over a source. Its excess budget goes to the other sources by weight.
        quality: A column of sampling weights, higher being likelier. Null, NaN and values below 0.001 count as 0.001.
            Defaults to the squared fraction of a text's bytes that are plain prose.

    Returns:
        The documents with ``size`` in words, ``copies`` to include, and their source's ``source_size`` and ``target``.
        Without duplicate rows, the word count sampled from a source is within half a document of its target.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget < 0 or max_epochs < 1:
        raise ValueError(
            "weights and budget cannot be negative, and at least one weight and one epoch are needed"
        )
    rows = with_doc_key(docs).withColumn(
        "found",
        apply_text_udf(
            _measure_size_and_quality, "size long, quality double", "row.text"
        ),
    )
    rows = rows.select(
        "row",
        F.struct(
            F.col("row.source").isNull().alias("unnamed"),
            F.col("row.source").alias("name"),
        ).alias("source"),
        F.col("found.size").alias("size"),
        _sampling_key(
            F.col("row")[quality] if quality else F.col("found.quality"), seed
        ).alias("key"),
    )
    with workspace(docs.sparkSession) as stage:
        running_totals = stage(
            with_running_totals(
                stage(rows.drop("row")), ["source", "key"], ["size"], stage
            )
        )
        sources = running_totals.groupBy("source").agg(
            F.count("*").alias("count"),
            F.sum("size").alias("source_size"),
            F.min("size_before").alias("start"),
        )
        sources = stage(
            _allocate_budget(
                _with_weights(sources, weights, stage), budget, max_epochs, stage
            )
        )
        plan = staged(
            sources.join(_find_cutoff_keys(running_totals, sources), "source", "left")
        )
    sampled = F.when(
        (F.col("key") <= F.col("last_key")) & (F.col("size") > 0), 1
    ).otherwise(0)
    return unpack_row(
        skew_aware_join(rows, plan, "source", "key"),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=F.col("epochs") + sampled,
    )


def repeat_documents(mix: DataFrame) -> DataFrame:
    """Explode the output of :func:`mix_sources` into ``copies`` rows per document, each with a zero-based ``epoch``."""
    return mix.withColumn(
        "epoch", F.explode(F.slice(F.sequence(F.lit(0), "copies"), 1, F.col("copies")))
    )


def _measure_size_and_quality(texts: list[bytes]) -> dict[str, list]:
    sizes, qualities = [], []
    for text in texts:
        in_word = np.frombuffer(text.translate(SPACED) + b" ", np.uint8) != SPACE
        sizes.append(np.count_nonzero(in_word[:-1] > in_word[1:]))
        qualities.append(
            (len(text.translate(None, NON_PROSE_BYTES)) / max(len(text), 1)) ** 2
        )
    return {"size": sizes, "quality": qualities}


def _sampling_key(quality: Column, seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc"), 64 - DRAW_BITS) + 0.5
    ) / (1 << DRAW_BITS)
    return -F.log(uniform) / F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)
    )


def _with_weights(sources: DataFrame, weights: Weights, stage: Stage) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(
                F.col("source.name").eqNullSafe(name), float(value)
            ).otherwise(weight)
        return stage(sources.withColumn("weight", weight))
    weight = F.lit([float(value) for value in weights])[
        (F.col("number") % len(weights)).cast("int")
    ]
    return number_rows(sources, ["source"], stage).withColumn("weight", weight)


def _allocate_budget(
    sources: DataFrame, budget: float, max_epochs: int, stage: Stage
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess of capped sources (water-filling).

    Sources reach their caps in order of size-to-weight ratio. Treating a prefix of that order as capped gives a number
    of words per unit of weight for the remaining sources, and the fill level is the maximum over all prefixes.
    """
    total_size = sources.agg(F.sum("source_size")).scalar()
    weighted = sources.filter("weight > 0")
    sort_keys = [F.col("source_size") / F.col("weight"), "source"]
    remaining_budget = budget * total_size - max_epochs * F.col("source_size_before")
    fill_level = F.max(
        F.try_divide(
            remaining_budget,
            weighted.agg(F.sum("weight")).scalar() - F.col("weight_before"),
        )
    )
    fill_level = (
        with_running_totals(weighted, sort_keys, ["source_size", "weight"], stage)
        .agg(fill_level)
        .first()[0]
        or 0.0
    )
    target = F.least(
        F.col("source_size") * float(max_epochs), F.col("weight") * fill_level
    )
    epochs = F.zeroifnull(F.floor(F.try_divide(target, F.col("source_size")))).cast(
        "int"
    )
    return sources.select(
        "source",
        "count",
        "source_size",
        "start",
        target.alias("target"),
        epochs.alias("epochs"),
    )


def _find_cutoff_keys(running_totals: DataFrame, sources: DataFrame) -> DataFrame:
    """Return, per source, the sampling key of the last document of which more than half fits in the partial epoch."""
    remaining_budget = F.col("target") - F.col("epochs") * F.col("source_size")
    within_budget = (
        F.col("size_before") - F.col("start") + F.col("size") / 2 < remaining_budget
    )
    return (
        skew_aware_join(running_totals, sources, "source", "key")
        .filter(within_budget)
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
