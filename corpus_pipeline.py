"""Build shuffled training shards from raw documents. Each stage's output is materialised before the next stage runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev.llm.decontamination import find_contamination
from lossdev.llm.documents import read_table, unpack_row
from lossdev.llm.frames import staged, workspace
from lossdev.llm.jaccard_join import drop_near_duplicates
from lossdev.llm.mixing import mix_sources, repeat_documents
from lossdev.llm.queries import (
    MIX_PARAMS,
    NUM_SHARDS,
    TOXICITY_THRESHOLD,
    toxicity_model,
)
from lossdev.llm.sharding import assign_shards
from lossdev.llm.toxicity import score_toxicity


def _select_inputs(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, packing the originals into a ``row`` struct so they cannot be overwritten."""
    return docs.select(F.struct("*").alias("row"), *columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by the model trained on the labels in ``sf_dir``.

    Null and empty texts are kept, and rows are not deduplicated.
    """
    scored_df = score_toxicity(
        _select_inputs(docs, "text"), toxicity_model(spark, sf_dir)
    )
    return unpack_row(scored_df.filter(F.col("score") < TOXICITY_THRESHOLD))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group. Texts without words are kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Texts without words are kept."""
    flagged_df = find_contamination(
        _select_inputs(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return unpack_row(flagged_df.filter(~F.col("contaminated")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, emitting each document 0, 1 or 2 times. Null counts as a separate source."""
    return unpack_row(
        repeat_documents(
            mix_sources(_select_inputs(docs, "doc_id", "text", "source"), **MIX_PARAMS)
        )
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``. Every row gets its own slot, including duplicates."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Extra columns pass through, and empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as materialise:
        for _, transform in STAGES[:-1]:
            docs = materialise(transform(spark, docs, sf_dir))
        return staged(STAGES[-1][1](spark, docs, sf_dir))
