"""Queries that run each operator with its production parameters on the full tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev.llm.decontamination import find_contamination
from lossdev.llm.documents import read_table, encode_utf8
from lossdev.llm.html_extraction import extract_main_text
from lossdev.llm.jaccard_join import jaccard_join
from lossdev.llm.licences import UNKNOWN, fit_licences, scan_licences
from lossdev.llm.line_dedup import dedup_lines
from lossdev.llm.mixing import mix_sources
from lossdev.llm.sharding import assign_shards
from lossdev.llm.suffix_dedup import remove_duplicate_substrings
from lossdev.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

TOXICITY_THRESHOLD = 0.7
MIX_PARAMS = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}
NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8


def _array_size(column: str) -> Column:
    return F.size(column).cast("long")


def _is_held_out() -> Column:
    """Return a predicate for the third of the documents whose labels are held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document without the lines that are within one word edit of an earlier line."""
    cleaned = dedup_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        F.col("n_lines").cast("long"),
        _array_size("removed_lines").alias("n_removed"),
        "text",
    )


def licence_families(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's confirmed licence families as a comma-separated string, or ``unknown``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licences(docs, fit_licences(docs)).select(
        "doc_id",
        F.coalesce(
            F.nullif(F.array_join("licences", ","), F.lit("")), F.lit(UNKNOWN)
        ).alias("licences"),
        "n_paragraphs",
        _array_size("findings").alias("n_findings"),
        F.round("unknown_probability", 6).alias("unknown_probability"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return pages.select(
        "page_id", "url", "text", n_chars, "neighbour_url", "n_shared_lines"
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the folder's labels, excluding the held-out set."""
    labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, toxicity_model(spark, folder)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_clauses",
        "clause_weight",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component and link count, at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).drop("text")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, record size and checksum. Shards are balanced by row count."""
    size = (F.length(encode_utf8("text")).cast("long") + RECORD_HEADER_BYTES).alias(
        "size"
    )
    records = read_table(spark, folder, "documents").select(
        "doc_id", size, F.crc32(encode_utf8("text")).alias("text_crc32")
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(records, NUM_SHARDS).select(
        *records.columns, strategy, "shard", "slot", grown_shard, "row_number"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix."""
    mix = mix_sources(
        read_table(spark, folder, "documents").select("doc_id", "text", "source"),
        **MIX_PARAMS
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram, and summarise the matching benchmark items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise what remains of each document after removing all duplicate substrings of at least 400 bytes."""
    n_bytes = F.length(encode_utf8("text")).cast("long")
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
