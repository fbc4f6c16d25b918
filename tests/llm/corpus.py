"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row doc found count hot cold lane slice step number node group key size copies first lines chosen spans rest "
    "page tie position score findings shard n_links n_lines n_words kept a.b"
).split()


def prose(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(
    tokens: list, rng: random.Random, n_edits: int, alphabet: list
) -> list:
    """Return a copy of ``tokens`` with up to ``n_edits`` random insertions, deletions or substitutions."""
    tokens = list(tokens)
    for _ in range(n_edits):
        pos = rng.randint(0, len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return tokens


def shingles(words: Sequence[bytes], size: int) -> set[tuple]:
    """Return the distinct word n-grams of length ``size``. A shorter, non-empty text forms a single shingle."""
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
        if words
    }


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls, blanks, a very long text, duplicate rows, a duplicate id and non-ASCII text."""
    duplicate_row = (-5, prose(-5, 120))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \n\t\r\n"),
        (-4, prose(-4, 60_000, 10**6)),
        duplicate_row,
        duplicate_row,
        (-6, prose(-6, 30)),
        (-6, prose(-7, 30)),
        (None, prose(-8, 30)),
        (None, None),
        (-9, "Éß 日本語 x \x00 🙂 ÀB ab"),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_preserved(
    result_df: DataFrame, *overwritten_columns: str
) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.collect()
    assert rows
    assert {
        name for name in CONFLICTING_COLUMNS if any(row[name] != "mine" for row in rows)
    } == set(overwritten_columns)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def run_duckdb_query(sql: str, folder: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return sort_rows(conn.sql(sql).fetchall())
