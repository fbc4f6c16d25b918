"""Table locations within a store."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev import schemas
from lossdev.settings import Settings
from lossdev.sources.store import Store
from lossdev.sources.tables import (
    Source,
    conform_to_schema,
    create_empty_df,
    parquet_source,
)

# Areas whose tables are replaced individually.
LANDING = "landing"
ASSUMPTIONS = "assumptions"
HISTORY = "history"
QUALITY = "quality"
GROUND_TRUTH = "answer_key"

# Areas whose tables are published together in one atomic release.
MARTS = "marts"
REPORT = "report"
DIMENSIONS = "dimensions"

# The validated transactions table and its two partitions.
VALIDATED_TRANSACTIONS = "judged_transactions"
VALID_TRANSACTIONS = "fct_claim_transactions"
QUARANTINED_TRANSACTIONS = "quarantined_transactions"


def read_mart(marts: Store, table: str) -> DataFrame:
    """Read a mart or the quarantine table from a warehouse release."""
    if table in (VALID_TRANSACTIONS, QUARANTINED_TRANSACTIONS):
        return conform_to_schema(
            marts.read(VALIDATED_TRANSACTIONS).filter(F.col("table_name") == table),
            table,
        )
    return marts.read(table)


def store_source(store: Store, inputs: Source | None = None) -> Source:
    """Return a source for the tables that the engine and the reports may read, excluding ground truth labels.

    All marts are read from the same release, even if a rebuild is committed between reads.

    Args:
        inputs: Source for all tables other than the marts. Defaults to this store.
    """
    get_marts = cache(lambda: store.release(MARTS))

    def read(table: str) -> DataFrame:
        if table in schemas.MARTS or table in schemas.QUARANTINE:
            return read_mart(get_marts(), table)
        if table in schemas.LABEL_SCHEMAS:
            raise LookupError(
                f"{table} holds labels, which must not feed a reserve or a report"
            )
        if inputs:
            return inputs(table)
        if table in schemas.HISTORY:
            history = store.area(HISTORY)
            return (
                history.read(table)
                if history.exists(table)
                else create_empty_df(store.spark, schemas.HISTORY[table])
            )
        return store.area(
            LANDING if table in schemas.EXTRACT_SCHEMAS else ASSUMPTIONS
        ).read(table)

    return read


def read_dimensions(store: Store) -> dict[str, DataFrame]:
    """Return the rating group and development age dimensions by name, or an empty dict if they were never loaded."""
    if not store.has_release(DIMENSIONS):
        return {}
    release = store.release(DIMENSIONS)
    return {table: release.read(table) for table in schemas.DIMENSION_SCHEMAS}


def get_valuation_marker(settings: Settings) -> str:
    """Return the name of the marker file that records the valuation calendar of a marts release."""
    return f"_valued_{settings.valuation_date}_from_{settings.first_year}_to_age_{settings.final_age_months}"


def valuation_source(store: Store, settings: Settings) -> Source:
    """Return :func:`store_source` after checking that the marts were built for the calendar in ``settings``."""
    if not store.release(MARTS).folder.has(get_valuation_marker(settings)):
        raise ValueError(
            f"the marts in {store.folder.path} were not built for valuation date {settings.valuation_date}, "
            f"first year {settings.first_year} and final age {settings.final_age_months}"
        )
    return store_source(store)


def label_source(spark: SparkSession, folder: str) -> Source:
    """Return a source of outcome and audit labels for training and evaluation, from a store or a Parquet folder."""
    ground_truth = Store(spark, folder).area(GROUND_TRUTH)
    if not ground_truth.folder.exists():
        return parquet_source(spark, folder)

    def read(table: str) -> DataFrame:
        if table == "payment_audits":
            return conform_to_schema(
                ground_truth.read("issue_log").withColumnRenamed(
                    "key", "transaction_id"
                ),
                table,
            )
        return ground_truth.read(table)

    return read
