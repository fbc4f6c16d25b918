"""Publish the report dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lossdev import schemas
from lossdev.operators import claim_reports, claims, history
from lossdev.operators.relational import create_literal_df
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.layout import REPORT, read_dimensions
from lossdev.sources.store import Store
from lossdev.sources.tables import Source

RUN_HISTORY_TABLES = ("parameter_history", "reserve_history", "cover_history")


def publish_report(
    store: Store,
    source: Source,
    settings: Settings = DEFAULTS,
    history_tables: Sequence[str] = RUN_HISTORY_TABLES,
) -> None:
    """Atomically replace the report dataset with the marts, assumptions, staff, run history and dimensions.

    History is filtered to registered runs, and label tables are never published. If the rating group and development
    age dimensions have not been loaded, they are built from the settings, using each group's code as its label.

    Args:
        history_tables: The history tables available in the source, excluding the run registry.
    """
    tables = {
        table: source(table)
        for table in [*schemas.MARTS, *schemas.ASSUMPTION_SCHEMAS, "reserving_runs"]
    }
    for table in history_tables:
        tables[table] = source(table).join(
            tables["reserving_runs"].select("run_id"), "run_id", "left_semi"
        )
    tables["dim_date"] = claims.date_dim(
        tables["fct_claim"], tables["fct_claim_transactions"]
    )
    tables["dim_rating_group"] = build_rating_group_dim(store.spark, settings)
    tables["dim_development_age"] = build_development_age_dim(store.spark, settings)
    tables |= read_dimensions(store)
    tables["fct_claim"] = claims.with_durations(tables["fct_claim"], settings)
    with store.new_release(REPORT) as dataset:
        dataset.write_all(tables)


def get_headline_metrics(store: Store, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each portfolio's headline metrics, reading only the published dataset."""
    dataset = store.release(REPORT)
    return claim_reports.portfolio_headlines(
        dataset.read_as_written("fct_claim"),
        dataset.read("fct_premium_rate"),
        dataset.read("reserve_history"),
        history.get_promoted_run(dataset.read("reserving_runs")),
        settings,
    )


def build_rating_group_dim(
    spark: SparkSession, settings: Settings = DEFAULTS
) -> DataFrame:
    return create_literal_df(
        spark,
        *[{"rating_group": group, "label": group} for group in settings.rating_groups]
    )


def build_development_age_dim(
    spark: SparkSession, settings: Settings = DEFAULTS
) -> DataFrame:
    return create_literal_df(
        spark,
        *[{"dev_age_months": age, "sequence_order": age // 12} for age in settings.ages]
    )
