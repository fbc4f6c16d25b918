"""Rebuild the star schema from the raw extract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev import schemas
from lossdev.book import Book
from lossdev.functions.money import sum_money
from lossdev.operators import claims, ledger
from lossdev.operators.relational import union_all
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.layout import (
    VALIDATED_TRANSACTIONS,
    MARTS,
    QUARANTINED_TRANSACTIONS,
    VALID_TRANSACTIONS,
    read_mart,
    get_valuation_marker,
)
from lossdev.sources.scratch import temporary_copy
from lossdev.sources.store import Store
from lossdev.sources.tables import Source, conform_to_schema


def build_warehouse(
    store: Store, source: Source, settings: Settings = DEFAULTS
) -> None:
    """Publish the six marts and the quarantine table as one atomic release.

    Headers are cleaned once, and the ledger is validated and written once. The other marts are derived from both.
    """
    raw_book = Book(source, settings)
    with store.new_release(MARTS) as marts, temporary_copy(
        store.spark, raw_book.claims
    ) as clean_claims_df:
        marts.folder.touch(get_valuation_marker(settings))
        marts.write(
            VALIDATED_TRANSACTIONS,
            _route_ledger_rows(raw_book.using(claims=clean_claims_df).flagged),
            partition_by="table_name",
        )
        valid_df = read_mart(marts, VALID_TRANSACTIONS)
        quarantine_df = read_mart(marts, QUARANTINED_TRANSACTIONS)
        book = raw_book.using(
            claims=clean_claims_df, valid=valid_df, quarantine=quarantine_df
        )
        marts.write_all(
            {
                "fct_claim": book.claim_fact.sortWithinPartitions("claim_id"),
                "fct_triangle_cell": book.triangle,
                "fct_premium_rate": book.premium_rates,
                "fct_data_quality_exceptions": book.exceptions,
                "dim_accident_year": claims.accident_year_dim(
                    clean_claims_df, settings
                ),
            }
        )


def compute_control_totals(source: Source) -> DataFrame:
    """Return each mart's row count, portfolio count and total paid, to reconcile against the previous build."""
    paid_exprs = {
        "fct_claim": sum_money("cumulative_paid"),
        "fct_claim_transactions": sum_money("amount", ledger.is_payment()),
        "fct_triangle_cell": sum_money("incremental_paid"),
    }

    def compute_table_totals(table: str) -> DataFrame:
        df = source(table)
        agg_exprs: dict[str, Column] = {
            "table_name": F.lit(table),
            "row_count": F.count("*"),
        }
        if "portfolio_id" in df.columns:
            agg_exprs["portfolio_count"] = F.count_distinct("portfolio_id")
        if table in paid_exprs:
            agg_exprs["paid_total"] = paid_exprs[table]
        return df.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])

    return union_all(map(compute_table_totals, schemas.MARTS))


def _route_ledger_rows(flagged_df: DataFrame) -> DataFrame:
    """Tag each ledger row with its target table and null out the amount columns that table does not use."""
    is_valid = F.col("is_valid")
    routing_cols = {
        "table_name": F.when(is_valid, VALID_TRANSACTIONS).otherwise(
            QUARANTINED_TRANSACTIONS
        ),
        "amount": F.when(is_valid, F.col("amount_numeric")),
        **{
            name: F.when(~is_valid, F.col(name))
            for name in ("amount_raw", "amount_numeric")
        },
    }
    return conform_to_schema(
        ledger.with_rejection_reasons(flagged_df).withColumns(routing_cols),
        VALIDATED_TRANSACTIONS,
    )
