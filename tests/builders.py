"""Row and table builders with defaults, so each test specifies only the values it needs."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossdev import schemas
from lossdev.vocabulary import ESTIMATE, HANDLER_ROLE, PAYMENT

INPUT_TABLES = [
    *schemas.EXTRACT_SCHEMAS,
    *schemas.ASSUMPTION_SCHEMAS,
    *schemas.LABEL_SCHEMAS,
    *schemas.HISTORY,
]

GLOBAL_PARAMETER_DEFAULTS = {
    "loss_trend": 0.1,
    "cred_full": 8.0,
    "cred_mature_years": 2.0,
    "ext_tail_lag_years": 1.5,
    "ext_inflation_shock": 0.05,
    "adc_attachment_pct": 1.1,
    "adc_exhaustion_pct": 1.5,
    "adc_rate_on_line": 0.2,
}

DateLike = date | str | None


def day(value: DateLike) -> date | None:
    return date.fromisoformat(value) if isinstance(value, str) else value


def utc_timestamp(value: datetime | date | str) -> datetime:
    return datetime.fromisoformat(str(value)).replace(tzinfo=timezone.utc)


def header(
    claim: str,
    accident: DateLike = "2020-01-01",
    reported: DateLike = "2020-01-01",
    group: str | None = "A",
    portfolio: int = 1,
    closed: DateLike = None,
    **overrides: object,
) -> dict:
    return {
        "claim_id": claim,
        "portfolio_id": portfolio,
        "rating_group": group,
        "accident_year": day(accident).year,
        "accident_date": day(accident),
        "report_date": day(reported),
        "close_date": day(closed),
        "status": "Closed" if closed else "Open",
        "received_at": utc_timestamp(accident),
        **overrides,
    }


def payment(
    txn_id: str, claim: str, txn_date: DateLike, amount: str | None, **overrides: object
) -> dict:
    return {
        "transaction_id": txn_id,
        "claim_id": claim,
        "transaction_date": day(txn_date),
        "transaction_type": PAYMENT,
        "amount": amount,
        "received_at": utc_timestamp(txn_date or "2025-01-01"),
        **overrides,
    }


def estimate(
    txn_id: str, claim: str, txn_date: DateLike, amount: str | None, **overrides: object
) -> dict:
    return payment(
        txn_id, claim, txn_date, amount, transaction_type=ESTIMATE, **overrides
    )


def yearly_rows(
    column: str,
    values_by_year: Mapping[int, str | None],
    group: str = "A",
    portfolio: int = 1,
) -> list[dict]:
    """Build premium or rate rows for one rating group."""
    return [
        {
            "portfolio_id": portfolio,
            "accident_year": year,
            "rating_group": group,
            column: value and Decimal(value),
        }
        for year, value in values_by_year.items()
    ]


def assumptions(
    group: str = "A", portfolio: int = 1, **overrides: float | None
) -> dict:
    values = {
        "plan_loss_ratio": 0.6,
        "ext_tail_factor": 1.04,
        "expense_ratio": 0.3,
        **overrides,
    }
    return {"portfolio_id": portfolio, "rating_group": group, **values}


def global_parameter_rows(**overrides: float | None) -> list[dict]:
    return [
        {"parameter": name, "value": value}
        for name, value in {**GLOBAL_PARAMETER_DEFAULTS, **overrides}.items()
    ]


def handler_row(
    handler_id: str,
    role: str | None = HANDLER_ROLE,
    group: str | None = "A",
    portfolio: int = 1,
) -> dict:
    # The name and email address are synthetic.
    identity = {
        "handler_id": handler_id,
        "name": "Zoë Test",
        "email": f"{handler_id}@insurer.example",
    }
    return {
        **identity,
        "portfolio_id": portfolio,
        "role": role,
        "assigned_rating_group": group,
    }


def make_arrow_table(schema: str, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        make_arrow_table(schema, [dict(zip(columns, row)) for row in rows])
    )


def make_headers_df(
    spark: SparkSession, count: int, accident: str = "2020-01-01"
) -> DataFrame:
    """Create otherwise identical claim headers with sequential ids starting at 0."""
    template_df = spark.createDataFrame(
        make_arrow_table(
            schemas.SCHEMAS["claims_header"], [header("", accident, accident)]
        )
    )
    headers_df = template_df.withColumn(
        "claim_id", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    )
    return headers_df.withColumn("claim_id", F.col("claim_id").cast("string"))


def write_tables(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(schemas.SCHEMAS[table], tables.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)
