"""Input table sources. A source is any function that maps a table name to a DataFrame."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossdev.schemas import SCHEMAS

Source = Callable[[str], DataFrame]


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a table's declared columns, dropping any others, such as load metadata."""
    schema = StructType.fromDDL(SCHEMAS[table])
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer can identify as empty."""
    struct_type = StructType.fromDDL(schema)
    return (
        spark.range(1)
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in struct_type])
        .limit(0)
    )


def parquet_source(spark: SparkSession, folder: str) -> Source:
    """Return a source that reads ``<folder>/<table>.parquet``, which may be a file or a folder."""
    return lambda table: spark.read.schema(SCHEMAS[table]).parquet(
        f"{folder}/{table}.parquet"
    )


def catalog_source(spark: SparkSession, namespace: str | None = None) -> Source:
    """Return a source that reads tables or views from the session's catalog."""
    return lambda table: conform_to_schema(
        spark.table(f"{namespace}.{table}" if namespace else table), table
    )


def jdbc_source(
    spark: SparkSession,
    options: Mapping[str, str],
    table_options: Mapping[str, Mapping[str, str]] | None = None,
) -> Source:
    """Return a source that reads database tables over JDBC.

    Args:
        options: Spark JDBC options shared by all tables, such as ``url``, ``user`` and ``fetchsize``.
        table_options: Additional options per table. Set ``partitionColumn``, ``lowerBound``, ``upperBound``
            and ``numPartitions`` for a large table, or it is read by a single task.
    """

    def read(table: str) -> DataFrame:
        read_options = {
            "dbtable": table,
            **options,
            **(table_options or {}).get(table, {}),
        }
        return conform_to_schema(
            spark.read.format("jdbc").options(**read_options).load(), table
        )

    return read
