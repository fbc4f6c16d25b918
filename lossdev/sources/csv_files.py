"""Read and write CSV extracts, preserving commas, quotes, backslashes, line breaks and surrounding whitespace."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# RFC 4180 quoting, with no whitespace trimming.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
ROWS_PER_FILE = 1_000_000

GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(rows: DataFrame, path: str, gzip: bool = False) -> None:
    """Write a DataFrame as CSV files with headers and nulls as empty fields. The path must not exist.

    Args:
        gzip: Write ``.csv.gz`` files, which :func:`read_csv` decompresses automatically.
    """
    options = {
        **CSV_OPTIONS,
        "timestampFormat": TIMESTAMP_FORMAT,
        "timeZone": "UTC",
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    rows.write.options(**options, **(GZIP_OPTIONS if gzip else {})).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str, keep_empty_text: bool = False
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same line endings, using an explicit schema.

    A header or type mismatch fails the read instead of producing nulls.
    Timestamps without an offset are parsed as UTC.

    Args:
        keep_empty_text: Distinguish ``""`` from an unquoted empty field. By default both are read as null.
    """
    # Set the line separator explicitly, as auto-detection would also normalise line endings inside quoted fields.
    header = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if header and header.value.endswith("\r") else "\n"
    options = {
        **CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "timeZone": "UTC",
    }
    null_value = uuid.uuid4().hex if keep_empty_text else ""
    return (
        spark.read.schema(schema)
        .options(**options)
        .csv(path, lineSep=line_sep, nullValue=null_value)
    )


def add_load_metadata(rows: DataFrame) -> DataFrame:
    """Add source file name and load timestamp columns. Also supports streaming DataFrames."""
    return rows.withColumns(
        {
            "_source_file": F.col("_metadata.file_name"),
            "_loaded_at": F.current_timestamp(),
        }
    )
