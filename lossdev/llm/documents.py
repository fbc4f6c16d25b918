"""Helpers to read documents, pass their text to Python in bounded chunks, and add result columns to the input rows."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossdev.session import configure

BatchStep = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Rows of text are large, so batches and file splits are bounded in bytes rather than rows.
TEXT_SPARK_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.files.openCostInBytes": "1m",
}
SLICE_BYTES = 2 << 20
SLICE_ROWS = 1 << 13
MAX_BUFFERED_BYTES = 16 << 20


def read_table(spark: SparkSession, base_path: str, table_name: str) -> DataFrame:
    """Read the table stored at ``<base_path>/<table_name>.parquet``."""
    return configure(spark, TEXT_SPARK_DEFAULTS).read.parquet(
        f"{base_path}/{table_name}.parquet"
    )


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, mapping null to empty bytes."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def pack_row(df: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with an operator's intermediate columns."""
    return df.select(F.struct("*").alias("row"))


def unpack_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, replacing input columns of the same name."""
    input_cols = {name: F.col("row")[name] for name in df.schema["row"].dataType.names}
    input_cols = {
        name: column
        for name, column in input_cols.items()
        if name in result_cols or name.lower() not in result_cols
    }
    return df.select(
        [column.alias(name) for name, column in (input_cols | result_cols).items()]
    )


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Pack documents and add a ``doc`` key that sorts by id, nulls last, and distinguishes texts that share an id."""
    doc_id = F.col("row.doc_id")
    key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64("row.text").alias("check"),
    )
    return pack_row(docs).withColumn("doc", key)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def slice_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield consecutive chunks of whole texts, limiting bytes and rows to keep derived arrays small."""
    chunk, chunk_bytes = [], 0
    for text in texts.to_numpy(zero_copy_only=False):
        chunk.append(text)
        chunk_bytes += len(text)
        if chunk_bytes >= SLICE_BYTES or len(chunk) == SLICE_ROWS:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def reading_first(step: BatchStep) -> BatchStep:
    """Wrap a step that consumes all of its task's batches so that it emits output only after the last one.

    A worker that sends large results while input is still streaming in can fill its socket in both directions and
    deadlock the task. Results are buffered in memory up to ``MAX_BUFFERED_BYTES``, then spilled to a temporary file.
    """

    def run_buffered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = step(batches)
        if (first_batch := next(results, None)) is None:
            return
        with SpooledTemporaryFile(MAX_BUFFERED_BYTES) as buffer:
            with pa.ipc.new_stream(buffer, first_batch.schema) as writer:
                for result in chain([first_batch], results):
                    writer.write_batch(result)
            buffer.seek(0)
            yield from pa.ipc.open_stream(buffer)

    return run_buffered


def apply_text_udf(
    func: Callable[[list[bytes]], Mapping[str, Sequence]],
    schema_ddl: str,
    text: Column | str,
) -> Column:
    """Compute a ``schema_ddl`` struct for each text. ``func`` takes a chunk of texts and returns values by column."""
    fields = list(arrow_schema(schema_ddl))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in map(func, slice_texts(batch)):
                yield pa.StructArray.from_arrays(
                    [pa.array(values[f.name], f.type) for f in fields], fields=fields
                )

    return F.arrow_udf(process_batches, StructType.fromDDL(schema_ddl))(
        encode_utf8(text)
    )


def with_text_metrics(
    docs: DataFrame,
    func: Callable[[list[bytes]], Mapping[str, Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns that ``func`` computes from each document's text, as in :func:`apply_text_udf`."""
    metrics_df = pack_row(docs).withColumn(
        "found", apply_text_udf(func, schema_ddl, "row.text")
    )
    return unpack_row(
        metrics_df,
        **{
            name: F.col("found")[name]
            for name in metrics_df.schema["found"].dataType.names
        },
    )
