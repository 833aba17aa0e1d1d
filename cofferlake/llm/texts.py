"""Helpers for applying Python functions to whole texts in Arrow batches with bounded memory."""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_CHARS = 2**19
MAX_ARROW_BATCH_BYTES = "8m"

_SPACE = re.compile(r"[\x20\x09-\x0D]")


def encode_utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column), lit("")).cast("binary")


def prepare_udf_input(column: str) -> Column:
    """Encode a text column with `encode_utf8` for use as Python UDF input.

    Several copies of each batch are held off-heap, so this also sets the session's Arrow batch size limit
    to `MAX_ARROW_BATCH_BYTES`, unless it is already configured. The limit does not affect results.
    """
    conf = SparkSession.active().conf
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    conf.set(conf_key, conf.get(conf_key, MAX_ARROW_BATCH_BYTES))
    return encode_utf8(column)


def decode_utf8(texts: pa.Array) -> Iterator[str]:
    """Lazily decode values produced by `encode_utf8`, replacing invalid UTF-8 with U+FFFD."""
    return (text.as_py().decode(errors="replace") for text in texts)


def apply_text_udf(
    function: Callable[[str], object], result_type: str, column: str
) -> Column:
    """Apply `function` to each text in a column, as an Arrow UDF returning the SQL type `result_type`."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([function(text) for text in decode_utf8(texts)], arrow_type)

    return arrow_udf(process_batch, spark_type)(prepare_udf_input(column))


def iter_chunks(text: str) -> Iterator[str]:
    """Yield the whole text in consecutive chunks of about `CHUNK_CHARS`, splitting only before whitespace."""
    start = 0
    while start < len(text):
        whitespace_match = _SPACE.search(text, start + CHUNK_CHARS)
        end = whitespace_match.start() if whitespace_match else len(text)
        yield text[start:end]
        start = end
