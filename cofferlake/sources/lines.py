"""Line-by-line CSV ingestion, so that one malformed line never fails a whole file.

Every line gets a `status`: BAD_SHAPE if it does not split into the expected fields, BAD_VALUE if an
amount, date or timestamp cannot be parsed, and otherwise OK. Values are not trimmed, and empty fields
become null. Spark's CSV reader is not used because it repairs broken quoting and parses formats leniently.
"""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, min_by, nullif, split, when

from cofferlake.functions.dates import timestamp_ntz_literal
from cofferlake.functions.parsing import parse_or_null, split_quoted, unquote
from cofferlake.operators.frames import cached, union_all
from cofferlake.operators.joins import join_skewed, prefilter_by_batch_keys
from cofferlake.sources.bronze import Bronze
from cofferlake.sources.declarations import LANDED_AT, LOAD_TIME, Field, RawTable
from cofferlake.sources.tables import PrePublishHook
from cofferlake.storage import materialize

logger = logging.getLogger(__name__)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` into one row per `line`, with its `file_name` and a unique `line_id`."""
    return _read_numbered_lines(spark, path).drop("block_start")


def read_lines_with_header(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `read_lines`, but attach each file's first line to its remaining lines as `header`."""
    lines = materialize(_read_numbered_lines(spark, path))
    headers = (
        lines.where("block_start = 0")
        .groupBy("file_name")
        .agg(
            F.min("line_id").alias("header_id"),
            min_by("line", "line_id").alias("header"),
        )
    )
    data_lines = join_skewed(lines, headers, ["file_name"]).where(
        "line_id <> header_id"
    )
    return data_lines.select("line_id", "file_name", "header", "line")


def parse_by_position(lines: DataFrame, raw_table: RawTable) -> DataFrame:
    """Parse lines with all fields in schema order, optionally quoted, adding `status` and the table's columns."""
    fields = raw_table.delivered_fields
    tokenized = lines.withColumn("_fields", split_quoted("line", len(fields)))
    raw_values = {
        field: unquote(get("_fields", index)) for index, field in enumerate(fields)
    }
    return _cast_fields(tokenized, raw_values).drop("_fields")


def parse_by_header(
    lines: DataFrame, raw_table: RawTable, load_time: datetime
) -> DataFrame:
    """Parse unquoted lines using their `header`, adding `status` and the table's columns.

    Unknown columns are ignored, and duplicate names resolve to the first occurrence. Columns missing
    from the header get their declared default; an empty field is an explicit null and is not defaulted.
    """
    tokenized = lines.withColumns(
        {"_names": split("header", ","), "_fields": split("line", ",")}
    )
    shape_checked = tokenized.withColumn(
        "_fields", expr("IF(size(_fields) = size(_names), _fields, NULL)")
    )
    raw_values = {
        field: expr(
            f"get(_fields, CAST(array_position(_names, '{field.name}') AS INT) - 1)"
        )
        for field in raw_table.delivered_fields
    }

    def apply_default(field: Field) -> Column:
        default = (
            timestamp_ntz_literal(load_time)
            if field.default is LOAD_TIME
            else lit(field.default).cast(field.type)
        )
        is_omitted = expr(
            f"status = 'OK' AND NOT array_contains(_names, '{field.name}')"
        )
        return when(is_omitted, default).otherwise(col(field.name))

    defaults = {
        field.name: apply_default(field)
        for field in raw_values
        if field.default is not None
    }
    return (
        _cast_fields(shape_checked, raw_values)
        .withColumns(defaults)
        .drop("_names", "_fields")
    )


def load_files(
    bronze: Bronze,
    parsed: Mapping[RawTable, DataFrame],
    load_time: datetime,
    before_publish: PrePublishHook | None = None,
) -> DataFrame:
    """Append valid lines from new files to Bronze with `landed_at` set to `load_time`, and quarantine malformed lines.

    Files are identified by table and file name, regardless of load time. Returns a report, also logged under
    the next `load_no`, of each input `table_name` and `file_name` with a `status` of LOADED or SKIPPED.

    Args:
        before_publish: Hook called with the report after the lines are stored. The load is logged only if it succeeds.
    """
    log = bronze.file_log()
    input_files = union_all(
        _store_new_files(bronze, raw_table, lines, load_time).selectExpr(
            f"'{raw_table.name}' AS table_name", "file_name"
        )
        for raw_table, lines in parsed.items()
    )
    previous_loads = (
        log.read()
        if log.exists()
        else input_files.limit(0).selectExpr("*", "0 AS load_no", "'' AS status")
    )
    load_no = (previous_loads.agg(F.max("load_no")).first()[0] or 0) + 1
    report = input_files.join(
        previous_loads.where("status = 'LOADED'"), input_files.columns, "left"
    ).select(
        lit(load_no).alias("load_no"),
        timestamp_ntz_literal(load_time).alias("load_time"),
        *input_files.columns,
        expr("IF(status IS NULL, 'LOADED', 'SKIPPED') AS status"),
    )
    log.append(report, before_publish=before_publish)
    log_entries = log.read().where(col("load_no") == load_no)
    if skipped_count := log_entries.where("status = 'SKIPPED'").count():
        logger.warning(
            "load %d skipped %d files that were loaded before; see %s",
            load_no,
            skipped_count,
            log.path,
        )
    return log_entries


def read_stored_lines(bronze: Bronze, raw_table: RawTable) -> DataFrame:
    """Return the `line_id` and `status` of every stored line, with parsed values where the status is OK."""
    value_columns = [field.name for field in raw_table.delivered_fields]
    valid = (
        bronze.file_rows(raw_table)
        .read()
        .selectExpr("line_id", "'OK' AS status", *value_columns)
    )
    malformed = bronze.unreadable_lines(raw_table).read().select("line_id", "status")
    return valid.unionByName(malformed, allowMissingColumns=True)


def _store_new_files(
    bronze: Bronze, raw_table: RawTable, parsed: DataFrame, load_time: datetime
) -> DataFrame:
    """Append lines to Bronze and quarantine, skipping files each already has, and return all input file names.

    Each table is checked independently and gets a file's lines in one write, so a failure between writes is safe to retry.
    """
    value_columns = [field.name for field in raw_table.delivered_fields]
    landed = parsed.withColumns(
        {
            "line": expr("IF(status = 'OK', NULL, line)"),
            LANDED_AT: timestamp_ntz_literal(load_time),
        }
    )
    with cached(landed) as df:
        input_files = materialize(df.select("file_name").distinct())
        valid = df.where("status = 'OK'").select(
            "line_id", "file_name", *value_columns, LANDED_AT
        )
        malformed = df.where("status <> 'OK'").drop(*value_columns)
        for table, lines in (
            (bronze.file_rows(raw_table), valid),
            (bronze.unreadable_lines(raw_table), malformed),
        ):
            if table.exists():
                stored_files = materialize(
                    prefilter_by_batch_keys(
                        table.read().select("file_name"), input_files, "file_name"
                    ).distinct()
                )
                lines = join_skewed(lines, stored_files, ["file_name"], "left_anti")
            table.append(lines)
    return input_files


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "value AS line",
    )


def _cast_fields(tokenized: DataFrame, raw_values: Mapping[Field, Column]) -> DataFrame:
    """Cast raw strings to their declared types and add `status`. A null `_fields` marks a line as BAD_SHAPE."""
    to_parse = [field for field in raw_values if field.type != "string"]
    parsed = tokenized.withColumns(
        {field.name: nullif(text, lit("")) for field, text in raw_values.items()}
    ).withColumns(
        {f"_{field.name}": parse_or_null(field.name, field.type) for field in to_parse}
    )
    parse_failed = " OR ".join(
        [
            "false",
            *[
                f"{field.name} IS NOT NULL AND _{field.name} IS NULL"
                for field in to_parse
            ],
        ]
    )
    status = expr(
        f"CASE WHEN _fields IS NULL THEN 'BAD_SHAPE' WHEN {parse_failed} THEN 'BAD_VALUE' ELSE 'OK' END"
    )
    value_columns = {
        field.name: f"_{field.name}" if field in to_parse else field.name
        for field in raw_values
    }
    return parsed.withColumn("status", status).selectExpr(
        *tokenized.columns,
        "status",
        *[
            f"IF(status = 'OK', {value}, NULL) AS {name}"
            for name, value in value_columns.items()
        ],
    )
