"""Data quality checks for raw tables. These validate the constraints that source files cannot enforce."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit, trim

from cofferlake.functions.text import normalize_code
from cofferlake.operators.frames import union_all
from cofferlake.operators.joins import join_skewed
from cofferlake.quality.generic import find_orphan_rows, find_duplicate_values
from cofferlake.sources.declarations import CARD, RAW_TABLES_BY_NAME, Field, RawTable
from cofferlake.sources.extracts import Source


def find_duplicate_keys(source: Source, table: RawTable) -> DataFrame:
    """Find keys that are duplicated after normalization. `spellings` counts each key's distinct raw values."""
    normalized_key = trim(table.key) if table is CARD else normalize_code(table.key)
    return (
        source(table)
        .groupBy(lit(table.name).alias("table_name"), normalized_key.alias("key_value"))
        .agg(
            count("*").alias("row_count"), count_distinct(table.key).alias("spellings")
        )
        .where("key_value <> '' AND row_count > 1")
    )


def profile_completeness(source: Source, table: RawTable) -> DataFrame:
    """Count the rows, nulls and blank strings for each column in a single scan."""

    def build_profile_expr(field: Field) -> str:
        blank_count_expr = (
            f"count_if(trim({field.name}) = '')" if field.type == "string" else "0L"
        )
        return f"""struct('{field.name}' AS column_name, count(*) AS row_count,
                          count(*) - count({field.name}) AS null_count, {blank_count_expr} AS blank_count)"""

    profiles = source(table).selectExpr(
        f"array({', '.join(map(build_profile_expr, table.fields))}) AS profiles"
    )
    return profiles.selectExpr(f"'{table.name}' AS table_name", "inline(profiles)")


def count_constraint_violations(source: Source, table: RawTable) -> DataFrame:
    """Count the violating rows per raw key and declared constraint, without cleaning the data first.

    A null can only violate NOT_NULL.
    """
    df = source(table)
    violations = [_find_row_rule_violations(df, table)]
    for field in table.fields:
        if field.unique and field.name != table.key:
            duplicates = find_duplicate_values(df, field.name).select(field.name)
            violations.append(
                _label_violations(
                    join_skewed(df, duplicates, [field.name], "left_semi"),
                    table,
                    field,
                    "UNIQUE",
                )
            )
        if field.refers_to:
            parent = RAW_TABLES_BY_NAME[field.refers_to]
            parent_keys = (
                source(parent).selectExpr(f"{parent.key} AS {field.name}").distinct()
            )
            violations.append(
                _label_violations(
                    find_orphan_rows(df, field.name, parent_keys),
                    table,
                    field,
                    "REFERENCE",
                )
            )
    counts = (
        union_all(violations)
        .groupBy("column_name", "rule_name", "record_id")
        .agg(count("*").alias("row_count"))
    )
    # Duplicate primary keys are already counted per key, so they need no join back to the source rows.
    duplicate_keys = _label_violations(
        find_duplicate_values(df, table.key),
        table,
        table.fields[0],
        "UNIQUE",
        "row_count",
    )
    return counts.unionByName(duplicate_keys).selectExpr(
        f"'{table.name}' AS table_name", "*"
    )


def _label_violations(
    df: DataFrame, table: RawTable, field: Field, rule: str, *extra_columns: str
) -> DataFrame:
    labels = [f"'{field.name}' AS column_name", f"'{rule}' AS rule_name"]
    return df.selectExpr(*labels, f"{table.key} AS record_id", *extra_columns)


def _build_row_rule_conditions(field: Field) -> dict[str, str]:
    """Map each of the field's row-level rules to a SQL condition that is true when the rule is violated."""
    conditions = {}
    if field.required:
        conditions["NOT_NULL"] = f"{field.name} IS NULL"
    if field.length:
        conditions["LENGTH"] = f"length({field.name}) > {field.length}"
    if field.check:
        conditions["CHECK"] = f"NOT ({field.check})"
    return conditions


def _find_row_rule_violations(df: DataFrame, table: RawTable) -> DataFrame:
    rules = [
        (field.name, rule, condition)
        for field in table.fields
        for rule, condition in _build_row_rule_conditions(field).items()
    ]
    labels = ", ".join(
        f"IF({condition}, struct('{column}' AS column_name, '{rule}' AS rule_name), NULL)"
        for column, rule, condition in rules
    )
    invalid_rows = df.where(" OR ".join(condition for _, _, condition in rules))
    return invalid_rows.selectExpr(
        f"inline(array({labels}))", f"{table.key} AS record_id"
    ).where("rule_name IS NOT NULL")
