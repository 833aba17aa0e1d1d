"""Change detection between table snapshots, and schema comparison and alignment."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, expr, struct

from cofferlake.operators.skew import repartition_by_row_count


def find_changed_keys(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ, each with a `change_kind` of ADDED, REMOVED or CHANGED.

    The comparison is null-safe and uses actual values rather than hashes.
    """
    values = struct(*[name for name in new_df.columns if name != key])
    row_count = old_df.count() + new_df.count()
    before_df = repartition_by_row_count(
        conform_to_schema(old_df, new_df).select(key, values.alias("_old")),
        [key],
        row_count,
    )
    after_df = repartition_by_row_count(
        new_df.select(key, values.alias("_new")), [key], row_count
    )
    kind_sql = "CASE WHEN _old IS NULL THEN 'ADDED' WHEN _new IS NULL THEN 'REMOVED' ELSE 'CHANGED' END"
    return (
        before_df.join(after_df, key, "full")
        .where("NOT (_old <=> _new)")
        .selectExpr(key, f"{kind_sql} AS change_kind")
    )


def count_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row with `rows_before`, `rows_after`, `rows_removed` and `rows_added`.

    The inputs are compared as multisets, so identical rows are matched one to one.
    """
    if old_df is new_df:
        counts_df = old_df.selectExpr("count(*) AS _old", "count(*) AS _new")
    else:
        combined_df = (
            conform_to_schema(old_df, new_df)
            .selectExpr("*", "1 AS _old", "0 AS _new")
            .union(new_df.selectExpr("*", "0", "1"))
        )
        # Duplicates within a snapshot are rare, so map-side aggregation would only spill every row.
        grouped = repartition_by_row_count(
            combined_df, new_df.columns, combined_df.count()
        ).groupBy(*new_df.columns)
        counts_df = grouped.agg(
            F.sum("_old").alias("_old"), F.sum("_new").alias("_new")
        )
    metrics = {
        "before": "_old",
        "after": "_new",
        "removed": "_old - _new",
        "added": "_new - _old",
    }
    return counts_df.selectExpr(
        *[
            f"coalesce(sum(greatest({metrics[name]}, 0)), 0) AS rows_{name}"
            for name in metrics
        ]
    )


def differing_columns(left: str, right: str, field_names: Sequence[str]) -> Column:
    """Return an array of the `field_names` that differ between struct columns `left` and `right` (null-safe)."""
    diff_exprs = [
        expr(f"IF({left}.{name} <=> {right}.{name}, NULL, '{name}')")
        for name in field_names
    ]
    return array_compact(array(*diff_exprs))


@dataclass(frozen=True)
class SchemaDiff:
    """Column differences between an old and a new schema. Falsy if there are none."""

    added: tuple[str, ...]
    removed: tuple[str, ...]
    retyped: tuple[str, ...]

    def __bool__(self) -> bool:
        return bool(self.added or self.removed or self.retyped)


def diff_schemas(old_df: DataFrame, new_df: DataFrame) -> SchemaDiff:
    """Compare two schemas by column name and type, ignoring column order."""
    old_types = dict(old_df.dtypes)
    new_types = dict(new_df.dtypes)
    return SchemaDiff(
        added=tuple(name for name in new_types if name not in old_types),
        removed=tuple(name for name in old_types if name not in new_types),
        retyped=tuple(
            name
            for name in new_types
            if old_types.get(name, new_types[name]) != new_types[name]
        ),
    )


def conform_to_schema(df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Select and cast columns to match the schema of `target_df`, filling missing columns with null."""
    source_cols = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({name if name in source_cols else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in target_df.dtypes
        ]
    )
