"""Small helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def label(column: ColumnOrName, labels: Mapping[str, str], default: str) -> Column:
    """Map column values through `labels`, using `default` for unmapped values and nulls."""
    map_literals = [lit(text) for pair in labels.items() for text in pair]
    return coalesce(try_element_at(create_map(*map_literals), column), lit(default))
