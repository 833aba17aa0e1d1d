"""Strict CSV parsing. Values that do not match the expected format become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    rlike,
    size,
    split,
    substr,
    when,
)

from cofferlake.functions.columns import ColumnOrName, as_column
from cofferlake.functions.money import MONEY_TYPE

# A field is either fully quoted, with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers match fields of any length without backtracking.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'

# The accepted format for each type. A plain cast would also accept `1e3`, ` 5 ` or `2024-1-2`.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS_BY_TYPE = {
    MONEY_TYPE: r"-?[0-9]+(?:\.[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def split_quoted(line: ColumnOrName, field_count: int) -> Column:
    """Split a CSV line into fields, preserving quotes; null unless it has exactly `field_count` well-formed fields."""
    line_col = as_column(line)
    # Most lines have no quotes, and splitting on commas is several times faster than regex extraction.
    split_fields = split(line_col, ",")
    regex_fields = regexp_extract_all(
        concat(lit(","), line_col), lit(f",({_FIELD_PATTERN})")
    )
    is_well_formed = line_col.rlike(
        rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{field_count - 1}}}\z"
    )
    return when(
        ~line_col.contains('"'), when(size(split_fields) == field_count, split_fields)
    ).when(is_well_formed, regex_fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in a field from `split_quoted`."""
    content = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_or_null(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as an amount, date or timestamp; null if it is malformed, invalid or out of range."""
    return when(
        rlike(text, lit(rf"^{_PATTERNS_BY_TYPE[data_type]}\z")),
        as_column(text).try_cast(data_type),
    )
