"""String cleaning and validation. Trimming removes spaces only, not tabs or non-breaking spaces.

Each function takes a column name or any SQL expression that evaluates to a string.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Basic email format. Anchored with \z because $ would allow a trailing newline.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"

# Mask placed between the first four and last four characters of a card number.
CARD_MASK = "-****-****-"

_SEPARATOR_AND_WORD_PATTERN = r"([^\p{L}\p{N}]*+)([\p{L}\p{N}]*+)"
_TITLE_CASE_PATTERN = r"^(?:[A-Z][a-z]*+(?: |\z))*+\z"


def normalize_code(text: str) -> Column:
    """Trim and uppercase a code."""
    return expr(f"upper(trim({text}))")


def blank_to_null(text: str) -> Column:
    """Trim a string, returning null if the result is empty."""
    return expr(f"nullif(trim({text}), '')")


def normalize_id(text: str) -> Column:
    """Trim and uppercase an ID, returning null if it is blank."""
    return blank_to_null(f"upper({text})")


def title_case(text: str) -> Column:
    """Trim a string and capitalise each alphanumeric word: `north-EAST` becomes `North-East`.

    Spark's `initcap` is unsuitable because it treats only spaces as word boundaries. Tokenising is
    slow, so the many values that already match a simple title-case pattern skip it.
    """
    separators, words = (
        f"regexp_extract_all(trim({text}), r'{_SEPARATOR_AND_WORD_PATTERN}', {group})"
        for group in (1, 2)
    )
    tokens = f"zip_with({separators}, {words}, (gap, word) -> gap || upper(left(word, 1)) || lower(substr(word, 2)))"
    return expr(
        f"IF(trim({text}) RLIKE r'{_TITLE_CASE_PATTERN}', trim({text}), array_join({tokens}, ''))"
    )


def digits_only(text: str) -> Column:
    """Remove all characters except the digits 0-9."""
    return expr(f"regexp_replace({text}, '[^0-9]', '')")


def is_email(text: str) -> Column:
    """Return whether a string matches `EMAIL_PATTERN`; null for null input."""
    return expr(f"{text} RLIKE r'{EMAIL_PATTERN}'")


def mask_card_number(text: str) -> Column:
    """Mask a card number, leaving only its first four and last four characters visible."""
    return expr(f"concat(left({text}, 4), '{CARD_MASK}', right({text}, 4))")
