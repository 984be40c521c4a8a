"""Label normalization, tokenization and strict parsing of staged strings into typed values.

Spark's casts are lenient: they read `2024` as a date, `1e3` as an amount and `yes` as true. Each
parser therefore validates the format first, and returns null if it does not match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_FEEDBACK = "None"
WORD_PATTERN = r"\p{L}+"

# Use `\z` rather than `$`, which would accept a trailing newline.
DATETIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
INTEGER_PATTERN = r"^[+-]?\d+\z"
AMOUNT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def label(text: Column | str) -> Column:
    """Normalize a category label by trimming and lowercasing it."""
    return F.lower(F.trim(text))


def has_feedback(text: Column | str) -> Column:
    """Check that feedback is neither blank nor the `NO_FEEDBACK` placeholder."""
    return ~F.trim(text).isin("", NO_FEEDBACK)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse `yyyy-MM-dd`, discarding an optional trailing `HH:mm:ss`."""
    return _cast_if_matches(text, DATETIME_PATTERN, "date")


def parse_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss`, defaulting to midnight if the time is missing."""
    return _cast_if_matches(text, DATETIME_PATTERN, "timestamp_ntz")


def parse_int(text: Column) -> Column:
    """Parse a signed 32-bit integer."""
    return _cast_if_matches(text, INTEGER_PATTERN, "int")


def parse_unsigned_byte(text: Column) -> Column:
    """Parse an integer from 0 to 255 as a smallint, because Spark's byte type is signed."""
    number = _cast_if_matches(text, INTEGER_PATTERN, "smallint")
    return F.when(number.between(0, 255), number)


def parse_amount(text: Column) -> Column:
    """Parse a signed decimal to two places, rounding half away from zero."""
    return _cast_if_matches(text, AMOUNT_PATTERN, "decimal(10,2)")


def parse_boolean(text: Column) -> Column:
    """Parse `true`, `false` (both case-insensitive), `1` or `0`."""
    return _cast_if_matches(text, r"^(?i:true|false|1|0)\z", "boolean")


PARSERS: dict[str, Callable[[Column], Column]] = {
    "date": parse_date,
    "timestamp_ntz": parse_timestamp,
    "int": parse_int,
    "smallint": parse_unsigned_byte,
    "decimal(10,2)": parse_amount,
    "boolean": parse_boolean,
}
