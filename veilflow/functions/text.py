"""Column expressions for names, postcodes and other short strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    upper,
    when,
)

# Matches a normalized postcode: the outward code, optionally followed by the inward code. Java's named character
# classes are ASCII-only and match several times faster than the equivalent explicit ranges.
_POSTCODE_PATTERN = r"^(\p{Upper}{1,2}\d\p{Alnum}?)(?:\d\p{Upper}{2})?$"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def first_section(text: Column) -> Column:
    """Return the substring before the first space. Strings with no space or a leading space are unchanged."""
    return when(text.startswith(" "), text).otherwise(substring_index(text, " ", 1))


def normalize_postcode(postcode: Column) -> Column:
    """Normalize a postcode for comparison by keeping only ASCII letters and digits and uppercasing them."""
    return upper(regexp_replace(postcode, r"\P{Alnum}", ""))


def outward_code(postcode: Column) -> Column:
    """Extract the outward code, ignoring case and spacing. Return null for an invalid postcode."""
    return null_if_empty(
        regexp_extract(normalize_postcode(postcode), _POSTCODE_PATTERN, 1)
    )


def normalize_name(name: Column) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces."""
    return regexp_replace(trim(lower(name)), " {2,}", " ")
