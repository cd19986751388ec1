"""Built-in transforms. Each takes a DataFrame and the name of its target column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, lower, trim, when

from veilflow.config import ConfigError
from veilflow.functions import text
from veilflow.functions.text import column
from veilflow.operators.mappings import rollup_by_table
from veilflow.operators.records import filter_required
from veilflow.sources.tables import read_table


def rollup_category(
    rows: DataFrame,
    name: str,
    mapping: Mapping[str, Sequence[str]] | None = None,
    table: str | None = None,
    source: str = "City",
    default: str | None = None,
    ignore_case: bool = False,
) -> DataFrame:
    """Map each value of ``source`` to the label of the first category that contains it.

    Categories come from either a ``mapping`` of label to members or the path of a mapping ``table``.
    Unmatched and null values get ``default``, or the last label if no default is given.
    """
    if bool(mapping) == bool(table) or (table and ignore_case):
        raise ConfigError(
            f"The rollup {name} needs either a mapping or a table; a table is matched exactly"
        )
    if table:
        return rollup_by_table(
            rows, name, read_table(rows.sparkSession, table), source, default
        )
    if any(isinstance(members, str) for members in mapping.values()):
        raise ConfigError(
            f"The rollup {name} must give a list of members for each label"
        )

    normalize = lower if ignore_case else lambda value: value
    labels = [
        when(
            normalize(column(source)).isin(
                [normalize(lit(member)) for member in members]
            ),
            label,
        )
        for label, members in mapping.items()
        if members
    ]
    return rows.withColumn(
        name, coalesce(*labels, lit(list(mapping)[-1] if default is None else default))
    )


def mask_constant(rows: DataFrame, name: str, new_value: object) -> DataFrame:
    """Replace every value in a column, including nulls, with a constant."""
    constant = lit(new_value)
    return rows.withColumn(
        name, constant.cast("string") if new_value is None else constant
    )


def keep_first_section(rows: DataFrame, name: str) -> DataFrame:
    """Truncate each value at its first space. Values with no space or a leading space are not truncated."""
    return rows.withColumn(name, text.first_section(column(name)))


def keep_outward_code(rows: DataFrame, name: str) -> DataFrame:
    """Reduce postcodes to their outward code, regardless of spacing. Other values become null."""
    return rows.withColumn(name, text.outward_code(column(name)))


def trim_spaces(rows: DataFrame, name: str) -> DataFrame:
    """Trim leading and trailing spaces, then convert empty strings to null."""
    return rows.withColumn(name, text.null_if_empty(trim(column(name))))


def restrict_to_vocabulary(
    rows: DataFrame, name: str, values: Sequence[str], other: str = "Other"
) -> DataFrame:
    """Map each value to its case-insensitive match in ``values``, or to ``other`` if unmatched. Nulls are preserved."""
    value = column(name)
    matches = [when(lower(value) == lower(lit(term)), term) for term in values]
    return rows.withColumn(
        name, when(value.isNotNull(), coalesce(*matches, lit(other)))
    )


def require_value(rows: DataFrame, name: str) -> DataFrame:
    """Drop rows where the column ``name`` is null."""
    return filter_required(rows, [name])


def drop_column(rows: DataFrame, name: str) -> DataFrame:
    return rows.drop(name)
