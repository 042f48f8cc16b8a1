"""Parsing and normalization of sheet cells, sheet names and labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthcast.functions.numeric import to_column

# ASCII decimal or scientific notation. Spark's cast would also accept '2025F', 'NaN' and '0x1p3'.
# Possessive quantifiers prevent backtracking on long runs of digits.
_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_WHITESPACE_PATTERN = r"(?U)\s+"
_CELL_PADDING = " \t"


def trim_cell(cell: Column) -> Column:
    """Strip leading and trailing spaces and tabs from a raw cell."""
    return F.btrim(cell, F.lit(_CELL_PADDING))


def has_text(cell: Column) -> Column:
    """Return whether a raw cell contains anything besides spaces and tabs; null for a null cell."""
    return trim_cell(cell) != ""


def clean_cell(cell: Column) -> Column:
    """Trim a cell, returning null if the result is empty."""
    return F.when(has_text(cell), trim_cell(cell))


def is_number(text: Column | str) -> Column:
    """Return whether the text is a number in plain decimal or scientific notation."""
    return to_column(text).rlike(_NUMBER_PATTERN)


def to_number(text: Column | str) -> Column:
    """Parse the text as a double, returning null if it is not numeric."""
    return F.when(is_number(text), to_column(text).try_cast("double"))


def to_integer(text: Column | str) -> Column:
    """Parse the text as an int, truncating toward zero; null if non-numeric or out of range."""
    return to_number(text).try_cast("int")


def normalize_name(name: Column | str) -> Column:
    """Convert a sheet name to a table name, replacing each run of Unicode whitespace with `_`."""
    return F.regexp_replace(name, _WHITESPACE_PATTERN, "_")


def normalize_label(label: Column | str) -> Column:
    """Lowercase a label and trim and collapse its whitespace, so that variants compare equal."""
    return F.lower(F.trim(F.regexp_replace(label, _WHITESPACE_PATTERN, " ")))


def null_safe_not_in(label: Column | str, labels: Iterable[str]) -> Column:
    """Return whether `label` is not in `labels`. Unlike SQL's NOT IN, this is true for null."""
    return ~to_column(label).isin(list(labels)).eqNullSafe(True)


def format_array(values: Column | str) -> Column:
    """Format an array as comma-separated text for messages, showing nulls as `(blank)`."""
    return F.array_join(to_column(values).cast("array<string>"), ", ", "(blank)")
