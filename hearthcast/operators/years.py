"""Reshape yearly data between wide (column per year), array and long (row per year) formats."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import MAX_YEAR, MIN_YEAR
from hearthcast.errors import InputError
from hearthcast.functions.series import year_column

_YEAR_HEADER = re.compile(r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)")


def get_sheet_years(wide_df: DataFrame) -> range:
    """Return the year range of a typed sheet's columns, including years outside the horizon."""
    years = [
        int(name[1:]) for name in wide_df.columns if re.fullmatch(r"y[0-9]{4}", name)
    ]
    return range(min(years), max(years) + 1)


def year_array(years: range) -> Column:
    """Return the years as an array literal."""
    return F.expr(f"cast(array({', '.join(map(str, years))}) as array<int>)")


def explode_by_year(df: DataFrame, years: range, *series_columns: str) -> DataFrame:
    """Explode each row into one row per year, replacing each series with that year's element."""
    return extract_at_year(
        df.select("*", F.explode(year_array(years)).alias("year")),
        years,
        *series_columns,
    )


def extract_at_year(df: DataFrame, years: range, *series_columns: str) -> DataFrame:
    """Replace each series column with its element for the row's `year`, or null outside `years`."""
    if not series_columns:
        return df
    index = F.col("year") - years.start
    return df.withColumns({name: F.get(name, index) for name in series_columns})


def parse_header_years(headers: Sequence[str], start_column: int) -> list[int]:
    """Parse the headers from `start_column` (1-based) onward as years.

    Headers must be numeric, such as `2025` or `2025.0`. Raises an `InputError` listing all invalid
    headers for the first check that fails.
    """
    if not 1 <= start_column <= len(headers):
        raise InputError(
            f"Years cannot start at column {start_column} of {len(headers)}"
        )
    names = headers[start_column - 1 :]
    matches = [_YEAR_HEADER.fullmatch(name.strip(" \t")) for name in names]
    if invalid := [name for name, match in zip(names, matches) if match is None]:
        raise InputError(f"Year headers are not numbers: {invalid}")
    numbers = [float(match[1]) for match in matches]
    if invalid := [
        name for name, n in zip(names, numbers) if not MIN_YEAR <= n < MAX_YEAR + 1
    ]:
        raise InputError(
            f"Year headers are not within {MIN_YEAR}-{MAX_YEAR}: {invalid}"
        )
    return [int(number) for number in numbers]


def unpivot_years(
    wide_df: DataFrame,
    start_column: int,
    value_name: str = "value",
    only: range | None = None,
) -> DataFrame:
    """Unpivot the columns from `start_column` onward into rows of `year` and `value_name`.

    Year columns are named like `2025`, or `y2025` in typed sheets. Blank cells still produce rows.
    Spark does not prune year columns based on a downstream `year` filter, so pass the horizon as
    `only` to avoid scanning the other years.
    """
    years = parse_header_years(
        [re.sub(r"^y(?=[0-9])", "", name) for name in wide_df.columns], start_column
    )
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in wide_df.columns]
    labels = columns[: start_column - 1]
    values = columns[start_column - 1 :]
    selected = [
        (year, value)
        for year, value in zip(years, values)
        if only is None or year in only
    ]
    if not selected:
        raise InputError(f"No column holds a year of {only.start}-{only.stop - 1}")
    year_values = [(year, value.cast("double")) for year, value in selected]
    return wide_df.select(*labels, stack_years(year_values, value_name))


def stack_years(year_values: Sequence[tuple[int, Column]], value_name: str) -> Column:
    """Build a `stack` expression that generates one row of `year` and `value_name` per pair."""
    stack_args = [arg for year, value in year_values for arg in (F.lit(year), value)]
    return F.stack(F.lit(len(year_values)), *stack_args).alias("year", value_name)


def pivot_years(
    long_df: DataFrame, keys: Sequence[Column | str], value_name: str, years: range
) -> DataFrame:
    """Pivot a table with one row per key and year into one column for each of `years`."""
    year_col = F.col("year")
    value_col = F.col(value_name)
    columns = (
        F.max(F.when(year_col == year, value_col)).alias(year_column(year))
        for year in years
    )
    return (
        long_df.filter(year_col.between(years[0], years[-1]))
        .groupBy(*keys)
        .agg(*columns)
    )
