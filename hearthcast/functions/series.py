"""Yearly series: arrays with one element for each year of a horizon.

Input tables have one column per year. Packing the years into one array for joins, and exploding
it only at the end, shuffles a single row where long format would shuffle one per year.

Expressions are built as SQL strings, so a whole series needs only one JVM call.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_FINITE_SQL = "if(abs({0}) < double('inf'), {0}, null)"
_POSITIVE_SQL = "if({0} > 0 and {0} < double('inf'), {0}, null)"
INVERSE_SQL = "if({0} = 0, double('inf'), try_divide(1d, {0}))"
_TALLY_SQL = (
    f"struct(count({_FINITE_SQL}) as n_finite, count(*) - count({_FINITE_SQL}) as n_blank,"
    f" coalesce(sum({_FINITE_SQL}), 0d) as total, double(count({_FINITE_SQL})) as weight)"
)


def year_column(year: int) -> str:
    """Return the column name for a year in the wide tables."""
    return f"y{year}"


def _build_year_array(years: Iterable[int], template: str) -> Column:
    return F.expr(
        f"array({', '.join(template.format(year_column(year)) for year in years)})"
    )


def cells(years: Iterable[int]) -> Column:
    """Pack a row's year columns into an array."""
    return _build_year_array(years, "{0}")


def finite_values(years: Iterable[int]) -> Column:
    """Pack a row's year columns into an array, replacing non-finite values with null."""
    return _build_year_array(years, _FINITE_SQL)


def nearest_finite_neighbours(
    years: Iterable[int], candidates: Sequence[int]
) -> Column:
    """Find a row's nearest finite `(year, value)` `before` and `after` each year; null if none.

    A year with a finite value is its own neighbour on both sides.
    """

    def build_first_finite_sql(search_years: Iterable[int]) -> str:
        template = (
            "if(abs({0}) < double('inf'), struct({1} as year, {0} as value), null)"
        )
        return f"coalesce({', '.join(template.format(year_column(y), y) for y in search_years)})"

    neighbours = [
        f"struct({build_first_finite_sql(c for c in reversed(candidates) if c <= year)} as before,"
        f" {build_first_finite_sql(c for c in candidates if c >= year)} as after)"
        for year in years
    ]
    return F.expr(f"array({', '.join(neighbours)})")


def totals(years: Iterable[int]) -> Column:
    """Aggregate: sum values per year, skipping null and NaN; 0 if there are none."""
    return _build_year_array(years, "coalesce(sum(nanvl({0}, 0d)), 0d)")


def finite_sums(years: Iterable[int], weight_col: str | None = None) -> Column:
    """Aggregate: sum finite values per year, optionally weighted; null if there are none."""
    return _build_year_array(
        years,
        f"sum({_FINITE_SQL} * {weight_col})" if weight_col else f"sum({_FINITE_SQL})",
    )


def finite_counts(years: Iterable[int]) -> Column:
    """Aggregate: count finite values per year."""
    return _build_year_array(years, f"count({_FINITE_SQL})")


def finite_quantiles(
    years: Iterable[int], quantiles: Iterable[float], accuracy: int
) -> Column:
    """Aggregate: estimate quantiles of finite values per year, within `1 / accuracy` in rank."""
    quantiles_sql = ", ".join(f"{quantile}d" for quantile in quantiles)
    return _build_year_array(
        years, f"percentile_approx({_FINITE_SQL}, array({quantiles_sql}), {accuracy})"
    )


def positive_sums(years: Iterable[int]) -> Column:
    """Aggregate: sum finite positive values per year; 0 if there are none."""
    return _build_year_array(years, f"coalesce(sum({_POSITIVE_SQL}), 0d)")


def positive_counts(years: Iterable[int]) -> Column:
    """Aggregate: count finite positive values per year."""
    return _build_year_array(years, f"count({_POSITIVE_SQL})")


def positive_medians(years: Iterable[int]) -> Column:
    """Aggregate: compute the exact median of finite positive values per year. Small groups only."""
    return _build_year_array(years, f"median({_POSITIVE_SQL})")


def max_finite(years: Iterable[int]) -> Column:
    """Aggregate: return the maximum finite value per year; null if there is none."""
    return _build_year_array(years, f"max({_FINITE_SQL})")


def max_positive(years: Iterable[int]) -> Column:
    """Aggregate: return the maximum finite positive value per year; null if there is none."""
    return _build_year_array(years, f"max({_POSITIVE_SQL})")


def any_usable_divisor(years: Iterable[int]) -> Column:
    """Aggregate: return whether each year has a finite, non-zero value."""
    return _build_year_array(years, f"coalesce(max({_FINITE_SQL} != 0), false)")


def tallies(years: Iterable[int], *, inverted: bool = False) -> Column:
    """Aggregate: compute each year's tally (see `tallies`) of the values or their reciprocals."""
    return _build_year_array(
        years, _TALLY_SQL.format(INVERSE_SQL) if inverted else _TALLY_SQL
    )


def paired_sums(
    base_year: int, years: Iterable[int], *, inverted: bool = False
) -> Column:
    """Aggregate: for each year, sum base-year values as `before` and that year's as `after`.

    Only rows that are finite in both years are included. With `inverted`, both values must also be
    non-zero, and their reciprocals are summed. Both sums are null if no row qualifies.
    """
    after = f"try_divide(1d, {_FINITE_SQL})" if inverted else _FINITE_SQL
    before = after.format(year_column(base_year))
    return _build_year_array(
        years,
        f"struct(sum(if({after} is null, null, {before})) as before,"
        f" sum(if({before} is null, null, {after})) as after)",
    )


def collect_by_year(years: Iterable[int], value_col: str) -> Column:
    """Aggregate: pivot at most one row per `year` into a series, with null for missing years."""
    exprs = (f"max(if(year = {year}, {value_col}, null))" for year in years)
    return F.expr(f"array({', '.join(exprs)})")


def count_distinct_years(years: Iterable[int]) -> Column:
    """Aggregate: count how many of `years` occur in `year`, avoiding a distinct-count shuffle."""
    return F.expr(" + ".join(f"max(int(year = {year}))" for year in years))


def apply_per_year(years: range, formula: str, *series_cols: str) -> Column:
    """Apply a SQL formula or aggregate element-wise, where {0}, {1}... refer to `series_cols`."""
    exprs = (
        formula.format(*(f"{name}[{i}]" for name in series_cols))
        for i in range(len(years))
    )
    return F.expr(f"array({', '.join(exprs)})")
