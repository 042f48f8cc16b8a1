"""Sums over a Cartesian product of rows, computed without materialising it.

The model multiplies values from several tables, and duplicate join keys in two of them cause a
many-to-many join. Since the sum of all pairwise products is the product of the sums, each table
can be pre-aggregated to one row per key before any join.

A *signed sum* keeps this exact for non-finite values too. It sums positive and negative terms
separately, skips null and NaN, and preserves the sign of infinities even when finite terms cancel.
A signed sum named `need` is stored in the columns `need_plus_2025`, `need_minus_2025` and so on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthcast.functions.series import INVERSE_SQL, year_column


def sums(years: range, name: str, term: str = "{0}") -> list[Column]:
    """Aggregate: compute the signed sum of a SQL `term`; {0} is the year column, {1} the year."""
    terms = {year: term.format(year_column(year), year) for year in years}
    return [
        F.expr(f"sum({clip_fn}(nanvl({value}, 0d), 0d)) as {name}_{sign}_{year}")
        for year, value in terms.items()
        for sign, clip_fn in (("plus", "greatest"), ("minus", "least"))
    ]


def inverse_sums(years: range, name: str) -> list[Column]:
    """Aggregate: compute the signed sum of reciprocals per year, treating 1/0 as infinity."""
    return sums(years, name, INVERSE_SQL)


def totals(years: range, name: str) -> list[Column]:
    """Aggregate: merge signed sums across rows."""
    columns = (f"{name}_{sign}_{year}" for year in years for sign in ("plus", "minus"))
    return [F.expr(f"sum({column}) as {column}") for column in columns]


def product(years: range, name: str, left: str, right: str) -> list[Column]:
    """Return the signed sum of all pairwise products of left and right terms."""
    return [
        F.expr(f"{formula} as {name}_{sign}_{year}")
        for year in years
        for sign, formula in zip(
            ("plus", "minus"), _build_product_sql(left, right, year)
        )
    ]


def product_values(years: range, left: str, right: str) -> list[Column]:
    """Return `product` as plain year columns: 0 if empty, NaN if both +inf and -inf occur."""
    return [
        F.expr(
            f"coalesce({' + '.join(_build_product_sql(left, right, year))}, 0d) as {year_column(year)}"
        )
        for year in years
    ]


def as_series(years: range, name: str, formula: str = "{plus} + {minus}") -> Column:
    """Build a series from a SQL formula over a signed sum's two parts (default: the net value)."""
    exprs = (
        formula.format(plus=f"{name}_plus_{y}", minus=f"{name}_minus_{y}")
        for y in years
    )
    return F.expr(f"array({', '.join(exprs)})")


def finite_total(years: range, name: str) -> Column:
    """Aggregate: sum the finite signed sums into a series, with null for years that have none."""
    finite_value = "if({plus} - {minus} < double('inf'), {plus} + {minus}, null)"
    return as_series(years, name, f"sum({finite_value})")


def any_empty(years: range, name: str) -> Column:
    """Aggregate: return a series flagging the years in which any row has no non-zero terms."""
    return as_series(years, name, "bool_or({plus} = {minus})")


def _build_product_sql(left: str, right: str, year: int) -> tuple[str, str]:
    def multiply(left_sign: str, right_sign: str) -> str:
        return f"nanvl({left}_{left_sign}_{year} * {right}_{right_sign}_{year}, 0d)"

    return (
        f"({multiply('plus', 'plus')} + {multiply('minus', 'minus')})",
        f"({multiply('plus', 'minus')} + {multiply('minus', 'plus')})",
    )
