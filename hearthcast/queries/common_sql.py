"""SQL fragments shared by the DuckDB reference queries."""

from __future__ import annotations

HORIZON = range(2025, 2031)
ALL_YEARS = range(2021, 2033)

HOUSEHOLDS = "'Residential Households'"
FACTOR = "CAST(CASE fuel_type WHEN 'Electricity' THEN 3.5 WHEN 'Natural Gas' THEN 5 END AS DOUBLE)"
WHITE_SPACE = r"'[\t-\r\x{85}\p{Z}]+'"


def unpivot_sql(table: str, years: range = HORIZON) -> str:
    """Build a subquery that unpivots a typed sheet to one row per year, with the value in `v`."""
    value_columns = ", ".join(f"y{year}" for year in years)
    all_year_columns = ", ".join(f"y{year}" for year in ALL_YEARS)
    return (
        f"(SELECT * EXCLUDE ({all_year_columns}), unnest({list(years)}) AS year, unnest([{value_columns}]) AS v"
        f" FROM {table})"
    )


def null_safe_join_condition(left: str, right: str, keys: str) -> str:
    """Build a join condition: plain equality on `study_id`, null-safe on space-separated `keys`."""
    conditions = (
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in keys.split()
    )
    return " AND ".join([f"{left}.study_id = {right}.study_id", *conditions])


def ieee_divide(numerator: str, divisor: str) -> str:
    """Build a division expression where x/0 is infinity with the sign of x, and 0/0 is NaN."""
    return (
        f"CASE WHEN {divisor} = 0 THEN ({numerator}) * CAST('inf' AS DOUBLE)"
        f" ELSE ({numerator}) / {divisor} END"
    )


def total(expr: str) -> str:
    """Build a sum expression that ignores null and NaN and defaults to 0."""
    return f"coalesce(sum({expr}) FILTER (WHERE NOT isnan({expr})), 0)"


def finite_total(expr: str) -> str:
    """Build a sum expression that includes only finite values and defaults to 0."""
    return f"coalesce(sum({expr}) FILTER (WHERE isfinite({expr})), 0)"
