"""Technology adoption paths based on a stock turnover model.

Equipment is purchased by new households and by those replacing it at end of life, which is one in
`lifetime` households each year. A technology's market share converges on its share of these sales
at the turnover rate:

    turnover share  = new customer share + (1 - new customer share) / lifetime
    annual increase = turnover share x (sales share - previous market share)

The increase is clamped between a minimum and a maximum rate, and the market share to [0, 1].
Equipment is replaced at most once a year, and market share stays constant until the technology is
available.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions.numeric import finite_or_null, zero_if_null, positive_or_null
from hearthcast.functions.series import year_column
from hearthcast.functions.text import to_number
from hearthcast.operators.baseline import study_households
from hearthcast.operators.catalog import Catalog, read_static_table
from hearthcast.operators.joins import null_safe_join
from hearthcast.operators.keys import MEASURE_KEY, SERVICE_FUEL_KEY, TECHNOLOGY_KEY
from hearthcast.operators.years import year_array
from hearthcast.sources.sheet_specs import TURNOVER_SHEET
from hearthcast.sources.tables import Tables


@dataclass(frozen=True)
class Uptake:
    """Adoption parameters for a promoted technology.

    Attributes:
        sales_share: The technology's fraction of all equipment sales.
        least_rate: Minimum annual increase in market share.
        greatest_rate: Maximum annual increase in market share, given supplier and installer capacity.
        default_lifetime: Equipment lifetime in years, used when the workbook does not specify one.
    """

    sales_share: float = 0.5
    least_rate: float = 0.002
    greatest_rate: float = 0.04
    default_lifetime: float = 15.0

    def __post_init__(self) -> None:
        if not 0 <= self.least_rate <= self.greatest_rate:
            raise ValueError(
                "Uptake rates must satisfy 0 <= least_rate <= greatest_rate"
            )
        if not (0 <= self.sales_share <= 1 and self.default_lifetime > 0):
            raise ValueError(
                "sales_share must be a fraction and default_lifetime positive"
            )


def read_lifetimes(catalog: Catalog) -> DataFrame:
    """Read each technology's `lifetime` from the free-form turnover sheet, where provided."""
    turnover_df = read_static_table(catalog, TURNOVER_SHEET)
    lifetime = F.max(positive_or_null(to_number("lifetime"))).alias("lifetime")
    return turnover_df.groupBy(
        F.col("workbook_id").alias("study_id"), "technology"
    ).agg(lifetime)


def adoption_paths(
    tables: Tables,
    lifetimes: DataFrame,
    assumptions: Assumptions = DEFAULTS,
    uptake: Uptake = Uptake(),
) -> DataFrame:
    """Compute each named technology's yearly market share and binding constraint (`limited_by`).

    Each path models one technology promoted in isolation, using the `uptake` parameters.
    """
    starting_points = build_starting_points(
        tables["tech_characteristics"], tables, assumptions
    )
    inputs = null_safe_join(
        starting_points, lifetimes, TECHNOLOGY_KEY, "left"
    ).withColumns(
        {
            "available_year": F.lit(assumptions.first_year),
            "sales_share": F.lit(uptake.sales_share),
            "least_rate": F.lit(uptake.least_rate),
            "greatest_rate": F.lit(uptake.greatest_rate),
        }
    )
    return simulate_paths(
        inputs.fillna({"lifetime": uptake.default_lifetime}), assumptions.years
    )


def build_starting_points(
    technologies: DataFrame, tables: Tables, assumptions: Assumptions
) -> DataFrame:
    """Return one row per named measure with its initial share (`start`) and study's `households`.

    Paths begin in the first horizon year. A missing or invalid initial market share defaults to 0.
    """
    measures = (
        technologies.filter(F.col("technology").isNotNull())
        .groupBy(*MEASURE_KEY)
        .agg(F.max(finite_or_null("starting_saturation")).alias("starting_saturation"))
    )
    share = F.max(finite_or_null(year_column(assumptions.first_year))).alias("share")
    fuel_mix = tables["fuel_mix"].groupBy(*SERVICE_FUEL_KEY).agg(share)
    joined = null_safe_join(measures, fuel_mix, SERVICE_FUEL_KEY, "left")
    joined = null_safe_join(
        joined, study_households(tables, assumptions), ["study_id"], "left"
    )
    initial_share = _clamp(
        zero_if_null(F.col("share") * F.col("starting_saturation")), 0.0, 1.0
    )
    return joined.select(*MEASURE_KEY, initial_share.alias("start"), "households")


def simulate_paths(starting_points: DataFrame, years: range) -> DataFrame:
    """Simulate yearly adoption independently for each row from `build_starting_points`.

    The input also requires `lifetime` and `sales_share`, plus `available_year`, `least_rate` and
    `greatest_rate`, which are null when the constraint does not apply.
    """
    initial_point = _make_point(
        F.lit(years.start), *[F.lit(0.0)] * 3, F.col("start"), F.lit("start")
    )
    path = F.aggregate(
        year_array(years[1:]),
        F.array(initial_point).cast(f"array<{_POINT_SCHEMA}>"),
        lambda acc, year: F.array_append(
            acc, _next_point(F.element_at(acc, -1)["saturation"], year, years)
        ),
    )
    return starting_points.select(*MEASURE_KEY, "lifetime", F.inline(path))


_POINT_SCHEMA = (
    "struct<year int, new_customer_share double, turnover_share double, annual_increase double,"
    " saturation double, limited_by string>"
)


def _make_point(*fields: Column) -> Column:
    return F.struct(*fields).cast(_POINT_SCHEMA)


def _next_point(share: Column, year: Column, years: range) -> Column:
    current, previous = (
        F.get("households", year - years.start - lag) for lag in (0, 1)
    )
    new_customer_share = F.when(
        (previous > 0) & (current > previous), 1 - previous / current
    ).otherwise(0.0)
    turnover_share = new_customer_share + (1 - new_customer_share) / F.greatest(
        "lifetime", F.lit(1.0)
    )
    raw_increase = turnover_share * (F.col("sales_share") - share)
    clamped_increase = _clamp(raw_increase, F.col("least_rate"), F.col("greatest_rate"))
    is_unavailable = year < F.col("available_year")
    increase = F.when(is_unavailable, 0.0).otherwise(
        _clamp(clamped_increase, -share, 1 - share)
    )
    limited_by = (
        F.when(is_unavailable, "not_available")
        .when(clamped_increase > 1 - share, "full_market")
        .when(clamped_increase < -share, "empty_market")
        .when(clamped_increase < raw_increase, "greatest_rate")
        .when(clamped_increase > raw_increase, "least_rate")
        .otherwise("turnover")
    )
    return _make_point(
        year, new_customer_share, turnover_share, increase, share + increase, limited_by
    )


def _clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
