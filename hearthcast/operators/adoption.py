"""Forecast the fuel consumption of technologies whose market share grows linearly.

    starting share = fuel share in the base year x starting saturation
    saturation     = starting share + annual increase x years since the base year
    fuel use       = saturation x service need / efficiency of the technology

Saturations are uncapped fractions, and the shares of other technologies are not reduced, so these
results cover only the planned technologies. See `scenarios` to compare full scenarios with the
baseline. Plans are left-joined, so a technology with no match in another table yields nulls.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions import series, signed, tallies
from hearthcast.functions.numeric import (
    INFINITY,
    finite_or_null,
    ieee_divide,
    zero_if_null,
    total,
)
from hearthcast.operators.baseline import (
    STOCK_SCALE_COLS,
    unpivot_consumption,
    filter_modelled_stock,
    aggregate_need_tallies,
    join_stock_with_scales,
    aggregate_stock_with_scales,
    compute_zone_needs,
)
from hearthcast.operators.emissions import emission_factor
from hearthcast.operators.joins import (
    with_salt_id,
    null_safe_join,
    salted_join,
    salted_left_join,
    shuffle_join,
)
from hearthcast.operators.keys import (
    SCENARIO_KEY,
    SERVICE_KEY,
    SERVICE_FUEL_KEY,
    TECHNOLOGY_KEY,
    ZONE_KEY,
)
from hearthcast.operators.years import explode_by_year
from hearthcast.sources.scratch import prepare_lookup_table
from hearthcast.sources.tables import Tables

_FORECAST_COLS = [
    *SCENARIO_KEY,
    "technology",
    "year",
    "sector",
    "service_demand",
    "fuel_type",
    "saturation",
]
# Columns that distinguish plans for the same technology.
_PLAN_COLS = ["scenario_id", "annual_increase", "lot"]
_RANGE_FIELDS = ["low", "high", "bottom", "top"]


def years_elapsed(assumptions: Assumptions) -> Column:
    """Return the number of years from the base year to each row's `year`."""
    return F.col("year") - assumptions.base_year


def build_uniform_plans(
    studies_df: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Build scenario 0 for every `study_id` from the adoption rates in `assumptions`."""
    plans = [
        F.struct(F.lit(technology), F.lit(float(rate)))
        for technology, rate in assumptions.adoption_rates.items()
    ]
    rates = F.array(*plans).cast(
        "array<struct<technology string, annual_increase double>>"
    )
    return studies_df.select(
        F.lit(0).cast("long").alias("scenario_id"), "study_id", F.inline(rates)
    )


def starting_market_share(
    tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute the base-year service share of each technology whose fuel is in the fuel mix."""
    return _compute_starting_shares(tables["tech_characteristics"], tables, assumptions)


def adoption_ramp(tables: Tables, assumptions: Assumptions = DEFAULTS) -> DataFrame:
    """Compute each plan's cumulative market share increase by year."""
    plans_df = explode_by_year(tables["adoption_plans"], assumptions.years)
    increase = F.col("annual_increase") * years_elapsed(assumptions)
    return plans_df.select(
        *SCENARIO_KEY, "technology", "year", increase.alias("increase")
    )


def saturation_forecast(
    tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Forecast the market share of each planned technology by scenario and year."""
    return _with_saturation(
        _join_plans_to_shares(tables, assumptions), assumptions
    ).select(*_FORECAST_COLS)


def tech_energy_input(tables: Tables, assumptions: Assumptions = DEFAULTS) -> DataFrame:
    """Compute each planned technology's delivered service and fuel input by zone and demand."""
    efficiency_df = tables["tech_efficiency"].select(
        *TECHNOLOGY_KEY, series.cells(assumptions.years).alias("efficiency")
    )
    # Join zones last to avoid shuffling rows after the fan-out.
    shares_df = _join_plans_to_shares(tables, assumptions)
    plans_df = tables["adoption_plans"]
    planned_df = salted_join(
        shares_df,
        efficiency_df,
        TECHNOLOGY_KEY,
        _PLAN_COLS,
        keys_of_many=plans_df,
        how="left",
    )
    zones_df = join_stock_with_scales(tables, assumptions)
    scaling_df = _filter_scaling_with_stock(tables, assumptions)
    zone_plans_df = salted_left_join(
        planned_df, zones_df, SERVICE_KEY, STOCK_SCALE_COLS, keys_of_many=scaling_df
    )
    tech_need = F.col("saturation") * (F.col("stock") * F.col("scale"))
    return (
        _with_saturation(zone_plans_df, assumptions, "stock", "scale", "efficiency")
        .withColumn("tech_need", tech_need)
        .select(
            *_FORECAST_COLS,
            "climate_zone",
            "tech_need",
            ieee_divide("tech_need", "efficiency").alias("input_mmbtu"),
        )
    )


def scenario_consumption(
    tables: Tables,
    assumptions: Assumptions = DEFAULTS,
    materialize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Compute fuel use from the saturation forecast by scenario, zone, year, service and fuel.

    Each table is pre-aggregated by key, so individual forecast rows are never materialized and the
    scenario-to-zone join produces the output rows directly. Zones of studies without a plan are
    filtered out before aggregation. The scenario side is read twice, so jobs pass `Scratch.keep`
    as `materialize`.
    """
    years = assumptions.years
    group_keys = [*SCENARIO_KEY, "service_demand", "fuel_type"]
    share_aggs = signed.sums(years, "share", "if(year = {1}, saturation, null)")
    inverse_aggs = signed.inverse_sums(years, "inverse")
    rates_df = materialize(
        null_safe_join(
            _build_condensed_forecast(tables, assumptions)
            .groupBy(*group_keys, "technology")
            .agg(*share_aggs),
            tables["tech_efficiency"].groupBy(*TECHNOLOGY_KEY).agg(*inverse_aggs),
            TECHNOLOGY_KEY,
            "left",
        )
        .select(*group_keys, *signed.product(years, "rate", "share", "inverse"))
        .groupBy(*group_keys)
        .agg(*signed.totals(years, "rate"))
    )
    studies_df = prepare_lookup_table(
        tables["adoption_plans"].select("study_id").distinct()
    )
    zone_tables = {
        name: filter_modelled_stock(tables[name], assumptions).join(
            studies_df, "study_id", "left_semi"
        )
        for name in ("stock", "demand_scaling")
    }
    needs_df = compute_zone_needs(*zone_tables.values(), years)
    scaling_df = _filter_scaling_with_stock(zone_tables, assumptions)
    wide_df = salted_left_join(
        rates_df, needs_df, SERVICE_KEY, ["climate_zone"], keys_of_many=scaling_df
    ).select(*group_keys, "climate_zone", *signed.product_values(years, "need", "rate"))
    return unpivot_consumption(wide_df, years, [*SCENARIO_KEY, "climate_zone"])


def scenario_emissions(
    tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute the annual fuel use and emissions of each scenario's planned technologies.

    Equivalent to summing the finite rows of `tech_energy_input`, with the rest counted in
    `n_skipped`. Those rows are never materialized: zones are aggregated once per study, regardless
    of the number of scenarios.
    """
    return (
        _expand_to_markets(_aggregate_rates(tables), tables, assumptions)
        .withColumn("saturation", _saturation_tally(assumptions))
        .withColumn("fuel", tallies.cross_multiply("saturation", "whole_market"))
        .groupBy(*SCENARIO_KEY, "year")
        .agg(
            total("fuel.total").alias("consumption_mmbtu"),
            total(F.col("fuel.total") * emission_factor(assumptions)).alias(
                "emissions"
            ),
            tallies.sum_counts("fuel.n_blank").alias("n_skipped"),
        )
    )


def adoption_rate_sweep(
    tables: Tables,
    assumptions: Assumptions = DEFAULTS,
    percents: Sequence[int] = range(11),
) -> DataFrame:
    """Compute fuel use and emissions for each technology in isolation at each adoption rate.

    Fuel use is linear in the rate, so each technology is aggregated to an intercept and a slope,
    and the rate grid is exploded after the last shuffle.
    """
    technologies_df = (
        tables["tech_characteristics"].select(*TECHNOLOGY_KEY).dropna().distinct()
    )
    intercept = F.col("starting_share.total") * F.col("whole_market.total")
    slope = F.col("starting_share.weight") * F.col("whole_market.total")
    factor = emission_factor(assumptions)
    grid_df = (
        _expand_to_markets(technologies_df, tables, assumptions)
        .groupBy(*TECHNOLOGY_KEY, "year")
        .agg(
            total(intercept).alias("fuel_at_start"),
            total(slope).alias("fuel_per_gain"),
            total(intercept * factor).alias("emitted_at_start"),
            total(slope * factor).alias("emitted_per_gain"),
        )
        .withColumn("rate_percent", F.explode(F.lit(list(percents))))
    )
    gain = F.col("rate_percent") / 100 * years_elapsed(assumptions)
    return grid_df.select(
        *TECHNOLOGY_KEY,
        "rate_percent",
        "year",
        zero_if_null(F.col("fuel_at_start") + gain * F.col("fuel_per_gain")).alias(
            "consumption_mmbtu"
        ),
        zero_if_null(
            F.col("emitted_at_start") + gain * F.col("emitted_per_gain")
        ).alias("emissions"),
    )


def find_saturation_violations(
    tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Find services whose finite forecast shares sum to more than 1 or include a negative value.

    Shares are rounded to nine decimal places so that a plan reaching exactly 0 or 1 passes.
    """
    shares_df = _aggregate_starting_shares(tables, assumptions)
    planned_df = shuffle_join(_aggregate_rates(tables), shares_df, TECHNOLOGY_KEY)
    elapsed = years_elapsed(assumptions)
    min_increase = F.least(F.col("rates.low") * elapsed, F.col("rates.high") * elapsed)
    return (
        explode_by_year(planned_df, assumptions.years)
        .withColumn("saturation", _saturation_tally(assumptions))
        .groupBy(*SCENARIO_KEY, "service_demand", "year")
        .agg(
            tallies.sum_counts("saturation.n_finite").alias("n_rows"),
            F.round(F.sum("saturation.total"), 9).alias("total_saturation"),
            F.round(F.min(F.col("shares.low") + min_increase), 9).alias(
                "min_saturation"
            ),
        )
        .filter((F.col("total_saturation") > 1) | (F.col("min_saturation") < 0))
    )


def _get_base_year_mix(tables: Tables, assumptions: Assumptions) -> DataFrame:
    """Return base-year fuel shares, or no rows outside the horizon, where shares are unvalidated."""
    mix_df = tables["fuel_mix"]
    if assumptions.base_year not in assumptions.years:
        return mix_df.select(*SERVICE_FUEL_KEY, F.lit(0.0).alias("share")).filter(
            F.lit(False)
        )
    share = F.col(series.year_column(assumptions.base_year))
    return mix_df.select(*SERVICE_FUEL_KEY, share.alias("share"))


def _filter_scaling_with_stock(tables: Tables, assumptions: Assumptions) -> DataFrame:
    """Filter `demand_scaling` to zones that have stock."""
    zones_df = (
        filter_modelled_stock(tables["stock"], assumptions).select(*ZONE_KEY).distinct()
    )
    scaling_df = filter_modelled_stock(tables["demand_scaling"], assumptions)
    return null_safe_join(scaling_df, zones_df, ZONE_KEY, "left_semi")


def _compute_starting_shares(
    technologies_df: DataFrame, tables: Tables, assumptions: Assumptions
) -> DataFrame:
    """Compute `starting_market_share` for a subset of `tech_characteristics` rows."""
    tech_cols = ["technology", "sector", "starting_saturation"]
    joined_df = salted_join(
        with_salt_id(technologies_df.select(*SERVICE_FUEL_KEY, *tech_cols)),
        _get_base_year_mix(tables, assumptions),
        SERVICE_FUEL_KEY,
        spread_by=[*tech_cols, "lot"],
        keys_of_many=tables["tech_characteristics"],
    )
    share = F.col("share") * F.col("starting_saturation")
    return joined_df.select(
        *TECHNOLOGY_KEY,
        "sector",
        "service_demand",
        "fuel_type",
        share.alias("starting_share"),
    )


def _join_plans_to_shares(tables: Tables, assumptions: Assumptions) -> DataFrame:
    """Left-join plans to their starting shares, first filtering out technologies with no plan."""
    plans_df = tables["adoption_plans"]
    planned_keys_df = plans_df.select(*TECHNOLOGY_KEY).distinct()
    technologies_df = null_safe_join(
        tables["tech_characteristics"], planned_keys_df, TECHNOLOGY_KEY, "left_semi"
    )
    shares_df = _compute_starting_shares(technologies_df, tables, assumptions)
    return salted_join(
        with_salt_id(plans_df),
        shares_df,
        TECHNOLOGY_KEY,
        _PLAN_COLS,
        keys_of_many=plans_df,
        how="left",
    )


def _with_saturation(
    planned_df: DataFrame, assumptions: Assumptions, *yearly_cols: str
) -> DataFrame:
    increase = F.col("annual_increase") * years_elapsed(assumptions)
    yearly_df = explode_by_year(planned_df, assumptions.years, *yearly_cols)
    return yearly_df.withColumn("saturation", F.col("starting_share") + increase)


def _aggregate_range(col_name: str) -> Column:
    """Aggregate the finite min/max (`low`, `high`) and min/max with infinities (`bottom`, `top`)."""
    value = _nan_to_null(F.col(col_name))
    return _build_range_struct(
        F.min(finite_or_null(col_name)),
        F.max(finite_or_null(col_name)),
        F.min(value),
        F.max(value),
    )


def _combine_ranges(
    left: str, right: str, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the `_aggregate_range` of `combine` over the Cartesian product of two groups.

    `combine` must be linear in each argument.
    """

    def combine_bounds(*bounds: str) -> list[Column]:
        pairs = ((F.col(left)[a], F.col(right)[b]) for a in bounds for b in bounds)
        return [_nan_to_null(combine(*pair)) for pair in pairs]

    finite_bounds = combine_bounds("low", "high")
    extended_bounds = combine_bounds("bottom", "top")
    low = F.least(*finite_bounds)
    high = F.greatest(*finite_bounds)
    return _build_range_struct(
        low, high, F.least(low, *extended_bounds), F.greatest(high, *extended_bounds)
    )


def _build_range_struct(*values: Column) -> Column:
    return F.struct(*(value.alias(name) for value, name in zip(values, _RANGE_FIELDS)))


def _nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def _aggregate_rates(tables: Tables) -> DataFrame:
    """Aggregate plans by scenario and technology into a `rate` tally and a `rates` range."""
    grouped_plans = tables["adoption_plans"].groupBy(*SCENARIO_KEY, "technology")
    return grouped_plans.agg(
        tallies.from_column("annual_increase").alias("rate"),
        _aggregate_range("annual_increase").alias("rates"),
    )


def _aggregate_starting_shares(tables: Tables, assumptions: Assumptions) -> DataFrame:
    """Compute the `starting_share` tally and `shares` range by technology, service and fuel."""
    grouped_technologies = tables["tech_characteristics"].groupBy(
        *SERVICE_FUEL_KEY, "technology"
    )
    saturations_df = grouped_technologies.agg(
        tallies.from_column("starting_saturation").alias("saturation"),
        _aggregate_range("starting_saturation").alias("saturations"),
    )
    grouped_mix = _get_base_year_mix(tables, assumptions).groupBy(*SERVICE_FUEL_KEY)
    shares_df = grouped_mix.agg(
        tallies.from_column("share").alias("share"),
        _aggregate_range("share").alias("shares"),
    )
    return shuffle_join(saturations_df, shares_df, SERVICE_FUEL_KEY).select(
        *SERVICE_FUEL_KEY,
        "technology",
        tallies.cross_multiply("saturation", "share").alias("starting_share"),
        _combine_ranges("saturations", "shares", operator.mul).alias("shares"),
    )


def _saturation_tally(assumptions: Assumptions) -> Column:
    """Compute a year's saturation tally from the `starting_share` and `rate` tallies."""
    increase = F.col("rate").withField(
        "total", F.col("rate.total") * years_elapsed(assumptions)
    )
    return tallies.cross_add("starting_share", increase)


def _build_condensed_forecast(tables: Tables, assumptions: Assumptions) -> DataFrame:
    """Summarize `saturation_forecast` as at most four representative rows per key and year.

    Fuel use depends only on the forecast's finite total, its infinities and which signs occur.
    Signs matter because dividing by a zero efficiency produces a signed infinity.
    """
    planned_df = shuffle_join(
        _aggregate_rates(tables),
        _aggregate_starting_shares(tables, assumptions),
        TECHNOLOGY_KEY,
        "left",
    )
    elapsed = years_elapsed(assumptions)
    yearly_df = (
        explode_by_year(planned_df, assumptions.years)
        .withColumn("elapsed", _build_range_struct(*[elapsed] * 4))
        .withColumn("increases", _combine_ranges("rates", "elapsed", operator.mul))
        .withColumn("ends", _combine_ranges("shares", "increases", operator.add))
        .withColumn("total", _saturation_tally(assumptions)["total"])
    )
    low, high, bottom, top = (F.col("ends")[field] for field in _RANGE_FIELDS)
    zero = F.lit(0.0)
    offset = F.greatest(F.least(high, -low), zero)
    components = F.array(
        F.when(high > 0, F.greatest("total", zero) + offset),
        F.when(low < 0, F.least("total", zero) - offset),
        F.when(top == INFINITY, top),
        F.when(bottom == -INFINITY, bottom),
    )
    return yearly_df.withColumn("saturation", F.explode(components))


def _expand_to_markets(
    technologies_df: DataFrame, tables: Tables, assumptions: Assumptions
) -> DataFrame:
    """Expand each technology row by service, fuel and year, adding two tally columns.

    `starting_share` aggregates the technology's base-year shares. `whole_market` aggregates the
    fuel it would use in each zone and demand at 100% market share.
    """
    years = assumptions.years
    zones_df = aggregate_stock_with_scales(tables, assumptions, series.tallies(years))
    needs_df = aggregate_need_tallies(zones_df, years)
    inverse_agg = series.tallies(years, inverted=True).alias("fuel_per_service")
    efficiency_df = tables["tech_efficiency"].groupBy(*TECHNOLOGY_KEY).agg(inverse_agg)
    markets_df = shuffle_join(
        technologies_df,
        _aggregate_starting_shares(tables, assumptions),
        TECHNOLOGY_KEY,
        "left",
    )
    markets_df = shuffle_join(markets_df, efficiency_df, TECHNOLOGY_KEY, "left")
    markets_df = explode_by_year(markets_df, years, "fuel_per_service")
    whole_market = tallies.cross_multiply(
        tallies.fill_unmatched("need"), tallies.fill_unmatched("fuel_per_service")
    )
    return null_safe_join(
        markets_df, needs_df, [*SERVICE_KEY, "year"], "left"
    ).withColumns(
        {
            "starting_share": tallies.fill_unmatched("starting_share"),
            "whole_market": whole_market,
        }
    )
