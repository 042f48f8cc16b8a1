"""Compute baseline service need, fuel use and emissions from building stock and current equipment.

    service need = stock x scale
    fuel use     = service need x fuel share / efficiency
    emissions    = fuel use x emission factor

Joins match labels exactly within a study, are null-safe, and drop unmatched rows.
Duplicate join keys fan out; `study_checks` detects them upstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions import series, signed, tallies
from hearthcast.functions.numeric import is_finite
from hearthcast.operators.emissions import build_inventory
from hearthcast.operators.joins import (
    rebalance_by_keys,
    with_salt_id,
    null_safe_join,
    salted_join,
    shuffle_join,
    salted_join_by_first_key,
)
from hearthcast.operators.keys import SERVICE_KEY, SERVICE_FUEL_KEY, ZONE_KEY
from hearthcast.operators.years import extract_at_year, explode_by_year
from hearthcast.sources.tables import Tables

# Columns that distinguish the rows of `join_stock_with_scales` within one service.
STOCK_SCALE_COLS = ["climate_zone", "demand", "stock", "scale", "pair_lot"]


def filter_modelled_stock(df: DataFrame, assumptions: Assumptions) -> DataFrame:
    """Filter to the rows of the modelled stock type."""
    return df.filter(F.col("stock_name") == assumptions.stock_name)


def is_baseline_demand(assumptions: Assumptions) -> Column:
    """Return a predicate for demands included in the baseline. Null demands are excluded."""
    return F.col("demand") != assumptions.excluded_demand


def join_stock_with_scales(tables: Tables, assumptions: Assumptions) -> DataFrame:
    """Join stock rows to scaling rows by zone, returning the `stock` and `scale` series.

    `pair_lot` lets downstream salted joins spread otherwise identical rows across partitions.
    """
    year_values = series.cells(assumptions.years)
    stock = filter_modelled_stock(tables["stock"], assumptions).select(
        *ZONE_KEY, year_values.alias("stock")
    )
    scaling = filter_modelled_stock(tables["demand_scaling"], assumptions).select(
        *ZONE_KEY, "demand", "service_demand", year_values.alias("scale")
    )
    stock = with_salt_id(stock).withColumnRenamed("lot", "stock_lot")
    salt_cols = ["demand", "service_demand", "scale", "lot"]
    joined = salted_join(
        with_salt_id(scaling), stock, ZONE_KEY, salt_cols, keys_of_many=scaling
    )
    return joined.withColumn("pair_lot", F.hash("lot", "stock_lot")).drop(
        "lot", "stock_lot"
    )


def aggregate_stock_with_scales(
    tables: Tables,
    assumptions: Assumptions,
    agg_expr: Column,
    by: Sequence[Column | str] = ("service_demand",),
    demand_filter: Column | None = None,
) -> DataFrame:
    """Reduce `stock` and `scale` with a `series` aggregate to one row per zone and `by`.

    `demand_filter` selects the scaling rows to include; by default all are included.
    """
    stock = filter_modelled_stock(tables["stock"], assumptions)
    scaling = filter_modelled_stock(tables["demand_scaling"], assumptions)
    if demand_filter is not None:
        scaling = scaling.filter(demand_filter)
    return null_safe_join(
        scaling.groupBy(*ZONE_KEY, *by).agg(agg_expr.alias("scale")),
        stock.groupBy(*ZONE_KEY).agg(agg_expr.alias("stock")),
        ZONE_KEY,
    )


def aggregate_need_tallies(
    zones: DataFrame, years: range, by: Sequence[str] = SERVICE_KEY
) -> DataFrame:
    """Aggregate the zones' `stock` and `scale` tally series into a `need` tally per `by` and year.

    A group's zones are spread across partitions, so they are repartitioned by key first. Otherwise
    each task would hold a partial aggregate for nearly every row and year that it reads.
    """
    return (
        explode_by_year(
            rebalance_by_keys(zones.select(*by, "stock", "scale"), by),
            years,
            "stock",
            "scale",
        )
        .groupBy(*by, "year")
        .agg(tallies.merge(tallies.cross_multiply("stock", "scale")).alias("need"))
    )


def compute_zone_needs(
    stock: DataFrame,
    scaling: DataFrame,
    years: range,
    zone_key: Sequence[str] = ZONE_KEY,
) -> DataFrame:
    """Compute the signed sum `need` per zone and service.

    Also returns the `finite_need` series, which excludes infinities; Spark prunes that column from
    plans that do not use it.
    """
    finite_sums = series.finite_sums(years)
    scale_totals = scaling.groupBy(*zone_key, "service_demand").agg(
        *signed.sums(years, "scale"), finite_sums.alias("scale")
    )
    stock_totals = stock.groupBy(*zone_key).agg(
        *signed.sums(years, "stock"), finite_sums.alias("stock")
    )
    return null_safe_join(scale_totals, stock_totals, zone_key).select(
        *zone_key,
        "service_demand",
        *signed.product(years, "need", "stock", "scale"),
        series.apply_per_year(years, "coalesce({0} * {1}, 0d)", "stock", "scale").alias(
            "finite_need"
        ),
    )


def study_households(tables: Tables, assumptions: Assumptions) -> DataFrame:
    """Sum each study's finite stock of the modelled type into a `households` series."""
    stock = filter_modelled_stock(tables["stock"], assumptions)
    return stock.groupBy("study_id").agg(
        series.finite_sums(assumptions.years).alias("households")
    )


def service_need(tables: Tables, assumptions: Assumptions = DEFAULTS) -> DataFrame:
    """Compute service need per zone, demand and year, without filtering out `excluded_demand`."""
    stock_scales = explode_by_year(
        join_stock_with_scales(tables, assumptions), assumptions.years, "stock", "scale"
    )
    need = F.col("stock") * F.col("scale")
    return stock_scales.select(
        *ZONE_KEY, "year", "demand", "service_demand", need.alias("total_service_need")
    )


def fuel_allocation(tables: Tables, assumptions: Assumptions = DEFAULTS) -> DataFrame:
    """Allocate baseline service need across fuels. All zones of a study share one fuel mix."""
    years = assumptions.years
    fuel_mix = tables["fuel_mix"].select(
        *SERVICE_FUEL_KEY, series.cells(years).alias("share")
    )
    stock_scales = join_stock_with_scales(tables, assumptions).filter(
        is_baseline_demand(assumptions)
    )
    need = F.col("stock") * F.col("scale")
    by_fuel = salted_join(
        stock_scales,
        fuel_mix,
        SERVICE_KEY,
        STOCK_SCALE_COLS,
        _filter_baseline_scaling(tables, assumptions),
    )
    return explode_by_year(by_fuel, years, "stock", "scale", "share").select(
        *ZONE_KEY,
        "year",
        "demand",
        "service_demand",
        need.alias("total_service_need"),
        "fuel_type",
        (need * F.col("share")).alias("service_need_by_fuel"),
    )


def fuel_use(tables: Tables, assumptions: Assumptions = DEFAULTS) -> DataFrame:
    """Compute baseline fuel use in MMBtu by zone, service and fuel, with one column per year.

    Every table is pre-aggregated to one row per join key (see `functions.signed`), so the cost
    stays linear even with duplicate keys, and the result needs no further shuffle. Reports
    start from this wide format and unpivot the years last.
    """
    return fuel_use_with_need(tables, assumptions).drop("finite_need")


def fuel_use_with_need(
    tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute `fuel_use` along with the `finite_need` series of each row's zone and service."""
    stock = filter_modelled_stock(tables["stock"], assumptions)
    return _compute_fuel_use(
        stock,
        _filter_baseline_scaling(tables, assumptions),
        tables,
        assumptions.years,
        ZONE_KEY,
    )


def fuel_use_by_stock_type(
    tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute `fuel_use` for every non-null stock type, with `stock_name` as an extra key."""
    has_stock_name = F.col("stock_name").isNotNull()
    stock = tables["stock"].filter(has_stock_name)
    scaling = tables["demand_scaling"].filter(
        has_stock_name & is_baseline_demand(assumptions)
    )
    wide_df = _compute_fuel_use(
        stock, scaling, tables, assumptions.years, [*ZONE_KEY, "stock_name"]
    )
    return wide_df.drop("finite_need")


def fuel_consumption(tables: Tables, assumptions: Assumptions = DEFAULTS) -> DataFrame:
    """Compute baseline fuel use with one row per zone, year, service and fuel."""
    return unpivot_consumption(fuel_use(tables, assumptions), assumptions.years)


def unpivot_consumption(
    wide_df: DataFrame, years: range, key_cols: Sequence[str] = ZONE_KEY
) -> DataFrame:
    """Unpivot per-year fuel use columns into rows of `year` and `consumption_mmbtu`."""
    series_df = wide_df.withColumn("consumption_mmbtu", series.cells(years))
    return explode_by_year(series_df, years, "consumption_mmbtu").select(
        *key_cols, "year", "service_demand", "fuel_type", "consumption_mmbtu"
    )


def service_inventory(tables: Tables, assumptions: Assumptions = DEFAULTS) -> DataFrame:
    """Sum the finite rows of `fuel_consumption` and their emissions across zones.

    `need` is the finite need of the row's whole service. All zones of a study share their supply,
    so they are aggregated before the join to fuels, which avoids creating a row per zone and fuel.
    """
    years = assumptions.years
    stock = filter_modelled_stock(tables["stock"], assumptions)
    needs = (
        compute_zone_needs(stock, _filter_baseline_scaling(tables, assumptions), years)
        .groupBy(*SERVICE_KEY)
        .agg(
            signed.finite_total(years, "need").alias("of_finite_zones"),
            signed.any_empty(years, "need").alias("has_idle_zone"),
            series.apply_per_year(years, "sum({0})", "finite_need").alias("need"),
        )
    )
    supply = _compute_fuel_per_unit_need(tables, years).select(
        *SERVICE_FUEL_KEY,
        signed.as_series(years, "supply").alias("supply"),
        signed.as_series(years, "supply", "{plus} = {minus}").alias("is_unused"),
    )
    operand_cols = ["supply", "is_unused", "of_finite_zones", "has_idle_zone"]
    consumption_mmbtu = _sum_finite_products(*map(F.col, operand_cols)).alias(
        "consumption_mmbtu"
    )
    by_year = explode_by_year(
        null_safe_join(needs, supply, SERVICE_KEY), years, "need", *operand_cols
    )
    return build_inventory(
        by_year.select(*SERVICE_FUEL_KEY, "year", "need", consumption_mmbtu),
        assumptions,
    )


def fuel_use_per_unit(tables: Tables, assumptions: Assumptions = DEFAULTS) -> DataFrame:
    """Compute fuel use per unit of stock, as two series per zone and fuel.

    Jobs that process stock edits materialize this once and pass it to `inventory_of_cells`. `rate`
    sums the finite service rates, and is null if there are none. `has_idle_service` flags whether
    any service uses no fuel regardless of the stock.
    """
    years = assumptions.years
    scaling = _filter_baseline_scaling(tables, assumptions)
    needs = scaling.groupBy(*ZONE_KEY, "service_demand").agg(
        *signed.sums(years, "need")
    )
    zones = scaling.select(*ZONE_KEY).distinct()
    return (
        salted_join_by_first_key(
            needs,
            _compute_fuel_per_unit_need(tables, years),
            SERVICE_KEY,
            ["climate_zone"],
            keys_of_many=zones,
        )
        .select(
            *ZONE_KEY,
            "slice",
            "fuel_type",
            *signed.product(years, "rate", "need", "supply"),
        )
        .groupBy(*ZONE_KEY, "slice", "fuel_type")
        .agg(
            signed.finite_total(years, "rate").alias("rate"),
            signed.any_empty(years, "rate").alias("has_idle_service"),
        )
        .drop("slice")
    )


def inventory_of_cells(
    cells: DataFrame, rates: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Build the inventory, summed over services, from one `stock_value` per zone and horizon year."""
    stock = F.col("stock_value")
    is_empty = stock.isNull() | F.isnan(stock) | (stock == 0)
    consumption_mmbtu = _sum_finite_products(
        stock, is_empty, F.col("rate"), F.col("has_idle_service")
    )
    joined = shuffle_join(rates, cells.select(*ZONE_KEY, "year", stock), ZONE_KEY)
    consumption = extract_at_year(
        joined, assumptions.years, "rate", "has_idle_service"
    ).select(
        *ZONE_KEY, "year", "fuel_type", consumption_mmbtu.alias("consumption_mmbtu")
    )
    return build_inventory(consumption, assumptions)


def _sum_finite_products(
    factor: Column,
    is_factor_empty: Column,
    finite_total: Column,
    has_empty_term: Column,
) -> Column:
    """Sum the finite products of `factor` and each aggregated term; null if there are none.

    An empty value times infinity is skipped and yields 0. So an empty factor gives a finite product
    with every term, and an infinite factor only with the empty terms.
    """
    product = factor * finite_total
    return (
        F.when(is_factor_empty, 0.0)
        .when(is_finite(factor), product)
        .when(has_empty_term, 0.0)
    )


def _filter_baseline_scaling(tables: Tables, assumptions: Assumptions) -> DataFrame:
    return filter_modelled_stock(tables["demand_scaling"], assumptions).filter(
        is_baseline_demand(assumptions)
    )


def _compute_fuel_use(
    stock: DataFrame,
    scaling: DataFrame,
    tables: Tables,
    years: range,
    zone_key: Sequence[str],
) -> DataFrame:
    needs = compute_zone_needs(stock, scaling, years, zone_key)
    supply = _compute_fuel_per_unit_need(tables, years)
    joined = salted_join(
        needs, supply, SERVICE_KEY, ["climate_zone"], keys_of_many=scaling
    )
    year_cols = signed.product_values(years, "need", "supply")
    return joined.select(
        *zone_key, "service_demand", "fuel_type", *year_cols, "finite_need"
    )


def _compute_fuel_per_unit_need(tables: Tables, years: range) -> DataFrame:
    """Compute fuel use per unit of need for each service and fuel, as the signed sum `supply`."""
    shares = (
        tables["fuel_mix"].groupBy(*SERVICE_FUEL_KEY).agg(*signed.sums(years, "share"))
    )
    efficiencies = tables["baseline_efficiency"].groupBy(*SERVICE_FUEL_KEY)
    inverses = efficiencies.agg(*signed.inverse_sums(years, "inverse"))
    return null_safe_join(shares, inverses, SERVICE_FUEL_KEY).select(
        *SERVICE_FUEL_KEY, *signed.product(years, "supply", "share", "inverse")
    )
