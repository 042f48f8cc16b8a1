"""Compare scenarios with the baseline: net emissions, fuel switching, cost and Pareto frontier.

The market share gained by a plan is assumed to displace an equal share of existing equipment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions import series
from hearthcast.functions.numeric import finite_or_null, zero_if_null, positive_or_null
from hearthcast.operators.adoption import adoption_ramp
from hearthcast.operators.baseline import (
    fuel_use_with_need,
    filter_modelled_stock,
    study_households,
)
from hearthcast.operators.joins import (
    rebalance_by_keys,
    null_safe_join,
    salted_join,
    shuffle_join,
    union_all,
)
from hearthcast.operators.keys import SCENARIO_KEY, TECHNOLOGY_KEY, ZONE_KEY
from hearthcast.operators.measures import (
    get_distinct_measures,
    compute_measure_impacts,
    emissions_saving,
    get_unit_prices,
)
from hearthcast.operators.running import with_running_aggregates
from hearthcast.operators.years import extract_at_year, explode_by_year
from hearthcast.sources.tables import Tables


def compute_planned_gains(tables: Tables, assumptions: Assumptions) -> DataFrame:
    """Aggregate plan rows, including duplicates, to one row per scenario, technology and year.

    `increase` sums the finite changes in market share and `gain` only the positive ones; each is
    null if there are no such changes. A single small file can hold millions of plans, so they are
    rebalanced across partitions before being exploded by year.
    """
    plans = rebalance_by_keys(tables["adoption_plans"], SCENARIO_KEY)
    return (
        adoption_ramp({"adoption_plans": plans}, assumptions)
        .groupBy(*SCENARIO_KEY, "technology", "year")
        .agg(
            F.sum(finite_or_null("increase")).alias("increase"),
            F.sum(positive_or_null("increase")).alias("gain"),
        )
    )


def build_planned_measures(
    services: DataFrame, tables: Tables, assumptions: Assumptions
) -> DataFrame:
    """Left-join planned gains to measure impacts, which are null where no measure matches."""
    impacts = compute_measure_impacts(services, tables, assumptions)
    gains = compute_planned_gains(tables, assumptions)
    return shuffle_join(gains, impacts, [*TECHNOLOGY_KEY, "year"], "left")


def compute_study_baselines(services: DataFrame) -> DataFrame:
    """Sum service emissions into `baseline_emissions` per study and year."""
    emissions = F.sum("service_emissions").alias("baseline_emissions")
    return services.groupBy("study_id", "year").agg(emissions)


def compute_net_emissions(
    services: DataFrame, tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute net and baseline emissions per scenario and year. Shares are not capped.

    `services` is the output of `compute_service_baselines`. It is read twice, so checkpoint it.
    """
    avoided_emissions = (
        build_planned_measures(services, tables, assumptions)
        .groupBy(*SCENARIO_KEY, "year")
        .agg(
            zero_if_null(F.sum(F.col("increase") * emissions_saving())).alias("avoided")
        )
    )
    net_emissions = F.col("baseline_emissions") - F.col("avoided")
    return null_safe_join(
        avoided_emissions, compute_study_baselines(services), ["study_id", "year"]
    ).select(
        *SCENARIO_KEY,
        "year",
        "baseline_emissions",
        net_emissions.alias("net_emissions"),
        F.try_divide(net_emissions, "baseline_emissions").alias("remaining_ratio"),
    )


def compute_fuel_switch(
    tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute baseline and scenario fuel use per scenario, zone, year and fuel type.

    A scenario retains a fraction of each baseline fuel use and adds fuel in proportion to each
    service need. Both terms are a zone-level amount times a zone-independent weight, so the inputs
    are collected into one row per zone and one per scenario, joined once, and summed with array
    functions. This avoids a shuffle after the join fans out to every zone-scenario pair.
    """
    years = assumptions.years
    zone_scenarios = salted_join(
        _collect_zone_uses_and_needs(tables, assumptions),
        _compute_switch_weights(tables, assumptions),
        ["study_id"],
        spread_by=["climate_zone"],
        keys_of_many=filter_modelled_stock(tables["stock"], assumptions),
    )

    def pair_fuel_series(array_col: str, series_field: str, map_col: str) -> Column:
        """Pair each series `a` for the row's fuel type with its service's series `b` in the map."""
        return F.expr(
            f"transform(filter({array_col}, it -> it.fuel_type <=> fuel_type),"
            f" it -> struct(it.{series_field} as a, {map_col}[it.service_demand] as b))"
        )

    def sum_per_year(array_col: str, sql_template: str) -> Column:
        """Sum a SQL expression over the array for each year; null if no term is non-null."""
        terms = (sql_template.format(index) for index in range(len(years)))
        sums = (
            f"coalesce(sums[{i}] + {term}, sums[{i}], {term})"
            for i, term in enumerate(terms)
        )
        initial_sums = f"array_repeat(double(null), {len(years)})"
        return F.expr(
            f"aggregate({array_col}, {initial_sums}, (sums, it) -> array({', '.join(sums)}))"
        )

    fuels = F.explode(F.array_union("uses.fuel_type", "additions.fuel_type"))
    by_fuel = zone_scenarios.withColumn("fuel_type", fuels).withColumns(
        {
            "old": pair_fuel_series("uses", "fuel", "kept"),
            "new": pair_fuel_series("additions", "weight", "needs"),
        }
    )
    totals = {
        "baseline": sum_per_year("old", "it.a[{0}]"),
        "remaining": sum_per_year("old", "it.a[{0}] * coalesce(it.b[{0}], 1d)"),
        "added": sum_per_year("new", "it.a[{0}] * it.b[{0}]"),
    }
    return (
        explode_by_year(by_fuel.withColumns(totals), years, *totals)
        .filter(F.coalesce("remaining", "added").isNotNull())
        .select(
            *SCENARIO_KEY,
            "climate_zone",
            "year",
            "fuel_type",
            zero_if_null("baseline").alias("baseline_mmbtu"),
            (zero_if_null("remaining") + zero_if_null("added")).alias("scenario_mmbtu"),
        )
    )


def _collect_zone_uses_and_needs(tables: Tables, assumptions: Assumptions) -> DataFrame:
    """Collect each zone's `uses` by service and fuel type, and its `needs` by non-null service.

    A need is null for years in which its service has no finite fuel use.
    """
    years = assumptions.years
    need = series.apply_per_year(
        years, "max(nvl2({0}, {1}, null))", "fuel", "finite_need"
    ).alias("need")
    return (
        fuel_use_with_need(tables, assumptions)
        .repartition(*ZONE_KEY)
        .withColumn("fuel", series.finite_values(years))
        .groupBy(*ZONE_KEY, "service_demand")
        .agg(
            F.collect_list(F.struct("service_demand", "fuel_type", "fuel")).alias(
                "uses"
            ),
            need,
        )
        .groupBy(*ZONE_KEY)
        .agg(
            F.flatten(F.collect_list("uses")).alias("uses"),
            _map_by_service("need").alias("needs"),
        )
    )


def _compute_switch_weights(tables: Tables, assumptions: Assumptions) -> DataFrame:
    """Compute the fuel-switching weights for each scenario.

    `kept` holds the retained fraction of each affected service, and `additions` the fuel added per
    unit of need. If a service's gains sum to more than 1, its existing equipment is fully replaced
    and the planned technologies split the service proportionally.
    """
    years = assumptions.years
    market_key = [*SCENARIO_KEY, "service_demand"]
    gains = compute_planned_gains(tables, assumptions).filter(F.col("gain").isNotNull())
    measures = shuffle_join(gains, get_distinct_measures(tables, years), TECHNOLOGY_KEY)
    planned_measures = extract_at_year(measures, years, "efficiency").filter(
        F.col("efficiency").isNotNull()
    )
    addition = F.when(
        F.isnotnull("fuel_type"), F.struct("service_demand", "fuel_type", "weight")
    )
    return (
        # Placeholder rows with null service and fuel preserve scenarios that change nothing.
        union_all([planned_measures, tables["adoption_plans"].select(*SCENARIO_KEY)])
        .groupBy(*market_key, "fuel_type", "year")
        .agg(
            F.sum("gain").alias("gain"),
            F.expr("sum(gain / efficiency)").alias("fuel_per_need"),
        )
        .repartition(*SCENARIO_KEY)
        .withColumn(
            "gain",
            F.round(F.sum("gain").over(Window.partitionBy(*market_key, "year")), 9),
        )
        .groupBy(*market_key, "fuel_type")
        .agg(
            series.collect_by_year(years, "fuel_per_need / greatest(gain, 1d)").alias(
                "weight"
            ),
            series.collect_by_year(years, "greatest(1d - gain, 0d)").alias("kept"),
        )
        .groupBy(*market_key)
        .agg(
            F.collect_list(addition).alias("additions"),
            series.apply_per_year(years, "max({0})", "kept").alias("kept"),
        )
        .groupBy(*SCENARIO_KEY)
        .agg(
            F.flatten(F.collect_list("additions")).alias("additions"),
            _map_by_service("kept").alias("kept"),
        )
    )


def _map_by_service(value_col: str) -> Column:
    """Build an aggregate expression that maps each non-null service to its `value_col`."""
    entry = F.when(F.isnotnull("service_demand"), F.struct("service_demand", value_col))
    return F.map_from_entries(F.collect_list(entry))


def compute_scenario_cost(
    tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute installed units and their cost per scenario for each year after the base year."""
    years = assumptions.later_years
    rates = (
        tables["adoption_plans"]
        .groupBy(*SCENARIO_KEY, "technology")
        .agg(F.sum(positive_or_null("annual_increase")).alias("rate"))
    )
    with_prices = null_safe_join(
        rates, get_unit_prices(tables, years), TECHNOLOGY_KEY, "left"
    )
    with_households = null_safe_join(
        with_prices, study_households(tables, assumptions), ["study_id"], "left"
    )
    units = F.col("rate") * F.col("households")
    return (
        extract_at_year(
            explode_by_year(with_households, years, "price"),
            assumptions.years,
            "households",
        )
        .groupBy(*SCENARIO_KEY, "year")
        .agg(
            zero_if_null(F.sum(units)).alias("units"),
            zero_if_null(F.sum(F.when(F.col("price").isNull(), units))).alias(
                "unpriced_units"
            ),
            zero_if_null(F.sum(units * F.col("price"))).alias("cost"),
        )
        .withColumn(
            "cumulative_cost",
            F.sum("cost").over(Window.partitionBy(*SCENARIO_KEY).orderBy("year")),
        )
    )


def compute_scenario_totals(emissions: DataFrame, costs: DataFrame) -> DataFrame:
    """Sum each scenario's net emissions and cost over the whole horizon."""
    return null_safe_join(
        emissions.groupBy(*SCENARIO_KEY).agg(
            F.sum("net_emissions").alias("total_emissions")
        ),
        costs.groupBy(*SCENARIO_KEY).agg(F.sum("cost").alias("total_cost")),
        SCENARIO_KEY,
    )


def compute_pareto_frontier(totals: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Rank each study's scenarios by emissions and flag those not dominated on cost and emissions.

    Totals within a relative `tolerance` are treated as equal. To avoid pairwise comparisons, a
    running count and minimum cost are computed in emissions order, then read at the lower and
    upper bounds of each scenario's emissions tolerance interval.
    """
    lower_event, value_event, upper_event = 0, 1, 2
    emissions_lower, emissions_upper = _tolerance_bounds("total_emissions", tolerance)
    events = F.posexplode(
        F.array(emissions_lower, "total_emissions", emissions_upper)
    ).alias("stop", "position")
    event_type = F.col("stop")
    running_stats = with_running_aggregates(
        totals.select("*", events),
        ["study_id"],
        ["position", "stop", "scenario_id"],
        n_passed=(F.sum, (event_type == value_event).cast("int")),
        least_cost=(F.min, F.when(event_type == value_event, F.col("total_cost"))),
    )
    cost_lower, cost_upper = _tolerance_bounds("total_cost", tolerance)
    is_dominated = F.when(
        event_type == lower_event, F.col("least_cost") <= cost_upper
    ).when(event_type == upper_event, F.col("least_cost") < cost_lower)
    n_lower = F.coalesce(
        F.max(F.when(event_type == lower_event, F.col("n_passed"))), F.lit(0)
    )
    return running_stats.groupBy(*SCENARIO_KEY, "total_emissions", "total_cost").agg(
        (n_lower + 1).cast("int").alias("emissions_rank"),
        (F.count_if(is_dominated) == 0).alias("on_frontier"),
    )


def _tolerance_bounds(col_name: str, tolerance: float) -> tuple[Column, Column]:
    """Return the lower and upper bounds of a column's relative tolerance interval."""
    toward_zero = F.col(col_name) * (1 - tolerance)
    away_from_zero = F.col(col_name) / (1 - tolerance)
    return F.least(toward_zero, away_from_zero), F.greatest(toward_zero, away_from_zero)
