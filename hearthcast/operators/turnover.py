"""Model adoption, savings and costs from each study's own assumptions in `tech_turnover`.

The baseline replaces retired equipment like for like, so its market shares stay constant. With
uptake, buyers who make an active choice follow the sales shares; see `uptake` for the formula.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, MAX_YEAR, MIN_YEAR, Assumptions
from hearthcast.functions.numeric import finite_or_null, zero_if_null, positive_or_null
from hearthcast.operators.baseline import service_inventory
from hearthcast.operators.joins import null_safe_join
from hearthcast.operators.keys import MEASURE_KEY, SERVICE_KEY, TECHNOLOGY_KEY
from hearthcast.operators.measures import build_measure_table
from hearthcast.operators.uptake import Uptake, simulate_paths, build_starting_points
from hearthcast.sources.tables import Tables

# Household equipment does not last longer than this, so larger values are assumed to be months.
MAX_LIFETIME_YEARS = 60


def parse_turnover_rules(turnover: DataFrame) -> DataFrame:
    """Return one rule per study and technology, with nulls for missing or invalid values.

    - `lifetime` is positive; values above `MAX_LIFETIME_YEARS` are interpreted as months.
    - `available_year` is between `MIN_YEAR` and `MAX_YEAR`.
    - `sales_share` is a fraction; values in (1, 100] are interpreted as percentages.
    - `least_rate` and `greatest_rate` are finite, and are swapped if given in reverse order.

    Duplicate keys resolve to the maximum lifetime, year and share, and the widest rate limits.
    """
    lifetime = positive_or_null("lifetime_years")
    year = F.col("available_year")
    min_rate = finite_or_null("min_increase")
    max_rate = finite_or_null("max_increase")
    return turnover.groupBy(*TECHNOLOGY_KEY).agg(
        F.max(
            F.when(lifetime > MAX_LIFETIME_YEARS, lifetime / 12).otherwise(lifetime)
        ).alias("lifetime"),
        F.max(F.when(year.between(MIN_YEAR, MAX_YEAR), year)).alias("available_year"),
        F.max(_normalize_fraction("sales_share")).alias("sales_share"),
        F.min(F.when(min_rate > max_rate, max_rate).otherwise(min_rate)).alias(
            "least_rate"
        ),
        F.max(F.when(min_rate > max_rate, min_rate).otherwise(max_rate)).alias(
            "greatest_rate"
        ),
    )


def compute_study_adoption_paths(
    tables: Tables,
    assumptions: Assumptions = DEFAULTS,
    default_lifetime: float = Uptake.default_lifetime,
) -> DataFrame:
    """Run `simulate_paths` for each named technology, using the rules from `parse_turnover_rules`.

    Starting saturations are normalized like sales shares. If a service's sales shares sum to more
    than 1, they are rescaled to sum to 1. A technology with no sales share is replaced like for
    like, so its market share stays constant unless a rate limit forces a change.
    """
    saturation = _normalize_fraction("starting_saturation")
    technologies = tables["tech_characteristics"].withColumn(
        "starting_saturation", saturation
    )
    rules = parse_turnover_rules(tables["tech_turnover"])
    path_inputs = null_safe_join(
        build_starting_points(technologies, tables, assumptions),
        rules,
        TECHNOLOGY_KEY,
        "left",
    )
    share_divisor = F.greatest(
        F.sum("sales_share").over(Window.partitionBy(*SERVICE_KEY)), F.lit(1.0)
    )
    path_inputs = path_inputs.withColumn(
        "sales_share", F.coalesce(F.col("sales_share") / share_divisor, "start")
    )
    return simulate_paths(
        path_inputs.fillna({"lifetime": default_lifetime}), assumptions.years
    )


def compute_service_totals(
    tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute the `measures.compute_service_baselines` totals plus fuel use (`baseline_mmbtu`)."""
    return (
        service_inventory(tables, assumptions)
        .groupBy(*SERVICE_KEY, "year")
        .agg(
            F.sum("consumption_mmbtu").alias("baseline_mmbtu"),
            F.sum("emissions").alias("service_emissions"),
            F.max("need").alias("need"),
        )
    )


def uptake_impacts(
    services: DataFrame,
    paths: DataFrame,
    tables: Tables,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Compute fuel use, emissions and equipment cost per service and year, with and without uptake.

    `services` is the output of `compute_service_totals`. Share gained since the first year
    displaces the service's average equipment, and share lost reverts to it. Each year's spending
    covers the share not supplied by equipment surviving from the previous year. Technologies whose
    fuel has no emission factor are excluded. Those without a price add no cost and are counted in
    `n_unpriced`.
    """
    measure_window = Window.partitionBy(*MEASURE_KEY).orderBy("year")
    share = F.col("saturation")
    turnover = F.col("turnover_share")
    initial_share = F.first(share).over(measure_window)
    purchased_share = F.round(
        share - (1 - turnover) * F.lag(share).over(measure_window), 12
    )
    shares = paths.select(
        *MEASURE_KEY,
        "year",
        (share - initial_share).alias("gain"),
        (turnover * initial_share).alias("replaced"),
        F.greatest(purchased_share, F.lit(0.0)).alias("bought"),
    )
    gain, cost = F.col("gain"), F.col("full_cost")
    changes = (
        null_safe_join(
            build_measure_table(services, tables, assumptions),
            shares,
            [*MEASURE_KEY, "year"],
        )
        .filter(F.isnotnull("tech_emissions"))
        .groupBy(*SERVICE_KEY, "year")
        .agg(
            F.sum(gain).alias("gain"),
            F.sum(gain * F.col("input_mmbtu")).alias("added_mmbtu"),
            F.sum(gain * F.col("tech_emissions")).alias("added_emissions"),
            F.sum(cost * F.col("replaced")).alias("baseline_cost"),
            F.sum(cost * F.col("bought")).alias("uptake_cost"),
            F.count_if(cost.isNull()).alias("n_unpriced"),
        )
    )

    def apply_uptake(baseline_col: str, added_col: str) -> Column:
        return F.col(baseline_col) + zero_if_null(
            F.col(added_col) - gain * F.col(baseline_col)
        )

    return null_safe_join(services, changes, [*SERVICE_KEY, "year"], "left").select(
        *SERVICE_KEY,
        "year",
        "baseline_mmbtu",
        apply_uptake("baseline_mmbtu", "added_mmbtu").alias("uptake_mmbtu"),
        F.col("service_emissions").alias("baseline_emissions"),
        apply_uptake("service_emissions", "added_emissions").alias("uptake_emissions"),
        zero_if_null("baseline_cost").alias("baseline_cost"),
        zero_if_null("uptake_cost").alias("uptake_cost"),
        F.coalesce("n_unpriced", F.lit(0)).alias("n_unpriced"),
    )


def _normalize_fraction(col_name: str) -> Column:
    value = F.col(col_name)
    return F.when(value.between(0, 1), value).when(value.between(1, 100), value / 100)
