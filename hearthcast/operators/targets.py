"""Find the adoption rates and the least-cost measures that meet a final-year emissions target.

Both problems have closed-form solutions over sorted rows, so all studies are solved exactly and
in parallel, without a solver or an iterative search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions.numeric import zero_if_null
from hearthcast.operators.joins import null_safe_join
from hearthcast.operators.keys import SCENARIO_KEY, SERVICE_KEY
from hearthcast.operators.measures import (
    filter_priced_savings,
    saves_emissions,
    emissions_saving,
)
from hearthcast.operators.running import with_running_aggregates
from hearthcast.operators.scenarios import (
    build_planned_measures,
    compute_study_baselines,
)
from hearthcast.sources.tables import Tables

TARGET_KEY = ["study_id", "cut_percent"]
CUT_PERCENTS = (10, 20, 30, 40, 50)
_HULL_BUCKETS = 64
_ROUNDING_TOLERANCE = 1e-12


def solve_adoption_multipliers(
    services: DataFrame,
    tables: Tables,
    assumptions: Assumptions = DEFAULTS,
    cut_fraction: float = 0.1,
) -> DataFrame:
    """Solve for the rate multiplier per scenario that cuts final-year emissions by `cut_fraction`.

    `max_cut` is the largest achievable cut, and `multiplier` is null if that is below the target.
    Savings grow with the multiplier until each service saturates. The curve is concave and
    piecewise linear, so the solution is the largest multiplier at which any of its extrapolated
    segments crosses the target.
    """
    final_year_assumptions = assumptions.last_year_only()
    gain = F.when(saves_emissions(), F.col("gain"))
    per_service = (
        build_planned_measures(services, tables, final_year_assumptions)
        .groupBy(*SCENARIO_KEY, "year", "service_demand")
        .agg(F.sum(gain).alias("gain"), F.sum(gain * emissions_saving()).alias("slope"))
        .withColumn("limit", F.try_divide("slope", "gain"))
    )
    gain_desc_window = Window.partitionBy(*SCENARIO_KEY).orderBy(
        F.desc("gain"), F.asc("service_demand")
    )
    gain_asc_window = Window.partitionBy(*SCENARIO_KEY).orderBy(
        F.asc("gain"), F.desc("service_demand")
    )
    preceding_window = gain_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    segments = per_service.withColumns(
        {
            "from_full": zero_if_null(F.sum("limit").over(preceding_window)),
            "slope_of_rest": F.sum("slope").over(gain_asc_window),
        }
    )
    baselines = compute_study_baselines(services).filter(
        F.col("baseline_emissions") > 0
    )
    target_saving = cut_fraction * F.col("baseline_emissions")
    max_saving = zero_if_null(F.sum("limit"))
    multiplier = F.max(
        F.try_divide(target_saving - F.col("from_full"), "slope_of_rest")
    )
    return (
        null_safe_join(segments, baselines, ["study_id", "year"])
        .groupBy(*SCENARIO_KEY)
        .agg(
            (max_saving / F.max("baseline_emissions")).alias("max_cut"),
            F.when(max_saving >= F.max(target_saving), multiplier).alias("multiplier"),
        )
    )


def compute_saving_targets(
    services: DataFrame, cut_percents: Sequence[int] = CUT_PERCENTS
) -> DataFrame:
    """Compute `required_saving` per cut percentage for each study with positive emissions.

    `services` must cover a single year.
    """
    return (
        compute_study_baselines(services)
        .filter(F.col("baseline_emissions") > 0)
        .withColumn("cut_percent", F.explode(F.lit(list(cut_percents))))
        .select(
            *TARGET_KEY,
            F.expr("baseline_emissions * cut_percent / 100").alias("required_saving"),
        )
    )


def solve_least_cost_shares(measures: DataFrame, targets: DataFrame) -> DataFrame:
    """Solve for the least-cost shares of one year's measures; infeasible targets return no rows.

    The shares of a service sum to at most 1, which makes this the linear multiple-choice knapsack
    problem (Sinha and Zoltners, 1979). Only measures on the lower convex hull of a service's
    savings and costs can be optimal. A study's hull segments are selected greedily in order of
    marginal cost, and the last one may be selected fractionally.
    """
    segments = with_running_aggregates(
        _compute_hull_segments(filter_priced_savings(measures)),
        ["study_id"],
        ["slope", "service_demand", "step_no"],
        saved_before=(F.sum, F.col("step_saving")),
    )
    remaining_saving = F.col("required_saving") - zero_if_null("saved_before")
    selected_segments = (
        null_safe_join(segments, targets, ["study_id"])
        .filter(remaining_saving > 0)
        .withColumn(
            "progress", F.least(remaining_saving / F.col("step_saving"), F.lit(1.0))
        )
    )
    last_segment = F.max(F.struct("step_no", "progress", "start", "end")).alias("step")
    meets_target = (
        remaining_saving - F.col("step_saving")
        <= F.col("required_saving") * _ROUNDING_TOLERANCE
    )
    services = (
        selected_segments.groupBy(*TARGET_KEY, "service_demand")
        .agg(last_segment, F.bool_or(meets_target).alias("suffices"))
        .withColumn(
            "is_reached", F.bool_or("suffices").over(Window.partitionBy(*TARGET_KEY))
        )
        .filter("is_reached")
    )
    segment_fraction = F.col("step.progress")
    endpoint_shares = F.array(
        F.struct(
            F.col("step.start").alias("measure"), (1 - segment_fraction).alias("share")
        ),
        F.struct(F.col("step.end").alias("measure"), segment_fraction.alias("share")),
    )
    return (
        services.select(*TARGET_KEY, "service_demand", F.inline(endpoint_shares))
        .filter(F.col("measure").isNotNull() & (F.col("share") > 0))
        .select(
            *TARGET_KEY,
            "service_demand",
            "measure.technology",
            "measure.fuel_type",
            "share",
            (F.col("share") * F.col("measure.saving")).alias("saving"),
            (F.col("share") * F.col("measure.cost")).alias("cost"),
        )
    )


def summarize_least_cost(shares: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the feasibility, minimum cost and number of measures for each target."""
    solutions = shares.groupBy(*TARGET_KEY).agg(
        F.sum("cost").alias("min_cost"), F.count("*").cast("int").alias("n_measures")
    )
    is_feasible = F.col("n_measures").isNotNull().alias("feasible")
    return null_safe_join(targets, solutions, TARGET_KEY, "left").select(
        *TARGET_KEY, "required_saving", is_feasible, "min_cost", "n_measures"
    )


def _compute_hull_segments(candidates: DataFrame) -> DataFrame:
    """Return each service's hull segments from `start` to `end`; the first has a null `start`.

    The hull of partial hulls equals the hull of all points, so a partial hull is computed per hash
    bucket first, and only those vertices are merged in a single task per service.
    """
    point = F.struct(
        emissions_saving().alias("saving"),
        F.col("full_cost").alias("cost"),
        "technology",
        "fuel_type",
        F.lit(0.0).alias("slope"),
    )
    bucket = F.pmod(F.xxhash64("technology"), F.lit(_HULL_BUCKETS))
    hulls = (
        candidates.groupBy(*SERVICE_KEY, bucket)
        .agg(_lower_hull(F.collect_list(point)).alias("hull"))
        .groupBy(*SERVICE_KEY)
        .agg(_lower_hull(F.flatten(F.collect_list("hull"))).alias("hull"))
    )
    return (
        hulls.select("*", F.posexplode("hull").alias("step_no", "end"))
        .withColumn("start", F.get("hull", F.col("step_no") - 1))
        .select(
            *SERVICE_KEY,
            "step_no",
            "start",
            "end",
            "end.slope",
            (F.col("end.saving") - zero_if_null("start.saving")).alias("step_saving"),
        )
    )


def _lower_hull(points: Column) -> Column:
    """Return the lower convex hull's vertices from the origin, each with its incoming `slope`."""

    def compute_slope(start: Column, end: Column) -> Column:
        return F.try_divide(
            end["cost"] - zero_if_null(start["cost"]),
            end["saving"] - zero_if_null(start["saving"]),
        )

    def extend_hull(hull: Column, point: Column) -> Column:
        vertices = F.filter(
            hull, lambda vertex: vertex["slope"] < compute_slope(vertex, point)
        )
        last_vertex = F.try_element_at(vertices, F.lit(-1))
        # Clamp the slope so rounding error cannot make a segment cheaper than the previous one.
        new_vertex = point.withField(
            "slope", F.greatest(compute_slope(last_vertex, point), last_vertex["slope"])
        )
        has_same_saving = F.try_element_at(hull, F.lit(-1))["saving"] == point["saving"]
        return F.when(has_same_saving, hull).otherwise(
            F.concat(vertices, F.array(new_vertex))
        )

    vertex_schema = "struct<saving double, cost double, technology string, fuel_type string, slope double>"
    return F.aggregate(
        F.sort_array(points), F.array().cast(f"array<{vertex_schema}>"), extend_hull
    )
