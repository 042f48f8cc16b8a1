"""Test least-cost solutions against a brute-force reference, and ties on the Pareto frontier."""

import itertools
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from hearthcast.operators import scenarios, targets
from hearthcast.plans.forecasts import plan_least_cost
from hearthcast.queries.baseline_sql import EMISSIONS_INVENTORY_SQL
from hearthcast.queries.scenarios_sql import MEASURE_TABLE_SQL
from hearthcast.sources.tables import TableFolder
from tests.comparison import assert_rows, run_sql


def reference_min_cost(
    services: list[list[tuple]], required_saving: float
) -> float | None:
    """Return the minimum cost of the required saving, or None if it is infeasible.

    Uses LP duality: maximize the lower bound over all shadow prices at which two options tie.
    """
    options = [[(0.0, 0.0), *service] for service in services]
    if sum(max(service)[0] for service in options) < required_saving * (1 - 1e-12):
        return None
    shadow_prices = [
        (a[1] - b[1]) / (a[0] - b[0])
        for service in options
        for a, b in itertools.combinations(service, 2)
        if a[0] != b[0]
    ]
    return max(
        price * required_saving
        + sum(min(cost - price * saving for saving, cost in s) for s in options)
        for price in shadow_prices
        if price > 0
    )


def assert_optimal(summary_df, shares_df, measures: list[dict]) -> None:
    candidates = defaultdict(lambda: defaultdict(dict))
    shares_by_target = defaultdict(list)
    for m in measures:
        if m["tech_emissions"] is not None and (m["full_cost"] or 0) > 0:
            saving = m["service_emissions"] - m["tech_emissions"]
            if saving > m["service_emissions"] * 1e-6 > 0:
                service = candidates[m["study_id"]][m["service_demand"]]
                service[m["technology"], m["fuel_type"]] = saving, m["full_cost"]
    for row in shares_df.collect():
        shares_by_target[row.study_id, row.cut_percent].append(row)

    rows = summary_df.collect()
    assert {row.feasible for row in rows} == {True, False}
    for row in rows:
        services, chosen = (
            candidates[row.study_id],
            shares_by_target[row.study_id, row.cut_percent],
        )
        expected_cost = reference_min_cost(
            [list(s.values()) for s in services.values()], row.required_saving
        )
        assert row.feasible == (expected_cost is not None)
        assert row.n_measures == (len(chosen) or None)
        assert row.min_cost == (
            pytest.approx(expected_cost, rel=1e-9) if row.feasible else None
        )
        if row.feasible:
            chosen_options = [
                services[c.service_demand][c.technology, c.fuel_type] for c in chosen
            ]
            saving, cost = np.array([c.share for c in chosen]) @ chosen_options
            assert (saving, cost) == pytest.approx((row.required_saving, expected_cost))
            for name in services:
                assert (
                    sum(c.share for c in chosen if c.service_demand == name)
                    <= 1 + 1e-12
                )


def test_plans_for_all_studies_are_optimal(spark, folder, store):
    summary_df = plan_least_cost(TableFolder(spark, folder), store)
    measures = [
        m for m in run_sql(MEASURE_TABLE_SQL, folder).to_pylist() if m["year"] == 2030
    ]
    assert_optimal(summary_df, store.read("chosen_shares"), measures)

    inventory = (
        run_sql(EMISSIONS_INVENTORY_SQL, folder).to_pandas().query("year == 2030")
    )
    totals = inventory.groupby("study_id").emissions.sum().loc[lambda total: total > 0]
    expected = [
        (s, cut, e * cut / 100) for s, e in totals.items() for cut in range(10, 51, 10)
    ]
    assert_rows(
        summary_df.select("study_id", "cut_percent", "required_saving"), expected
    )


def test_solution_is_optimal_with_tied_and_collinear_measures(spark):
    rng = Random(0)
    measures = [
        {
            "study_id": study_id,
            "technology": str(tech_id),
            "service_demand": rng.choice("abc"),
            "fuel_type": "Electricity",
            "service_emissions": 1.0,
            "tech_emissions": 1 - saving / 10,
            "full_cost": rng.choice(
                [0.7 * saving, 0.1 * saving**2, rng.randint(1, 9) * 1.0]
            ),
        }
        for study_id in range(40)
        for tech_id, saving in enumerate(
            rng.choices(range(1, 10), k=rng.choice([2, 8, 90]))
        )
    ]
    targets_df = spark.createDataFrame(
        [
            (study_id, cut, cut / 10)
            for study_id in range(41)
            for cut in range(1, 30, 2)
        ],
        "study_id long, cut_percent int, required_saving double",
    )
    shares_df = targets.solve_least_cost_shares(
        spark.createDataFrame(measures), targets_df
    )
    assert_optimal(
        targets.summarize_least_cost(shares_df, targets_df), shares_df, measures
    )


def test_pareto_frontier_treats_nearly_equal_totals_as_ties(spark):
    expected = [
        (1, 1, 100.0, 50.0, 2, True),
        (1, 2, 100.00000005, 50.00000002, 2, True),
        (1, 3, 99.99999996, 51.0, 2, False),
        (1, 4, 100.001, 49.99999998, 5, False),
        (1, 5, -7.0, 90.0, 1, True),
        (1, 6, 500.0, 0.0, 6, True),
        (2, 1, 0.0, 0.0, 1, True),
        (2, 2, -0.0, 0.0, 1, True),
    ]
    columns = ["study_id", "scenario_id", "total_emissions", "total_cost"]
    totals_df = spark.createDataFrame([row[:4] for row in expected], columns)
    assert_rows(scenarios.compute_pareto_frontier(totals_df), expected)
