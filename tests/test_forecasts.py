"""Tests for batch jobs on typed input tables: published output, reruns and failure recovery."""

from math import inf

import pytest

from hearthcast import Assumptions
from hearthcast.errors import InputError
from hearthcast.operators import adoption, baseline, outliers
from hearthcast.operators.emissions import (
    compute_emissions_by_factor_set,
    yearly_emissions,
)
from hearthcast.plans import forecasts
from hearthcast.plans.publishing import publish_inventory
from hearthcast.queries.checks_sql import SCALE_OUTLIERS_SQL
from hearthcast.sources.store import TableStore
from hearthcast.sources.tables import TableFolder
from tests.builders import YEARS, combine_studies, constant_row, study, tables
from tests.comparison import assert_rows, assert_same_rows, run_sql

SPACE_HEATING = "Space Heating"


def study_with_duplicate_stock(study_id):
    return study(study_id) | {"stock": study(study_id)["stock"] * 2}


def test_baseline_quarantines_invalid_studies_and_overwrites_results(
    spark, store, stop_at_version
):
    first_expected = [(1, year, 4875.0) for year in YEARS]
    inputs = tables(spark, **combine_studies(study(1), study_with_duplicate_stock(2)))
    assert_rows(forecasts.run_baseline(inputs, store), first_expected)
    message = "stock has 2 rows for (Residential Households, north)"
    assert_rows(store.read("study_findings"), [(2, "duplicate_key", "stock", message)])
    assert store.read("baseline_consumption").count() == 12

    doubled = tables(spark, **study(3, households=200))
    with pytest.raises(stop_at_version(2)):
        forecasts.run_baseline(doubled, store)
    assert_rows(TableStore(spark, store.root).read("yearly_emissions"), first_expected)
    assert_rows(
        forecasts.run_baseline(doubled, store), [(3, year, 9750.0) for year in YEARS]
    )
    assert store.read("study_findings").count() == 0


def test_strict_validation_raises_with_failed_check(spark, store):
    with pytest.raises(
        InputError, match="study_id 2, required_tables: .* fuel_mix, stock"
    ):
        incomplete = study(2) | {"stock": [], "fuel_mix": []}
        forecasts.run_study_validation(tables(spark, **incomplete), store, strict=True)


def test_rerunning_a_scenario_replaces_only_its_own_rows(spark, store):
    def run(inputs, *plans):
        df = forecasts.run_scenarios(
            tables(spark, **inputs, adoption_plans=list(plans)), store
        )
        return df.filter("year = 2030").select("scenario_id", "consumption_mmbtu")

    first_run = run(
        study(), (1, 1, "pump", 0.02), (2, 1, "pump", 0.04), (3, 1, "pump", 0.0)
    )
    assert_rows(first_run, [(1, 50.0), (2, 75.0), (3, 25.0)])

    ambiguous = study()
    ambiguous["tech_efficiency"] += [constant_row(1, "stove", 1)] * 2
    second_run = run(
        ambiguous, (2, 1, "pump", 0.25), (3, 1, "stove", 0.1), (1, 9, "pump", 0.1)
    )
    assert_rows(second_run, [(1, 50.0), (2, 337.5)])
    forecast = store.read("saturation_forecast").filter("year = 2030")
    assert_rows(forecast.select("scenario_id", "saturation"), [(1, 0.2), (2, 1.35)])
    rejected = store.read("rejected_scenarios").drop("message")
    assert_rows(rejected, [(1, 3, "cardinality"), (9, 1, "required_tables")])


def test_inventory_quarantines_infinite_fuel_use(spark, store):
    inputs = study()
    inputs["baseline_efficiency"][1] = constant_row(1, SPACE_HEATING, "Natural Gas", 0)
    published = publish_inventory(tables(spark, **inputs), store)
    assert_rows(
        published,
        [
            (1, "north", year, SPACE_HEATING, "Electricity", 500.0, 1750.0)
            for year in YEARS
        ],
    )
    expected_quarantined = [
        (1, "north", year, SPACE_HEATING, "Natural Gas", inf) for year in YEARS
    ]
    assert_rows(store.read("left_out"), expected_quarantined)


def test_base_year_outside_horizon_has_no_starting_shares(spark):
    assumptions = Assumptions(first_year=2026)
    assert (
        adoption.starting_market_share(tables(spark, **study()), assumptions).count()
        == 0
    )


def test_duplicate_keys_in_all_tables_are_summed_without_join_fanout(spark):
    copies = 10_000
    inputs = tables(spark, **{name: rows * copies for name, rows in study().items()})
    emissions = yearly_emissions(baseline.fuel_consumption(inputs))
    assert_rows(emissions, [(1, year, 4875.0 * copies**4) for year in YEARS])


def test_duplicates_in_rejected_study_cause_no_join_fanout(spark, store):
    duplicates = {
        name: study(2)[name] * 50_000 for name in ("tech_characteristics", "fuel_mix")
    }
    plans = [(1, 1, "pump", 0.0), (1, 2, "pump", 0.0)]
    inputs = tables(
        spark, **combine_studies(study(1), study(2) | duplicates), adoption_plans=plans
    )
    consumption = forecasts.run_scenarios(inputs, store).select(
        "study_id", "consumption_mmbtu"
    )
    assert_rows(consumption, [(1, 25.0)] * 6)


def test_join_cardinality_beyond_long_range_does_not_overflow(spark):
    copies = 2000
    sheets = study() | {"adoption_plans": [(1, 1, "pump", 0.0)]}
    inputs = tables(spark, **{name: rows * copies for name, rows in sheets.items()})
    consumption = 25.0 * copies**6
    expected = [(1, 1, year, consumption, 3.5 * consumption, 0) for year in YEARS]
    assert_rows(adoption.scenario_emissions(inputs), expected)


def test_counts_stay_exact_beyond_double_precision(spark):
    null_efficiency = study() | {"tech_efficiency": [constant_row(1, "pump", None)]}
    copies = 1001
    sheets = null_efficiency | {"adoption_plans": [(1, 1, "pump", 0.0)]}
    inputs = tables(spark, **{name: rows * copies for name, rows in sheets.items()})
    assert {row.n_skipped for row in adoption.scenario_emissions(inputs).collect()} == {
        copies**6
    }


def test_duplicate_technologies_and_plans_are_summed_without_join_fanout(spark):
    copies = 50_000
    duplicates = {"tech_characteristics": study()["tech_characteristics"] * copies}
    inputs = tables(
        spark, **study() | duplicates, adoption_plans=[(1, 1, "pump", 0.02)] * copies
    )
    consumption = adoption.scenario_consumption(inputs).select(
        "year", "consumption_mmbtu"
    )
    assert_rows(
        consumption, [(year, (25.0 + 5 * (year - 2025)) * copies**2) for year in YEARS]
    )


def test_computes_emissions_for_many_factor_sets(spark):
    factors = [(str(i), "Electricity", float(i)) for i in range(1500)]
    inputs = tables(spark, **study(), emission_factors=factors)
    actual = compute_emissions_by_factor_set(
        baseline.fuel_use(inputs), inputs["emission_factors"]
    )
    assert_rows(
        actual, [(1, name, y, 500 * f, 625.0) for name, _, f in factors for y in YEARS]
    )


def test_outliers_in_large_groups_match_reference_sql(spark, folder):
    actual = outliers.find_scale_outliers(
        TableFolder(spark, folder), max_peers_in_one_task=8
    )
    assert_same_rows(actual, run_sql(SCALE_OUTLIERS_SQL, folder))
