"""Test the review views against hand-computed values on a small synthetic study with bad data."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from hearthcast.queries import views
from tests import builders
from tests.builders import (
    HEAT_PUMP,
    HOUSEHOLDS,
    YEARS,
    revision,
    constant_row,
    yearly_row,
)
from tests.comparison import assert_rows

HEAT = "Heat"
POWER = "Electricity"
GAS = "Natural Gas"


def workbook():
    return builders.workbook() | {
        "Old  notes": [["Label", "2025.7", "2026F"], ["a", 1, 2]]
    }


TABLES = {
    "stock": [
        yearly_row(1, HOUSEHOLDS, "north", y2024=90, y2025=100, y2030=150),
        yearly_row(1, HOUSEHOLDS, None, y2025=0, y2030=20),
        constant_row(1, "Shops", "north", -5),
    ],
    "demand_scaling": [
        constant_row(1, "Heating", HEAT, "north", HOUSEHOLDS, 10),
        constant_row(1, "Residential Lighting", "Light", "north", HOUSEHOLDS, 2),
        constant_row(1, None, HEAT, None, HOUSEHOLDS, 3),
    ],
    "fuel_mix": [
        constant_row(1, HEAT, POWER, 0.5),
        constant_row(1, HEAT, GAS, 0.25),
        constant_row(1, HEAT, None, 0.25),
        constant_row(1, "Cooking", "Wood", 0.75),
    ],
    "baseline_efficiency": [
        constant_row(1, HEAT, POWER, 2),
        constant_row(1, HEAT, POWER, math.inf),
        constant_row(1, HEAT, GAS, 0),
    ],
    "tech_characteristics": [
        (1, "pump", "Residential", HEAT, POWER, 0.1),
        (1, "stove", "Residential", "Cooking", "Wood", 1.0),
    ],
    "tech_efficiency": [constant_row(1, "pump", value) for value in (3, 4, math.nan)],
    "tech_unit_cost": [
        yearly_row(1, "pump", "Residential", "each", y2025=2000, y2030=1500)
    ],
    "adoption_plans": [(9, 1, "pump", 0.01), (9, 1, "unknown", 0.02)],
    "emission_factors": [("low", POWER, 1.0), ("high", POWER, 4.0), ("low", GAS, None)],
    "stock_revisions": [
        revision(1, "north", 2024, 95.0, 1),
        revision(2, None, 2030, 21.0, 2),
        revision(3, "north", 225, 7.0, 3),
        revision(4, "north", None, 8.0, 4),
    ],
    "sheet_rows": builders.sheet_rows({5: workbook()}),
}

# Each case is (view, filter predicate, expected rows).
CASES = [
    (
        views.annual_inputs,
        "technology = 'pump' AND cost_unit = 'each' AND year = 2030",
        [{"table_name": "tech_unit_cost", "climate_zone": None, "value": 1500}],
    ),
    (views.table_sizes, "n_rows != 3", [{"n_rows": n} for n in (4, 2, 1)]),
    (
        views.value_extremes,
        "table_name IN ('stock', 'tech_efficiency')",
        [("stock", 1, -5, 150), ("tech_efficiency", 1, 3, 4)],
    ),
    (
        views.sheet_warnings,
        "has_blank OR has_negative",
        [("stock", 1, True, True), ("tech_unit_cost", 1, True, False)],
    ),
    (
        views.horizon_stock,
        "stock_value > 50",
        [(1, HOUSEHOLDS, "north", 2025, 100), (1, HOUSEHOLDS, "north", 2030, 150)],
    ),
    (
        views.household_stock,
        "year = 2026",
        [(1, HOUSEHOLDS, "north", 2026, None), (1, HOUSEHOLDS, None, 2026, None)],
    ),
    (
        views.stock_totals,
        "year >= 2029 AND stock_name != 'Shops'",
        [(1, HOUSEHOLDS, 2029, 0), (1, HOUSEHOLDS, 2030, 170)],
    ),
    (
        views.stock_growth,
        "true",
        [
            (1, HOUSEHOLDS, "north", 50, 1.5),
            (1, HOUSEHOLDS, None, 20, None),
            (1, "Shops", "north", 0, 1),
        ],
    ),
    (views.study_zones, "true", [(1, "north"), (1, None)]),
    (
        views.baseline_scales,
        "year = 2025",
        [(1, "Heating", HEAT, "north", HOUSEHOLDS, 2025, 10)],
    ),
    (
        views.households_with_scales,
        "year = 2030",
        [
            (1, "north", "Heating", HEAT, 10, 150, 2030),
            (1, "north", "Residential Lighting", "Light", 2, 150, 2030),
            (1, None, None, HEAT, 3, 20, 2030),
        ],
    ),
    (
        views.demand_fuels,
        "climate_zone = 'north'",
        [(1, "north", "Heating", HEAT, fuel) for fuel in (POWER, GAS, None)],
    ),
    (
        views.service_fuels,
        "true",
        [(1, HEAT, "Electricity, Natural Gas"), (1, "Cooking", "Wood")],
    ),
    (
        views.share_totals,
        "year = 2025",
        [(1, HEAT, 2025, 1, False), (1, "Cooking", 2025, 0.75, True)],
    ),
    (
        views.unfactored_shares,
        "year = 2025",
        [(1, HEAT, None, 2025, 0.25), (1, "Cooking", "Wood", 2025, 0.75)],
    ),
    (
        views.factor_ranges,
        "service_demand = 'Heat'",
        [
            (1, HEAT, POWER, 1, 4),
            (1, HEAT, GAS, None, None),
            (1, HEAT, None, None, None),
        ],
    ),
    (
        views.shares_with_efficiency,
        "year = 2025",
        [(1, HEAT, POWER, 0.5, 2, 2025), (1, HEAT, GAS, 0.25, 0, 2025)],
    ),
    (
        views.fuel_per_need,
        "year = 2025",
        [(1, HEAT, POWER, 2025, 0.25), (1, HEAT, GAS, 2025, math.inf)],
    ),
    (
        views.technology_fuels,
        "true",
        [(1, "pump", HEAT, POWER), (1, "stove", "Cooking", "Wood")],
    ),
    (
        views.technology_zones,
        "true",
        [
            (1, "pump", HEAT, POWER, "north"),
            (1, "pump", HEAT, POWER, None),
            (1, "stove", "Cooking", "Wood", None),
        ],
    ),
    (views.unplanned_technologies, "true", [(1, "stove")]),
    (views.cost_changes, "true", [(1, "pump", "each", -500, 1750)]),
    (views.default_plans, "true", [(0, 1, HEAT_PUMP, 0.01)]),
    (views.scenario_calendar, "true", [(1, 9, year) for year in YEARS]),
    (
        views.plans_with_efficiency,
        "year = 2025",
        [(9, 1, "pump", 0.01, 4, 2025), (9, 1, "unknown", 0.02, None, 2025)],
    ),
    (
        views.revisions_with_stock,
        "true",
        [
            (1, 1, HOUSEHOLDS, "north", 2024, 95, 90),
            (2, 1, HOUSEHOLDS, None, 2030, 21, 20),
            (3, 1, HOUSEHOLDS, "north", 225, 7, None),
            (4, 1, HOUSEHOLDS, "north", None, 8, None),
        ],
    ),
    (
        views.revision_years,
        "true",
        [(1, 2024, False), (2, 2030, False), (3, 225, True), (4, None, True)],
    ),
    (
        views.repeated_key_messages,
        "true",
        [(1, "baseline_efficiency has 2 rows for (Heat, Electricity)")],
    ),
    (
        views.sheet_table_names,
        "sheet_name != table_name",
        [(5, "Old  notes", "Old_notes")],
    ),
    (
        views.header_numbers,
        "sheet_name LIKE 'Old%'",
        [
            {"col_no": col_no, "whole_number": n}
            for col_no, n in ((1, None), (2, 2025), (3, None))
        ],
    ),
    (
        views.exported_stock,
        "year = 2024",
        [
            (5, 2, HOUSEHOLDS, "CZ1", 2024, 990),
            (5, 3, HOUSEHOLDS, "CZ2", 2024, 500),
            (5, 4, "Commercial Floor Area", "CZ1", 2024, 9000),
        ],
    ),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the views concurrently, since a single query on tables this small underutilizes Spark."""
    folder = tmp_path_factory.mktemp("views")
    for name, rows in TABLES.items():
        builders.write_table(folder / f"{name}.parquet", name, rows)

    def run_view(view, predicate):
        return view(spark, str(folder)).filter(predicate).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {view: pool.submit(run_view, view, predicate) for view, predicate, _ in CASES}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=lambda case: case[0].__name__)
def test_view_returns_expected_rows(results, case):
    """Compare all columns when expected rows are tuples, and only the named columns for dicts."""
    view, _, expected = case
    actual = results[view].result()
    if isinstance(expected[0], dict):
        actual, expected = actual.select(list(expected[0])), [
            tuple(r.values()) for r in expected
        ]
    assert_rows(actual, expected)
