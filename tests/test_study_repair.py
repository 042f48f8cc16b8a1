"""Tests for cleaning the baseline sheets, using studies with synthetic data quality issues."""

import pytest

from hearthcast.plans.study_repair import repair_studies, with_repairs
from hearthcast.sources.store import TableStore
from hearthcast.sources.tables import get_declared_schema
from tests.builders import (
    HOUSEHOLDS,
    YEARS,
    combine_studies,
    constant_row,
    study,
    tables,
    yearly_row,
)
from tests.comparison import assert_rows

HEAT = "Space Heating"
POWER = "Electricity"
GAS = "Natural Gas"


@pytest.fixture(scope="module")
def inputs(spark):
    """Build four studies: dirty (every repairable issue), valid, conflicting, and incomplete."""
    dirty = study(1)
    conflicting = study(3)
    incomplete = study(4)
    dirty["stock"] = [
        yearly_row(1, HOUSEHOLDS, z, y2024=100, y2028=140) for z in ("north", " North")
    ]
    dirty["demand_scaling"] *= 3
    dirty["fuel_mix"] = [
        constant_row(1, HEAT, *row) for row in ((POWER, 50), (GAS, 20), (GAS, 30))
    ]
    conflicting["stock"].append(constant_row(3, HOUSEHOLDS, "NORTH", 7))
    incomplete["tech_unit_cost"] = []
    return tables(spark, **combine_studies(dirty, study(2), conflicting, incomplete))


@pytest.fixture(scope="module")
def repaired(spark, inputs, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("repaired")))
    repair_studies(inputs, store)
    return store


def test_repair_summary_reports_statuses_counts_and_emissions(repaired):
    # The gap-filled years total 110 + 120 + 130 + 3 x 140 = 780 households, which emit 48.75 each.
    assert_rows(
        repaired.read("repair_summary"),
        [
            (1, "share_sum", "ok", 1, 3, 5, None, 38_025),
            (2, "ok", "ok", 0, 0, 0, 29_250, 29_250),
            (3, "ok", "duplicate_key", 1, 0, 0, 29_250, None),
            (4, "required_tables", "required_tables", 0, 0, 0, None, None),
        ],
    )
    findings = repaired.read("study_findings").select("study_id", "check")
    assert_rows(findings, [(3, "duplicate_key"), (4, "required_tables")])


def test_repaired_tables_preserve_their_schema(repaired):
    for name in ("stock", "demand_scaling", "fuel_mix", "baseline_efficiency"):
        assert repaired.read(name).schema == get_declared_schema(name)
    households = [None] * 3 + [100, 110, 120, 130, 140, 140, 140, None, None]
    assert_rows(
        repaired.read("stock").filter("study_id = 1"),
        [(1, HOUSEHOLDS, "north", *households)],
    )
    shares = [50] * 4 + [0.5] * 6 + [50] * 2
    fuel_mix = repaired.read("fuel_mix").filter("study_id = 1")
    assert_rows(fuel_mix, [(1, HEAT, POWER, *shares), (1, HEAT, GAS, *shares)])


def test_repair_log_records_every_change(repaired):
    stock_key = [HOUSEHOLDS, "north"]
    scaling_key = ["Residential Heating", HEAT, "north", HOUSEHOLDS]
    stock_values = list(yearly_row(1, y2024=100, y2028=140)[1:])
    fills = [("interpolated", 2025 + n, 110 + 10 * n) for n in range(3)]
    fills += [("carried", 2029, 140), ("carried", 2030, 140)]
    assert_rows(
        repaired.read("repair_log"),
        [
            (
                1,
                "stock",
                [HOUSEHOLDS, " North"],
                "respelled",
                1,
                None,
                "north",
                None,
                None,
                None,
            ),
            (
                3,
                "stock",
                [HOUSEHOLDS, "NORTH"],
                "respelled",
                1,
                None,
                "north",
                None,
                None,
                None,
            ),
            (1, "stock", stock_key, "dropped", 1, *[None] * 4, stock_values),
            (1, "demand_scaling", scaling_key, "dropped", 2, *[None] * 4, [10] * 12),
            *(
                (1, "stock", stock_key, method, 1, year, None, None, value, None)
                for method, year, value in fills
            ),
            *(
                (1, "fuel_mix", [HEAT, GAS], "merged", 1, *[None] * 4, [n] * 12)
                for n in (20, 30)
            ),
            *(
                (1, "fuel_mix", [HEAT, fuel], "rescaled", 1, year, None, 50, 0.5, None)
                for fuel in (POWER, GAS)
                for year in YEARS
            ),
        ],
    )


def test_repair_is_idempotent_and_overwrites_results(spark, inputs, repaired):
    store = TableStore(spark, repaired.root)
    summary = repair_studies(with_repairs(inputs, store), store).collect()
    assert len(summary) == 4 and store.read("repair_log").isEmpty()
    assert all(
        row.status_before == row.status_after and row[3:6] == (0, 0, 0)
        for row in summary
    )
