"""Tests against hand-computed results for a small synthetic study.

In 2025 its 1,500 households need 16,000 MMBtu of hot water. That consumes 6,400 of electricity,
10,000 of gas and 3,200 of propane, and emits 6,400 x 3.5 + 10,000 x 5 = 72,400. By 2030 there are
1,550 households, which need 16,500 MMBtu and emit 74,662.5.
"""

import pytest

from hearthcast.queries import adoption, checks, inputs, views
from tests.builders import HOUSEHOLDS, constant_row, write_table, yearly_row

WATER = "Water Heating"
POWER = "Electricity"
GAS = "Natural Gas"
HOT = "Residential Water Heating"
LIGHT = "Residential Lighting"
COMMERCIAL_FLOOR_AREA = "Commercial Floor Area"

TABLES = {
    "stock": [
        yearly_row(
            1, HOUSEHOLDS, "CZ1", **{f"y{2025 + n}": 1000 + 10 * n for n in range(6)}
        ),
        constant_row(1, HOUSEHOLDS, "CZ2", 500),
        yearly_row(1, COMMERCIAL_FLOOR_AREA, "CZ1", y2024=10, y2026=30, y2029=60),
    ],
    "demand_scaling": [
        constant_row(1, HOT, WATER, "CZ1", HOUSEHOLDS, 10),
        constant_row(1, HOT, WATER, "CZ2", HOUSEHOLDS, 12),
        constant_row(1, LIGHT, "Lighting", "CZ1", HOUSEHOLDS, 2),
        constant_row(
            1, "Commercial Water Heating", WATER, "CZ1", COMMERCIAL_FLOOR_AREA, 0.5
        ),
    ],
    "fuel_mix": [
        *(
            constant_row(1, WATER, *fuel)
            for fuel in ((POWER, 0.4), (GAS, 0.5), ("Propane", 0.1))
        ),
        constant_row(1, "Lighting", POWER, 1),
    ],
    "baseline_efficiency": [
        *(
            constant_row(1, WATER, *fuel)
            for fuel in ((POWER, 1), (GAS, 0.8), ("Propane", 0.5))
        ),
        constant_row(1, "Lighting", POWER, 1),
    ],
    "tech_characteristics": [
        (1, "pump", "Residential", WATER, POWER, 0.05),
        (1, "tank", "Residential", WATER, GAS, 1.0),
        (1, "Solar", "Residential", WATER, "Solar", 0.1),
        (1, None, "Residential", WATER, "Wood", 0.1),
    ],
    "tech_efficiency": [constant_row(1, "pump", 4), constant_row(1, "tank", 0.8)],
    "tech_unit_cost": [
        yearly_row(1, "pump", "Residential", "each", y2029=2000, y2030=1000),
        yearly_row(2, "pump", "Residential", "each", y2021=80, y2022=10),
        yearly_row(3, "pump", "Residential", "each", y2025=7),
    ],
    "adoption_plans": [(9, 1, "pump", 0.01)],
}

# If heat pumps met all demand in 2030, they would consume 16,500 / 4 = 4,125 and emit 14,437.5.
SAVING = 74_662.5 - 14_437.5

# A second synthetic study, with at least one data quality issue per check.
INVALID_TABLES = {
    "stock": [
        yearly_row(
            7,
            HOUSEHOLDS,
            "North",
            y2025=-1,
            y2026=float("inf"),
            y2028=0,
            y2029=5,
            y2030=5,
        ),
        constant_row(7, HOUSEHOLDS, "south", 5),
    ],
    "demand_scaling": [
        *[constant_row(7, HOT, WATER, " north", HOUSEHOLDS, 10)] * 2,
        constant_row(7, LIGHT, "Lighting", "south", HOUSEHOLDS, 2),
    ],
    "fuel_mix": [
        constant_row(7, WATER, *fuel) for fuel in ((POWER, 3), (GAS, 0.75), (GAS, 0.25))
    ],
    "baseline_efficiency": [constant_row(7, WATER, POWER, 0)],
    "tech_characteristics": [
        (7, "pump", "Residential", WATER, POWER, 0.2),
        (7, "coil", "Residential", WATER, POWER, 0.1),
    ],
    "tech_efficiency": [constant_row(7, "pump", 4), constant_row(7, "coil", 1)],
    "tech_unit_cost": [],
    "adoption_plans": [
        (1, 7, "pump", 0.1),
        (2, 7, "coil", -0.075),
        (3, 7, "pumb", 0.1),
    ],
}

INVALID_INPUT_CASES = [
    (
        checks.zone_spelling_check,
        "true",
        [(7, "North", "north", 1, " north"), (7, " north", "north", 2, " north")],
    ),
    (
        checks.value_range_check,
        "year = 2025 or table_name = 'stock'",
        [
            ("stock", 7, [HOUSEHOLDS, "North"], 2025, -1, "negative"),
            ("stock", 7, [HOUSEHOLDS, "North"], 2026, float("inf"), "not_finite"),
            ("stock", 7, [HOUSEHOLDS, "North"], 2027, None, "blank"),
            ("fuel_mix", 7, [WATER, POWER], 2025, 3, "share_above_one"),
            ("baseline_efficiency", 7, [WATER, POWER], 2025, 0, "zero_efficiency"),
        ],
    ),
    (
        checks.orphan_keys_check,
        "true",
        [
            (7, "stock_without_scaling", HOUSEHOLDS, "North", 1),
            (7, "scaling_without_stock", HOUSEHOLDS, " north", 2),
            (7, "scaling_without_mix", "Lighting", None, 1),
            (7, "mix_without_efficiency", WATER, GAS, 2),
            (7, "plan_without_tech", "pumb", None, 1),
            (7, "plan_without_efficiency", "pumb", None, 1),
        ],
    ),
    (
        inputs.fuel_mix_rescale,
        "year = 2027",
        [(7, WATER, POWER, 2027, 3, 0.75), (7, WATER, GAS, 2027, 1, 0.25)],
    ),
    # 0.3 / (0.2 / 4 + 0.1 / 1)
    (
        inputs.derived_baseline_efficiency,
        "year = 2025",
        [(7, WATER, POWER, 2025, 2, 2, 0)],
    ),
    (
        # Starting at 0.6 and 0.3, the shares reach exactly 1 and 0 in 2029, which is still valid.
        adoption.saturation_overflow_check,
        "true",
        [(7, 1, WATER, 2030, 1, 1.1, 1.1), (7, 2, WATER, 2030, 1, -0.075, -0.075)],
    ),
]


def written(folder, tables):
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


@pytest.fixture(scope="module")
def study_folder(tmp_path_factory):
    return written(tmp_path_factory.mktemp("study"), TABLES)


def test_technologies_are_sorted_in_byte_order_with_nulls_last(spark, study_folder):
    rows = views.technology_index(spark, study_folder).collect()
    assert [row.technology for row in rows] == ["Solar", "pump", "tank", None]
