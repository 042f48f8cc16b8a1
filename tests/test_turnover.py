"""Test turnover-driven adoption and its impacts on synthetic studies with hand-computed results."""

from math import inf, nan

from hearthcast import Assumptions
from hearthcast.operators.turnover import (
    compute_study_adoption_paths,
    parse_turnover_rules,
)
from hearthcast.plans.forecasts import run_uptake
from tests.builders import (
    HOUSEHOLDS,
    combine_studies,
    constant_row,
    study,
    table,
    tables,
    yearly_row,
)
from tests.comparison import assert_rows

HEAT = "Space Heating"
POWER = "Electricity"
GAS = "Natural Gas"
THREE_YEARS = Assumptions(last_year=2027)


def test_invalid_turnover_values_are_corrected_or_nulled(spark):
    rows = [
        (1, "slips", 120, 2027, 40, 0.05, 0.01),
        (1, "unusable", -3, 20_270, -0.2, nan, inf),
        (1, "unusable", 0, 27, 250, None, None),
        (1, "twice", 8, None, 0.5, 0.01, 0.02),
        (1, "twice", 0.5, 2026, 1, 0.03, -0.01),
    ]
    assert_rows(
        parse_turnover_rules(table(spark, "tech_turnover", rows)),
        [
            (1, "slips", 10, 2027, 0.4, 0.01, 0.05),
            (1, "unusable", *[None] * 5),
            (1, "twice", 8, 2026, 1, -0.01, 0.03),
        ],
    )


def test_adoption_paths_respect_each_constraint(spark):
    sheets = study()
    sheets["stock"] = [
        yearly_row(1, HOUSEHOLDS, "north", y2025=100, y2026=125, y2027=110)
    ]
    technologies = ["free", "capped", "late", "banned", "unstated"]
    sheets["tech_characteristics"] = [
        (1, name, None, HEAT, POWER, 20) for name in technologies
    ]
    # Every saturation starts at 0.1. Sales shares sum to 2, so normalization halves each one.
    sheets["tech_turnover"] = [
        (1, "free", 8, None, 0.6, None, None),
        (1, "capped", 0.25, None, 0.6, None, 0.05),
        (1, "late", 4, 2027, 0.8, None, None),
        (1, "banned", 4, None, 0, None, -0.08),
    ]
    paths_df = compute_study_adoption_paths(
        tables(spark, **sheets), THREE_YEARS, default_lifetime=20
    )
    columns = ["technology", "year", "turnover_share", "saturation", "limited_by"]
    # New households make up 20% of the stock in 2026 and 0% in 2027.
    assert_rows(
        paths_df.filter("year > 2025").select(*columns),
        [
            ("free", 2026, 0.3, 0.16, "turnover"),
            ("free", 2027, 0.125, 0.1775, "turnover"),
            ("capped", 2026, 1, 0.15, "greatest_rate"),
            ("capped", 2027, 1, 0.2, "greatest_rate"),
            ("late", 2026, 0.4, 0.1, "not_available"),
            ("late", 2027, 0.25, 0.175, "turnover"),
            ("banned", 2026, 0.4, 0.02, "greatest_rate"),
            ("banned", 2027, 0.25, 0, "empty_market"),
            ("unstated", 2026, 0.24, 0.1, "turnover"),
            ("unstated", 2027, 0.05, 0.1, "turnover"),
        ],
    )


def test_impacts_with_invalid_lifetimes_swapped_bounds_and_missing_emission_factor(
    spark, store
):
    valid_study, invalid_study = study(1), study(2)
    invalid_study["stock"] *= 2
    for technology, fuel in (("boiler", GAS), ("stove", "Wood")):
        valid_study["tech_characteristics"].append((1, technology, None, HEAT, fuel, 1))
        valid_study["tech_efficiency"].append(constant_row(1, technology, 0.8))
    rules = [
        (1, "pump", 120, None, 60, 0.048, 0.01),
        (1, "boiler", -5, None, 0.2, None, None),
        (1, "stove", 2, None, 0.1, None, None),
    ]
    inputs = tables(
        spark, **combine_studies(valid_study, invalid_study), tech_turnover=rules
    )
    # The baseline uses 1,125 MMBtu and emits 4,875. At full adoption, pumps use 250, emit 875 and
    # cost 300,000; boilers use 1,250 and emit 6,250. Stoves are excluded because wood has no
    # emission factor. Pump saturation rises from 0.1 to 0.148, then 0.1932; boiler saturation
    # falls from 0.5 to 0.48, then 0.48 - 0.28 / 15.
    boiler_decline = 0.02 + 0.28 / 15
    fuel = 1125 - 0.0932 * 875 - boiler_decline * 125
    emissions = 4875 - 0.0932 * 4000 - boiler_decline * 1375
    first_year_row = (1, HEAT, 2025, 1125, 1125, 4875, 4875, 0, 0, 1)
    assert_rows(
        run_uptake(inputs, store, THREE_YEARS),
        [
            first_year_row,
            (1, HEAT, 2026, 1125, 1080.5, 4875, 4655.5, 3000, 17_400, 1),
            (1, HEAT, 2027, 1125, fuel, 4875, emissions, 3000, 18_000, 1),
        ],
    )
    assert_rows(
        store.read("study_findings").select("study_id", "check"), [(2, "duplicate_key")]
    )

    assert_rows(
        run_uptake(inputs, store, Assumptions(last_year=2025)), [first_year_row]
    )
    paths_df = store.read("adoption_paths").select(
        "study_id", "technology", "saturation"
    )
    assert_rows(paths_df, [(1, "pump", 0.1), (1, "boiler", 0.5), (1, "stove", 0)])
