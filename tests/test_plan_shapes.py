"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from hearthcast.queries import adoption, checks, inputs, scenarios, sheets


@pytest.fixture
def plan(spark, data_dir, capsys):
    def explain(query, mode="formatted"):
        query(spark, str(data_dir / "sf0.001")).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        adoption.adoption_rate_sweep,
        adoption.scenario_consumption,
        adoption.tech_energy_input,
        checks.orphan_keys_check,
        checks.scale_outliers,
        scenarios.abatement_cost_curve,
        scenarios.scenario_frontier,
        scenarios.scenario_fuel_switch,
        sheets.manifest_load,
        sheets.required_tables_check,
    ],
)
def test_no_cartesian_product_python_udf_or_single_partition(plan, query):
    assert not re.findall(
        "Cartesian|NestedLoop|EvalPython|InPandas|SinglePartition", plan(query)
    )


@pytest.mark.parametrize(
    "query", [adoption.adoption_ramp, checks.value_range_check, inputs.stock_gap_fill]
)
def test_narrow_transformations_do_not_shuffle(plan, query):
    assert "Exchange" not in plan(query)


def test_no_shuffle_after_joining_zones_to_scenarios(plan, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    downstream, _, join_subtree = plan(
        scenarios.scenario_fuel_switch, "simple"
    ).partition("Join")
    assert "_slices" in join_subtree.splitlines()[0]
    assert "Exchange" not in downstream and "Aggregate" not in downstream


def test_manifest_load_adds_one_scan_beyond_the_outline_scan(plan):
    assert plan(sheets.manifest_load, "simple").count("FileScan") == 1


def test_study_filter_is_pushed_down_to_both_join_sides(plan):
    def query_single_study(spark, folder):
        return inputs.derived_baseline_efficiency(spark, folder).where("study_id = 7")

    assert plan(query_single_study).count("EqualTo(study_id,7)") == 3


def test_studies_without_adoption_plans_are_filtered_before_any_shuffle(
    plan, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    lines = plan(adoption.scenario_consumption, "simple").splitlines()
    scans = [
        i
        for i, line in enumerate(lines)
        if "FileScan" in line and "climate_zone" in line
    ]
    for i in scans:
        node = next(
            line for line in lines[i::-1] if re.search("Join|Exchange|Aggregate", line)
        )
        assert "LeftSemi" in node
    assert len(scans) >= 2


def find_broadcast_joins(column_pattern: str, plan_text: str) -> list[str]:
    return re.findall(rf"BroadcastHashJoin.*\b{column_pattern}#.*", plan_text)


@pytest.mark.parametrize(
    "query", [scenarios.scenario_fuel_switch, scenarios.scenario_net_emissions]
)
def test_plans_and_measures_are_not_broadcast_despite_small_files(plan, query):
    assert not find_broadcast_joins("technology", plan(query, "simple"))


def find_innermost_unpivot_input(plan_text: str) -> str:
    """Return the join, exchange or scan node that feeds the innermost year unpivot."""
    lines = plan_text.rpartition("Generate explode([2025")[2].splitlines()[1:]
    return next(line for line in lines if re.search("Join|Exchange|FileScan", line))


def test_adoption_plans_are_rebalanced_before_exploding_years(plan):
    assert "REBALANCE" in find_innermost_unpivot_input(
        plan(scenarios.scenario_fuel_switch, "simple")
    )


@pytest.mark.parametrize(
    "query",
    [
        adoption.saturation_overflow_check,
        adoption.scenario_emissions,
        adoption.adoption_rate_sweep,
    ],
)
def test_aggregated_plans_and_shares_are_not_broadcast(plan, query):
    assert not find_broadcast_joins("(?:technology|fuel_type)", plan(query, "simple"))


@pytest.mark.parametrize("query", [adoption.scenario_emissions])
def test_zones_are_rebalanced_by_service_before_yearly_aggregation(plan, query):
    assert "REBALANCE" in find_innermost_unpivot_input(plan(query, "simple"))
