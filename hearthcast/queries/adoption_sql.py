"""DuckDB reference SQL for the adoption forecast."""

from hearthcast.queries.baseline_sql import SERVICE_NEED_SQL
from hearthcast.queries.checks_sql import ACCEPTED_STUDIES, JOIN_CARDINALITY_CHECK_SQL
from hearthcast.queries.common_sql import (
    FACTOR,
    HORIZON,
    ieee_divide,
    finite_total,
    unpivot_sql,
    null_safe_join_condition,
    total,
)

STARTING_MARKET_SHARE_SQL = f"""
SELECT t.* EXCLUDE (starting_saturation), m.y2025 * starting_saturation AS starting_share
FROM tech_characteristics t JOIN fuel_mix m ON {null_safe_join_condition("t", "m", "service_demand fuel_type")}
"""


def _build_ramp_sql(plans: str) -> str:
    return f"""
    SELECT study_id, scenario_id, technology, year, annual_increase * (year - 2025) AS increase
    FROM (SELECT *, unnest({list(HORIZON)}) AS year FROM {plans})"""


def _build_forecast_sql(plans: str) -> str:
    return f"""
    SELECT r.* EXCLUDE (increase), sector, service_demand, fuel_type,
           starting_share + increase AS saturation
    FROM ({_build_ramp_sql(plans)}) r
    LEFT JOIN ({STARTING_MARKET_SHARE_SQL}) s ON {null_safe_join_condition("r", "s", "technology")}"""


def _build_energy_input_sql(plans: str) -> str:
    return f"""
    SELECT f.*, climate_zone, saturation * total_service_need AS tech_need,
           {ieee_divide("saturation * total_service_need", "e.v")} AS input_mmbtu
    FROM ({_build_forecast_sql(plans)}) f
    LEFT JOIN ({SERVICE_NEED_SQL}) n ON {null_safe_join_condition("f", "n", "service_demand year")}
    LEFT JOIN {unpivot_sql("tech_efficiency")} e ON {null_safe_join_condition("f", "e", "technology year")}"""


ADOPTION_RAMP_SQL = _build_ramp_sql("adoption_plans")

SATURATION_FORECAST_SQL = _build_forecast_sql("adoption_plans")

TECH_ENERGY_INPUT_SQL = _build_energy_input_sql("adoption_plans")

SCENARIO_CONSUMPTION_SQL = f"""
SELECT study_id, scenario_id, climate_zone, year, service_demand, fuel_type,
       {total("input_mmbtu")} AS consumption_mmbtu
FROM ({TECH_ENERGY_INPUT_SQL}) GROUP BY ALL
"""

ADOPTION_SCENARIO_RUN_SQL = f"""
SELECT * FROM ({SCENARIO_CONSUMPTION_SQL})
ANTI JOIN ({JOIN_CARDINALITY_CHECK_SQL}) USING (study_id, scenario_id)
WHERE study_id IN {ACCEPTED_STUDIES}
"""

_FINITE_SUMS = f"""{finite_total("input_mmbtu")} AS consumption_mmbtu,
       {finite_total(f"input_mmbtu * {FACTOR}")} AS emissions"""

SCENARIO_EMISSIONS_SQL = f"""
SELECT study_id, scenario_id, year, {_FINITE_SUMS},
       count(*) FILTER (WHERE input_mmbtu IS NULL OR NOT isfinite(input_mmbtu)) AS n_skipped
FROM ({TECH_ENERGY_INPUT_SQL}) GROUP BY ALL
"""

_RATE_GRID = """(
  SELECT *, scenario_id / 100 AS annual_increase
  FROM (SELECT DISTINCT study_id, technology, unnest(range(11)) AS scenario_id
        FROM tech_characteristics WHERE technology IS NOT NULL))"""
ADOPTION_RATE_SWEEP_SQL = f"""
SELECT study_id, technology, CAST(scenario_id AS INT) AS rate_percent, year, {_FINITE_SUMS}
FROM ({_build_energy_input_sql(_RATE_GRID)}) GROUP BY ALL
"""

SATURATION_OVERFLOW_CHECK_SQL = f"""
SELECT study_id, scenario_id, service_demand, year, count(*) AS n_rows,
       round(sum(saturation), 9) AS total_saturation, round(min(saturation), 9) AS min_saturation
FROM ({SATURATION_FORECAST_SQL}) WHERE isfinite(saturation)
GROUP BY ALL HAVING total_saturation > 1 OR min_saturation < 0
"""
