"""DuckDB SQL for the abatement measure, scenario and emissions target queries."""

from hearthcast.queries.adoption_sql import ADOPTION_RAMP_SQL
from hearthcast.queries.baseline_sql import (
    EMISSIONS_INVENTORY_SQL,
    HOUSEHOLD_CELLS,
    SERVICE_NEED_SQL,
)
from hearthcast.queries.common_sql import (
    FACTOR,
    HORIZON,
    finite_total,
    unpivot_sql,
    null_safe_join_condition,
)

_SCENARIOS = "(SELECT DISTINCT study_id, scenario_id FROM adoption_plans)"
_HOUSEHOLDS = f"""(
  SELECT study_id, year, sum(v) AS households FROM {HOUSEHOLD_CELLS} WHERE isfinite(v)
  GROUP BY ALL)"""
_PRICES = f"""(
  SELECT study_id, technology, year, max(v) AS price FROM {unpivot_sql("tech_unit_cost")}
  WHERE cost_unit = 'each' AND isfinite(v) AND v > 0 GROUP BY ALL)"""
_EFFICIENCIES = f"""(
  SELECT study_id, technology, year, max(v) AS efficiency FROM {unpivot_sql("tech_efficiency")}
  WHERE isfinite(v) AND v > 0 GROUP BY ALL)"""
_ZONE_NEEDS = f"""(
  SELECT study_id, climate_zone, service_demand, year, {finite_total("total_service_need")} AS need
  FROM ({SERVICE_NEED_SQL}) WHERE demand <> 'Residential Lighting' GROUP BY ALL)"""
_BASELINES = f"""(
  SELECT study_id, year, sum(emissions) AS baseline_emissions FROM ({EMISSIONS_INVENTORY_SQL})
  GROUP BY ALL)"""
_SAVES_EMISSIONS = "service_emissions > 0 AND service_emissions - tech_emissions > service_emissions * 1e-6"

MEASURE_TABLE_SQL = f"""
SELECT study_id, technology, service_demand, fuel_type, year, service_emissions,
       need / efficiency AS input_mmbtu, input_mmbtu * {FACTOR} AS tech_emissions,
       price * households AS full_cost
FROM (SELECT DISTINCT study_id, technology, service_demand, fuel_type FROM tech_characteristics
      WHERE fuel_type IS NOT NULL)
JOIN (SELECT study_id, service_demand, year, sum(emissions) AS service_emissions
      FROM ({EMISSIONS_INVENTORY_SQL}) GROUP BY ALL) USING (study_id, service_demand)
JOIN {_EFFICIENCIES} USING (study_id, technology, year)
JOIN (SELECT study_id, service_demand, year, sum(need) AS need FROM {_ZONE_NEEDS} GROUP BY ALL)
  USING (study_id, service_demand, year)
LEFT JOIN {_PRICES} USING (study_id, technology, year)
LEFT JOIN {_HOUSEHOLDS} USING (study_id, year)
"""

_PLANNED_MEASURES = f"""(
  SELECT * FROM ({ADOPTION_RAMP_SQL}) JOIN ({MEASURE_TABLE_SQL}) USING (study_id, technology, year)
  WHERE isfinite(increase))"""

SCENARIO_NET_EMISSIONS_SQL = f"""
SELECT study_id, scenario_id, year, baseline_emissions,
       baseline_emissions + coalesce(sum(increase * (tech_emissions - service_emissions)), 0)
         AS net_emissions,
       net_emissions / nullif(baseline_emissions, 0) AS remaining_ratio
FROM {_SCENARIOS} JOIN {_BASELINES} USING (study_id)
LEFT JOIN {_PLANNED_MEASURES} USING (study_id, scenario_id, year) GROUP BY 1, 2, 3, 4
"""

SCENARIO_FUEL_SWITCH_SQL = f"""
WITH inventory AS ({EMISSIONS_INVENTORY_SQL}),
pairs AS (SELECT * FROM {_PLANNED_MEASURES} WHERE increase > 0),
gains AS (SELECT study_id, scenario_id, service_demand, year, round(sum(increase), 9) AS gain
          FROM pairs GROUP BY ALL),
terms AS (
  SELECT study_id, scenario_id, climate_zone, year, fuel_type, consumption_mmbtu AS today,
         consumption_mmbtu * greatest(0, 1 - coalesce(gain, 0)) AS planned
  FROM inventory JOIN {_SCENARIOS} USING (study_id)
  LEFT JOIN gains USING (study_id, scenario_id, service_demand, year)
  UNION ALL
  SELECT study_id, scenario_id, climate_zone, year, fuel_type, 0,
         increase / greatest(1, gain) * need / efficiency
  FROM pairs JOIN gains USING (study_id, scenario_id, service_demand, year)
  JOIN {_EFFICIENCIES} USING (study_id, technology, year)
  JOIN (SELECT * FROM {_ZONE_NEEDS} n
        SEMI JOIN inventory i ON {null_safe_join_condition("n", "i", "climate_zone service_demand year")})
    USING (study_id, service_demand, year))
SELECT study_id, scenario_id, climate_zone, year, fuel_type,
       sum(today) AS baseline_mmbtu, sum(planned) AS scenario_mmbtu
FROM terms GROUP BY ALL
"""

SCENARIO_COST_SQL = f"""
WITH installs AS (
  SELECT study_id, scenario_id, year, price,
         CASE WHEN isfinite(annual_increase) AND annual_increase > 0
              THEN annual_increase * households END AS installed
  FROM (SELECT *, unnest({list(HORIZON[1:])}) AS year FROM adoption_plans)
  LEFT JOIN {_PRICES} USING (study_id, technology, year)
  LEFT JOIN {_HOUSEHOLDS} USING (study_id, year))
SELECT *, sum(cost) OVER (PARTITION BY study_id, scenario_id ORDER BY year) AS cumulative_cost
FROM (SELECT study_id, scenario_id, year, coalesce(sum(installed), 0) AS units,
             coalesce(sum(installed) FILTER (WHERE price IS NULL), 0) AS unpriced_units,
             coalesce(sum(installed * price), 0) AS cost
      FROM installs GROUP BY ALL)
"""


def _less_than_with_tolerance(left_alias: str, right_alias: str, metric: str) -> str:
    left_col = f"{left_alias}.total_{metric}"
    right_col = f"{right_alias}.total_{metric}"
    return f"({right_col} - {left_col} > 1e-9 * greatest(abs({left_col}), abs({right_col})))"


SCENARIO_FRONTIER_SQL = f"""
WITH totals AS (
  SELECT study_id, scenario_id, sum(net_emissions) AS total_emissions, total_cost
  FROM ({SCENARIO_NET_EMISSIONS_SQL})
  JOIN (SELECT study_id, scenario_id, cumulative_cost AS total_cost FROM ({SCENARIO_COST_SQL})
        WHERE year = 2030) USING (study_id, scenario_id) GROUP BY ALL)
SELECT a.*, CAST(1 + count_if({_less_than_with_tolerance("b", "a", "emissions")}) AS INT) AS emissions_rank,
       NOT bool_or({_less_than_with_tolerance("b", "a", "emissions")} AND NOT {_less_than_with_tolerance("a", "b", "cost")}
                   OR {_less_than_with_tolerance("b", "a", "cost")} AND NOT {_less_than_with_tolerance("a", "b", "emissions")})
         AS on_frontier
FROM totals a JOIN totals b ON a.study_id = b.study_id GROUP BY ALL
"""

ABATEMENT_COST_CURVE_SQL = f"""
WITH best AS (
  SELECT *, service_emissions - tech_emissions AS avoided_emissions,
         full_cost / avoided_emissions AS cost_per_avoided
  FROM ({MEASURE_TABLE_SQL}) WHERE full_cost > 0 AND {_SAVES_EMISSIONS}
  QUALIFY row_number() OVER (PARTITION BY study_id, year, service_demand
                             ORDER BY round(cost_per_avoided, 6), technology, fuel_type) = 1)
SELECT study_id, year, service_demand, technology, fuel_type,
       CAST(row_number() OVER curve AS INT) AS curve_position, avoided_emissions, cost_per_avoided,
       sum(avoided_emissions) OVER curve AS cumulative_avoided
FROM best WINDOW curve AS (PARTITION BY study_id, year
  ORDER BY round(cost_per_avoided, 6), technology, service_demand, fuel_type)
"""

ADOPTION_GOAL_SEEK_SQL = f"""
WITH services AS (
  SELECT study_id, scenario_id, service_demand, 1 / sum(increase) AS full_at,
         sum(increase * (service_emissions - tech_emissions)) AS slope
  FROM {_PLANNED_MEASURES} WHERE year = 2030 AND increase > 0 AND {_SAVES_EMISSIONS} GROUP BY ALL),
corners AS (
  SELECT study_id, scenario_id, a.service_demand, a.full_at,
         sum(b.slope * least(a.full_at, b.full_at)) AS avoided,
         sum(b.slope) FILTER (WHERE b.full_at >= a.full_at) AS slope_before
  FROM services a JOIN services b USING (study_id, scenario_id) GROUP BY 1, 2, 3, 4)
SELECT study_id, scenario_id, coalesce(max(avoided / baseline_emissions), 0) AS max_cut,
       arg_min(full_at - (avoided - 0.1 * baseline_emissions) / slope_before, full_at)
         FILTER (WHERE avoided >= 0.1 * baseline_emissions) AS multiplier
FROM {_SCENARIOS} JOIN {_BASELINES} USING (study_id) LEFT JOIN corners USING (study_id, scenario_id)
WHERE year = 2030 AND baseline_emissions > 0 GROUP BY ALL
"""
