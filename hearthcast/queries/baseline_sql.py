"""DuckDB reference SQL for the baseline and its reports."""

from hearthcast.queries.checks_sql import ACCEPTED_STUDIES
from hearthcast.queries.common_sql import (
    FACTOR,
    HORIZON,
    HOUSEHOLDS,
    ieee_divide,
    finite_total,
    unpivot_sql,
    null_safe_join_condition,
    total,
)

HOUSEHOLD_CELLS = (
    f"(SELECT * FROM {unpivot_sql('stock')} WHERE stock_name = {HOUSEHOLDS})"
)


def build_consumption_sql(stock_cells: str, group_column: str = "stock_name") -> str:
    """Build SQL that joins long-format stock to all inputs and sums fuel use by `group_column`."""
    return f"""(
    SELECT s.study_id, s.{group_column}, s.climate_zone, s.year, d.service_demand, m.fuel_type,
           {total(ieee_divide("s.v * d.v * m.v", "e.v"))} AS consumption_mmbtu
    FROM {stock_cells} s
    JOIN {unpivot_sql("demand_scaling")} d ON {null_safe_join_condition("s", "d", "stock_name climate_zone year")}
    JOIN {unpivot_sql("fuel_mix")} m ON {null_safe_join_condition("d", "m", "service_demand year")}
    JOIN {unpivot_sql("baseline_efficiency")} e ON {null_safe_join_condition("m", "e", "service_demand fuel_type year")}
    WHERE d.demand <> 'Residential Lighting' GROUP BY ALL)"""


def build_inventory_sql(stock_cells: str, group_column: str = "stock_name") -> str:
    """Build SQL that selects the finite rows of `build_consumption_sql` and adds emissions."""
    return f"""(
    SELECT *, consumption_mmbtu * coalesce({FACTOR}, 0) AS emissions
    FROM {build_consumption_sql(stock_cells, group_column)} WHERE isfinite(consumption_mmbtu))"""


SERVICE_NEED_SQL = f"""
SELECT s.study_id, s.climate_zone, s.year, demand, service_demand, s.v * d.v AS total_service_need
FROM {HOUSEHOLD_CELLS} s
JOIN {unpivot_sql("demand_scaling")} d ON {null_safe_join_condition("s", "d", "stock_name climate_zone year")}
"""

FUEL_ALLOCATION_SQL = f"""
SELECT n.*, m.fuel_type, total_service_need * m.v AS service_need_by_fuel
FROM ({SERVICE_NEED_SQL}) n
JOIN {unpivot_sql("fuel_mix")} m ON {null_safe_join_condition("n", "m", "service_demand year")}
WHERE demand <> 'Residential Lighting'
"""

FUEL_CONSUMPTION_SQL = (
    f"SELECT * EXCLUDE (stock_name) FROM {build_consumption_sql(HOUSEHOLD_CELLS)}"
)

EMISSIONS_INVENTORY_SQL = (
    f"SELECT * EXCLUDE (stock_name) FROM {build_inventory_sql(HOUSEHOLD_CELLS)}"
)

BASELINE_FORECAST_RUN_SQL = f"""
SELECT study_id, year, {total(f"consumption_mmbtu * {FACTOR}")} AS emissions
FROM ({FUEL_CONSUMPTION_SQL}) WHERE study_id IN {ACCEPTED_STUDIES} GROUP BY ALL
"""

ANNUAL_EMISSIONS_SQL = f"""
WITH in_sets AS (
  SELECT *, unnest((SELECT list(DISTINCT factor_set) FROM emission_factors)) AS factor_set
  FROM ({FUEL_CONSUMPTION_SQL}))
SELECT study_id, factor_set, year, {total("consumption_mmbtu * emissions_factor")} AS emissions,
       {total("if(emissions_factor IS NULL, consumption_mmbtu, NULL)")} AS unfactored_mmbtu
FROM in_sets LEFT JOIN emission_factors USING (factor_set, fuel_type) GROUP BY ALL
"""

RESULTS_WIDE_EXPORT_SQL = f"""
SELECT study_id, climate_zone, service_demand, fuel_type,
  {", ".join(f"max(consumption_mmbtu) FILTER (WHERE year = {y}) AS y{y}" for y in HORIZON)}
FROM ({FUEL_CONSUMPTION_SQL}) GROUP BY ALL
"""

EMISSIONS_CUBE_SQL = f"""
WITH levels AS (
  SELECT study_id, year,
         ['service_fuel', 'service', 'fuel', 'total'][grouping(service_demand, fuel_type) + 1]
           AS level,
         service_demand, fuel_type,
         sum(consumption_mmbtu) AS consumption_mmbtu, sum(emissions) AS emissions
  FROM ({EMISSIONS_INVENTORY_SQL}) GROUP BY study_id, year, CUBE (service_demand, fuel_type))
SELECT a.*, a.emissions / nullif(t.emissions, 0) AS emissions_share
FROM levels a JOIN levels t ON {null_safe_join_condition("a", "t", "year")} AND t.level = 'total'
"""

ALL_STOCK_EMISSIONS_SQL = f"""
SELECT study_id, stock_name, year, fuel_type, count(DISTINCT [climate_zone]) AS n_zones,
       sum(consumption_mmbtu) AS consumption_mmbtu, sum(emissions) AS emissions
FROM {build_inventory_sql(unpivot_sql("stock"))} WHERE stock_name IS NOT NULL GROUP BY ALL
"""

LIGHTING_ELECTRICITY_SQL = f"""
SELECT study_id, climate_zone, year, {finite_total("total_service_need")} AS lighting_kwh,
       lighting_kwh * 0.003412 AS lighting_mmbtu, lighting_mmbtu * 3.5 AS emissions
FROM ({SERVICE_NEED_SQL}) WHERE demand = 'Residential Lighting' GROUP BY 1, 2, 3
"""

ZONE_INTENSITY_SQL = f"""
WITH z AS (
  SELECT study_id, climate_zone, year, sum(consumption_mmbtu) AS fuel, sum(emissions) AS emitted,
         sum(if(fuel_type = 'Electricity', consumption_mmbtu, 0)) AS electricity
  FROM ({EMISSIONS_INVENTORY_SQL}) GROUP BY ALL),
h AS (SELECT study_id, climate_zone, year, {finite_total("v")} AS households
      FROM {HOUSEHOLD_CELLS} GROUP BY ALL)
SELECT z.study_id, z.climate_zone, z.year, households,
       CASE WHEN households > 0 THEN fuel / households END AS mmbtu_per_household,
       CASE WHEN households > 0 THEN emitted / households END AS emissions_per_household,
       CASE WHEN fuel > 0 THEN electricity / fuel END AS electric_share
FROM z JOIN h ON {null_safe_join_condition("z", "h", "climate_zone year")}
"""

TOP_EMITTING_ZONES_SQL = f"""
SELECT study_id,
       CAST(row_number() OVER (PARTITION BY study_id
              ORDER BY round(emissions, 3) DESC, climate_zone NULLS LAST) AS INT) AS zone_rank,
       climate_zone, emissions,
       emissions / nullif(sum(emissions) OVER (PARTITION BY study_id), 0) AS study_share
FROM (SELECT study_id, climate_zone, sum(emissions) AS emissions
      FROM ({EMISSIONS_INVENTORY_SQL}) GROUP BY ALL)
QUALIFY zone_rank <= 10
"""

EMISSIONS_TRAJECTORY_SQL = f"""
WITH z AS (SELECT study_id, climate_zone, year, sum(emissions) AS emissions
           FROM ({EMISSIONS_INVENTORY_SQL}) GROUP BY ALL)
SELECT z.*,
       sum(z.emissions) OVER (PARTITION BY z.study_id, z.climate_zone ORDER BY z.year)
         AS cumulative_emissions,
       z.emissions / nullif(p.emissions, 0) AS ratio_to_previous,
       z.emissions / nullif(b.emissions, 0) AS ratio_to_base
FROM z LEFT JOIN z p ON {null_safe_join_condition("z", "p", "climate_zone")} AND p.year = z.year - 1
LEFT JOIN z b ON {null_safe_join_condition("z", "b", "climate_zone")} AND b.year = 2025
"""


def _with_base_year(table: str) -> str:
    unpivoted = unpivot_sql(f"(SELECT *, y2025 AS base FROM {table})", HORIZON[1:])
    return f"(SELECT * FROM {unpivoted} WHERE isfinite(v) AND isfinite(base))"


EMISSIONS_WATERFALL_SQL = f"""
SELECT s.study_id, s.year,
       sum(s.base * d.base * m.base / e.base * factor) AS base_emissions,
       sum(s.v * d.base * m.base / e.base * factor) AS after_stock,
       sum(s.v * d.v * m.base / e.base * factor) AS after_scale,
       sum(s.v * d.v * m.v / e.base * factor) AS after_mix,
       sum(s.v * d.v * m.v / e.v * factor) AS after_efficiency
FROM {_with_base_year("stock")} s
JOIN {_with_base_year("demand_scaling")} d ON {null_safe_join_condition("s", "d", "stock_name climate_zone year")}
JOIN (SELECT *, coalesce({FACTOR}, 0) AS factor FROM {_with_base_year("fuel_mix")}) m
  ON {null_safe_join_condition("d", "m", "service_demand year")}
JOIN {_with_base_year("baseline_efficiency")} e
  ON {null_safe_join_condition("m", "e", "service_demand fuel_type year")}
WHERE s.stock_name = {HOUSEHOLDS} AND demand <> 'Residential Lighting' AND e.v <> 0 AND e.base <> 0
GROUP BY ALL
"""

SERVICE_NEED_RECONCILIATION_SQL = f"""
WITH outcomes AS (
  SELECT study_id, year, total_service_need AS amount,
         CASE WHEN demand = 'Residential Lighting' THEN 'lighting'
              WHEN demand IS NULL THEN 'no_demand'
              WHEN NOT EXISTS (FROM fuel_mix m WHERE {null_safe_join_condition("n", "m", "service_demand")})
                THEN 'no_fuel_mix' END AS outcome
  FROM ({SERVICE_NEED_SQL}) n
  UNION ALL
  SELECT study_id, year, service_need_by_fuel,
         CASE WHEN NOT EXISTS (FROM {unpivot_sql("baseline_efficiency")} e
                               WHERE {null_safe_join_condition("a", "e", "service_demand fuel_type year")}
                                 AND isfinite(v) AND v <> 0) THEN 'no_efficiency'
              WHEN {FACTOR} IS NULL THEN 'no_factor' ELSE 'counted' END
  FROM ({FUEL_ALLOCATION_SQL}) a)
SELECT study_id, year, outcome, count(*) AS n_rows,
       count(*) FILTER (WHERE amount IS NULL OR NOT isfinite(amount)) AS n_blank,
       {finite_total("amount")} AS need
FROM outcomes WHERE outcome IS NOT NULL GROUP BY ALL
"""
