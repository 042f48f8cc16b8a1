"""DuckDB SQL for the input reshaping, cleaning and regression queries."""

from hearthcast.queries.baseline_sql import EMISSIONS_INVENTORY_SQL
from hearthcast.queries.checks_sql import STUDY_GATE_SQL, ZONE_SPELLING_CHECK_SQL
from hearthcast.queries.common_sql import (
    ALL_YEARS,
    unpivot_sql,
    null_safe_join_condition,
)

UNPIVOT_YEARS_SQL = (
    f"SELECT * RENAME (v AS scale) FROM {unpivot_sql('demand_scaling', ALL_YEARS)}"
)

_FILLED_CELLS = f"""
WITH cells AS (
  SELECT *, if(isfinite(v), year, NULL) AS known_year
  FROM {unpivot_sql("(SELECT *, row_number() OVER () AS row_id FROM stock)", ALL_YEARS)}),
neighbours AS (
  SELECT *, max(known_year) OVER up AS y0, arg_max(v, known_year) OVER up AS v0,
         min(known_year) OVER down AS y1, arg_min(v, known_year) OVER down AS v1
  FROM cells
  WINDOW up AS (PARTITION BY row_id ORDER BY year), down AS (PARTITION BY row_id ORDER BY -year))
SELECT row_id, study_id, stock_name, climate_zone, year,
       CASE WHEN y0 < y1 THEN v0 + (v1 - v0) * (year - y0) / (y1 - y0)
            ELSE coalesce(v0, v1) END AS stock_value,
       CASE WHEN isfinite(v) THEN 'given' WHEN y0 < y1 THEN 'interpolated'
            WHEN coalesce(y0, y1) IS NOT NULL THEN 'carried' ELSE 'missing' END AS method
FROM neighbours WHERE year BETWEEN 2025 AND 2030
"""
STOCK_GAP_FILL_SQL = f"SELECT * EXCLUDE (row_id) FROM ({_FILLED_CELLS})"

FUEL_MIX_RESCALE_SQL = f"""
SELECT *, raw_share / nullif(sum(raw_share) OVER (PARTITION BY study_id, service_demand, year), 0)
            AS share
FROM (SELECT study_id, service_demand, fuel_type, year,
             coalesce(sum(v) FILTER (WHERE isfinite(v) AND v >= 0), 0) AS raw_share
      FROM {unpivot_sql("fuel_mix")} GROUP BY ALL)
"""

_OUTCOMES = f"""
SELECT study_id, status, if(status = 'ok', coalesce(sum(emissions), 0), NULL) AS emissions
FROM ({STUDY_GATE_SQL}) LEFT JOIN ({EMISSIONS_INVENTORY_SQL}) USING (study_id) GROUP BY 1, 2"""
_NORMALIZED_ZONES_TEMPLATE = """
SELECT DISTINCT t.* REPLACE (coalesce(preferred_zone, t.climate_zone) AS climate_zone)
FROM {} t LEFT JOIN slips USING (study_id, climate_zone)"""
_PIVOT_COLUMNS_TEMPLATE = ", ".join(
    f"max({{0}}) FILTER (year = {year}) AS y{year}" for year in ALL_YEARS
)


def _build_row_count_sql(*tables: str) -> str:
    counts = (
        f"(SELECT count(*) FROM {table} WHERE study_id = b.study_id)"
        for table in tables
    )
    return f"({' + '.join(counts)})"


STUDY_REPAIR_RUN_SQL = f"""
WITH slips AS (SELECT * FROM ({ZONE_SPELLING_CHECK_SQL}) WHERE climate_zone <> preferred_zone),
new_stock AS ({_NORMALIZED_ZONES_TEMPLATE.format("stock")}),
new_scaling AS ({_NORMALIZED_ZONES_TEMPLATE.format("demand_scaling")}),
new_mix AS (SELECT DISTINCT * FROM fuel_mix),
new_efficiency AS (SELECT DISTINCT * FROM baseline_efficiency),
filled AS (WITH stock AS (FROM new_stock) FROM ({_FILLED_CELLS})),
rescaled AS (WITH fuel_mix AS (FROM new_mix) FROM ({FUEL_MIX_RESCALE_SQL})),
repaired AS (
  WITH stock AS (SELECT study_id, stock_name, climate_zone, {_PIVOT_COLUMNS_TEMPLATE.format("stock_value")}
                 FROM filled GROUP BY row_id, 1, 2, 3),
       fuel_mix AS (SELECT study_id, service_demand, fuel_type, {_PIVOT_COLUMNS_TEMPLATE.format("share")}
                    FROM rescaled GROUP BY 1, 2, 3),
       demand_scaling AS (FROM new_scaling), baseline_efficiency AS (FROM new_efficiency)
  FROM ({_OUTCOMES}))
SELECT study_id, b.status AS status_before, a.status AS status_after,
       {_build_row_count_sql("stock JOIN slips USING (study_id, climate_zone)")}
         + {_build_row_count_sql("demand_scaling JOIN slips USING (study_id, climate_zone)")} AS n_respelled,
       {_build_row_count_sql("stock", "demand_scaling", "fuel_mix", "baseline_efficiency")}
         - {_build_row_count_sql("new_stock", "new_scaling", "new_mix", "new_efficiency")} AS n_dropped,
       {_build_row_count_sql("(FROM filled WHERE method IN ('interpolated', 'carried'))")} AS n_filled,
       b.emissions AS emissions_before, a.emissions AS emissions_after
FROM ({_OUTCOMES}) b JOIN repaired a USING (study_id)
"""

DERIVED_BASELINE_EFFICIENCY_SQL = f"""
WITH e AS (SELECT study_id, technology, year, max(v) AS efficiency
           FROM {unpivot_sql("tech_efficiency")} WHERE isfinite(v) AND v > 0 GROUP BY ALL),
fleet AS (
  SELECT t.study_id, service_demand, fuel_type, year, count(*) AS n_technologies,
         sum(starting_saturation) / sum(starting_saturation / efficiency) AS derived_efficiency
  FROM tech_characteristics t JOIN e ON {null_safe_join_condition("t", "e", "technology")}
  WHERE isfinite(starting_saturation) AND starting_saturation > 0 GROUP BY ALL)
SELECT *, (SELECT max(v) FROM {unpivot_sql("baseline_efficiency")} b
           WHERE {null_safe_join_condition("fleet", "b", "service_demand fuel_type year")} AND isfinite(v))
            AS stated_efficiency
FROM fleet
"""

STOCK_TREND_FORECAST_SQL = f"""
WITH lines AS (
  SELECT study_id, stock_name, climate_zone, count(*) AS n_points,
         regr_intercept(v, year - 2025) AS level, regr_slope(v, year) AS slope
  FROM {unpivot_sql("stock", ALL_YEARS)} WHERE isfinite(v)
  GROUP BY ALL HAVING count(DISTINCT year) >= 3)
SELECT study_id, stock_name, climate_zone, year, n_points,
       if(level + slope * (year - 2025) < 1e-6, 0, level + slope * (year - 2025)) AS forecast
FROM (SELECT *, unnest({list(range(2033, 2041))}) AS year FROM lines)
"""

COST_DECLINE_FIT_SQL = f"""
WITH centred AS (
  SELECT technology, cost_unit, study_id,
         year - avg(year) OVER study AS x, ln(v) - avg(ln(v)) OVER study AS y
  FROM {unpivot_sql("tech_unit_cost", ALL_YEARS)}
  WHERE isfinite(v) AND v > 0 AND technology IS NOT NULL
  WINDOW study AS (PARTITION BY technology, cost_unit, study_id)
  QUALIFY count(DISTINCT year) OVER study >= 2)
SELECT technology, cost_unit, count(DISTINCT study_id) AS n_studies, count(*) AS n_points,
       exp(sum(x * y) / sum(x * x)) AS annual_factor
FROM centred GROUP BY ALL
"""
