"""DuckDB SQL equivalents of the diagnostic views."""

from hearthcast.operators.study_checks import KEYED_TABLES
from hearthcast.queries.baseline_sql import HOUSEHOLD_CELLS
from hearthcast.queries.common_sql import (
    FACTOR,
    HORIZON,
    HOUSEHOLDS,
    WHITE_SPACE,
    ieee_divide,
    unpivot_sql,
    null_safe_join_condition,
    total,
)
from hearthcast.queries.revisions_sql import INITIAL_CELLS
from hearthcast.queries.sheets_sql import SHEET_TABLES, parse_number_sql
from hearthcast.sources.tables import ANNUAL_TABLES, LABELS

ANNUAL_INPUTS_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS table_name, * RENAME (v AS value) FROM {unpivot_sql(name)}"
    for name in ANNUAL_TABLES
)

TABLE_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}" for name in LABELS
)

VALUE_EXTREMES_SQL = f"""
SELECT table_name, study_id, min(value) FILTER (WHERE NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE NOT isnan(value)) AS max_value
FROM ({ANNUAL_INPUTS_SQL}) GROUP BY ALL
"""

SHEET_WARNINGS_SQL = f"""
SELECT table_name, study_id, count(value) < count(*) AS has_blank,
       count(*) FILTER (WHERE value < 0) > 0 AS has_negative
FROM ({ANNUAL_INPUTS_SQL}) GROUP BY ALL
"""

HORIZON_STOCK_SQL = f"SELECT * RENAME (v AS stock_value) FROM {unpivot_sql('stock')}"

HOUSEHOLD_STOCK_SQL = f"{HORIZON_STOCK_SQL} WHERE stock_name = {HOUSEHOLDS}"

STOCK_TOTALS_SQL = f"""
SELECT study_id, stock_name, year, {total("v")} AS stock_value
FROM {unpivot_sql("stock")} GROUP BY ALL
"""

STOCK_GROWTH_SQL = """
SELECT study_id, stock_name, climate_zone, y2030 - y2025 AS growth,
       y2030 / nullif(y2025, 0) AS growth_ratio
FROM stock
"""

STUDY_ZONES_SQL = "SELECT DISTINCT study_id, climate_zone FROM demand_scaling"

BASELINE_SCALES_SQL = f"""
SELECT * RENAME (v AS scale) FROM {unpivot_sql("demand_scaling")}
WHERE demand <> 'Residential Lighting'
"""

HOUSEHOLDS_WITH_SCALES_SQL = f"""
SELECT s.study_id, s.climate_zone, demand, service_demand, d.v AS scale, s.v AS stock, s.year
FROM {HOUSEHOLD_CELLS} s
JOIN {unpivot_sql("demand_scaling")} d ON {null_safe_join_condition("s", "d", "stock_name climate_zone year")}
"""

DEMAND_FUELS_SQL = f"""
SELECT DISTINCT d.study_id, climate_zone, demand, d.service_demand, fuel_type
FROM demand_scaling d JOIN fuel_mix m ON {null_safe_join_condition("d", "m", "service_demand")}
"""

SERVICE_FUELS_SQL = """
SELECT study_id, service_demand,
       coalesce(string_agg(DISTINCT fuel_type, ', ' ORDER BY fuel_type), '') AS fuels
FROM fuel_mix GROUP BY ALL
"""

SHARE_TOTALS_SQL = f"""
SELECT study_id, service_demand, year, {total("v")} AS share_sum,
       abs(share_sum - 1) > 1e-6 AS misses_one
FROM {unpivot_sql("fuel_mix")} GROUP BY 1, 2, 3
"""

SHARES_WITHOUT_EMISSION_FACTOR_SQL = f"""
SELECT * RENAME (v AS share) FROM {unpivot_sql("fuel_mix")} WHERE {FACTOR} IS NULL
"""

FACTOR_RANGES_SQL = """
SELECT study_id, service_demand, fuel_type,
  (SELECT min(emissions_factor) FROM emission_factors WHERE fuel_type = m.fuel_type) AS least,
  (SELECT max(emissions_factor) FROM emission_factors WHERE fuel_type = m.fuel_type) AS greatest
FROM fuel_mix m
"""

SHARES_WITH_EFFICIENCY_SQL = f"""
SELECT m.study_id, m.service_demand, m.fuel_type, m.v AS share, efficiency, m.year
FROM {unpivot_sql("fuel_mix")} m
JOIN (SELECT * EXCLUDE (v), max(v) FILTER (WHERE isfinite(v)) AS efficiency
      FROM {unpivot_sql("baseline_efficiency")} GROUP BY ALL) e
  ON {null_safe_join_condition("m", "e", "service_demand fuel_type year")}
"""

FUEL_PER_NEED_SQL = f"""
SELECT study_id, service_demand, fuel_type, year, {ieee_divide("share", "efficiency")} AS fuel_per_need
FROM ({SHARES_WITH_EFFICIENCY_SQL})
"""

TECHNOLOGY_FUELS_SQL = (
    "SELECT * EXCLUDE (sector, starting_saturation) FROM tech_characteristics"
)

TECHNOLOGY_INDEX_SQL = (
    "SELECT DISTINCT technology, study_id FROM tech_characteristics ORDER BY ALL"
)

TECHNOLOGY_ZONES_SQL = f"""
SELECT DISTINCT t.*, climate_zone
FROM ({TECHNOLOGY_FUELS_SQL}) t LEFT JOIN demand_scaling d ON {null_safe_join_condition("t", "d", "service_demand")}
"""

UNPLANNED_TECHNOLOGIES_SQL = """
SELECT study_id, technology FROM tech_characteristics
EXCEPT SELECT study_id, technology FROM adoption_plans
"""

COST_CHANGES_SQL = """
SELECT study_id, technology, cost_unit, y2030 - y2025 AS cost_change,
       (y2025 + y2030) / 2 AS midpoint_cost
FROM tech_unit_cost
"""

DEFAULT_PLANS_SQL = """
SELECT DISTINCT 0::BIGINT AS scenario_id, study_id,
       'Heat Pump Water Heater (50 gal)' AS technology, 0.01::DOUBLE AS annual_increase
FROM stock
"""

SCENARIO_CALENDAR_SQL = f"""
SELECT DISTINCT study_id, scenario_id, unnest({list(HORIZON)}) AS year FROM adoption_plans
"""

PLANS_WITH_EFFICIENCY_SQL = f"""
SELECT p.* EXCLUDE (year),
       (SELECT max(v) FROM {unpivot_sql("tech_efficiency")} e
        WHERE {null_safe_join_condition("p", "e", "technology year")} AND isfinite(v) AND v > 0) AS efficiency,
       year
FROM (SELECT *, unnest({list(HORIZON)}) AS year FROM adoption_plans) p
"""

REVISIONS_WITH_STOCK_SQL = f"""
SELECT revision_id, r.study_id, r.stock_name, r.climate_zone, stock_year, stock_value,
       on_file AS value_on_file
FROM stock_revisions r
LEFT JOIN {INITIAL_CELLS} c ON {null_safe_join_condition("r", "c", "stock_name climate_zone")} AND year = stock_year
"""

REVISION_YEARS_SQL = """
SELECT revision_id, stock_year, coalesce(stock_year, 0) NOT BETWEEN 1900 AND 2100 AS has_bad_year
FROM stock_revisions
"""


def _duplicate_key_messages_sql(name: str) -> str:
    labels_sql = " || ', ' || ".join(
        f"coalesce({label}, '(blank)')" for label in LABELS[name]
    )
    return f"""
    SELECT study_id, '{name} has ' || count(*) || ' rows for (' || {labels_sql} || ')' AS message
    FROM {name} GROUP BY study_id, {", ".join(LABELS[name])} HAVING count(*) > 1"""


DUPLICATE_KEY_MESSAGES_SQL = " UNION ALL ".join(
    map(_duplicate_key_messages_sql, KEYED_TABLES)
)

SHEET_TABLE_NAMES_SQL = f"""
SELECT DISTINCT workbook_id, sheet_name,
       regexp_replace(sheet_name, {WHITE_SPACE}, '_', 'g') AS table_name
FROM sheet_rows
"""

HEADER_NUMBERS_SQL = f"""{SHEET_TABLES}
SELECT workbook_id, sheet_name, CAST(n AS INT) AS col_no, s.header[n] AS header,
       TRY_CAST(trunc({parse_number_sql("s.header[n]")}) AS INT) AS whole_number
FROM (SELECT *, unnest(range(1, width + 1)) AS n FROM sheets) s
"""

EXPORTED_STOCK_SQL = f"""{SHEET_TABLES}
SELECT workbook_id, row_no, id_values[list_position(id_names, 'Stock')] AS stock_name,
       id_values[list_position(id_names, 'Climate Zone')] AS climate_zone, year,
       value AS stock_value
FROM long_rows WHERE table_name = 'Stock'
"""
