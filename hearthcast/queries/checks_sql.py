"""DuckDB reference SQL for the data quality checks on typed sheets."""

from hearthcast.queries.common_sql import (
    WHITE_SPACE,
    unpivot_sql,
    null_safe_join_condition,
    total,
)
from hearthcast.sources.tables import ANNUAL_TABLES, LABELS

SHARE_SUM_CHECK_SQL = f"""
SELECT study_id, service_demand, year, {total("v")} AS share_sum
FROM {unpivot_sql("fuel_mix")}
GROUP BY ALL HAVING abs(share_sum - 1) > 1e-6 OR isnan(share_sum)
"""

_KEYS = " UNION ALL BY NAME ".join(
    f"SELECT '{table}' AS table_name, * FROM {unpivot_sql(table)}"
    for table in ("stock", "demand_scaling", "baseline_efficiency", "fuel_mix")
)
UNIQUE_KEY_CHECK_SQL = f"""
SELECT table_name, study_id, stock_name, climate_zone, demand, service_demand, fuel_type, year,
       count(*) AS n_rows
FROM ({_KEYS}) GROUP BY ALL HAVING count(*) > 1
"""

_PRESENT_TABLES = " UNION ".join(
    f"SELECT study_id, '{table}' AS name FROM {table}" for table in LABELS
)
STUDY_GATE_SQL = f"""
WITH studies AS (SELECT study_id, list(name) AS names FROM ({_PRESENT_TABLES}) GROUP BY ALL),
repeats AS (
  SELECT study_id, arg_min(table_name, list_position(
           ['stock', 'demand_scaling', 'baseline_efficiency', 'fuel_mix'], table_name)) AS repeated
  FROM ({UNIQUE_KEY_CHECK_SQL}) GROUP BY ALL),
judged AS (
  SELECT *, CASE WHEN len(names) < 7 THEN 'required_tables'
                 WHEN study_id IN (SELECT study_id FROM ({SHARE_SUM_CHECK_SQL})) THEN 'share_sum'
                 WHEN repeated IS NOT NULL THEN 'duplicate_key' ELSE 'ok' END AS status
  FROM studies LEFT JOIN repeats USING (study_id))
SELECT study_id, status,
       CASE status
         WHEN 'required_tables' THEN array_to_string(
           list_filter({sorted(LABELS)}, lambda name: NOT list_contains(names, name)), ', ')
         WHEN 'share_sum' THEN 'fuel_mix' ELSE repeated END AS detail
FROM judged
"""
ACCEPTED_STUDIES = f"(SELECT study_id FROM ({STUDY_GATE_SQL}) WHERE status = 'ok')"

JOIN_CARDINALITY_CHECK_SQL = f"""
SELECT p.study_id, p.scenario_id, p.technology, year, count(*) AS n_rows
FROM (SELECT DISTINCT study_id, scenario_id, technology FROM adoption_plans) p
JOIN {unpivot_sql("tech_efficiency")} e ON {null_safe_join_condition("p", "e", "technology")}
GROUP BY ALL HAVING count(*) > 1
"""

_CELLS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, study_id, [{', '.join(LABELS[table])}] AS labels, year,"
    f" v AS value FROM {unpivot_sql(table)}"
    for table in ANNUAL_TABLES
)
VALUE_RANGE_CHECK_SQL = f"""
SELECT *, CASE WHEN value IS NULL THEN 'blank'
               WHEN NOT isfinite(value) THEN 'not_finite'
               WHEN value < 0 THEN 'negative'
               WHEN value = 0 AND table_name IN ('baseline_efficiency', 'tech_efficiency')
                 THEN 'zero_efficiency'
               WHEN value > 1 AND table_name = 'fuel_mix' THEN 'share_above_one' END AS problem
FROM ({_CELLS}) WHERE problem IS NOT NULL
"""


def _build_orphan_keys_sql(
    problem: str, left_table: str, right_table: str, keys: str
) -> str:
    key_1, key_2 = [*keys.split(), "NULL"][:2]
    return f"""
    SELECT study_id, '{problem}' AS problem, {key_1} AS key_1, {key_2} AS key_2, count(*) AS n_rows
    FROM {left_table} a ANTI JOIN {right_table} b ON {null_safe_join_condition("a", "b", keys)} GROUP BY ALL"""


ORPHAN_KEYS_CHECK_SQL = " UNION ALL ".join(
    _build_orphan_keys_sql(*case)
    for case in [
        ("stock_without_scaling", "stock", "demand_scaling", "stock_name climate_zone"),
        ("scaling_without_stock", "demand_scaling", "stock", "stock_name climate_zone"),
        ("scaling_without_mix", "demand_scaling", "fuel_mix", "service_demand"),
        (
            "mix_without_efficiency",
            "fuel_mix",
            "baseline_efficiency",
            "service_demand fuel_type",
        ),
        (
            "tech_without_mix",
            "tech_characteristics",
            "fuel_mix",
            "service_demand fuel_type",
        ),
        ("plan_without_tech", "adoption_plans", "tech_characteristics", "technology"),
        ("plan_without_efficiency", "adoption_plans", "tech_efficiency", "technology"),
    ]
)

ZONE_SPELLING_CHECK_SQL = f"""
WITH spellings AS (
  SELECT study_id, climate_zone,
         lower(trim(regexp_replace(climate_zone, {WHITE_SPACE}, ' ', 'g'), ' ')) AS folded_zone,
         count(*) AS n_rows
  FROM (SELECT study_id, climate_zone FROM stock
        UNION ALL SELECT study_id, climate_zone FROM demand_scaling)
  WHERE climate_zone IS NOT NULL GROUP BY ALL)
SELECT *, first_value(climate_zone) OVER (
            PARTITION BY study_id, folded_zone ORDER BY n_rows DESC, climate_zone) AS preferred_zone
FROM spellings QUALIFY count(*) OVER (PARTITION BY study_id, folded_zone) > 1
"""

SCALE_OUTLIERS_SQL = f"""
SELECT study_id, stock_name, demand, service_demand, climate_zone, year, v AS scale,
       median(v) OVER peers AS median_scale
FROM {unpivot_sql("demand_scaling")} WHERE isfinite(v) AND v > 0 AND demand IS NOT NULL
WINDOW peers AS (PARTITION BY study_id, stock_name, demand, year)
QUALIFY count(*) OVER peers >= 5 AND round(v / median_scale, 6) NOT BETWEEN 0.125 AND 8
"""
