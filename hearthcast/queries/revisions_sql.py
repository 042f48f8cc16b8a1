"""DuckDB SQL that fully recomputes the revised stock and its baseline from all revisions."""

from hearthcast.queries.baseline_sql import build_inventory_sql
from hearthcast.queries.common_sql import (
    ALL_YEARS,
    HOUSEHOLDS,
    unpivot_sql,
    null_safe_join_condition,
)

LATEST_EDITS = """(
  SELECT * RENAME (stock_year AS year), count(*) OVER cell AS n_revisions
  FROM (SELECT DISTINCT * FROM stock_revisions) WHERE stock_year BETWEEN 1900 AND 2100
  WINDOW cell AS (PARTITION BY study_id, stock_name, climate_zone, stock_year)
  QUALIFY row_number() OVER (cell ORDER BY edited_at DESC, revision_id DESC) = 1)"""

INITIAL_CELLS = f"""(
  SELECT study_id, stock_name, climate_zone, year, max(v) FILTER (WHERE isfinite(v)) AS on_file
  FROM {unpivot_sql("stock", ALL_YEARS)} GROUP BY ALL)"""

STOCK_REVISION_MERGE_SQL = f"""
SELECT study_id, stock_name, climate_zone, year, stock_value, revision_id
FROM {LATEST_EDITS} WHERE NOT is_delete
UNION ALL
SELECT *, NULL FROM {INITIAL_CELLS} c
ANTI JOIN {LATEST_EDITS} e ON {null_safe_join_condition("c", "e", "stock_name climate_zone year")}
"""

_REVISED_CELLS = f"""(
  SELECT *, stock_value AS v FROM ({STOCK_REVISION_MERGE_SQL}) WHERE stock_name = {HOUSEHOLDS})"""
BASELINE_INCREMENTAL_REFRESH_SQL = f"""
SELECT study_id, year, fuel_type, sum(consumption_mmbtu) AS consumption_mmbtu,
       sum(emissions) AS emissions
FROM {build_inventory_sql(_REVISED_CELLS)} GROUP BY ALL
"""

_VERSIONS_INVENTORY = build_inventory_sql(
    f"(FROM versions WHERE stock_name = {HOUSEHOLDS})", "version_no"
)
BASELINE_HISTORY_RUN_SQL = f"""
WITH numbered AS MATERIALIZED (
  SELECT *, row_number() OVER (ORDER BY valid_from NULLS FIRST, revision_id) AS version_no
  FROM (SELECT DISTINCT revision_id, study_id, stock_name, climate_zone, stock_year AS year,
               edited_at AS valid_from, if(is_delete, NULL, stock_value) AS v
        FROM stock_revisions WHERE stock_year BETWEEN 1900 AND 2100
        UNION ALL BY NAME SELECT * RENAME (on_file AS v) FROM {INITIAL_CELLS})),
versions AS (
  SELECT *, lead(version_no) OVER cell AS next_no, lead(valid_from) OVER cell AS valid_to,
         lag(v) OVER cell AS old_value
  FROM numbered
  WINDOW cell AS (PARTITION BY study_id, stock_name, climate_zone, year ORDER BY version_no)),
parts AS (
  SELECT study_id, year, version_no, next_no, sum(emissions) AS emissions
  FROM {_VERSIONS_INVENTORY} JOIN versions USING (study_id, year, version_no) GROUP BY ALL),
totals AS (
  SELECT revision_id,
         sum(emissions) FILTER (p.version_no < e.version_no) AS earlier,
         sum(emissions) FILTER (p.next_no IS DISTINCT FROM e.version_no) AS later
  FROM versions e JOIN parts p USING (study_id, year)
  WHERE revision_id IS NOT NULL
    AND e.version_no BETWEEN p.version_no AND coalesce(p.next_no, e.version_no)
  GROUP BY ALL)
SELECT revision_id, study_id, stock_name, climate_zone, year, valid_from, valid_to, old_value,
       v AS new_value, if(abs(earlier) >= 0.001, earlier, 0) AS emissions_before,
       if(abs(later) >= 0.001, later, 0) AS emissions_after
FROM versions LEFT JOIN totals USING (revision_id) WHERE revision_id IS NOT NULL
"""
