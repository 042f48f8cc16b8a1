"""DuckDB SQL for loading and validating exported sheets, using one row per cell."""

from hearthcast.queries.common_sql import HORIZON, HOUSEHOLDS, WHITE_SPACE

_STATIC = "('Demand_Tech_Characteristics', 'Stock_Turnover')"
_ANNUAL = """['Baseline_Demand_Fuel_Mix', 'Demand_Tech_Unit_Cost', 'Demand_Tech_Efficiency',
  'Baseline_Efficiency', 'Stock', 'Demand_Scaling']"""
_TECH_HEADERS = """['Demand Technology', 'Sector', 'Service Demand', 'Fuel Type',
  'Starting Saturation_percent']"""
_LABEL_HEADERS = """CASE table_name
  WHEN 'Stock' THEN ['Stock', 'Climate Zone']
  WHEN 'Demand_Scaling' THEN ['Demand', 'Service Demand', 'Climate Zone', 'Stock']
  WHEN 'Baseline_Demand_Fuel_Mix' THEN ['Service Demand', 'Fuel Type']
  WHEN 'Baseline_Efficiency' THEN ['Service Demand', 'Fuel Type']
  WHEN 'Demand_Tech_Efficiency' THEN ['Demand Technology'] END"""
_VALUE_NAME = """CASE table_name
  WHEN 'Stock' THEN 'stock_count_or_floor_area'
  WHEN 'Demand_Scaling' THEN 'service_demand_scaler'
  WHEN 'Baseline_Demand_Fuel_Mix' THEN 'share_of_service_demand'
  WHEN 'Baseline_Efficiency' THEN 'baseline_efficiency_value'
  WHEN 'Demand_Tech_Efficiency' THEN 'efficiency_metric_value' END"""


def parse_number_sql(text_expr: str) -> str:
    """Build SQL that parses decimal or scientific notation as a double, returning null otherwise."""
    pattern = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    return f"CASE WHEN regexp_full_match({text_expr}, {pattern}) THEN TRY_CAST({text_expr} AS DOUBLE) END"


def _cell_by_header_sql(header: str) -> str:
    return f"cells[list_position(header, '{header}')]"


SHEET_TABLES = f"""
WITH RECURSIVE trimmed AS (
  SELECT * REPLACE (list_transform(cells, lambda c: nullif(trim(c, ' ' || chr(9)), '')) AS cells)
  FROM sheet_rows),
filled AS (
  SELECT * FROM (SELECT *, unnest(cells) AS cell_text, generate_subscripts(cells, 1) AS col_no
                 FROM trimmed) WHERE cell_text IS NOT NULL),
sheets AS (
  SELECT workbook_id, sheet_name, min(row_no) AS header_row, arg_min(cells, row_no) AS header,
         coalesce(max(col_no), 0) AS width, greatest(count(DISTINCT row_no) - 1, 0) AS n_data
  FROM (SELECT DISTINCT workbook_id, sheet_name FROM sheet_rows)
  LEFT JOIN filled USING (workbook_id, sheet_name) GROUP BY ALL),
data_rows AS (
  SELECT * FROM trimmed JOIN sheets USING (workbook_id, sheet_name)
  WHERE row_no > header_row AND list_count(cells) > 0),
manifest AS (
  SELECT workbook_id, row_no, {_cell_by_header_sql("SheetName")} AS name, {_cell_by_header_sql("YrStartCol")} AS start_text,
         {_cell_by_header_sql("ValueName")} AS value_name
  FROM data_rows WHERE sheet_name = 'Input_Params'
    AND list_has_all(header, ['SheetName', 'YrStartCol', 'ValueName'])),
entries AS (
  SELECT workbook_id, regexp_replace(name, {WHITE_SPACE}, '_', 'g') AS table_name, row_no,
         name AS sheet_name, TRY_CAST(trunc({parse_number_sql("start_text")}) AS INT) AS yr_start_col,
         value_name
  FROM manifest WHERE name IS NULL OR name NOT IN {_STATIC}
  QUALIFY row_number() OVER (PARTITION BY workbook_id, table_name ORDER BY row_no) = 1),
listed AS (
  SELECT * EXCLUDE (row_no),
         CASE WHEN width IS NULL THEN 'no_sheet'
              WHEN coalesce(yr_start_col, 0) NOT BETWEEN 1 AND width THEN 'start_column'
         END AS fault
  FROM entries LEFT JOIN sheets USING (workbook_id, sheet_name)),
year_columns AS (
  SELECT workbook_id, table_name, CAST(col_no AS INT) AS col_no, header[col_no] AS title,
         trunc({parse_number_sql("header[col_no]")}) AS year
  FROM (SELECT *, unnest(range(yr_start_col, width + 1)) AS col_no FROM listed
        WHERE fault IS NULL)),
header_faults AS (
  SELECT workbook_id, table_name, fault AS problem, NULL::INT AS col_no, NULL::TEXT AS header
  FROM listed WHERE fault IS NOT NULL
  UNION ALL
  SELECT workbook_id, table_name, if(year IS NULL, 'not_numeric', 'out_of_range'), col_no, title
  FROM year_columns WHERE year IS NULL OR year NOT BETWEEN 1900 AND 2100
  QUALIFY rank() OVER (PARTITION BY workbook_id, table_name ORDER BY year IS NOT NULL) = 1),
annual AS (
  SELECT * FROM listed ANTI JOIN header_faults USING (workbook_id, table_name) WHERE fault IS NULL),
long_rows AS (
  SELECT workbook_id, table_name, row_no, col_no,
         list_resize(a.header, yr_start_col - 1) AS id_names,
         list_resize(cells, yr_start_col - 1) AS id_values, TRY_CAST(year AS INT) AS year,
         value_name, {parse_number_sql("cells[col_no]")} AS value, cells[col_no] AS cell_text
  FROM annual a JOIN data_rows USING (workbook_id, sheet_name)
  JOIN year_columns USING (workbook_id, table_name)),
model_rows AS (
  SELECT workbook_id, table_name, year, value,
         list_transform({_LABEL_HEADERS}, lambda h: id_values[list_position(id_names, h)]) AS labels
  FROM long_rows WHERE year BETWEEN 2025 AND 2030),
catalog AS (
  SELECT * FROM (
    SELECT *, true AS is_annual FROM annual
    UNION ALL BY NAME
    SELECT *, sheet_name AS table_name, false AS is_annual FROM sheets
    WHERE sheet_name IN {_STATIC})
  QUALIFY row_number() OVER (PARTITION BY workbook_id, table_name ORDER BY is_annual) = 1),
technologies AS (
  SELECT workbook_id, row_no, {_cell_by_header_sql("Demand Technology")} AS technology,
         {_cell_by_header_sql("Sector")} AS sector, {_cell_by_header_sql("Service Demand")} AS service_demand,
         {_cell_by_header_sql("Fuel Type")} AS fuel_type,
         {parse_number_sql(_cell_by_header_sql("Starting Saturation_percent"))} AS starting_saturation
  FROM data_rows
  WHERE sheet_name = 'Demand_Tech_Characteristics' AND list_has_all(header, {_TECH_HEADERS})),
text_cells AS (
  SELECT workbook_id, table_name, row_no, col_no, year, cell_text FROM long_rows
  WHERE value IS NULL AND cell_text IS NOT NULL),
absent_tables AS (
  SELECT workbook_id, unnest({_ANNUAL} || list_value{_STATIC}) AS table_name
  FROM (SELECT DISTINCT workbook_id FROM sheet_rows)
  EXCEPT SELECT workbook_id, table_name FROM catalog),
absent_years AS (
  SELECT workbook_id, table_name, unnest({list(HORIZON)}) AS year FROM catalog
  WHERE list_contains({_ANNUAL}, table_name)
  EXCEPT SELECT workbook_id, table_name, year FROM long_rows),
absent_columns AS (
  SELECT workbook_id, table_name, column_name
  FROM (SELECT *, unnest({_LABEL_HEADERS}) AS column_name FROM catalog)
  WHERE NOT list_contains(header[:yr_start_col - 1], column_name)
  UNION ALL
  SELECT workbook_id, table_name, {_VALUE_NAME} AS needed FROM catalog
  WHERE needed <> coalesce(value_name, '')
  UNION ALL
  SELECT workbook_id, table_name, needed
  FROM (SELECT *, unnest({_TECH_HEADERS}) AS needed FROM catalog
        WHERE table_name = 'Demand_Tech_Characteristics' AND NOT is_annual)
  WHERE NOT list_contains(coalesce(header, []), needed)),
repeats AS (
  SELECT workbook_id, table_name, labels, year FROM model_rows WHERE labels IS NOT NULL
  GROUP BY ALL HAVING count(*) > 1),
statuses AS (
  SELECT workbook_id, CASE
    WHEN workbook_id NOT IN (SELECT workbook_id FROM sheets WHERE sheet_name = 'Input_Params'
      AND list_has_all(header, ['SheetName', 'YrStartCol', 'ValueName'])) THEN 'manifest'
    WHEN workbook_id IN (SELECT workbook_id FROM header_faults) THEN 'year_header'
    WHEN workbook_id IN (SELECT workbook_id FROM text_cells) THEN 'numeric_cells'
    WHEN workbook_id IN (SELECT workbook_id FROM absent_tables) THEN 'required_tables'
    WHEN workbook_id IN (SELECT workbook_id FROM absent_years) THEN 'missing_years'
    WHEN workbook_id IN (SELECT workbook_id FROM absent_columns) THEN 'required_columns'
    WHEN workbook_id IN (
      SELECT workbook_id FROM model_rows WHERE table_name = 'Baseline_Demand_Fuel_Mix'
      GROUP BY workbook_id, labels[1], year HAVING abs(coalesce(sum(value), 0) - 1) > 1e-6)
      THEN 'share_sum'
    WHEN workbook_id IN (SELECT workbook_id FROM repeats
      WHERE table_name <> 'Demand_Tech_Efficiency') THEN 'duplicate_key'
    WHEN workbook_id IN (SELECT workbook_id FROM repeats
      WHERE labels[1] = 'Heat Pump Water Heater (50 gal)') THEN 'cardinality'
    ELSE 'ok' END AS status
  FROM (SELECT DISTINCT workbook_id FROM sheet_rows))
"""

MANIFEST_ENTRIES_SQL = f"{SHEET_TABLES} SELECT * FROM entries"

MANIFEST_LOAD_SQL = f"{SHEET_TABLES} SELECT * EXCLUDE (cell_text) FROM long_rows"

TECH_TABLE_LOAD_SQL = f"{SHEET_TABLES} SELECT * FROM technologies"

TABLE_SUMMARY_SQL = f"""{SHEET_TABLES}
SELECT workbook_id, table_name, n_data * if(is_annual, width - yr_start_col + 1, 1) AS n_rows,
       CAST(if(is_annual, yr_start_col + 1, width) AS INT) AS n_cols
FROM catalog ORDER BY 1, 2
"""

YEAR_COVERAGE_SQL = f"""{SHEET_TABLES}
SELECT workbook_id, table_name, min(year) AS min_year, max(year) AS max_year
FROM catalog LEFT JOIN long_rows USING (workbook_id, table_name) WHERE is_annual GROUP BY ALL
"""

YEAR_HEADER_CHECK_SQL = f"{SHEET_TABLES} SELECT * FROM header_faults"

NUMERIC_CELLS_CHECK_SQL = f"{SHEET_TABLES} SELECT * FROM text_cells"

REQUIRED_TABLES_CHECK_SQL = f"{SHEET_TABLES} SELECT * FROM absent_tables"

MISSING_YEARS_CHECK_SQL = f"""{SHEET_TABLES}
SELECT workbook_id, table_name, string_agg(year, ', ' ORDER BY year) AS missing_years,
       table_name || ': [' || missing_years || ']' AS message
FROM absent_years GROUP BY 1, 2
"""

REQUIRED_COLUMNS_CHECK_SQL = f"{SHEET_TABLES} SELECT * FROM absent_columns"

WORKBOOK_VALIDATION_SQL = f"{SHEET_TABLES} SELECT * FROM statuses"

WORKBOOK_ADOPTION_PATHS_SQL = f"""{SHEET_TABLES},
households AS (
  SELECT workbook_id, year, sum(value) AS now,
         lag(now) OVER (PARTITION BY workbook_id ORDER BY year) AS earlier
  FROM model_rows WHERE table_name = 'Stock' AND labels[1] = {HOUSEHOLDS} GROUP BY 1, 2),
lifetimes AS (
  SELECT workbook_id, {_cell_by_header_sql("Demand Technology")} AS technology,
         {parse_number_sql(_cell_by_header_sql("Lifetime"))} AS stated
  FROM data_rows WHERE sheet_name = 'Stock_Turnover' AND stated > 0),
paths AS (
  SELECT t.workbook_id, t.technology, service_demand, fuel_type,
         coalesce(max(stated), 15) AS lifetime, 2025 AS year, 0e0 AS new_customer_share,
         0e0 AS turnover_share, 0e0 AS annual_increase,
         least(greatest(max(starting_saturation) * max(value), 0), 1) AS saturation,
         'start' AS limited_by
  FROM technologies t JOIN statuses USING (workbook_id)
  LEFT JOIN model_rows m ON m.workbook_id = t.workbook_id AND m.year = 2025
    AND table_name = 'Baseline_Demand_Fuel_Mix'
    AND labels IS NOT DISTINCT FROM [service_demand, fuel_type]
  LEFT JOIN lifetimes l ON l.workbook_id = t.workbook_id AND l.technology = t.technology
  WHERE status = 'ok' AND t.technology IS NOT NULL GROUP BY 1, 2, 3, 4
  UNION ALL
  SELECT workbook_id, technology, service_demand, fuel_type, lifetime, year + 1, newcomers,
         choosers, least(allowed, 1 - saturation), least(saturation + allowed, 1),
         CASE WHEN allowed > 1 - saturation THEN 'full_market' WHEN pull > 0.04 THEN 'greatest_rate'
              WHEN pull < 0.002 THEN 'least_rate' ELSE 'turnover' END
  FROM (SELECT p.*, if(earlier > 0 AND now > earlier, 1 - earlier / now, 0) AS newcomers,
               newcomers + (1 - newcomers) / greatest(lifetime, 1) AS choosers,
               choosers * (0.5 - saturation) AS pull,
               least(greatest(pull, 0.002), 0.04) AS allowed
        FROM paths p LEFT JOIN households h
          ON h.workbook_id = p.workbook_id AND h.year = p.year + 1
        WHERE p.year < 2030))
SELECT * FROM paths
"""
