"""DuckDB SQL for turnover-limited adoption and its impacts."""

from hearthcast.queries.baseline_sql import EMISSIONS_INVENTORY_SQL, HOUSEHOLD_CELLS
from hearthcast.queries.checks_sql import ACCEPTED_STUDIES
from hearthcast.queries.common_sql import null_safe_join_condition
from hearthcast.queries.scenarios_sql import MEASURE_TABLE_SQL
from hearthcast.queries.sheets_sql import WORKBOOK_ADOPTION_PATHS_SQL


def _max_fraction_sql(column: str) -> str:
    return f"max(if({column} > 1, {column} / 100, {column})) FILTER ({column} BETWEEN 0 AND 100)"


STUDY_ADOPTION_PATHS_SQL = f"""
WITH RECURSIVE households AS (
  SELECT study_id, year, sum(v) FILTER (isfinite(v)) AS now,
         lag(now) OVER (PARTITION BY study_id ORDER BY year) AS earlier
  FROM {HOUSEHOLD_CELLS} GROUP BY 1, 2),
stated AS (
  SELECT study_id, technology,
         max(if(lifetime_years > 60, lifetime_years / 12, lifetime_years))
           FILTER (lifetime_years > 0 AND isfinite(lifetime_years)) AS life,
         max(available_year) FILTER (available_year BETWEEN 1900 AND 2100) AS available,
         {_max_fraction_sql("sales_share")} AS sales,
         min(if(a > b, b, a)) AS low, max(if(a > b, a, b)) AS high
  FROM (SELECT *, if(isfinite(min_increase), min_increase, NULL) AS a,
               if(isfinite(max_increase), max_increase, NULL) AS b FROM tech_turnover)
  GROUP BY 1, 2),
starts AS (
  SELECT t.study_id, technology, t.service_demand, t.fuel_type, least(1, greatest(0,
           {_max_fraction_sql("starting_saturation")} * max(y2025) FILTER (isfinite(y2025)))) AS opening
  FROM tech_characteristics t LEFT JOIN fuel_mix m ON {null_safe_join_condition("t", "m", "service_demand fuel_type")}
  WHERE technology IS NOT NULL GROUP BY 1, 2, 3, 4),
paths AS (
  SELECT study_id, technology, service_demand, fuel_type, coalesce(life, 15) AS lifetime,
         available, low, high,
         coalesce(sales / greatest(sum(sales) OVER (PARTITION BY study_id, service_demand), 1),
                  opening) AS target,
         2025 AS year, 0e0 AS new_customer_share, 0e0 AS turnover_share, 0e0 AS annual_increase,
         opening AS saturation, 'start' AS limited_by
  FROM starts LEFT JOIN stated USING (study_id, technology)
  UNION ALL
  SELECT study_id, technology, service_demand, fuel_type, lifetime, available, low, high, target,
         year + 1, newcomers, choosers, step, saturation + step,
         CASE WHEN year + 1 < available THEN 'not_available'
              WHEN allowed > 1 - saturation THEN 'full_market'
              WHEN allowed < -saturation THEN 'empty_market'
              WHEN allowed < pull THEN 'greatest_rate' WHEN allowed > pull THEN 'least_rate'
              ELSE 'turnover' END
  FROM (SELECT p.*, if(earlier > 0 AND now > earlier, 1 - earlier / now, 0) AS newcomers,
               newcomers + (1 - newcomers) / greatest(lifetime, 1) AS choosers,
               choosers * (target - saturation) AS pull,
               least(greatest(pull, low), high) AS allowed,
               if(p.year + 1 < available, 0,
                  least(greatest(allowed, -saturation), 1 - saturation)) AS step
        FROM paths p LEFT JOIN households h ON h.study_id = p.study_id AND h.year = p.year + 1
        WHERE p.year < 2030))
SELECT * EXCLUDE (available, low, high, target) FROM paths
"""

TURNOVER_LIMITED_ADOPTION_SQL = f"""
SELECT * FROM ({STUDY_ADOPTION_PATHS_SQL})
UNION ALL BY NAME SELECT * FROM ({WORKBOOK_ADOPTION_PATHS_SQL})
"""

UPTAKE_IMPACT_RUN_SQL = f"""
WITH services AS (
  SELECT study_id, service_demand, year, sum(consumption_mmbtu) AS baseline_mmbtu,
         sum(emissions) AS baseline_emissions
  FROM ({EMISSIONS_INVENTORY_SQL}) WHERE study_id IN {ACCEPTED_STUDIES} GROUP BY ALL),
shares AS (
  SELECT *, first_value(saturation) OVER path AS opening, lag(saturation) OVER path AS last_year
  FROM ({STUDY_ADOPTION_PATHS_SQL})
  WINDOW path AS (PARTITION BY study_id, technology, service_demand, fuel_type ORDER BY year)),
terms AS (
  SELECT *, saturation - opening AS gain, if(year > 2025, full_cost, NULL) AS spent,
         greatest(round(saturation - (1 - turnover_share) * last_year, 12), 0) AS bought
  FROM ({MEASURE_TABLE_SQL})
  JOIN shares USING (study_id, technology, service_demand, fuel_type, year)
  WHERE tech_emissions IS NOT NULL)
SELECT s.study_id, s.service_demand, s.year, baseline_mmbtu,
       baseline_mmbtu + coalesce(sum(gain * (input_mmbtu - baseline_mmbtu)), 0) AS uptake_mmbtu,
       baseline_emissions,
       baseline_emissions + coalesce(sum(gain * (tech_emissions - baseline_emissions)), 0)
         AS uptake_emissions,
       coalesce(sum(spent * turnover_share * opening), 0) AS baseline_cost,
       coalesce(sum(spent * bought), 0) AS uptake_cost,
       count(gain) - count(full_cost) AS n_unpriced
FROM services s LEFT JOIN terms t ON {null_safe_join_condition("s", "t", "service_demand year")}
GROUP BY s.study_id, s.service_demand, s.year, baseline_mmbtu, baseline_emissions
"""
