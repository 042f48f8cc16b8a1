"""Key columns for joins and aggregations. Labels are scoped to their study."""

ZONE_KEY = ["study_id", "climate_zone"]
SERVICE_KEY = ["study_id", "service_demand"]
SERVICE_FUEL_KEY = [*SERVICE_KEY, "fuel_type"]

TECHNOLOGY_KEY = ["study_id", "technology"]
MEASURE_KEY = [*TECHNOLOGY_KEY, "service_demand", "fuel_type"]
SCENARIO_KEY = ["study_id", "scenario_id"]

STOCK_SERIES_KEY = ["study_id", "stock_name", "climate_zone"]
CELL_KEY = [*STOCK_SERIES_KEY, "year"]
