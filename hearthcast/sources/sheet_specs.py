"""The layout of a planning workbook: its sheet names, headers and value names."""

from __future__ import annotations

from dataclasses import dataclass

from hearthcast.sources.tables import LABELS

# Name and headers of the manifest sheet, which lists the annual sheets.
MANIFEST_SHEET = "Input_Params"
MANIFEST_HEADERS = ["SheetName", "YrStartCol", "ValueName"]

# Static sheets have no year columns and are loaded by name, regardless of the manifest.
TECH_SHEET = "Demand_Tech_Characteristics"
TURNOVER_SHEET = "Stock_Turnover"
STATIC_SHEETS = [TECH_SHEET, TURNOVER_SHEET]

# Mapping from schema column name to sheet header.
HEADERS = {
    "stock_name": "Stock",
    "climate_zone": "Climate Zone",
    "demand": "Demand",
    "service_demand": "Service Demand",
    "fuel_type": "Fuel Type",
    "technology": "Demand Technology",
    "sector": "Sector",
    "cost_unit": "Unit",
    "starting_saturation": "Starting Saturation_percent",
    "lifetime": "Lifetime",
}
STATIC_COLUMNS = {
    TECH_SHEET: [*LABELS["tech_characteristics"], "starting_saturation"],
    TURNOVER_SHEET: ["technology", "lifetime"],
}
TECH_HEADERS = {column: HEADERS[column] for column in STATIC_COLUMNS[TECH_SHEET]}


@dataclass(frozen=True)
class AnnualSheet:
    """Mapping between a workbook sheet with one column per year and its typed table."""

    name: str
    value_name: str
    table: str
    value_column: str

    @property
    def labels(self) -> list[str]:
        """The label column names in the table schema."""
        return LABELS[self.table]

    @property
    def headers(self) -> list[str]:
        """The sheet headers of the label columns."""
        return [HEADERS[label] for label in self.labels]


STOCK = AnnualSheet("Stock", "stock_count_or_floor_area", "stock", "stock_value")
SCALING = AnnualSheet(
    "Demand_Scaling", "service_demand_scaler", "demand_scaling", "scale"
)
FUEL_MIX = AnnualSheet(
    "Baseline_Demand_Fuel_Mix", "share_of_service_demand", "fuel_mix", "share"
)
EFFICIENCY = AnnualSheet(
    "Baseline_Efficiency",
    "baseline_efficiency_value",
    "baseline_efficiency",
    "base_efficiency",
)
TECH_EFFICIENCY = AnnualSheet(
    "Demand_Tech_Efficiency",
    "efficiency_metric_value",
    "tech_efficiency",
    "tech_efficiency",
)
UNIT_COST = AnnualSheet(
    "Demand_Tech_Unit_Cost", "unit_cost_real_2024USD", "tech_unit_cost", "unit_cost"
)

BASELINE_SHEETS = [STOCK, SCALING, FUEL_MIX, EFFICIENCY]
ANNUAL_SHEETS = [*BASELINE_SHEETS, TECH_EFFICIENCY, UNIT_COST]
REQUIRED_TABLES = [*(sheet.name for sheet in ANNUAL_SHEETS), *STATIC_SHEETS]

# Headers to look up in each required table.
KNOWN_HEADERS = {sheet.name: sheet.headers for sheet in ANNUAL_SHEETS} | {
    name: [HEADERS[column] for column in columns]
    for name, columns in STATIC_COLUMNS.items()
}
