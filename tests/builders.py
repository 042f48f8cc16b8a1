"""Builders and writers for small synthetic inputs, including a workbook with hand-computed results."""

from __future__ import annotations

import io
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hearthcast.sources.tables import SHEET_YEARS, get_declared_schema

Workbook = dict[str, list[list]]

HOUSEHOLDS = "Residential Households"
HEAT_PUMP = "Heat Pump Water Heater (50 gal)"
YEARS = list(range(2025, 2031))
START = datetime(2025, 1, 1, tzinfo=UTC)

# Expected yearly results for `workbook()`. In 2025: 6,400 MMBtu x 3.5 + 10,000 MMBtu x 5.
EMISSIONS = [72400, 72852.5, 73305, 73757.5, 74210, 74662.5]
SCENARIO_MMBTU = [80, 120.75, 162, 203.75, 246, 288.75]


def workbook() -> Workbook:
    """Build a valid workbook with two climate zones and one service that contributes to the results."""
    water, n_years = "Water Heating", len(YEARS)
    return {
        "Input_Params": [
            ["SheetName", "YrStartCol", "ValueName"],
            ["Stock", 3, "stock_count_or_floor_area"],
            ["Demand_Scaling", 5, "service_demand_scaler"],
            ["Baseline_Demand_Fuel_Mix", 3, "share_of_service_demand"],
            ["Baseline_Efficiency", 3, "baseline_efficiency_value"],
            ["Demand_Tech_Efficiency", 2, "efficiency_metric_value"],
            ["Demand_Tech_Unit_Cost", 4, "unit_cost_real_2024USD"],
            ["Demand_Tech_Characteristics"],
            ["Stock_Turnover"],
        ],
        "Stock": [
            ["Stock", "Climate Zone", 2024, *YEARS],
            [HOUSEHOLDS, "CZ1", 990, 1000, 1010, 1020, 1030, 1040, 1050],
            [HOUSEHOLDS, "CZ2", 500, *[500] * n_years],
            ["Commercial Floor Area", "CZ1", 9000, *[9000] * n_years],
        ],
        "Demand_Scaling": [
            ["Demand", "Service Demand", "Climate Zone", "Stock", *YEARS],
            ["Residential Water Heating", water, "CZ1", HOUSEHOLDS, *[10] * n_years],
            ["Residential Water Heating", water, "CZ2", HOUSEHOLDS, *[12] * n_years],
            ["Residential Lighting", "Lighting", "CZ1", HOUSEHOLDS, *[2] * n_years],
            [
                "Commercial Water Heating",
                water,
                "CZ1",
                "Commercial Floor Area",
                *[0.5] * n_years,
            ],
        ],
        "Baseline_Demand_Fuel_Mix": [
            ["Service Demand", "Fuel Type", *YEARS],
            [water, "Electricity", *[0.4] * n_years],
            [water, "Natural Gas", *[0.5] * n_years],
            [water, "Propane", *[0.1] * n_years],
            ["Lighting", "Electricity", *[1] * n_years],
        ],
        "Baseline_Efficiency": [
            ["Service Demand", "Fuel Type", *YEARS],
            [water, "Electricity", *[1] * n_years],
            [water, "Natural Gas", *[0.8] * n_years],
            [water, "Propane", *[0.5] * n_years],
            ["Lighting", "Electricity", *[1] * n_years],
        ],
        "Demand_Tech_Efficiency": [
            ["Demand Technology", *YEARS],
            [HEAT_PUMP, *[4] * n_years],
            ["Gas Tank", *[0.8] * n_years],
        ],
        "Demand_Tech_Unit_Cost": [
            ["Demand Technology", "Sector", "Unit", *YEARS],
            [HEAT_PUMP, "Residential", "each", 2000, 1950, 1900, 1850, 1800, None],
        ],
        "Demand_Tech_Characteristics": [
            [
                "Demand Technology",
                "Sector",
                "Service Demand",
                "Fuel Type",
                "Starting Saturation_percent",
            ],
            [HEAT_PUMP, "Residential", water, "Electricity", 0.05],
            ["Gas Tank", "Residential", water, "Natural Gas", 1],
            ["Solar Thermal", "Residential", water, "Solar", 0.1],
        ],
        "Stock_Turnover": [["Demand Technology", "Lifetime"], ["Gas Tank", 12]],
    }


def scaled_workbook(factor: float) -> Workbook:
    """Return `workbook()` with all stock values, and therefore all results, scaled by `factor`."""
    book = workbook()
    for row in book["Stock"][1:]:
        row[2:] = [value * factor for value in row[2:]]
    return book


def sheet_rows(books: dict[int, Workbook]) -> list[tuple]:
    """Flatten workbooks into rows of the `sheet_rows` table."""
    return [
        (
            workbook_id,
            sheet_name,
            row_no,
            [None if cell is None else str(cell) for cell in row],
        )
        for workbook_id, book in books.items()
        for sheet_name, rows in book.items()
        for row_no, row in enumerate(rows, start=1)
    ]


def build_xlsx_from_xml(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX file from each sheet's row XML and the shared strings XML."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def render_rels(targets: list[tuple[str, str]]) -> str:
        body = "".join(
            f'<Relationship Id="r{i}" Type="{rel_ns}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{body}</Relationships>"

    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    targets = [("worksheet", f"tabs/{i}.xml") for i in range(len(sheets))]
    parts = {
        "_rels/.rels": render_rels([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook {xmlns} xmlns:r="{rel_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_rels(
            [*targets, ("sharedStrings", "/xl/strings.xml")]
        ),
        "xl/strings.xml": f"<sst {xmlns}>{shared_strings}</sst>",
    }
    for i, rows in enumerate(sheets.values()):
        parts[f"xl/tabs/{i}.xml"] = (
            f"<worksheet {xmlns}><sheetData>{rows}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_xlsx(book: Workbook) -> bytes:
    """Serialize a workbook to XLSX using inline strings."""

    def render_cell(value: object) -> str:
        if value is None:
            return "<c/>"
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return f"<c><v>{value}</v></c>"

    return build_xlsx_from_xml(
        {
            name: "".join(
                f"<row>{''.join(map(render_cell, row))}</row>" for row in rows
            )
            for name, rows in book.items()
        }
    )


def hour(number: float) -> datetime:
    return START + timedelta(hours=number)


def upload(
    file_id: int, path: str, saved: float, received: float, content: bytes
) -> tuple:
    """Build a `workbook_files` row. Times are given in hours since `START`."""
    return file_id, path, hour(saved), hour(received), content


def revision(
    number: int,
    zone: str | None,
    year: int | None,
    value: float | None,
    edited: float,
    received: float | None = None,
    *,
    delete: bool = False,
) -> tuple:
    """Build a `stock_revisions` row for study 1's households. Times are given in hours since `START`."""
    received_at = hour(edited if received is None else received)
    return (
        number,
        1,
        HOUSEHOLDS,
        zone,
        year,
        value,
        delete,
        hour(edited),
        received_at,
        None,
    )


def constant_row(study_id: int, *labels_and_value: object) -> tuple:
    """Build a row of an annual typed sheet with the same value in every year."""
    *labels, value = labels_and_value
    return study_id, *labels, *[value] * len(SHEET_YEARS)


def yearly_row(study_id: int, *labels: object, **values: float) -> tuple:
    """Build a row of an annual typed sheet with nulls for all unspecified years."""
    return study_id, *labels, *(values.get(f"y{year}") for year in SHEET_YEARS)


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(get_declared_schema(name))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), get_declared_schema(name))


def tables(spark: SparkSession, **rows: list[tuple]) -> dict[str, DataFrame]:
    return {name: table(spark, name, table_rows) for name, table_rows in rows.items()}


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), path)


def study(number: int = 1, households: float = 100) -> dict[str, list[tuple]]:
    """Build the typed sheets for a valid study with annual emissions of 48.75 per household."""
    service = "Space Heating"
    return {
        "stock": [constant_row(number, HOUSEHOLDS, "north", households)],
        "demand_scaling": [
            constant_row(
                number, "Residential Heating", service, "north", HOUSEHOLDS, 10
            )
        ],
        "fuel_mix": [
            constant_row(number, service, "Electricity", 0.5),
            constant_row(number, service, "Natural Gas", 0.5),
        ],
        "baseline_efficiency": [
            constant_row(number, service, "Electricity", 1),
            constant_row(number, service, "Natural Gas", 0.8),
        ],
        "tech_characteristics": [
            (number, "pump", "Residential", service, "Electricity", 0.2)
        ],
        "tech_efficiency": [constant_row(number, "pump", 4)],
        "tech_unit_cost": [constant_row(number, "pump", "Residential", "each", 3000)],
    }


def combine_studies(*studies: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    return {
        name: [row for sheets in studies for row in sheets[name]] for name in studies[0]
    }
