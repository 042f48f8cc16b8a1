"""Test that each error in an otherwise valid workbook fails the expected validation check."""

import pytest

from hearthcast.errors import InputError
from hearthcast.operators.catalog import load_catalog, unpivot_annual_rows
from hearthcast.operators.uptake import Uptake
from hearthcast.plans import exported_sheets
from hearthcast.queries.sheets import table_summary
from hearthcast.sources.store import TableStore
from tests import builders
from tests.builders import HEAT_PUMP, HOUSEHOLDS, workbook
from tests.comparison import assert_rows

MIX = "Baseline_Demand_Fuel_Mix"
TECH = "Demand_Tech_Characteristics"


def workbook_with_cell(sheet, row, column, value):
    book = workbook()
    book[sheet][row][column] = value
    return book


def workbook_with_row(sheet, row):
    book = workbook()
    book[sheet].append(row)
    return book


def workbook_without_sheet(sheet):
    return {name: rows for name, rows in workbook().items() if name != sheet}


def workbook_with_renamed_sheet(sheet, new_name):
    book = workbook_without_sheet(sheet) | {new_name: workbook()[sheet]}
    book["Input_Params"] = [
        [new_name if c == sheet else c for c in r] for r in book["Input_Params"]
    ]
    return book


# Case name -> (workbook, expected status, expected message substring).
CASES = {
    "valid": (workbook(), "ok", None),
    "spaces in a sheet name": (
        workbook_with_renamed_sheet("Demand_Scaling", "Demand  Scaling"),
        "ok",
        None,
    ),
    "first allowed year": (workbook_with_cell("Stock", 0, 2, 1900), "ok", None),
    "last allowed year": (workbook_with_cell("Stock", 0, 2, "2100.7"), "ok", None),
    "share within tolerance": (workbook_with_cell(MIX, 3, 2, 0.1000005), "ok", None),
    "unplanned repeat": (
        workbook_with_row("Demand_Tech_Efficiency", ["Gas Tank"]),
        "ok",
        None,
    ),
    "no manifest": (workbook_without_sheet("Input_Params"), "manifest", "Input_Params"),
    "manifest header": (
        workbook_with_cell("Input_Params", 0, 1, "Start"),
        "manifest",
        "YrStartCol",
    ),
    "listed sheet absent": (
        workbook_without_sheet("Stock"),
        "year_header",
        "does not exist",
    ),
    "start column": (
        workbook_with_cell("Input_Params", 1, 1, 10),
        "year_header",
        "YrStartCol",
    ),
    "year with a suffix": (
        workbook_with_cell("Stock", 0, 3, "2025F"),
        "year_header",
        "'2025F' in column 4",
    ),
    "year too early": (
        workbook_with_cell("Stock", 0, 2, 1899),
        "year_header",
        "within 1900-2100",
    ),
    "year too late": (workbook_with_cell("Stock", 0, 2, 2101), "year_header", "'2101'"),
    "text among values": (
        workbook_with_cell("Stock", 1, 2, "1,250"),
        "numeric_cells",
        "row 2, column 3",
    ),
    "static sheet absent": (
        workbook_without_sheet("Stock_Turnover"),
        "required_tables",
        "Stock_Turnover",
    ),
    "horizon year absent": (
        workbook_with_cell("Stock", 0, 5, 2040),
        "missing_years",
        "[2027]",
    ),
    "renamed label": (
        workbook_with_cell("Stock", 0, 1, "Zone"),
        "required_columns",
        "'Climate Zone'",
    ),
    "value name": (
        workbook_with_cell("Input_Params", 1, 2, "n"),
        "required_columns",
        "stock_count",
    ),
    "technology header": (
        workbook_with_cell(TECH, 0, 1, "sector"),
        "required_columns",
        "'Sector'",
    ),
    "share off by a hair": (
        workbook_with_cell(MIX, 3, 2, 0.100002),
        "share_sum",
        "Water Heating",
    ),
    "blank share": (
        workbook_with_cell(MIX, 4, 3, None),
        "share_sum",
        "Lighting total 0.0 in 2026",
    ),
    "repeated row": (
        workbook_with_row("Stock", [HOUSEHOLDS, " CZ2"]),
        "duplicate_key",
        "CZ2",
    ),
    "repeated year": (
        workbook_with_cell("Stock", 0, 2, 2026),
        "duplicate_key",
        "values in 2026",
    ),
    "planned repeat": (
        workbook_with_row("Demand_Tech_Efficiency", [HEAT_PUMP]),
        "cardinality",
        HEAT_PUMP,
    ),
}


def make_sheet_rows_df(spark, *books):
    return builders.table(
        spark, "sheet_rows", builders.sheet_rows(dict(enumerate(books)))
    )


@pytest.fixture(scope="module")
def gated(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("gate")))
    sheet_rows_df = make_sheet_rows_df(spark, *(book for book, _, _ in CASES.values()))
    statuses = dict(
        exported_sheets.run_workbook_validation(sheet_rows_df, store).collect()
    )
    return statuses, store.read("workbook_findings").collect()


@pytest.mark.parametrize("case", CASES)
def test_validation_status_and_message(gated, case):
    (statuses, findings), workbook_id = gated, list(CASES).index(case)
    _, status, substring = CASES[case]
    case_findings = [
        finding for finding in findings if finding.workbook_id == workbook_id
    ]
    assert statuses[workbook_id] == status
    assert bool(case_findings) == (status != "ok")
    assert all(
        finding.check == status and substring in finding.message
        for finding in case_findings
    )


def test_strict_mode_raises_only_on_findings(spark, store):
    exported_sheets.run_workbook_validation(
        make_sheet_rows_df(spark, workbook()), store, strict=True
    )
    with pytest.raises(
        InputError, match="workbook_id 1, required_tables: Stock_Turnover"
    ):
        sheet_rows_df = make_sheet_rows_df(
            spark, workbook(), workbook_without_sheet("Stock_Turnover")
        )
        exported_sheets.run_workbook_validation(sheet_rows_df, store, strict=True)


def test_reports_technology_sheets_with_missing_columns(spark, store):
    sheet_rows_df = make_sheet_rows_df(
        spark, workbook(), workbook_with_cell(TECH, 0, 1, "sector")
    )
    assert_rows(
        exported_sheets.load_technologies(sheet_rows_df, store).select("workbook_id"),
        [(0,)] * 3,
    )
    assert_rows(store.read("incomplete_sheets"), [(1, ["Sector"])])


def test_long_sheet_rows_are_loaded_exactly_once(spark):
    row_numbers = [4999, 5000, 5001, 20_480_000, 20_485_000, 2**31 - 1]
    manifest = builders.sheet_rows(
        {1: {"Input_Params": workbook()["Input_Params"][:2]}}
    )
    stock = [(1, "Stock", row_no, ["a", "b", "2025"]) for row_no in [7, *row_numbers]]
    unpivoted_df = unpivot_annual_rows(
        load_catalog(builders.table(spark, "sheet_rows", manifest + stock)).rows
    )
    assert sorted(row.row_no for row in unpivoted_df.collect()) == row_numbers


def test_table_summary_is_sorted(spark, sample_folder):
    rows = table_summary(spark, sample_folder).collect()
    keys = [(row.workbook_id, row.table_name.encode()) for row in rows]
    assert keys == sorted(keys)


def test_uptake_follows_turnover_within_bounds(spark, store):
    book = workbook_with_row("Stock_Turnover", [HEAT_PUMP, 10])
    book["Stock_Turnover"].append(["Solar Thermal", 2])
    book[TECH].append(["Lamp", "Residential", "Lighting", "Electricity", 0.999])
    uptake = Uptake(greatest_rate=0.1)
    paths_df = exported_sheets.forecast_uptake(
        make_sheet_rows_df(spark, book), store, uptake=uptake
    )

    new_household_share = 10 / 1510
    turnover_share = new_household_share + (1 - new_household_share) / 10
    second_year_df = paths_df.filter("year = 2026")
    assert_rows(
        second_year_df.select(
            "technology", "lifetime", "annual_increase", "limited_by"
        ),
        [
            (HEAT_PUMP, 10.0, turnover_share * (0.5 - 0.02), "turnover"),
            ("Solar Thermal", 2.0, 0.1, "greatest_rate"),
            ("Gas Tank", 12.0, 0.002, "least_rate"),
            ("Lamp", 15.0, 0.001, "full_market"),
        ],
    )
