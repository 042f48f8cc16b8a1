"""Tests for reading and writing annual sheets as CSV files."""

from math import inf, nan

import pytest

from hearthcast.errors import InputError
from hearthcast.plans.publishing import export_consumption, load_csv_sheet
from hearthcast.sources.csv_sheets import write_csv_sheet
from hearthcast.sources.sheet_specs import TECH_EFFICIENCY
from hearthcast.sources.tables import SHEET_YEARS
from tests import builders
from tests.comparison import assert_rows

CSV_HEADER = "study_id,Demand Technology"


@pytest.fixture
def load(tmp_path, store):
    def write_and_load(*contents):
        csv_dir = tmp_path / "csv"
        csv_dir.mkdir()
        for i, content in enumerate(contents):
            (csv_dir / f"part [{i}] é.csv").write_bytes(content.encode())
        return load_csv_sheet(str(csv_dir), store, TECH_EFFICIENCY)

    return write_and_load


def test_round_trip_preserves_labels_and_numbers(spark, tmp_path, store):
    labels = [
        None,
        "",
        " a ",
        "a,b",
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "\r",
        "é😀",
        "\\",
        "#",
        "null",
    ]
    values = [None, 0.0, inf, -inf, nan, 0.1 + 0.2, 1e-300]
    rows = [
        builders.constant_row(1, label, value) for label in labels for value in values
    ]
    write_csv_sheet(
        builders.table(spark, "tech_efficiency", rows), str(tmp_path / "csv")
    )
    assert_rows(
        load_csv_sheet(str(tmp_path / "csv"), store, TECH_EFFICIENCY),
        [
            (1, label, year, value)
            for label in labels
            for value in values
            for year in SHEET_YEARS
        ],
    )


def test_loads_files_with_different_year_columns(load):
    df = load(
        f'﻿{CSV_HEADER},2025,2026\r\n1,a,2,""\r\n', f"{CSV_HEADER},2030.0\n2,b,3\n", ""
    )
    assert_rows(df, [(1, "a", 2025, 2.0), (1, "a", 2026, None), (2, "b", 2030, 3.0)])


@pytest.mark.parametrize(
    ("header", "reason"),
    [
        (f"{CSV_HEADER},2025F", "not numbers"),
        (f"{CSV_HEADER},y2025", "not numbers"),
        (f"{CSV_HEADER},2101", "not within 1900-2100"),
        (CSV_HEADER, "cannot start at column 3"),
        ("study_id,Technology,2025", "does not begin with"),
    ],
)
def test_rejects_invalid_header_in_any_file(load, store, header, reason):
    with pytest.raises(InputError, match=rf"part \[1\] é.csv.*{reason}"):
        load(f"{CSV_HEADER},2025\n1,a,2\n", f"{header}\n2,b,3\n")
    assert store.names() == []


def test_loads_many_distinct_headers(load):
    spans = [
        range(first, first + width)
        for first in range(1900, 2000)
        for width in (1, 2, 3)
    ]
    year_headers = (",".join(map(str, span)) for span in spans)
    df = load(
        *(
            f'{CSV_HEADER},{years}\n{n},"a,""\n",{years}\n'
            for n, years in enumerate(year_headers)
        )
    )
    expected = [
        (n, 'a,"\n', year, float(year)) for n, span in enumerate(spans) for year in span
    ]
    assert_rows(df, expected)


@pytest.mark.parametrize("text", ["n/a", "3.5d", "7f", "0x1p3", "inf"])
def test_non_numeric_value_fails_without_publishing(load, store, text):
    with pytest.raises(Exception, match=f"'{text}' in year 2025 is no number"):
        load(f"{CSV_HEADER},2025\n1,a,{text}\n")
    assert store.names() == []


@pytest.mark.parametrize(
    ("row", "reason"),
    [
        *((row, "not as long") for row in ("1,a", "1,a,2,3", "1,a,2,3,4")),
        ("x,a,2", "no study_id"),
    ],
)
def test_rejects_malformed_row_even_when_another_file_has_more_columns(
    load, row, reason
):
    with pytest.raises(Exception, match=reason):
        load(f"{CSV_HEADER},2025\n{row}\n", f"{CSV_HEADER},2025,2026\n1,a,2,3\n")


def test_export_writes_sheet_headers_and_overwrites_previous_export(spark, store):
    export_consumption(builders.tables(spark, **builders.study(1)), store)
    export_consumption(builders.tables(spark, **builders.study(2)), store)
    lines = {
        row.value
        for row in spark.read.text(store.location("consumption_csv")).collect()
    }
    assert lines == {
        "study_id,Climate Zone,Service Demand,Fuel Type,2025,2026,2027,2028,2029,2030",
        "2,north,Space Heating,Electricity" + ",500.0" * 6,
        "2,north,Space Heating,Natural Gas" + ",625.0" * 6,
    }
