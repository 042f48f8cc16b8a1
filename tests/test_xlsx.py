"""Test decoding of individual XLSX files. All inputs, including the corrupt ones, are synthetic."""

import io
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthcast.sources import xlsx
from hearthcast.sources.workbooks import DecodedFiles, decode_workbooks
from tests import builders
from tests.builders import build_xlsx_from_xml
from tests.comparison import assert_rows


def read_rows(content):
    """Yield the rows of an XLSX file, resolving shared strings from an in-memory list."""
    entries = list(xlsx.read_entries(io.BytesIO(content)))
    for row in entries:
        if row.text is None:
            strings = {
                col_index: entries[string_index].text
                for col_index, string_index in row.shared
            }
            yield row.sheet_name, row.row_no, [
                strings.get(*cell) for cell in enumerate(row.cells)
            ]


def decoded(spark, contents):
    files_df = spark.createDataFrame(
        enumerate(contents), "file_id long, file_bytes binary"
    )
    return DecodedFiles(decode_workbooks(files_df.coalesce(1)))


def test_decodes_all_cell_types(spark):
    strings = (
        "<si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    cells = [
        '<c r="A3" t="s"><v>0</v></c>',
        '<c t="s"><v>1</v></c>',
        '<c r="D3" t="inlineStr"><is><t>a_x000D_b_x005F_x0041_ &amp;</t></is></c>',
        '<c r="E3" t="b"><v>1</v></c>',
        '<c r="F3" t="e"><f>NA()</f><v>#N/A</v></c>',
        '<c r="G3"><f>1+1</f><v>2.50E0</v></c>',
        '<c r="H3" t="str"><f>"x"</f><v>x</v></c>',
        '<c r="AA3"><v>7</v></c>',
    ]
    content = build_xlsx_from_xml(
        {"Data": f'<row r="3">{"".join(cells)}</row><row/>', "Empty": ""}, strings
    )
    values = [
        "rich",
        "",
        None,
        "a\rb_x0041_ &",
        "TRUE",
        None,
        "2.50E0",
        "x",
        *[None] * 18,
        "7",
    ]
    expected = [(0, "Data", 3, values), (0, "Data", 4, []), (0, "Empty", 1, [])]
    assert_rows(decoded(spark, [content]).sheet_rows, expected)


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.none() | st.text(' a<&"é\n\t😀'), max_size=5),
        min_size=1,
        max_size=5,
    )
)
def test_round_trip_preserves_text(rows):
    for (_, _, cells), row in zip(
        read_rows(builders.build_xlsx({"Sheet": rows})), rows, strict=True
    ):
        assert cells + [None] * (len(row) - len(cells)) == row
        assert not cells or cells[-1] is not None


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_shared_strings_resolve_per_file_in_any_order(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    order = [index * 7919 % 5000 for index in range(5000)]
    rows = "".join(
        f'<row><c t="s"><v>{n}</v></c><c/><c t="s"><v>0</v></c></row>' for n in order
    )
    string_tables = [
        "".join(f"<si><t>é{file_id} {n}</t></si>" for n in range(5000))
        for file_id in (0, 1)
    ]
    assert_rows(
        decoded(
            spark,
            [build_xlsx_from_xml({"A": rows}, strings) for strings in string_tables],
        ).sheet_rows,
        [
            (file_id, "A", row_no, [f"é{file_id} {index}", None, f"é{file_id} 0"])
            for file_id in (0, 1)
            for row_no, index in enumerate(order, start=1)
        ],
    )


def test_memory_does_not_grow_with_strings_or_rows():
    def measure_peak_memory(size):
        strings = "".join(f"<si><t>text {index}</t></si>" for index in range(size))
        file = io.BytesIO(
            build_xlsx_from_xml(
                {"A": '<row><c t="s"><v>7</v></c></row>' * size}, strings
            )
        )
        tracemalloc.start()
        try:
            assert sum(1 for _ in xlsx.read_entries(file)) == 2 * size
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(60_000) < 1.2 * measure_peak_memory(10_000)


def test_batch_size_is_bounded_for_wide_rows_and_long_strings():
    wide_row = '<row><c r="XFD1"><v>1</v></c></row>'
    long_text = f"<t>{'x' * 131_072}</t>"
    long_text_row = f'<row><c t="inlineStr"><is>{long_text}</is></c></row>'
    content = build_xlsx_from_xml(
        {"A": wide_row * 100, "B": long_text_row * 100}, f"<si>{long_text}</si>" * 40
    )
    batches = xlsx.batch_entries(xlsx.read_entries(io.BytesIO(content)), 1 << 20)
    assert [len(batch) for batch in batches] == [8] * 30


def test_trailing_styled_empty_cells_are_dropped(spark):
    styled_rows = '<row><c><v>1</v></c><c r="XFD1" s="3"/></row>' * 10_000
    contents = [
        build_xlsx_from_xml({"A": styled_rows}),
        build_xlsx_from_xml({"A": "<row><c><v>2</v></c></row>"}),
    ]
    sheet_rows_df = decoded(spark, contents).sheet_rows
    assert_rows(
        sheet_rows_df.groupBy("workbook_id", "cells").count(),
        [(0, ["1"], 10_000), (1, ["2"], 1)],
    )


@pytest.mark.parametrize("batch_bytes", [1, 1 << 20], ids=["many batches", "one batch"])
def test_error_in_later_sheet_rejects_whole_file_without_affecting_others(
    spark, monkeypatch, batch_bytes
):
    monkeypatch.setattr("hearthcast.sources.workbooks.BATCH_BYTES", batch_bytes)
    valid_sheet = '<row><c t="s"><v>0</v></c></row>' * 30
    strings = "<si><t>1</t></si>"
    malformed_sheets = [
        "<row><c>",
        '<row><c t="s"><v>1</v></c></row>',
        '<row><c t="s"><v>-1</v></c></row>',
        '<row><c r="ZZZZZZ1"/></row>',
        '<row r="99999999999"/>',
    ]
    books = [
        {"A": valid_sheet},
        *({"A": valid_sheet, "B": sheet} for sheet in malformed_sheets),
    ]
    result = decoded(spark, [build_xlsx_from_xml(book, strings) for book in books])
    assert_rows(result.sheet_rows, [(0, "A", row_no, ["1"]) for row_no in range(1, 31)])
    assert {row.file_id for row in result.files.collect() if row.error} == {
        1,
        2,
        3,
        4,
        5,
    }
