"""Test the jobs that take XLSX files as input."""

import os
from pathlib import Path

import pytest

from hearthcast import Assumptions
from hearthcast.errors import InputError
from hearthcast.plans import workbook_catalog
from hearthcast.plans.screening import find_new_files
from hearthcast.plans.workbook_run import run_workbooks
from hearthcast.queries import uploads
from hearthcast.sources.scratch import ScratchSpace
from hearthcast.sources.store import TableStore
from hearthcast.sources.workbooks import (
    DecodedFiles,
    decode_workbooks,
    read_uploads,
    read_workbook_folder,
)
from tests import builders
from tests.brute_force import Uploads
from tests.builders import (
    EMISSIONS,
    HOUSEHOLDS,
    SCENARIO_MMBTU,
    YEARS,
    upload,
    workbook,
    build_xlsx,
)
from tests.comparison import assert_rows

FILE_ID_PATTERN = r"(\d+)\.xlsx$"


@pytest.fixture(scope="module")
def expected(hostile_folder):
    return Uploads(hostile_folder)


@pytest.fixture
def inbox(tmp_path):
    """Create a folder of four workbooks: valid, shares not summing to 1, empty and truncated."""
    folder = tmp_path / "in box+1"
    (folder / "Évr 100%").mkdir(parents=True)
    invalid_book = workbook()
    invalid_book["Baseline_Demand_Fuel_Mix"][3][4] = 0.2
    (folder / "Évr 100%" / "1.xlsx").write_bytes(build_xlsx(workbook()))
    (folder / "2.xlsx").write_bytes(build_xlsx(invalid_book))
    (folder / "3.xlsx").write_bytes(b"")
    (folder / "4.xlsx").write_bytes(build_xlsx(workbook())[:500])
    (folder / "notes.txt").write_text("no workbook")
    return folder


def expected_results(file_id, factor=1):
    yearly = zip(YEARS, EMISSIONS, SCENARIO_MMBTU)
    return [(file_id, "ok", year, factor * e, factor * s) for year, e, s in yearly]


def test_folder_runs_end_to_end_and_restart_processes_only_new_files(
    spark, inbox, store, stop_at_version
):
    def run_job(**assumptions):
        files_df = read_workbook_folder(spark, str(inbox), FILE_ID_PATTERN)
        return run_workbooks(
            files_df, TableStore(spark, store.root), Assumptions(**assumptions)
        )

    rejected = [(2, "share_sum"), (3, "unreadable"), (4, "unreadable")]
    first_run_rows = expected_results(1) + [
        (*file, None, None, None) for file in rejected
    ]
    assert_rows(run_job(), first_run_rows)

    (inbox / "5.xlsx").write_bytes(build_xlsx(builders.scaled_workbook(2)))
    with pytest.raises(stop_at_version(2)):
        run_job()
    assert_rows(TableStore(spark, store.root).read("results"), first_run_rows)
    assert_rows(run_job(), first_run_rows + expected_results(5, factor=2))
    assert_rows(run_job(), first_run_rows + expected_results(5, factor=2))
    with pytest.raises(InputError, match="other values of last_year"):
        run_job(last_year=2029)

    read_table = TableStore(spark, store.root).read
    assert (
        read_table("files")
        .filter("file_id = 1")
        .first()
        .file_path.endswith("box+1/Évr 100%/1.xlsx")
    )
    messages = dict(read_table("quarantine").select("file_id", "message").collect())
    assert (
        messages[2]
        == "Baseline_Demand_Fuel_Mix: Fuel shares of Water Heating total 1.1 in 2027"
    )
    assert "no XLSX workbook" in messages[3]
    stock_filter = "file_id = 1 and table_name = 'Stock'"
    assert_rows(read_table("table_summary").filter(stock_filter), [(1, "Stock", 21, 4)])
    assert_rows(
        read_table("year_coverage").filter(stock_filter), [(1, "Stock", 2024, 2030)]
    )
    expected_counts = {
        "baseline_consumption": 72,
        "scenario_consumption": 24,
        "yearly_emissions": 12,
    }
    assert {
        name: read_table(name).count() for name in expected_counts
    } == expected_counts


def test_assumptions_propagate_to_validation_and_model(spark, store):
    ambiguous_book = workbook()
    ambiguous_book["Demand_Tech_Efficiency"].append(["Gas Tank"])
    rows = [
        upload(1, "a", 0, 0, build_xlsx(workbook())),
        upload(2, "b", 0, 0, build_xlsx(ambiguous_book)),
    ]
    assumptions = Assumptions(
        first_year=2026,
        last_year=2027,
        base_year=2026,
        stock_name="Commercial Floor Area",
        emission_factors={"Propane": 2},
        adoption_rates={"Gas Tank": 0.3},
    )
    assert_rows(
        run_workbooks(
            builders.table(spark, "workbook_files", rows), store, assumptions
        ),
        [
            (1, "ok", 2026, 4500 * 0.1 / 0.5 * 2, 4500 * 0.5 / 0.8),
            (1, "ok", 2027, 4500 * 0.1 / 0.5 * 2, 4500 * 0.8 / 0.8),
            (2, "cardinality", None, None, None),
        ],
    )


def test_results_match_brute_force(spark, hostile_folder, expected, store):
    assert_rows(
        run_workbooks(read_uploads(spark, hostile_folder), store), expected.results()
    )


def test_ingest_matches_brute_force_and_is_idempotent(
    spark, hostile_folder, expected, store
):
    files_df = read_uploads(spark, hostile_folder)
    workbook_catalog.ingest_workbooks(files_df.filter("file_id < 70"), store)
    assert_rows(
        workbook_catalog.ingest_workbooks(files_df, store), expected.stored_summary()
    )

    columns = ["file_id", "row_no", "service_demand", "fuel_type", "year", "share"]
    assert store.read("fuel_mix").columns == columns
    rejected = [
        (file_id, status)
        for file_id, status, *_ in expected.results()
        if status != "ok"
    ]
    assert_rows(
        store.read("quarantine").select("file_id", "check").distinct(), rejected
    )


def test_current_catalog_matches_brute_force(spark, folder):
    assert_rows(
        uploads.workbook_catalog_upsert(spark, folder), Uploads(folder).current_stock()
    )


def test_version_diff_matches_brute_force(spark, folder):
    assert_rows(
        uploads.workbook_version_diff(spark, folder), Uploads(folder).differences()
    )


def test_model_runs_on_stored_catalog(spark, hostile_folder, expected):
    paths = {file_id: path for path, file_id, *_ in expected.current_stock()}
    yearly = [
        (paths.get(file_id), file_id, year, e)
        for file_id, _, year, e, _ in expected.results()
    ]
    nonzero_df = uploads.current_workbook_emissions(spark, hostile_folder).filter(
        "emissions != 0"
    )
    assert_rows(
        nonzero_df, [row for row in yearly if row[0] is not None and row[3] != 0]
    )


def test_file_id_changes_with_modification_time(spark, inbox):
    def list_files():
        return set(
            read_workbook_folder(spark, str(inbox))
            .select("file_id", "file_path")
            .collect()
        )

    before = list_files()
    os.utime(inbox / "2.xlsx", (1, 1))
    assert len(before) == 4
    assert [Path(file.file_path).name for file in list_files() - before] == ["2.xlsx"]


def test_reads_file_exceeding_spark_row_size_limit(spark, tmp_path):
    # ZIP allows an arbitrary prefix, so pad by 3 GiB. The file is sparse to avoid using disk space.
    with (tmp_path / "_huge.xlsx").open("wb") as file:
        file.seek(3 << 30)
        file.write(build_xlsx({"A": [["x"]]}))
    decoded = DecodedFiles(decode_workbooks(read_workbook_folder(spark, str(tmp_path))))
    assert_rows(decoded.sheet_rows.drop("workbook_id"), [("A", 1, ["x"])])


def test_restart_skips_processed_files_and_storage_failures_propagate(
    spark, inbox, store
):
    files_df = read_workbook_folder(spark, str(inbox), FILE_ID_PATTERN)
    with store.commit() as commit:
        commit.replace("files", files_df.filter("file_id = 2").select("file_id"))
    (inbox / "2.xlsx").rename(inbox / "2.old")
    (inbox / "2.xlsx").mkdir()
    with ScratchSpace(spark) as scratch:
        decoded = DecodedFiles(
            decode_workbooks(find_new_files(files_df, store, scratch))
        )
        assert_rows(decoded.files.select("file_id"), [(1,), (3,), (4,)])
    with pytest.raises(Exception, match="StorageFailure"):
        decode_workbooks(files_df).collect()


def test_rejects_missing_folder(spark, tmp_path):
    with pytest.raises(InputError, match="no folder"):
        read_workbook_folder(spark, str(tmp_path / "absent"))


def test_rejects_duplicate_file_ids(spark, inbox):
    (inbox / "copy of 2.xlsx").write_bytes(b"")
    with pytest.raises(InputError, match="2 files .* have the id 2"):
        read_workbook_folder(spark, str(inbox), FILE_ID_PATTERN)


def test_only_newer_valid_version_replaces_all_tables(spark, store, stop_at_version):
    older = workbook()
    newer = builders.scaled_workbook(2)
    older["Prices"] = [["Fuel", 2025], ["Wood", 1]]
    older["Input_Params"].append(["Prices", 2, "price"])
    del newer["Stock"][2:]
    rows = [
        upload(1, "plan", saved=1, received=1, content=build_xlsx(older)),
        upload(2, "plan", saved=5, received=2, content=build_xlsx(newer)),
        upload(3, "plan", saved=3, received=3, content=build_xlsx(older)),
        upload(4, "plan", saved=9, received=3, content=b"broken"),
    ]
    files_df = builders.table(spark, "workbook_files", rows)
    with pytest.raises(stop_at_version(2)):
        workbook_catalog.update_catalog(files_df, store, n_batches=4)
    assert store.read("other_sheets").count() == 1

    workbook_catalog.update_catalog(files_df, store, n_batches=3)
    expected_states = [
        (1, "superseded"),
        (2, "current"),
        (3, "superseded"),
        (4, "rejected"),
    ]
    assert_rows(store.read("files").select("file_id", "state"), expected_states)
    stock_df = store.read("stock").filter("year = 2025")
    assert_rows(stock_df, [(2, 2, HOUSEHOLDS, "CZ1", 2025, 2000.0, "plan")])
    assert store.read("other_sheets").count() == 0

    version = store.version
    workbook_catalog.update_catalog(files_df, store)
    assert store.version == version


def test_scan_returns_cells_with_headers_and_lists_unreadable_files(spark, store):
    book = {"Odd & Co": [[], [" name ", None, 2025], [" "], ["\tx ", "1e2", "12%", 7]]}
    rows = [upload(1, "a", 0, 0, build_xlsx(book)), upload(2, "b", 0, 0, b"")]
    cells_df = workbook_catalog.scan_workbooks(
        builders.table(spark, "workbook_files", rows), store
    )
    assert_rows(
        cells_df,
        [
            (1, "Odd & Co", 4, 1, "name", "x", None),
            (1, "Odd & Co", 4, 2, None, "1e2", 100.0),
            (1, "Odd & Co", 4, 3, "2025", "12%", None),
            (1, "Odd & Co", 4, 4, None, "7", 7.0),
        ],
    )
    assert_rows(store.read("unreadable").select("file_id", "file_path"), [(2, "b")])
