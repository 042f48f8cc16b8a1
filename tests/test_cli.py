"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from hearthcast.cli import main
from hearthcast.sources.store import TableStore
from tests import builders
from tests.comparison import assert_rows


@pytest.fixture
def inputs(tmp_path):
    rows_by_table = builders.study() | {
        "adoption_plans": [(1, 1, "pump", 0.02)],
        "tech_turnover": [(1, "pump", None, None, 0.5, None, None)],
        "stock_revisions": [builders.revision(1, "north", 2025, 300.0, edited=0)],
        "sheet_rows": builders.sheet_rows({1: builders.workbook()}),
        "workbook_files": [
            builders.upload(1, "plan", 0, 0, builders.build_xlsx(builders.workbook()))
        ],
    }
    for name, rows in rows_by_table.items():
        builders.write_table(
            tmp_path / "in" / f"{name}.parquet" / "part.parquet", name, rows
        )
    (tmp_path / "in" / "plan.xlsx").write_bytes(
        builders.build_xlsx(builders.workbook())
    )
    return tmp_path / "in"


@pytest.fixture
def run(spark, inputs, store):
    def run_job(job, *options):
        assert main([job, str(inputs), store.root, *map(str, options)]) == 0
        return TableStore(spark, store.root)

    return run_job


def test_options_override_assumptions(run):
    options = [
        "--horizon",
        2026,
        2026,
        "--factor",
        "Propane=2",
        "--adopt",
        "Gas Tank=0.1",
    ]
    results = run("run-workbooks", *options).read("results").drop("file_id")
    assert_rows(results, [("ok", 2026, 16100 * 0.1 / 0.5 * 2, 16100 * 0.5 / 0.8)])


def test_scenarios_accept_custom_plans(run, tmp_path):
    builders.write_table(
        tmp_path / "mine.parquet", "adoption_plans", [(7, 1, "pump", 0.1)]
    )
    store = run("scenarios", "--plans", tmp_path / "mine.parquet", "--base-year", 2028)
    forecast = store.read("saturation_forecast").filter("year = 2030")
    assert_rows(forecast.select("scenario_id", "saturation"), [(7, 0.3)])


@pytest.mark.parametrize(
    ("command", "table", "n_rows"),
    [
        ("gate --strict", "study_status", 1),
        ("gate-sheets --strict", "workbook_status", 1),
        ("baseline --horizon 2021 2032", "yearly_emissions", 12),
        ("least-cost --cuts 5 99", "chosen_shares", 1),
        ("uptake --sales-share 0.8", "adoption_paths", 18),
        ("uptake-impacts --default-lifetime 10", "uptake_impacts", 6),
        ("update-catalog", "stock", 21),
        ("merge-revisions", "stock_cells", 12),
        ("refresh-baseline --batches 1", "baseline_totals", 12),
        ("watch-workbooks --once", "workbooks", 1),
    ],
)
def test_job_publishes_its_table(run, command, table, n_rows):
    assert run(*command.split()).read(table).count() == n_rows


def test_scenarios_run_on_ingested_workbooks(spark, run, tmp_path):
    catalog_dir = run("ingest-workbooks").root
    output_dir = str(tmp_path / "scenarios")
    assert main(["scenarios", catalog_dir, output_dir, "--from-catalog"]) == 0
    fuel_by_year = (
        TableStore(spark, output_dir).read("scenario_consumption").groupBy("year")
    )
    assert_rows(
        fuel_by_year.sum("consumption_mmbtu"),
        list(zip(builders.YEARS, builders.SCENARIO_MMBTU)),
    )


def test_baseline_runs_on_repaired_sheets(spark, run, inputs, tmp_path):
    builders.write_table(
        inputs / "stock.parquet/copy.parquet", "stock", builders.study()["stock"]
    )
    repairs_dir = run("repair").root
    output_dir = str(tmp_path / "baseline")
    assert main(["baseline", str(inputs), output_dir, "--repairs", repairs_dir]) == 0
    emissions = TableStore(spark, output_dir).read("yearly_emissions")
    assert_rows(emissions, [(1, year, 4875) for year in builders.YEARS])


def test_baseline_as_of_uses_recorded_history(spark, run, tmp_path):
    history_dir = run("record-history").root
    output_dir = str(tmp_path / "past")
    for as_of, households in (("2025-01-01T00:59+01:00", 100), ("2025-01-01", 300)):
        assert (
            main(
                ["baseline-as-of", output_dir, "--history", history_dir, "--at", as_of]
            )
            == 0
        )
        emissions = (
            TableStore(spark, output_dir).read("past_emissions").filter("year = 2025")
        )
        assert_rows(emissions, [(1, 2025, households * 48.75)])


def test_watch_revisions_supports_once_flag(run, inputs):
    inbox = inputs / "stock_revisions.parquet"
    store = run("watch-revisions", "--inbox", inbox, "--keep", "alerts", "--once")
    assert store.read("alerts").first().problem == "jump"


def test_export_prints_output_path(run, capsys):
    assert run("export").location("consumption_csv") in capsys.readouterr().out


def test_invalid_input_exits_with_error_message(inputs, store, capsys):
    assert main(["baseline", str(inputs), store.root, "--horizon", "2030", "2033"]) == 1
    assert "lacks the columns y2033" in capsys.readouterr().err


@pytest.mark.parametrize(
    "options", [["--horizon", "2030", "2025"], ["--factor", "3.5"]]
)
def test_rejects_invalid_options_before_running_job(options):
    with pytest.raises(SystemExit, match="2"):
        main(["baseline", "in", "out", *options])
