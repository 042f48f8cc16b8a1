"""Tests for stock cell history, using a synthetic study that emits 48.75 per household."""

import pytest

from hearthcast.operators.history import compute_emissions_as_of
from hearthcast.plans.stock_history import record_history
from hearthcast.queries.revisions_sql import BASELINE_INCREMENTAL_REFRESH_SQL
from hearthcast.sources.store import TableStore
from hearthcast.sources.tables import TableFolder
from tests.builders import HOUSEHOLDS, hour, revision, constant_row, study, tables
from tests.comparison import assert_rows, assert_same_rows, run_sql

RATE = 48.75
EDITS = [
    *[revision(1, "north", 2026, 200.0, edited=2)] * 2,
    revision(2, "south", 2026, 10.0, edited=4),
    revision(3, "north", 2026, 7.0, edited=4, delete=True),
    revision(4, "north", 2026, 150.0, edited=1, received=99),
    revision(5, "north", 2040, 1.0, edited=5),
    revision(6, "north", 26, 1.0, edited=5),
    revision(7, "north", 2026, 1e200, edited=6),
    revision(8, "north", 2026, 2.0, edited=6),
]


@pytest.fixture(scope="module")
def recorded(spark, tmp_path_factory):
    sheets = study()
    sheets["demand_scaling"].append(
        constant_row(1, "Heating", "Space Heating", "south", HOUSEHOLDS, 10)
    )
    store = TableStore(spark, str(tmp_path_factory.mktemp("history")))
    record_history(tables(spark, **sheets, stock_revisions=EDITS), store)
    return store


def test_handles_late_duplicate_tied_and_extreme_revisions(recorded):
    assert_rows(
        recorded.read("revision_effects").drop("study_id", "stock_name"),
        [
            (4, "north", 2026, hour(1), hour(2), 100, 150, 100 * RATE, 150 * RATE),
            (1, "north", 2026, hour(2), hour(4), 150, 200, 150 * RATE, 200 * RATE),
            (2, "south", 2026, hour(4), None, None, 10, 200 * RATE, 210 * RATE),
            (3, "north", 2026, hour(4), hour(6), 200, None, 210 * RATE, 10 * RATE),
            (7, "north", 2026, hour(6), hour(6), None, 1e200, 10 * RATE, 1e200 * RATE),
            (8, "north", 2026, hour(6), None, 1e200, 2, 1e200 * RATE, 12 * RATE),
            (5, "north", 2040, hour(5), None, None, 1, 0, 0),
        ],
    )
    assert_rows(recorded.read("quarantine").select("revision_id"), [(6,)])


def test_history_includes_initial_cell_values(recorded):
    initial_cells = recorded.read("stock_history").filter("valid_from is null")
    expected = [
        (year, 100, hour(1) if year == 2026 else None) for year in range(2021, 2033)
    ]
    assert_rows(initial_cells.select("year", "stock_value", "valid_to"), expected)


@pytest.mark.parametrize(
    ("moment", "homes"), [(0, 100), (1, 150), (3.9, 200), (4, 10), (6, 12)]
)
def test_point_in_time_baseline_emissions(recorded, moment, homes):
    expected = [
        (1, year, RATE * (homes if year == 2026 else 100)) for year in range(2025, 2031)
    ]
    assert_rows(
        compute_emissions_as_of(recorded.read("stock_history"), hour(moment)), expected
    )


def test_revisions_of_one_cell_can_span_many_partitions(spark, store, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    revisions = [revision(-n, "north", 2030, 101.0 + n, edited=n) for n in range(500)]
    effects = record_history(tables(spark, **study(), stock_revisions=revisions), store)
    assert_rows(
        effects.select(
            "revision_id", "old_value", "emissions_before", "emissions_after"
        ),
        [(-n, 100 + n, (100 + n) * RATE, (101 + n) * RATE) for n in range(500)],
    )


def test_latest_snapshot_matches_full_recompute_on_revised_stock(
    spark, hostile_folder, store
):
    record_history(TableFolder(spark, hostile_folder), store)
    totals_sql = f"""
        SELECT study_id, year, sum(emissions) AS emissions FROM ({BASELINE_INCREMENTAL_REFRESH_SQL})
        GROUP BY ALL HAVING sum(emissions) <> 0"""
    latest = compute_emissions_as_of(store.read("stock_history"), hour(1000)).filter(
        "emissions != 0"
    )
    assert_same_rows(latest, run_sql(totals_sql, hostile_folder))
