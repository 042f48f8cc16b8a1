"""Tests for merging revisions in batches: late and duplicate revisions, failures and restarts."""

import pytest

from hearthcast.errors import InputError
from hearthcast.operators.baseline import inventory_of_cells
from hearthcast.operators.revisions import filter_active_cells
from hearthcast.plans.stock_updates import merge_revisions, refresh_baseline
from hearthcast.queries.revisions_sql import (
    BASELINE_INCREMENTAL_REFRESH_SQL,
    STOCK_REVISION_MERGE_SQL,
)
from hearthcast.sources.store import TableStore
from hearthcast.sources.tables import TableFolder
from hearthcast.streaming.delivery import run_available_now, stream_table
from hearthcast.streaming.revisions import validate_revision_stream
from tests.buckets import only_bucket_of
from tests.builders import combine_studies, revision, study, tables, write_table
from tests.comparison import assert_rows, assert_same_rows, run_sql


def test_merge_ignores_stale_revisions_and_quarantines_invalid_years_once(spark, store):
    def merge(*batch):
        cells = merge_revisions(
            tables(spark, **study(), stock_revisions=list(batch)), store
        )
        return cells.filter("year in (2025, 2026, 2040)").drop("study_id", "stock_name")

    revisions = [
        revision(1, "north", 2025, 7.0, edited=5, delete=True),
        revision(2, None, 2040, 8.0, edited=6),
        revision(3, None, 2040, None, edited=6),
        revision(4, "north", 25, 9.0, edited=7),
    ]
    expected = [("north", 2026, 100.0, None), (None, 2040, None, 3)]
    assert_rows(merge(*revisions, *revisions), expected)

    stale_revision = revision(5, "north", 2025, 1.0, edited=1)
    assert_rows(merge(*revisions, stale_revision), expected)
    assert_rows(store.read("quarantine").select("revision_id"), [(4,)])

    version = store.version
    assert_rows(merge(*revisions, stale_revision), expected)
    assert store.version == version


def test_interrupted_refresh_resumes_with_pending_revisions(
    spark, hostile_folder, store, stop_at_version
):
    inputs = TableFolder(spark, hostile_folder)
    n_revisions = inputs["stock_revisions"].distinct().count()
    with pytest.raises(stop_at_version(3)):
        refresh_baseline(inputs, store, n_batches=2)

    resumed = TableStore(spark, store.root)
    assert 0 < resumed.read("applied_revisions").count() < n_revisions
    totals = refresh_baseline(inputs, resumed, n_batches=1)
    assert_same_rows(totals, run_sql(BASELINE_INCREMENTAL_REFRESH_SQL, hostile_folder))
    assert resumed.read("applied_revisions").count() == n_revisions


def test_refresh_reads_and_writes_only_the_affected_bucket(spark, store):
    studies = combine_studies(*map(study, range(1, 30)))
    refresh_baseline(tables(spark, **studies, stock_revisions=[]), store)

    revisions = [
        revision(1, "north", 2026, 200.0, 0),
        revision(2, "north", 2027, 0.0, 0, delete=True),
    ]
    inputs = tables(spark, **studies, stock_revisions=revisions)
    with only_bucket_of(store, "stock_cells", "study_id = 1"):
        refresh_baseline(inputs, store)
    totals = store.read("baseline_totals")
    expected = {
        (study_id, year): 500.0
        for study_id in range(1, 30)
        for year in range(2025, 2031)
    }
    expected[1, 2026] = 1000.0
    del expected[1, 2027]
    electricity = totals.filter("fuel_type = 'Electricity'").drop(
        "fuel_type", "emissions"
    )
    assert_rows(electricity, [(*key, value) for key, value in expected.items()])
    with pytest.raises(InputError, match="refresh_baseline"):
        merge_revisions(inputs, store)


def test_refresh_joins_rates_only_for_revised_zones(spark, tmp_path, monkeypatch):
    rate_row_counts = []

    def inventory_spy(cells, rates, assumptions):
        rate_row_counts.append(rates.count())
        return inventory_of_cells(cells, rates, assumptions)

    monkeypatch.setattr(
        "hearthcast.plans.stock_updates.inventory_of_cells", inventory_spy
    )
    revisions = [revision(1, "north", 2026, 200.0, 0)]
    inputs = tables(
        spark, **combine_studies(*map(study, range(1, 30))), stock_revisions=revisions
    )
    totals = refresh_baseline(inputs, TableStore(spark, str(tmp_path), buckets=1))
    assert rate_row_counts == [58, 2]
    revised = totals.filter("study_id = 1 and year = 2026").select(
        "fuel_type", "consumption_mmbtu"
    )
    assert_rows(revised, [("Electricity", 1000.0), ("Natural Gas", 1250.0)])


def test_refresh_that_copies_unchanged_rows_matches_full_recompute(
    spark, hostile_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr("hearthcast.sources.store._ROWS_PER_FILE", 200)
    store = TableStore(spark, str(tmp_path), buckets=2)
    totals = refresh_baseline(TableFolder(spark, hostile_folder), store, n_batches=2)
    assert store.read("zone_results").count() > 200
    assert_same_rows(totals, run_sql(BASELINE_INCREMENTAL_REFRESH_SQL, hostile_folder))
    cells = filter_active_cells(store.read("stock_cells"))
    assert_same_rows(cells, run_sql(STOCK_REVISION_MERGE_SQL, hostile_folder))


def test_revision_validation_reads_only_the_affected_bucket(spark, store, tmp_path):
    stock = tables(spark, **combine_studies(*map(study, range(1, 30))))["stock"]
    spike_revision = revision(1, "north", 2026, 900.0, 0)
    write_table(tmp_path / "inbox" / "1.parquet", "stock_revisions", [spike_revision])
    stream = stream_table(
        spark, str(tmp_path / "inbox"), "stock_revisions", files_per_batch=1
    )
    writer = validate_revision_stream(stream, stock, store)
    with only_bucket_of(store, "stock_on_file", "study_id = 1"):
        run_available_now(writer)
    assert_rows(
        store.read("alerts").select("value_on_file", "problem"), [(100.0, "jump")]
    )
