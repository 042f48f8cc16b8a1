"""Tests for streaming jobs with late data, duplicates, and failures before or after a commit."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from hearthcast.sources.store import TableStore
from hearthcast.streaming import revisions
from hearthcast.streaming.delivery import run_available_now, stream_table
from hearthcast.streaming.workbooks import ingest_workbooks, watch_workbook_folder
from tests import builders
from tests.buckets import only_bucket_of
from tests.builders import (
    EMISSIONS,
    HOUSEHOLDS,
    SCENARIO_MMBTU,
    revision,
    upload,
    build_xlsx,
)
from tests.comparison import assert_rows

SPIKE_REVISION = revision(1, "north", 2025, 300.0, edited=23.5)
MICRO_BATCHES = [
    [SPIKE_REVISION, revision(2, "north", 2026, 110.0, edited=2)],
    [
        SPIKE_REVISION,
        revision(3, "north", 2026, -5.0, edited=30, delete=True),
        revision(4, None, 2025, 9.0, edited=31),
    ],
    [
        SPIKE_REVISION,
        revision(5, "north", 2026, 120.0, edited=3, received=300),
        revision(6, "north", None, 1.0, edited=32, received=56),
    ],
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Write batches as files with increasing mtimes and stream them one file per micro-batch."""

    def stream_batches(name, batches):
        for i, rows in enumerate(batches):
            path = tmp_path / "inbox" / f"{i}.parquet"
            builders.write_table(path, name, rows)
            os.utime(path, (i + 1, i + 1))
        return stream_table(spark, str(tmp_path / "inbox"), name, files_per_batch=1)

    return stream_batches


@pytest.fixture(params=["before publishing", "after publishing"])
def run_with_a_stop(request, spark, store, deliver, stop_at_version):
    """Run a job over `MICRO_BATCHES`, inject a failure at its second commit, and restart it."""

    def run(job):
        stream = deliver("stock_revisions", MICRO_BATCHES)
        stop_at_version(2, after=request.param == "after publishing")
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_available_now(job(stream, store))
        restarted = TableStore(spark, store.root)
        run_available_now(job(stream, restarted))
        return restarted

    return run


def test_latest_stock(run_with_a_stop):
    assert_rows(
        run_with_a_stop(revisions.track_latest_stock).read("latest_stock"),
        [
            (1, HOUSEHOLDS, "north", 2025, 1, False, 300.0, 1),
            (1, HOUSEHOLDS, "north", 2026, 3, True, None, 3),
            (1, HOUSEHOLDS, None, 2025, 4, False, 9.0, 1),
        ],
    )


def test_stream_output_is_plain_parquet_after_compaction(spark, store, deliver):
    run_available_now(
        revisions.track_latest_stock(deliver("stock_revisions", MICRO_BATCHES), store)
    )
    store.compact()
    cells = spark.read.parquet(store.location("latest_stock"))
    assert_rows(cells.select("revision_id", "n_revisions"), [(1, 1), (3, 3), (4, 1)])


def test_bounded_state_still_deduplicates_and_keeps_late_revisions(store, deliver):
    stream = deliver("stock_revisions", MICRO_BATCHES)
    run_available_now(
        revisions.track_latest_stock(stream, store, forget_after="1 hour")
    )
    counts = store.read("latest_stock").select("revision_id", "n_revisions")
    assert_rows(counts, [(1, 1), (3, 3), (4, 1)])


def test_daily_activity_counts_utc_days_in_any_time_zone(configure, run_with_a_stop):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    activity = run_with_a_stop(revisions.track_daily_activity).read("daily_activity")
    assert_rows(
        activity, [(1, date(2025, 1, 1), 3, 0, 3, 1), (1, date(2025, 1, 2), 3, 1, 2, 0)]
    )


def test_zone_emissions(spark, run_with_a_stop):
    tables = builders.tables(spark, **builders.study())
    store = run_with_a_stop(
        lambda df, sink: revisions.track_zone_emissions(df, tables, sink)
    )
    expected = [(1, "north", 2025, 1, 300.0, 300 * 48.75), (1, None, 2025, 4, 9.0, 0.0)]
    assert_rows(store.read("zone_emissions"), expected)


def test_revision_validation(spark, run_with_a_stop):
    stock = builders.table(spark, "stock", builders.study()["stock"])
    store = run_with_a_stop(
        lambda df, sink: revisions.validate_revision_stream(df, stock, sink)
    )
    assert_rows(
        store.read("alerts").select("revision_id", "value_on_file", "problem"),
        [(1, 100.0, "jump"), (4, None, "unknown_series"), (6, None, "bad_year")],
    )
    assert_rows(
        store.read("passed_revisions").select("revision_id"), [(2,), (3,), (5,)]
    )


def test_workbook_ingestion(spark, store, deliver, stop_at_version):
    newest = upload(
        1, "plan", saved=5, received=5, content=build_xlsx(builders.scaled_workbook(2))
    )
    late = upload(
        2, "plan", saved=1, received=9, content=build_xlsx(builders.workbook())
    )
    corrupt = [upload(3, "plan", 7, 9, b""), upload(4, "other", 7, 9, b"no workbook")]
    stream = deliver("workbook_files", [[newest, newest], [newest, late, *corrupt]])
    stop_at_version(1, after=True)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_available_now(ingest_workbooks(stream, store))

    store = TableStore(spark, store.root)
    run_available_now(ingest_workbooks(stream, store))
    assert_rows(
        store.read("workbooks"),
        [
            (
                "plan",
                3,
                1,
                "unreadable",
                1,
                2 * sum(EMISSIONS),
                2 * sum(SCENARIO_MMBTU),
            ),
            ("other", 1, 1, "unreadable", None, None, None),
        ],
    )
    assert_rows(store.read("quarantine").select("file_id"), [(3,), (4,)])


def test_ingestion_reads_only_the_buckets_of_incoming_paths(spark, store, deliver):
    uploads = [upload(i, f"plan {i}", 0, 0, b"") for i in range(20)]
    run_available_now(ingest_workbooks(deliver("workbook_files", [uploads]), store))
    with only_bucket_of(store, "files", "file_id = 7"):
        stream = deliver(
            "workbook_files", [uploads, [uploads[7], upload(99, "plan 7", 1, 1, b"")]]
        )
        run_available_now(ingest_workbooks(stream, store))
    expected_counts = [(f"plan {i}", 1 + (i == 7)) for i in range(20)]
    assert_rows(store.read("workbooks").select("file_path", "n_files"), expected_counts)


def test_watched_folder_reports_every_file_under_its_own_path(spark, store, tmp_path):
    valid_xlsx = build_xlsx(builders.workbook())
    inbox = tmp_path / "inbox"
    contents = {
        "north/in.xlsx": valid_xlsx,
        "south/in.xlsx": b"",
        "_draft.xlsx": valid_xlsx,
    }
    for name, content in contents.items():
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_bytes(content)
        os.utime(inbox / name, (1, 1))

    def poll_folder():
        restarted = TableStore(spark, store.root)
        run_available_now(watch_workbook_folder(str(inbox), restarted))
        rows = restarted.read("workbooks").collect()
        return {
            row.file_path.removeprefix(f"file://{inbox}/"): row[1:4] for row in rows
        }

    expected = dict.fromkeys(contents, (1, 0, "ok"))
    assert poll_folder() == expected | {"south/in.xlsx": (1, 1, "unreadable")}
    (inbox / "south/in.xlsx").write_bytes(valid_xlsx)
    assert poll_folder() == expected | {"south/in.xlsx": (2, 1, "ok")}
