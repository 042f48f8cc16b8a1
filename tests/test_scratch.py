"""Tests for the lookup table broadcast thresholds."""

import pytest

from hearthcast.sources import scratch


@pytest.mark.parametrize(
    ("n_rows", "value", "is_broadcast"),
    [
        (0, "'short'", True),
        (10, "'short'", True),
        (11, "id", False),
        (2, "repeat('x', 600)", False),
        (2, "named_struct('label', binary(repeat('x', 600)))", False),
        (2, "sequence(1, 600)", False),
    ],
)
def test_lookup_is_broadcast_only_within_row_and_byte_limits(
    spark, configure, monkeypatch, capsys, n_rows, value, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 1000)
    lookup = scratch.prepare_lookup_table(
        spark.range(n_rows).selectExpr("id", f"{value} AS value")
    )
    joined = spark.range(100).join(lookup, "id")
    joined.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert len(joined.collect()) == n_rows
