"""Fixtures for the corpus operators."""

import pytest

from hearthcast.sources import scratch


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch, configure):
    """Run a test with broadcast joins enabled, then disabled to simulate large tables."""
    if request.param == "shuffled":
        monkeypatch.setattr(scratch, "BROADCAST_ROWS", -1)
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
