import pytest

from fundtrail.operators import joins


@pytest.fixture
def without_broadcasts(monkeypatch, configure):
    """Disable broadcast joins to exercise the code paths used for large corpora."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
