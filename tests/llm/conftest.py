"""Settings that force small tables through the code paths used for large data."""

import pytest

from talante import cluster
from talante.llm import joins

_LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.shuffle.partitions": 4,
}


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force salted shuffle joins, disable partition coalescing and use small Arrow batches."""
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "SALT_ROWS", 5)
    original_conf = {key: spark.conf.get(key) for key in _LARGE_DATA_CONF}
    for key, value in _LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)
