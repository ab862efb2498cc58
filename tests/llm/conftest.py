"""Spark configuration fixtures for the corpus tests."""

import pytest

from ordermart.llm import cluster
from ordermart.operators.skew import HOT_KEY_THRESHOLD_CONF


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def like_a_cluster(configure, monkeypatch) -> None:
    """Simulate large tables by disabling broadcasts and lowering the hot key threshold."""
    monkeypatch.setattr(cluster, "MAX_BROADCAST_IDS", 0)
    configure(
        {
            HOT_KEY_THRESHOLD_CONF: "5",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
