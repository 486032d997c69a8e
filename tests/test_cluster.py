"""Tests for scratch directories, parallelism and size limits."""

from unittest.mock import Mock

import pytest

from talante import cluster
from tests.comparing import get_physical_plan


def session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_work_dir_uses_configured_checkpoint_dir():
    work_dir = cluster.new_work_dir(session("yarn", "hdfs:///shared/"), "x")
    assert work_dir.startswith("hdfs:///shared/x-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(session(master))


def test_local_session_sets_default_checkpoint_dir():
    spark = session("local[2]")
    shared_dir = cluster.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    cores = cluster.get_parallelism(spark)
    assert "Exchange" in get_physical_plan(
        cluster.spread(spark.range(99, numPartitions=1))
    )
    assert "Exchange" not in get_physical_plan(
        cluster.spread(spark.range(99, numPartitions=cores + 1))
    )


def test_collect_small_raises_when_row_limit_is_exceeded(spark):
    assert cluster.collect_small(spark.range(3), "things", max_rows=3).num_rows == 3
    with pytest.raises(ValueError, match="too many things"):
        cluster.collect_small(spark.range(4), "things", max_rows=3)
