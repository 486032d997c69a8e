"""Tests for the salted skew join against a regular join."""

import pytest
from pyspark.sql import functions as F

from talante.cluster import create_small_df
from talante.llm.joins import skew_join
from tests.comparing import assert_rows, get_physical_plan

HOT_KEY, HOT_ROWS = 7, 600


@pytest.fixture
def rows(spark):
    keys = [HOT_KEY] * HOT_ROWS + [8] * 50 + [None] * 50 + list(range(100, 140))
    return create_small_df(
        spark, [*enumerate(keys), (0, HOT_KEY), (None, 100)], "id int, key int"
    )


@pytest.fixture
def facts(spark):
    lookup_rows = [
        (HOT_KEY, "hot"),
        (100, "one"),
        (100, "two"),
        (None, "null"),
        (999, "unused"),
    ]
    return create_small_df(spark, lookup_rows, "key int, fact string")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(rows, facts, as_if_large, how):
    expected_df = rows.join(facts, "key", how)
    salted_df = skew_join(rows, facts, "key", "id", how)
    assert salted_df.columns == expected_df.columns
    assert_rows(salted_df, [tuple(row) for row in expected_df.collect()])


def test_hot_key_is_spread_across_partitions(rows, facts, as_if_large):
    joined_df = skew_join(rows, facts, "key", "id").withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = [
        row["count"] for row in joined_df.groupBy("task").count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < HOT_ROWS / 2


def test_small_lookup_avoids_shuffle(rows, facts):
    assert "hashpartitioning" not in get_physical_plan(
        skew_join(rows, facts, "key", "id")
    )


def test_either_side_may_be_empty(rows, facts, as_if_large):
    assert skew_join(rows.limit(0), facts, "key", "id").count() == 0
    assert skew_join(rows, facts.limit(0), "key", "id", "left").count() == rows.count()
