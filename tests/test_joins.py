"""Test that lookup joins match plain joins and salt hot keys regardless of lookup table size."""

import pytest
from pyspark.sql import functions as F

from milepost.operators import joins
from milepost.session import BROADCAST_ROWS, SHUFFLE_PARTITIONS
from tests.comparing import values

ROW_COUNT = 6_000


@pytest.fixture
def sides(spark, setting, monkeypatch):
    """Return input with half its rows on one key and a lookup deemed too big to fully replicate."""
    setting(BROADCAST_ROWS, 0)
    setting(SHUFFLE_PARTITIONS, 32)
    setting("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(joins, "_MOST_SALTED_ROWS", 0)
    key_expr = "int(CASE WHEN id % 2 = 0 THEN 6 WHEN id > 9 THEN id END) AS key"
    lookup_df = spark.range(0, ROW_COUNT, 3).selectExpr("id AS key", "-id AS value")
    return spark.range(ROW_COUNT).selectExpr("id", key_expr), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("spread_by", ["id", "key"])
def test_lookup_matches_plain_join(sides, how, spread_by):
    df, lookup_df = sides
    joined_df = joins.join_lookup(df, lookup_df, ["key"], how, [spread_by])
    assert values(joined_df) == values(df.join(lookup_df, "key", how))


def test_hot_key_is_spread_across_partitions_without_aqe(sides):
    joined_df = joins.join_lookup(*sides, ["key"], "left", ["id"])
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert max(partition_sizes)[0] < ROW_COUNT / 6


def test_lookup_handles_unskewed_and_empty_input(sides):
    df, lookup_df = sides
    assert (
        joins.join_lookup(
            df.filter("key > 6"), lookup_df, ["key"], spread_by=["id"]
        ).count()
        == 998
    )
    assert joins.join_lookup(
        df.limit(0), lookup_df, ["key"], spread_by=["id"]
    ).isEmpty()
