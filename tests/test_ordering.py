"""Test that range-sliced windows match plain window functions and split hot keys."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from milepost.operators.joins import join_lookup
from milepost.operators.ordering import Ordering, compute_exact_medians
from tests.building import make_df
from tests.comparing import values

SCHEMA = "key string, place bigint, part int, value int"


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 12 + ["warm"] * 5 + ["", "a", "z"]
    records = [
        (
            rng.choice(keys),
            position**3,
            rng.randrange(3),
            rng.choice([None, *range(-3, 9)]),
        )
        for position in rng.sample(range(-5_000, 5_000), 600)
    ]
    return make_df(spark, records, SCHEMA)


@pytest.mark.parametrize("key", ["key", None])
@pytest.mark.parametrize("kept", ["true", "abs(place) > 9e10"])
def test_sliced_window_matches_plain_window(rows, key, kept):
    ordering = Ordering.fit(rows, ["place"], key)
    assert len(ordering.cuts) > 3
    # Filtering after the fit leaves some slices empty, which lag and lead must skip over.
    rows = rows.filter(kept)
    amount = F.coalesce("value", F.lit(0))
    sliced_df = ordering.with_neighbours(rows, previous=["value"], following=["value"])
    sliced_df = ordering.with_running_sum(sliced_df, "total", amount, within=["part"])
    sliced_df = ordering.with_running_max(
        ordering.with_row_number(sliced_df, "row_no"), "peak", F.col("value")
    )

    partition_keys = [key] if key else []
    window = Window.partitionBy(*partition_keys).orderBy("place")
    expected = {
        "prev_value": F.lag("value").over(window),
        "next_value": F.lead("value").over(window),
        "total": F.sum(amount).over(
            Window.partitionBy(*partition_keys, "part").orderBy("place")
        ),
        "row_no": F.row_number().over(window),
        "peak": F.max("value").over(window),
    }
    columns = ["place", *expected]
    assert values(sliced_df, *columns) == values(rows.withColumns(expected), *columns)


def test_hot_key_is_split_into_balanced_slices(spark):
    skewed_df = spark.range(30_000).select(
        F.when(F.col("id") < 20_000, "hot")
        .otherwise(F.col("id").cast("string"))
        .alias("vin"),
        F.timestamp_micros("id").alias("time"),
    )
    ordering = Ordering.fit(skewed_df, ["time"], "vin")
    slice_sizes_df = (
        ordering.with_row_number(skewed_df, "row_no")
        .groupBy("vin", ordering.slice_column)
        .count()
    )
    assert {boundary[0] for boundary in ordering.cuts} == {"hot"}
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 30_000 / 4


def test_medians_are_exact(rows):
    non_null_df = rows.dropna()
    groups = {}
    for key, value in values(non_null_df, "key", "value"):
        groups.setdefault(key, []).append(value)
    expected = {key: statistics.median(group) for key, group in groups.items()}
    assert dict(values(compute_exact_medians(non_null_df, "key", "value"))) == expected


def test_median_of_even_count_averages_middle_values(spark):
    df = make_df(
        spark, [("k", 1), ("k", 1), ("k", 4), ("k", 9)], "key string, value int"
    )
    assert values(compute_exact_medians(df, "key", "value")) == [("k", 2.5)]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, rows, how):
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("", 3), ("absent", 4)], "key string, tag int"
    )
    joined_df = join_lookup(rows, lookup_df, ["key"], how, spread_by=["place"])
    assert values(joined_df) == values(rows.join(lookup_df, "key", how))
