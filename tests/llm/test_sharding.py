"""Test Hilbert curve properties, shard balance and file pruning."""

import zlib
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from milepost.llm import sharding
from milepost.llm.queries import hilbert_shards
from milepost.llm.sharding import (
    assign_shards,
    compute_file_stats,
    hilbert_index,
    write_shards,
)
from milepost.llm.tables import read_table
from tests.building import make_df
from tests.comparing import collect_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_jvm_only_plan,
    documents,
    with_conflicting_columns,
)


def assert_shards_follow_curve_order(sharded):
    """Assert that slots are contiguous and shards follow curve order; return shard row counts."""
    assignments = values(sharded, "shard", "slot", "curve_index")
    counts = Counter(shard for shard, _, _ in assignments)
    expected_slots = [
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    ]
    assert [assignment[:2] for assignment in assignments] == expected_slots
    assert all(previous[2] <= current[2] for previous, current in pairwise(assignments))
    return counts


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    axes = [f"axis{n}" for n in range(dimensions)]
    grid = list(product(range(2**bits), repeat=dimensions))
    cells = make_df(spark, grid, ", ".join(f"{axis} long" for axis in axes))
    indexed = cells.select(
        hilbert_index(axes, bits).alias("index"), F.array(*axes).alias("cell")
    )
    indices, path = zip(*values(indexed, "index", "cell"))
    assert list(indices) == list(range(len(grid)))
    assert {sum(abs(a - b) for a, b in zip(*step)) for step in pairwise(path)} == {1}


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    df = spark.range(1_024).selectExpr(
        "id as doc_id", "id % 32 as x", "chr(65 + id div 32) as y"
    )
    write_shards(assign_shards(df, ["x", "y"], 16), str(tmp_path / "shards"))
    file_stats = collect_records(
        compute_file_stats(spark.read.parquet(str(tmp_path / "shards")), ["x", "y"])
    )
    assert sum(file["n_rows"] for file in file_stats) == 1_024
    for column, value in [("x", 13), ("y", "T")]:
        scanned_files = [
            file
            for file in file_stats
            if file[column]["min"] <= value <= file[column]["max"]
        ]
        assert sum(file["n_rows"] for file in scanned_files) <= 256


def test_shard_weights_are_balanced_despite_skew(spark, either_join):
    df = spark.range(400).selectExpr("id as doc_id", "if(id < 200, 5, id % 37) as size")
    sharded = assign_shards(df, ["size"], 7, weight=F.col("size") + 1)
    assert_shards_follow_curve_order(sharded)
    loads = [
        load
        for _, load in values(sharded.groupBy("shard").agg(F.sum(F.col("size") + 1)))
    ]
    assert all(abs(load - sum(loads) / 7) <= 37 for load in loads)


def test_sharding_handles_edge_case_rows(spark):
    rows = [
        (None,),
        (1, ""),
        (2, "x" * 2_000_000, "ka", "s"),
        *[(3, "same", "ka", "s")] * 9,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "tie", "load", "shard")
    sharded = assign_shards(docs, ["source", "lang", F.length("text")], 5)
    assert sorted(assert_shards_follow_curve_order(sharded).values()) == [2, 2, 2, 3, 3]
    assert_conflicting_columns_preserved(collect_records(sharded), "tie", "load")
    assert values(assign_shards(docs.limit(1), ["source"], 5), "slot") == [(0,)]
    assert assign_shards(docs.limit(0), ["source"], 5).isEmpty()
    with pytest.raises(ValueError, match="63 bits"):
        assign_shards(docs, ["source", "lang"], 5, bits=32)


def test_sharding_plan_is_jvm_only(spark, monkeypatch):
    monkeypatch.setattr(sharding, "pin", lambda df: df)
    assert_jvm_only_plan(assign_shards(spark.range(9).toDF("doc_id"), ["doc_id"], 2))


def test_stored_corpus_sharding_is_independent_of_parallelism(
    spark, small_dir, setting
):
    sharded = hilbert_shards(spark, small_dir)
    counts = assert_shards_follow_curve_order(sharded)
    assert list(counts) == list(range(8))
    assert max(counts.values()) - min(counts.values()) <= 1
    texts = values(read_table(spark, small_dir, "documents"), "doc_id", "text")
    baseline = values(sharded)
    assert [row[:3] for row in baseline] == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    setting("spark.sql.shuffle.partitions", 2)
    assert values(hilbert_shards(spark, small_dir)) == baseline
