"""Deterministic, size-limited stratified sampling for training classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.joins import join_lookup
from milepost.storage.scratch import pin

_HASH_RANGE = 2**53


def sample_per_label(df: DataFrame, label_col: str, rows_per_label: int) -> DataFrame:
    """Sample up to ``rows_per_label`` distinct rows per non-null label, keeping the lowest hashes.

    Rows are prefiltered during the scan, so even the most frequent label shuffles little more
    than its sample size.
    """
    hashed = df.withColumn(
        "draw", F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE)) / _HASH_RANGE
    )
    label_counts = pin(
        hashed.groupBy(label_col).agg(
            F.approx_count_distinct("draw").alias("population")
        )
    )
    candidates = join_lookup(
        hashed, label_counts, [label_col], spread_by=["draw"]
    ).filter(F.col("draw") * F.col("population") < 1.25 * rows_per_label + 50)
    row_number = F.row_number().over(Window.partitionBy(label_col).orderBy("draw"))
    ranked = candidates.distinct().withColumn("place", row_number)
    return ranked.filter(F.col("place") <= rows_per_label).select(df.columns)
