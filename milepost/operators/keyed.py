"""Deduplicate DataFrames to one row per key.

These functions use aggregates rather than windows, so a hot key is partially aggregated before
the shuffle instead of being sorted in a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the ``order_by`` columns."""
    return _deduplicate_by_order(F.min, df, keys, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the ``order_by`` columns."""
    return _deduplicate_by_order(F.max, df, keys, order_by)


def first_by_id(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return the row with the lowest ``id_col`` per key. Rows sharing an ID must be identical.

    Unlike :func:`first_per_key`, this aggregates each column separately, which allows column
    pruning and hash aggregation instead of sorting. Supports streaming input.
    """
    return _deduplicate_by_id(F.min_by, df, keys, id_col)


def last_by_id(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return the row with the highest ``id_col`` per key. See :func:`first_by_id`."""
    return _deduplicate_by_id(F.max_by, df, keys, id_col)


def _deduplicate_by_id(
    agg_func: Callable[[str, str], Column],
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *[agg_func(name, id_col).alias(name) for name in value_cols]
    )


def _deduplicate_by_order(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    # Break ties on the remaining columns to keep the result deterministic across retries.
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *tiebreak_cols)).alias("chosen")
    )
    return deduplicated.select(
        [name if name in keys else f"chosen.{name}" for name in df.columns]
    )
