"""Join a large, possibly skewed DataFrame with a lookup table of unknown size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from milepost.session import BROADCAST_ROWS, get_shuffle_partitions, get_tuning_value

_BYTES_PER_ROW = 256
_FEWEST_SALTS, _MOST_SALTS = 8, 64
_MOST_SALTED_ROWS = 20_000_000
_HASH_BUCKETS_PER_TASK = 16


class LookupTable:
    """A lookup table that measures its size once and selects a join strategy accordingly.

    Small tables are broadcast. Larger tables use a salted join so that a hot key on the other
    side does not overload one task: the table is replicated for each salt, and each row on the
    other side is assigned one salt. If the table is too large to replicate in full, only hot keys
    are replicated, in proportion to their row counts on the other side.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self._table = table
        self._on = list(on)
        # Weight rows by width so that long strings and arrays count towards the broadcast limit.
        row_weight = F.ceil(F.octet_length(F.to_json(F.struct("*"))) / _BYTES_PER_ROW)
        broadcast_limit = get_tuning_value(table.sparkSession, BROADCAST_ROWS)
        head = table.select(row_weight.alias("weight")).limit(broadcast_limit + 1)
        self._size = head.agg(F.sum("weight")).first()[0] or 0
        self.is_small = self._size <= broadcast_limit
        if not self.is_small:
            self._size = max(self._size, table.count())

    def join_to(
        self,
        df: DataFrame,
        how: str = "inner",
        spread_by: Sequence[str] = ("vin", "ping_time"),
    ) -> DataFrame:
        """Join to a batch or stream (inner, left, semi or anti), salting on ``spread_by``."""
        if self.is_small:
            return df.join(F.broadcast(self._table), self._on, how)
        if set(spread_by) <= set(self._on):
            # Skip salting, since all rows with the same join key would get the same salt.
            return df.join(self._table.hint("merge"), self._on, how)
        num_salts = self._salts(df)
        salted = df.withColumn("salt", F.pmod(F.hash(*spread_by), num_salts))
        replicated = self._table.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated.hint("merge"), [*self._on, "salt"], how).drop(
            "salt"
        )

    def join_to_batch(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a small batch, pre-filtering a large table by key to avoid shuffling it."""
        if self.is_small:
            return self.join_to(df, how)
        return join_lookup(
            df, build_key_lookup(df, self._on).narrow(self._table), self._on, how
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the keys in this table. Assumes ``df`` has only a few rows per key."""
        return self.join_to(df, "left_semi", spread_by=self._on).select(df.columns)

    def _salts(self, df: DataFrame) -> Column:
        """Return the salt count per key for both join sides. Streams cannot be counted up front."""
        tasks = get_shuffle_partitions(df.sparkSession)
        max_salts = min(tasks, _MOST_SALTS, 1 + _MOST_SALTED_ROWS // self._size)
        if df.isStreaming or max_salts >= min(tasks, _FEWEST_SALTS):
            return F.lit(max_salts)
        return _salts_by_key_frequency(df, self._on, tasks)


def build_key_lookup(df: DataFrame, keys: Sequence[str] = ("vin",)) -> LookupTable:
    """Build a lookup of distinct keys to filter larger tables with :meth:`LookupTable.narrow`."""
    return LookupTable(df.select(*keys).distinct(), keys)


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("vin", "ping_time"),
) -> DataFrame:
    """Join ``df`` with a single-use :class:`LookupTable`."""
    return LookupTable(table, on).join_to(df, how, spread_by)


def collect_if_small(table: DataFrame) -> list[Row] | None:
    """Collect a narrow table if it is within the broadcast row limit, otherwise return None."""
    broadcast_limit = get_tuning_value(table.sparkSession, BROADCAST_ROWS)
    head = table.take(broadcast_limit + 1)
    return head if len(head) <= broadcast_limit else None


def _salts_by_key_frequency(df: DataFrame, keys: Sequence[str], tasks: int) -> Column:
    """Return each key's salt count, based on its row count relative to the average per task.

    Keys are counted in a fixed number of hash buckets per task. This bounds the data collected to
    the driver, and replication grows the lookup table by at most about one eighth.
    """
    typed_keys = [F.col(key).try_cast(dtype) for key, dtype in df.select(*keys).dtypes]
    bucket = F.pmod(F.hash(*typed_keys), F.lit(_HASH_BUCKETS_PER_TASK * tasks))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    rows_per_task = sum(bucket_counts.values()) / tasks
    hot_bucket_salts = {
        bucket_id: math.ceil(count / rows_per_task)
        for bucket_id, count in bucket_counts.items()
        if count > rows_per_task
    }
    if not hot_bucket_salts:
        return F.lit(1)
    salt_counts = F.map_from_arrays(
        F.lit(list(hot_bucket_salts)), F.lit(list(hot_bucket_salts.values()))
    )
    return F.coalesce(F.try_element_at(salt_counts, bucket), F.lit(1))
