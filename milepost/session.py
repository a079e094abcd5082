"""SparkSession creation, library tuning settings and concurrency helpers."""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

BROADCAST_ROWS = "spark.milepost.broadcastRows"
MIN_SLICE_ROWS = "spark.milepost.minSliceRows"
MIN_DELIVERIES = "spark.milepost.minDeliveries"
TASK_ROWS = "spark.milepost.taskRows"

_TUNING_DEFAULTS = {
    # A lookup table with more rows than this is shuffled instead of broadcast.
    BROADCAST_ROWS: 250_000,
    # Minimum rows per slice when partitioning an ordered sequence.
    MIN_SLICE_ROWS: 1_000,
    # Minimum number of batches when replaying a stored table as a stream.
    MIN_DELIVERIES: 2,
    # Approximate maximum input rows per task in a step with row fan-out.
    TASK_ROWS: 250_000,
}

_SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics that let time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One monitor micro-batch needs more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_override_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("milepost")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SPARK_SETTINGS, **(settings or {})}).getOrCreate()


def get_tuning_value(spark: SparkSession, key: str) -> int:
    """Return the session's value for a ``spark.milepost.*`` tuning setting, or its default."""
    return int(spark.conf.get(key, str(_TUNING_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_total_cores(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks the cluster can run at once."""
    return spark.sparkContext.defaultParallelism


def estimate_num_tasks(df: DataFrame) -> int:
    """Estimate the number of tasks for a step with row fan-out. Triggers a count of ``df``.

    Spark sizes tasks by shuffle bytes, which are a poor predictor of such a step's memory usage.
    """
    spark, row_count = df.sparkSession, df.count()
    num_waves = math.ceil(
        row_count / (get_tuning_value(spark, TASK_ROWS) * get_total_cores(spark))
    )
    return max(
        1,
        min(
            num_waves * get_total_cores(spark),
            row_count // get_tuning_value(spark, MIN_SLICE_ROWS),
        ),
    )


def with_shuffle_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a new session with the same cluster and settings but the given shuffle partition count."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key in _TUNING_DEFAULTS or spark.conf.isModifiable(key):
            new_session.conf.set(key, value)
    new_session.conf.set(SHUFFLE_PARTITIONS, num_partitions)
    return new_session


@contextmanager
def briefly_set(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Temporarily override session settings. A stream started in the block keeps the overrides."""
    with _override_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently, waiting for all before raising any failure."""
    # Each thread gets its own copy of the job group, so stopping a stream still cancels its jobs.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    for future in futures:
        future.result()
