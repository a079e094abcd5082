"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from milepost.storage.location import Location

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, Location] = {}


def shared_root(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="milepost-")
        sc.setCheckpointDir(root)
    return Location(spark, root)


def scratch_folder(spark: SparkSession) -> Location:
    """Return a unique path, cleaned up with the active :func:`scratch_scope` or the application."""
    parent = _scope.get() or _application_folder(spark)
    return Location(spark, parent.path) / uuid.uuid4().hex


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch data in a new directory and delete it on exit.

    Results backed by scratch tables must be written elsewhere before the block exits.
    """
    scope_dir = scratch_folder(spark).make_folder()
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, path = scope_dir.hadoop()
        fs.delete(path, True)


def pin(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics for later steps.
    """
    spark = df.sparkSession
    path = scratch_folder(spark).path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _application_folder(spark: SparkSession) -> Location:
    """Get or create the application's scratch directory, which is deleted on JVM exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        app_dir = (shared_root(spark) / f"milepost-{uuid.uuid4().hex}").make_folder()
        fs, path = app_dir.hadoop()
        fs.deleteOnExit(path)
        _application_folders[app_id] = app_dir
    return _application_folders[app_id]
