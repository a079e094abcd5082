"""Batch jobs that persist feed and journal data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import utc_date
from milepost.functions.vehicles import get_feed_for_vin
from milepost.operators.grid import (
    VEHICLE_SKETCHES_SCHEMA,
    build_daily_vehicle_sketches,
)
from milepost.operators.journal import find_missing_from_journal
from milepost.operators.tracks import (
    FIX_KEY,
    TIME_AND_POSITION_COLUMNS,
    extract_fixes,
    filter_valid_pings,
)
from milepost.session import run_concurrently
from milepost.sources import feed_files
from milepost.sources.feeds import (
    FEED_PINGS_SCHEMA,
    QUARANTINE_SCHEMA,
    get_valid_pings,
    get_rejected_records,
)
from milepost.storage.location import Location
from milepost.storage.tables import BatchLog, VersionedTable

_RECOVERED_SCHEMA = (
    "vin string, ping_time timestamp, line_id bigint, latitude double, longitude double"
)


def archive_feeds(records: DataFrame, home: Location) -> DataFrame:
    """Write valid pings partitioned by feed and UTC day, and return the whole archive.

    A rerun overwrites only the partitions present in its input.
    """
    folder = (home / "archive").make_folder().path
    partition_cols = ["feed", "utc_day"]
    pings = get_valid_pings(records).withColumn("utc_day", utc_date("ping_time"))
    # Rebalance so that a small partition is written as one file and a large one is split across tasks.
    writer = pings.hint("rebalance", *partition_cols).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(folder, mode="overwrite", partitionBy=partition_cols)
    archived_pings = home.spark.read.schema(
        f"{FEED_PINGS_SCHEMA}, utc_day date"
    ).parquet(folder)
    return archived_pings.select(pings.columns)


def quarantine_feeds(records: DataFrame, home: Location) -> DataFrame:
    """Store and return the rejected records with their rejection reasons and raw text."""
    return VersionedTable(home / "quarantine" / "feeds", QUARANTINE_SCHEMA).replace(
        get_rejected_records(records)
    )


def backfill_alpha(
    alpha_pings: DataFrame, pings: DataFrame, home: Location
) -> DataFrame:
    """Append pings missing from the journal to the recovered pings table, and return the table."""
    recovered = BatchLog(home / "recovered_pings", _RECOVERED_SCHEMA)
    missing = find_missing_from_journal(alpha_pings, pings)
    recovered.append(missing.join(recovered.read(), FIX_KEY, "left_anti"))
    return recovered.read()


def export_feeds(pings: DataFrame, target: Location) -> DataFrame:
    """Write the fixes to a new folder in their feeds' wire formats, then read them back.

    VINs that belong to neither feed are written to ``unassigned``.
    """
    alpha_path = (target / "alpha").path
    beta_path = (target / "beta").path
    feed = get_feed_for_vin(F.col("vin"))
    projected = pings.select(
        "vin", "journal_no", *TIME_AND_POSITION_COLUMNS, "seq", "obd_codes"
    )
    alpha_fixes, beta_fixes = (
        extract_fixes(projected.filter(feed == name)) for name in ("alpha", "beta")
    )
    unassigned = (
        filter_valid_pings(pings).filter(feed.isNull()).select("vin").distinct()
    )
    writes = [
        lambda: feed_files.write_alpha_wire(alpha_fixes, alpha_path),
        lambda: feed_files.write_beta_wire(beta_fixes, beta_path),
        lambda: unassigned.write.text((target / "unassigned").path),
    ]
    run_concurrently(target.spark, writes)
    return feed_files.read_wire(target.spark, alpha_path, beta_path)


def store_vehicle_sketches(pings: DataFrame, home: Location) -> DataFrame:
    """Store and return a mergeable sketch of the vehicles per grid cell and day."""
    table = VersionedTable(home / "vehicle_sketches", VEHICLE_SKETCHES_SCHEMA)
    return table.replace(build_daily_vehicle_sketches(pings))
