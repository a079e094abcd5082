"""Batch processing of the raw feeds and the journal."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import archive
from milepost.jobs.loading import validate_files
from milepost.operators import journal, sequencing
from milepost.operators.sequencing import PageRequest
from milepost.sources.tables import FleetTables
from milepost.storage.scratch import scratch_folder

PAGE_REQUESTS = {"default": PageRequest(), "paged": PageRequest(since=123, limit=100)}


def merged_feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode both feeds into one typed archive, partitioned by feed and day."""
    return archive.archive_feeds(
        FleetTables(spark, data_dir).feed_records(), scratch_folder(spark)
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed lines, pages and elements with their rejection reasons."""
    records = FleetTables(spark, data_dir).feed_records()
    return archive.quarantine_feeds(records, scratch_folder(spark)).drop("raw")


def file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the map, registry and notice files that fail load validation."""
    tables = FleetTables(spark, data_dir)
    return validate_files(
        spark, *map(tables.path, ["city_lines", "vin_lines", "notice_lines"])
    )


def feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the journal's fixes in both wire formats and read them back."""
    return archive.export_feeds(
        FleetTables(spark, data_dir)["pings"], scratch_folder(spark)
    )


def alpha_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file feed's pings that are missing from the journal."""
    tables = FleetTables(spark, data_dir)
    return archive.backfill_alpha(
        tables.alpha_pings(), tables["pings"], scratch_folder(spark)
    )


def assign_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless sequence numbers to the file feed for pagination and replay."""
    return sequencing.assign_sequence(FleetTables(spark, data_dir).alpha_pings())


def beta_page_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the sequenced log with a default request and a paginated request."""
    log = sequencing.sequenced_log(FleetTables(spark, data_dir).beta_pings())
    return sequencing.answer_requests(log, PAGE_REQUESTS)


def beta_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sequence number ranges missed by polling so they can be requested again."""
    return sequencing.sequence_gaps(FleetTables(spark, data_dir).beta_pings())


def late_ping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per vehicle, the pings that would be late under a fleet-wide watermark."""
    return journal.audit_lateness(FleetTables(spark, data_dir)["pings"])


def lateness_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many fixes the streaming jobs would drop at each allowed lateness threshold."""
    return journal.evaluate_lateness_budgets(FleetTables(spark, data_dir)["pings"])


def approx_chatty_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy hitters: units that send excessive pings to the journal."""
    return journal.find_heavy_hitters(FleetTables(spark, data_dir)["pings"])
