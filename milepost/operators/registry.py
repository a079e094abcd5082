"""Vehicle registry maintenance: type keys, upserts from files and reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.vehicles import type_key
from milepost.operators.keyed import last_per_key

_DETAIL_COLUMNS = ["model_year", "make", "model"]


def with_type_key(vehicles: DataFrame) -> DataFrame:
    """Add each vehicle's ``type_key``."""
    return vehicles.withColumn("type_key", type_key(*map(F.col, _DETAIL_COLUMNS)))


def upsert_vehicles(vehicles: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert parsed lines into the registry and return it with each vehicle's ``outcome``.

    The last line for each VIN overwrites all of its detail columns.
    """
    latest_updates = last_per_key(
        updates.select("vin", "line_id", *_DETAIL_COLUMNS), ["vin"], ["line_id"]
    )
    existing = vehicles.select("vin", F.struct(*_DETAIL_COLUMNS).alias("stored"))
    incoming = latest_updates.select("vin", F.struct(*_DETAIL_COLUMNS).alias("loaded"))
    outcome = (
        F.when(F.isnull("loaded"), "kept")
        .when(F.isnull("stored"), "inserted")
        .when(F.col("loaded") == F.col("stored"), "unchanged")
        .otherwise("updated")
    )
    merged = existing.join(incoming, "vin", "full").withColumn(
        "now", F.coalesce("loaded", "stored")
    )
    return merged.select("vin", "now.*", outcome.alias("outcome"))


def reconcile(vehicles: DataFrame, entries: DataFrame, pings: DataFrame) -> DataFrame:
    """Compare the registry, saved state and journal, returning one row per VIN in any of them."""
    distinct_pings = pings.select("vin", "journal_no", "ping_time").distinct()
    ping_stats = distinct_pings.groupBy("vin").agg(
        F.count("*").alias("pings"), F.max("ping_time").alias("last_ping_time")
    )
    registered = vehicles.select("vin", F.lit(True).alias("is_registered"))
    saved_state = entries.select(
        "vin", F.lit(True).alias("has_entry"), F.col("ping_time").alias("entry_time")
    )
    combined = registered.unionByName(
        saved_state, allowMissingColumns=True
    ).unionByName(ping_stats, allowMissingColumns=True)
    summary = combined.groupBy("vin").agg(
        (F.count("is_registered") > 0).alias("is_registered"),
        (F.count("has_entry") > 0).alias("has_entry"),
        F.coalesce(F.max("pings"), F.lit(0)).alias("pings"),
        F.max("last_ping_time").alias("last_ping_time"),
        F.max("entry_time").alias("entry_time"),
    )
    is_stale = F.col("entry_time") < F.col("last_ping_time")
    return summary.withColumn(
        "is_outdated", F.coalesce(is_stale, F.isnotnull("last_ping_time"))
    )
