"""Engine code analysis: active episodes, fault rates by vehicle type and frequent itemsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.vehicles import active_codes
from milepost.operators.joins import join_lookup
from milepost.operators.registry import with_type_key
from milepost.operators.tracks import order_by_vehicle_and_time
from milepost.storage.scratch import pin

MAX_CODE_SET_SIZE = 3


def find_code_episodes(pings: DataFrame) -> DataFrame:
    """Find runs of consecutive reports per vehicle and code, ignoring null code lists."""
    ordering = order_by_vehicle_and_time(pings)
    reports = ordering.without_ties(
        pings.dropna(subset=["ping_time", "obd_codes"]), "journal_no"
    )
    with_neighbours = ordering.with_neighbours(
        reports, previous=["obd_codes"], following=["ping_time"]
    )
    new_codes = F.coalesce(
        F.array_except(active_codes(), "prev_obd_codes"), active_codes()
    )
    codes = with_neighbours.withColumn("raised", new_codes).withColumn(
        "code", F.explode(active_codes())
    )
    is_episode_start = F.array_contains("raised", F.col("code"))
    runs = ordering.with_run_start(
        codes, "raised_at", is_episode_start, within=["code"]
    )
    return runs.groupBy("vin", "code", "raised_at").agg(
        F.max_by("next_ping_time", "ping_time").alias("cleared_at"),
        F.count("*").alias("reports"),
    )


def get_distinct_vehicle_codes(pings: DataFrame) -> DataFrame:
    """Return distinct ``vin`` and ``code`` pairs. A null code marks a report with no codes."""
    reports = pings.filter(F.col("obd_codes").isNotNull())
    return reports.select(
        "vin", F.explode_outer(active_codes()).alias("code")
    ).distinct()


def compute_fault_rates_by_type(pings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute the fraction of reporting vehicles that sent each code, per vehicle type."""
    vehicle_types = with_type_key(vehicles).select("vin", "type_key").dropna()
    vehicle_codes = get_distinct_vehicle_codes(pings).join(vehicle_types, "vin")
    reporting = vehicle_codes.groupBy("type_key").agg(
        F.count_distinct("vin").alias("reporting")
    )
    affected = vehicle_codes.groupBy("type_key", "code").agg(
        F.count("code").alias("affected")
    )
    rates = affected.filter(F.col("affected") > 0).join(reporting, "type_key")
    return rates.withColumn("affected_share", F.col("affected") / F.col("reporting"))


def find_frequent_code_sets(
    pings: DataFrame, min_vehicles: int = 2, min_support_pct: float = 1
) -> DataFrame:
    """Mine frequent itemsets of up to three codes, treating each vehicle as a transaction.

    Uses Apriori (Agrawal and Srikant, 1994), extending only frequent sets, one code at a time.
    FP-growth cannot cap the set size, so two vehicles sharing forty codes would cause a
    combinatorial explosion.
    """
    vehicle_codes = pin(get_distinct_vehicle_codes(pings).dropna())
    total_vehicles = vehicle_codes.select("vin").distinct().count()
    vehicle_count = F.col("vehicles")
    is_frequent = (vehicle_count >= min_vehicles) & (
        vehicle_count * 100 >= total_vehicles * min_support_pct
    )

    frequent_codes = (
        vehicle_codes.groupBy("code")
        .agg(F.count("*").alias("vehicles"))
        .filter(is_frequent)
    )
    # Collect only frequent codes so that junk codes cannot inflate a transaction.
    transactions = (
        join_lookup(
            vehicle_codes, frequent_codes, ["code"], "left_semi", spread_by=["vin"]
        )
        .groupBy("vin")
        .agg(F.sort_array(F.collect_list("code")).alias("later"))
    )
    # Identical transactions are mined once. Each row holds a prefix and its possible extensions.
    prefixes = transactions.groupBy("later").agg(F.count("*").alias("vehicles"))
    prefixes = prefixes.withColumn("codes", F.array().cast("array<string>"))
    prefixes, itemsets = pin(prefixes), None
    for size in range(1, MAX_CODE_SET_SIZE + 1):
        candidates = prefixes.select(
            "*", F.posexplode("later").alias("place", "code")
        ).select(
            F.array_append("codes", F.col("code")).alias("codes"),
            F.slice("later", F.col("place") + 2, F.size("later")).alias("later"),
            "vehicles",
        )
        support_counts = candidates.groupBy("codes").agg(
            F.sum(vehicle_count).alias("vehicles")
        )
        frequent = pin(support_counts.filter(is_frequent))
        itemsets = frequent if itemsets is None else itemsets.unionByName(frequent)
        if size < MAX_CODE_SET_SIZE:
            prefixes = join_lookup(
                candidates, frequent, ["codes"], "left_semi", spread_by=["later"]
            )

    code_cols = [
        F.coalesce(F.get("codes", index), F.lit("")).alias(f"code_{index + 1}")
        for index in range(MAX_CODE_SET_SIZE)
    ]
    return itemsets.select(
        *code_cols,
        "vehicles",
        F.try_divide(vehicle_count, F.lit(total_vehicles)).alias("support"),
    )
