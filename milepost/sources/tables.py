"""Read recorded fleet data from a directory with one ``<name>.parquet`` table per source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from milepost.sources import feeds
from milepost.sources.areas import AREAS_SCHEMA
from milepost.sources.cities import get_latest_cities, parse_city_lines
from milepost.sources.entries import DOCUMENTS_SCHEMA, decode_entries
from milepost.sources.journal import PINGS_SCHEMA
from milepost.sources.lines import LINES_SCHEMA
from milepost.sources.notices import parse_notice_lines
from milepost.sources.registry import VEHICLES_SCHEMA
from milepost.storage.location import Location

SCHEMAS = {
    "pings": PINGS_SCHEMA,
    "alpha_lines": feeds.ALPHA_LINES_SCHEMA,
    "beta_pages": feeds.BETA_PAGES_SCHEMA,
    "vehicle_entries": DOCUMENTS_SCHEMA,
    "vehicles": VEHICLES_SCHEMA,
    "vin_lines": LINES_SCHEMA,
    "notice_lines": LINES_SCHEMA,
    "city_lines": LINES_SCHEMA,
    "areas": AREAS_SCHEMA,
    "console_lines": "line_id bigint, issued_at timestamp, line string",
    "route_plans": (
        "plan_id bigint, vin string, from_city string, to_city string, mph double, "
        "leave_at timestamp"
    ),
    "inspections": "inspection_id bigint, vin string, inspected_at timestamp, needs_repair boolean",
}

_PAGE_BYTES_PER_TASK = 100_000
_MIN_SPLIT_BYTES = 4 * 2**20


@dataclass(frozen=True)
class FleetTables:
    """Reader for the tables in a data directory. ``tables["pings"]`` returns the raw table."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def cities(self) -> DataFrame:
        """Return the latest record for each city in the map file."""
        return get_latest_cities(parse_city_lines(self["city_lines"]))

    def entries(self) -> DataFrame:
        """Read and decode the saved vehicle state."""
        return decode_entries(self["vehicle_entries"])

    def notices(self) -> DataFrame:
        """Return the well-formed maintenance notices."""
        return parse_notice_lines(self["notice_lines"]).filter("well_formed")

    def beta_pages(self) -> DataFrame:
        """Read the recorded pages, repartitioning if needed to decode them on all cores.

        JSON compresses so well that a few megabytes, which Spark reads in one task, take many
        seconds to parse. Tables large enough for Spark to split on read skip the shuffle.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        num_tasks = (
            Location(self.spark, self.path("beta_pages")).size() // _PAGE_BYTES_PER_TASK
        )
        if 1 < num_tasks < num_cores * _MIN_SPLIT_BYTES // _PAGE_BYTES_PER_TASK:
            return self["beta_pages"].repartition(min(num_tasks, num_cores), "poll_id")
        return self["beta_pages"]

    def feed_records(self) -> DataFrame:
        """Return the decoded records of both feeds, including invalid ones."""
        return feeds.decode_feeds(self["alpha_lines"], self.beta_pages())

    def alpha_pings(self) -> DataFrame:
        """Return the valid pings from the file feed."""
        return feeds.get_valid_pings(feeds.decode_alpha(self["alpha_lines"]))

    def beta_pings(self) -> DataFrame:
        """Return the valid pings from the polled feed."""
        return feeds.get_valid_pings(feeds.decode_beta(self.beta_pages()))
