"""Event-time watermarks with support for graceful stream shutdown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost import rules
from milepost.storage.location import Location

# After the year 9999, so greater than any timestamp in the data.
_MAX_WATERMARK_MICROS = 3 * 10**17


class EventClock:
    """Applies watermarks to streams and advances them all to the maximum when the job is closed.

    Spark only closes a window when later data arrives, so a finished stream's last windows would
    never be emitted. Closing writes a marker file that each stream reads as a far-future sentinel.
    """

    def __init__(self, folder: Location):
        self._folder = folder.make_folder()
        self._mark = folder / "closed.txt"

    def watermarked(
        self,
        stream: DataFrame,
        time_col: str,
        lateness_s: int = rules.ALLOWED_LATENESS_S,
    ) -> DataFrame:
        """Apply a watermark on ``time_col``. The stream must have a ``vin`` column."""
        max_timestamp = F.timestamp_micros(F.lit(_MAX_WATERMARK_MICROS))
        markers = stream.sparkSession.readStream.text(self._folder.path)
        # A downstream join on vin would filter out a null vin before it reached the watermark.
        sentinels = markers.select(
            F.lit("").alias("vin"), max_timestamp.alias(time_col)
        )
        combined = stream.unionByName(sentinels, allowMissingColumns=True)
        watermarked = combined.withWatermark(time_col, f"{lateness_s} seconds")
        return watermarked.filter(F.col(time_col) < max_timestamp)

    def is_closed(self) -> bool:
        """Return whether the end-of-input marker exists."""
        return self._mark.exists()

    def close(self) -> None:
        """Write the marker that signals no more input will arrive."""
        if not self.is_closed():
            self._mark.create_text("closed\n")
