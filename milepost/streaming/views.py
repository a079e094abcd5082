"""Views of the ping stream that branches share.

The ``settled_*`` views buffer rows in Spark's state store until the watermark has passed them.
Each batch they emit is therefore later, in event time, than all previous output. Their state
keys include the timestamp, so one vehicle's pings are spread across all state partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators import tracks
from milepost.streaming.clock import EventClock


def as_received(stream: DataFrame, _: EventClock) -> DataFrame:
    """Return the stream unchanged, without buffering."""
    return stream


def settled_fixes(pings: DataFrame, clock: EventClock) -> DataFrame:
    """Watermark the valid, on-time pings and deduplicate them into fixes."""
    return tracks.deduplicate_pings(_apply_watermark(pings, clock))


def fixes_by_event_time(pings: DataFrame, clock: EventClock) -> DataFrame:
    """Like :func:`settled_fixes`, but ignore delivery delay, such as after an outage."""
    capped_received_at = F.least("received_at", "ping_time")
    return settled_fixes(pings.withColumn("received_at", capped_received_at), clock)


def settled_writes(pings: DataFrame, clock: EventClock) -> DataFrame:
    """Return distinct journal rows, emitting all candidates for one fix in the same batch."""
    is_fix_candidate = tracks.has_valid_time_and_position() & tracks.is_on_time()
    with_watermark_time = pings.withColumn(
        "settles_at",
        F.when(is_fix_candidate, F.col("ping_time")).otherwise(F.col("received_at")),
    )
    row_counts = (
        clock.watermarked(with_watermark_time, "settles_at")
        .groupBy(with_watermark_time.columns)
        .count()
    )
    return row_counts.select(pings.columns)


def _apply_watermark(pings: DataFrame, clock: EventClock) -> DataFrame:
    on_time_pings = tracks.filter_valid_pings(pings).filter(tracks.is_on_time())
    projected_pings = on_time_pings.select(
        "vin", "journal_no", *tracks.TIME_AND_POSITION_COLUMNS
    )
    return clock.watermarked(projected_pings, "ping_time")
