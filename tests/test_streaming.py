"""Tests for streaming behaviour across micro-batches: alert timing, restarts and batch replay."""

import os
import time
from datetime import date

import pytest
from pyspark.sql import functions as F

from milepost.jobs.ingest import build_ingest_job
from milepost.operators.timeline import detect_colour_changes
from milepost.rules import MileageRule
from milepost.sources.areas import AREAS_SCHEMA
from milepost.sources.cities import CITIES_SCHEMA
from milepost.sources.feeds import (
    ALPHA_LINES_SCHEMA,
    BETA_PAGES_SCHEMA,
    decode_beta,
    decode_feeds,
)
from milepost.sources.journal import stream_journal
from milepost.sources.registry import VEHICLES_SCHEMA
from milepost.storage.fleet_state import FleetState
from milepost.streaming.alerts import DrivingAlerts, create_driving_branches
from milepost.streaming.driving import Odometers, Trips
from milepost.streaming.feed_speeders import FeedSpeeders
from milepost.streaming.job import BranchingJob, JobError
from milepost.streaming.journal import ChangeListener, PingCleaner, SilenceAlerts
from milepost.streaming.journal_job import JournalJob, JournalSource
from milepost.streaming.monitor import (
    CrashDispatch,
    Geofence,
    MileageLimits,
    SpeederDetection,
)
from milepost.streaming.replay import (
    FailureInjector,
    Replay,
    max_delivery_rows,
    land_parquet,
    planned_outage,
)
from milepost.streaming.traffic import GridTraffic
from milepost.streaming.vehicle_clocks import VehicleWatermarkDispatcher
from tests.building import at, make_df, journal, make_northbound_pings, make_ping
from tests.comparing import values


class StreamingHarness:
    """Appends pings to a test journal and builds a new job for each run to simulate restarts."""

    def __init__(self, home):
        self.home = home
        self._inbox = (home / "journal").make_folder().path
        self._sent = []

    def stream(self):
        return stream_journal(self.home.spark, self._inbox)

    def send(self, *pings):
        offset = len(self._sent)
        self._sent += pings
        land_parquet(
            journal(self.home.spark, self._sent).filter(f"journal_no > {offset}"),
            self._inbox,
        )
        return self

    def job(self, *branches):
        return BranchingJob(self.home, "test", self.stream(), branches)


@pytest.fixture
def live(home, setting):
    setting("spark.sql.shuffle.partitions", 2)
    return StreamingHarness(home)


def test_crash_alert_is_emitted_once_across_restarts(spark, home, live):
    cities_df = make_df(
        spark, [("Mill", 1, 35.0, -85.0), ("Ford", 2, 37.0, -85.0)], CITIES_SCHEMA
    )
    dispatch = CrashDispatch(home, cities_df)
    live.send(make_ping("A", 0, codes=["B0001"], delay=5_000)).job(dispatch).catch_up()
    live.send(make_ping("A", 6_000, 37.0, codes=["B0001"])).job(dispatch).catch_up()
    assert values(dispatch.log.read()) == [
        ("CRASH DETECTED: A HELP DISPATCHED FROM: Mill",)
    ]
    assert values(FleetState(home).read(), "status", "note") == [
        ("CRASHED", "help dispatched from Mill")
    ]


def test_open_speed_windows_survive_restart(home, live):
    speeders = SpeederDetection(home)
    first_ping, second_ping = make_northbound_pings("A", 0, 2, 40)
    live.send(first_ping).job(speeders).catch_up()
    assert speeders.changes.read().isEmpty()
    live.send(second_ping, *make_northbound_pings("Steady", 60, 5, 20)).job(
        speeders
    ).catch_up()
    assert values(speeders.changes.read()) == [
        ("A", at(45), pytest.approx(40), "", "SPEEDING")
    ]
    assert values(speeders.statuses.changes.read(), "vin", "status") == [
        ("A", "SPEEDING")
    ]


def test_speeder_detection_retains_only_fixes_in_open_windows(spark, home):
    speeders = SpeederDetection(home)
    fixes_df = journal(spark, make_northbound_pings("A", 0, 100, 40))
    speeders.apply(fixes_df.filter("journal_no <= 2"), 0)
    assert speeders.changes.read().isEmpty()
    speeders.apply(fixes_df.filter("journal_no > 2"), 1)
    assert values(speeders.changes.read()) == [
        ("A", at(45), pytest.approx(40), "", "SPEEDING")
    ]
    retained_rows = values(speeders.open_fixes.read(), "journal_no")
    assert sorted(retained_rows) == [(journal_no,) for journal_no in range(93, 101)]


def test_driving_branches_share_one_state_store(spark, home, live):
    areas_df = make_df(spark, [], AREAS_SCHEMA)
    vehicles_df = make_df(spark, [], VEHICLES_SCHEMA)
    branches = create_driving_branches(
        home, areas_df, vehicles_df, MileageRule("ACME", 2_000)
    )
    live.send(make_ping("A", 0)).job(*branches).catch_up()
    assert len((home / "jobs" / "test" / "checkpoint-0" / "state").numbered()) == 1


def test_snapshot_restores_open_speed_windows_in_new_location(home, live):
    old_job = live.send(*make_northbound_pings("A", 0, 2, 40)).job(
        SpeederDetection(home)
    )
    old_job.catch_up()
    speeders = SpeederDetection(home / "new")
    new_job = BranchingJob(home / "new", "test", live.stream(), [speeders])
    new_job.resume_from(old_job.export_snapshot(home / "snapshot"))
    for _ in range(2):
        new_job.close()
        assert values(speeders.changes.read()) == [
            ("A", at(45), pytest.approx(40), "", "SPEEDING")
        ]


def test_max_delivery_rows_does_not_grow_with_shuffle_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", 2_000)
    max_rows = max_delivery_rows(spark)
    setting("spark.sql.shuffle.partitions", 20_000)
    assert max_delivery_rows(spark) == max_rows


def test_large_replay_uses_one_state_partition_per_core(spark, home, setting):
    num_cores = spark.sparkContext.defaultParallelism
    setting("spark.sql.shuffle.partitions", 50 * num_cores)
    replay = Replay(spark.range(1_000_000 * num_cores), home / "inbox", [F.lit(True)])
    assert replay.state_partitions() == num_cores


def test_failed_batch_retry_is_idempotent(spark, home, live):
    areas_df = make_df(
        spark,
        [("South", 34.0, 35.01, -86.0, -84.0), ("North", 35.01, 36.0, -86.0, -84.0)],
        AREAS_SCHEMA,
    )
    geofence = Geofence(home, areas_df)
    odometers = Odometers(home)
    live.send(*make_northbound_pings("A", 0, 4, 30))
    with planned_outage():
        live.job(geofence, odometers, FailureInjector(after=odometers)).catch_up()
        pytest.fail("the outage did not happen")
    assert values(odometers.readings(), "fixes") == [(3,)]

    live.job(geofence, odometers).close()
    assert values(odometers.readings()) == [("A", 4, at(90), pytest.approx(2_700))]
    assert values(geofence.log.read()) == [
        ("A ENTERED North",),
        ("A ENTERED South",),
        ("A LEFT South",),
    ]
    assert values(geofence.roster()) == [("North", ["A"], 1), ("South", [], 0)]


def test_mileage_limits_apply_rule_and_keep_totals_across_restart(spark, home, live):
    vehicles_df = make_df(
        spark, [("A", 2020, " acme"), ("B", 2020, "Other")], VEHICLES_SCHEMA
    )
    limits = MileageLimits(
        home, vehicles_df, MileageRule("ACME", 2_000, "Pacific/Auckland")
    )
    pings = make_northbound_pings("A", 0, 6, 30)
    live.send(*pings[:3], *make_northbound_pings("B", 0, 3, 90)).job(limits).catch_up()
    live.send(*pings[3:]).job(limits).close()
    assert values(limits.alerts.read()) == [
        ("A", date(2024, 11, 3), at(90), pytest.approx(2_700))
    ]
    assert values(limits.log.read()) == [
        ("MILEAGE LIMIT REACHED: A ON 2024-11-03 AFTER 2700 METRES",)
    ]


def test_fleet_watermark_closes_trips_and_triggers_silence_alerts(home, live):
    trips, silences = Trips(home), SilenceAlerts(home)
    live.send(make_ping("A", 0), *make_northbound_pings("B", 590, 3, 10)).job(
        trips, silences
    ).catch_up()
    assert values(trips.closed.read()) == [("A", at(0), at(0), 1, 0.0)]
    assert values(silences.alerts.read()) == [("A", at(1), at(601), None)]

    live.send(make_ping("B", 700)).job(trips, silences).catch_up()
    live.send(make_ping("A", 800)).job(trips, silences).catch_up()
    assert values(silences.alerts.read()) == [("A", at(1), at(601), at(801))]
    assert silences.alerts.changes.read().count() == 2
    assert trips.closed.read().count() == 1

    for _ in range(2):
        live.job(trips, silences).close()
        assert values(trips.closed.read(), "vin", "fixes") == [
            ("A", 1),
            ("A", 1),
            ("B", 4),
        ]


def test_very_late_ping_updates_its_traffic_window(home, live):
    traffic = GridTraffic(home)
    live.send(make_ping("A", 0), make_ping("A", 9_000)).job(traffic).catch_up()
    live.send(make_ping("B", 5, delay=9_500), make_ping("A", 0, 40.0, delay=9_600)).job(
        traffic
    ).catch_up()
    assert values(traffic.counts.read()) == [
        (at(0), 35, -85, 2, 2, 1),
        (at(9_000), 35, -85, 1, 1, 0),
    ]


def test_duplicates_are_detected_across_batches(home, live):
    cleaner = PingCleaner(home)
    listener = ChangeListener(home, start_at=at(20))
    live.send(make_ping("A", 0, codes=["P1"]), make_ping("B", 18)).job(
        cleaner, listener
    ).catch_up()
    live.send(make_ping("A", 0, 36.0, delay=20)).job(cleaner, listener).close()
    assert values(cleaner.clean.read())[0] == (1, *make_ping("A", 0, codes=["P1"]))
    assert values(cleaner.set_aside.read(), "journal_no", "verdict") == [(3, "repeat")]
    expected_json = '{"vin":"A","latitude":36.0,"longitude":-85.0,"time":1730548800.000000,"sequence":0}'
    assert values(listener.log.read()) == [(f"PUT A : {expected_json}",)]


def test_out_of_order_writes_are_emitted_or_quarantined(spark, home):
    listener = ChangeListener(home)
    writes_df = journal(
        spark, [make_ping("A", 0), make_ping("B", 1), make_ping("B", 2)]
    )
    listener.apply(writes_df.filter("journal_no = 3"), 0)
    listener.apply(writes_df.filter("journal_no < 3"), 1)
    assert values(listener.changes.read(), "journal_no") == [(1,), (3,)]
    assert values(listener.out_of_order.read(), "journal_no") == [(2,)]


def test_second_feed_can_retract_logged_alert(spark, home):
    def apply_batch(feed, pings, batch_id):
        source_columns = {
            "feed": F.lit(feed),
            "record_id": F.col("journal_no"),
            "element_no": F.lit(0),
        }
        alerts.apply(journal(spark, pings).withColumns(source_columns), batch_id)

    areas_df = make_df(spark, [("Yard", 35.001, 36.0, -86.0, -84.0)], AREAS_SCHEMA)
    alerts = DrivingAlerts(home, areas_df, make_df(spark, [], VEHICLES_SCHEMA))
    apply_batch(
        "alpha",
        [make_ping("A", 0), make_ping("A", 60, 35.002), make_ping("A", 120, 35.002)],
        0,
    )
    assert values(alerts.alerts()) == [("A", "area", at(60), "Yard")]
    apply_batch("beta", [make_ping("A", 30, 35.002)], 1)
    alerts.finish()
    assert values(alerts.alerts()) == [("A", "area", at(30), "Yard")]


def test_second_feed_can_retract_speeding_window(spark, home):
    def apply_and_count_windows(lines, bodies, batch_id):
        alpha_df = make_df(
            spark,
            [(n, "A.csv", line) for n, line in enumerate(lines)],
            ALPHA_LINES_SCHEMA,
        )
        beta_df = make_df(
            spark, [(1, at(0), 0, body) for body in bodies], BETA_PAGES_SCHEMA
        )
        speeders.apply(decode_feeds(alpha_df, beta_df), batch_id)
        return speeders.speeding_windows().count()

    speeders = FeedSpeeders(home)
    assert apply_and_count_windows(["A,35,-85,0", "A,36,-85,1"], [], 0) == 16
    assert (
        apply_and_count_windows(
            [], ['[{"vin":"A","latitude":35,"longitude":-85,"time":1,"sequence":0}]'], 1
        )
        == 0
    )


def test_closed_job_cannot_be_restarted(home, live):
    live.job(SilenceAlerts(home)).close()
    with pytest.raises(JobError, match="closed"):
        live.job(SilenceAlerts(home)).catch_up()


def test_snapshot_older_than_tables_is_rejected(home, live):
    job = live.job(SilenceAlerts(home))
    job.catch_up()
    snapshot = job.export_snapshot(home / "snapshot")
    live.send(make_ping("A", 0))
    job.catch_up()
    job.resume_from(snapshot)
    with pytest.raises(JobError, match="would be skipped"):
        job.catch_up()


def test_snapshot_restores_buffered_pings_in_new_location(spark, home):
    def build_job(name):
        dispatcher = VehicleWatermarkDispatcher(
            home / name, "test", [Odometers(home / name)]
        )
        return JournalJob(
            home / name,
            "test",
            JournalSource(input_dir, is_ingested=True),
            [dispatcher],
        )

    input_dir = (home / "journal").path
    source_columns = {
        "feed": F.lit("alpha"),
        "record_id": F.col("journal_no"),
        "element_no": F.lit(0),
    }
    pings_df = journal(spark, make_northbound_pings("A", 0, 4, 30)).withColumns(
        source_columns
    )
    land_parquet(pings_df.filter("journal_no < 3"), input_dir)
    old_job = build_job("old")
    new_job = build_job("new")
    old_job.catch_up()
    new_job.resume_from(old_job.export_snapshot(home / "snapshot"))
    land_parquet(pings_df.filter("journal_no >= 3"), input_dir)
    new_job.close()
    assert values(Odometers(home / "new").readings()) == [
        ("A", 4, at(90), pytest.approx(2_700))
    ]


def test_backlog_is_split_into_batches_and_latest_file_wins(home, tmp_path):
    alpha_dir = tmp_path / "alpha"
    beta_dir = tmp_path / "beta"
    alpha_dir.mkdir()
    beta_dir.mkdir()
    (alpha_dir / "z.csv").write_text("A,1,1,5\nA,2,2,9\n")
    os.utime(alpha_dir / "z.csv", (time.time() - 60,) * 2)
    (alpha_dir / "a.csv").write_text("A,3,3,9\n")
    build_ingest_job(
        str(alpha_dir), str(beta_dir), home, batch_bytes=1, publish_journal=False
    ).catch_up()
    assert FleetState(home).positions.changes.batches() == [0, 1]
    assert values(FleetState(home).read(), "latitude") == [(3.0,)]


def test_decode_beta_accepts_duplicate_json_keys_in_new_session(spark):
    body = '[{"vin":"A","latitude":1,"longitude":2,"time":3,"sequence":4,"x":1,"x":2}]'
    pages_df = make_df(spark.newSession(), [(1, at(0), 0, body)], BETA_PAGES_SCHEMA)
    assert values(decode_beta(pages_df), "seq", "reason") == [(4, None)]


def test_ingest_requires_both_sources(home, tmp_path):
    with pytest.raises(ValueError, match="no beta source"):
        build_ingest_job(str(tmp_path), None, home)
    with pytest.raises(FileNotFoundError, match="alpha folder"):
        build_ingest_job(str(tmp_path / "absent"), str(tmp_path), home)
