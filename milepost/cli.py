"""Run the fleet's jobs and reports from the command line."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost import rules
from milepost.jobs import console, loading, maintenance, state
from milepost.jobs.ingest import build_ingest_job
from milepost.jobs.monitor import JOURNAL_CONSUMERS, VehicleMonitor, build_consumer_job
from milepost.plans.catalog import all_plans
from milepost.session import build_session
from milepost.sources.fetchers import HttpFetcher
from milepost.sources.lines import build_file_stream_reader
from milepost.sources.polling import PolledFeed
from milepost.sources.registry import Registry, read_registry
from milepost.sources.tables import SCHEMAS
from milepost.storage.fleet_state import FleetState
from milepost.storage.location import Location, require_input
from milepost.storage.scratch import scratch_scope
from milepost.streaming.dashboard import (
    REFRESH_S,
    LiveFeed,
    PositionPatches,
    colour_job,
)
from milepost.streaming.departures import departure_job
from milepost.streaming.feed_speeders import FeedSpeeders
from milepost.streaming.ingest import Enrichment, PingLog
from milepost.streaming.job import JobError, StreamJob
from milepost.streaming.journal_job import JournalJob, JournalSource

Action = Callable[[SparkSession, Namespace], DataFrame | StreamJob | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On a missing input or invalid predicate, exit with a short error message."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "plans":
        for name, plan in all_plans().items():
            print(f"{name:30} {inspect.getdoc(plan)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with scratch_scope(spark):
            _handle_result(args.action(spark, args), args)
    except (ValueError, FileNotFoundError, JobError) as error:
        parser.exit(2, f"milepost: {error}\n")


def _handle_result(result: DataFrame | StreamJob | None, args: Namespace) -> None:
    if isinstance(result, StreamJob):
        if args.until == "caught-up":
            result.catch_up()
        elif args.until == "closed":
            result.close()
        else:
            result.run(args.every)
    elif isinstance(result, DataFrame):
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=False)


def _ingest(spark: SparkSession, args: Namespace) -> StreamJob:
    """Ingest both feeds into the vehicle state and the journal."""
    beta = args.beta
    if beta.startswith(("http://", "https://")):
        beta = PolledFeed(
            HttpFetcher(beta), args.page_limit, args.poll_interval, not args.from_end
        )
    home = Location(spark, args.home)
    extra_branches = [_INGEST_EXTRAS[name](home) for name in args.also]
    if args.enrich_from:
        extra_branches.append(
            Enrichment(
                home, read_registry(spark, _build_registry(args.enrich_from, args))
            )
        )
    return build_ingest_job(
        args.alpha, beta, home, batch_bytes=args.batch_bytes, also=extra_branches
    )


def _monitor(spark: SparkSession, args: Namespace) -> StreamJob:
    """Monitor the journal for crashes, speeding, geofence crossings and mileage limits."""
    home = Location(spark, args.home)
    vehicles = _build_registry(args.vehicles, args)
    rule = rules.MileageRule(args.make, args.daily_metres, args.zone)
    journal = _build_journal_source(args)
    return VehicleMonitor(
        journal, vehicles, args.map, home, args.areas, rule, args.log_pings
    )


def _export_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Cancel the monitor if it is running, and export its offsets and state as a named snapshot."""
    monitor = _monitor(spark, args)
    monitor.cancel()
    monitor.export_snapshot(_get_snapshot_location(spark, args))


def _redeploy(spark: SparkSession, args: Namespace) -> StreamJob:
    """Resume the monitor from a named snapshot, optionally with different settings."""
    monitor = _monitor(spark, args)
    snapshot = _get_snapshot_location(spark, args)
    require_input(spark, snapshot.path, "snapshot")
    monitor.resume_from(snapshot)
    return monitor


def _run_consumer(spark: SparkSession, args: Namespace) -> StreamJob:
    """Run a journal consumer that maintains a derived view, such as trips or silent vehicles."""
    return build_consumer_job(
        args.follower, _build_journal_source(args), Location(spark, args.home)
    )


def _monitor_departures(spark: SparkSession, args: Namespace) -> StreamJob:
    """Report whether each planned trip departs on time."""
    folder = require_input(spark, args.plans, "folder of route plans")
    plans = (
        build_file_stream_reader(spark, args.batch_bytes)
        .schema(SCHEMAS["route_plans"])
        .parquet(folder)
    )
    return departure_job(
        Location(spark, args.home), plans, _build_journal_source(args).stream(spark)
    )


def _stream_dashboard(spark: SparkSession, args: Namespace) -> StreamJob:
    """Stream the position, colour and marker size of each vehicle on the map every second."""
    home = Location(spark, args.home)
    return JournalJob(
        home,
        "live_map",
        _build_journal_source(args),
        [LiveFeed(home, FleetState(home).read())],
    )


def _stream_positions(spark: SparkSession, args: Namespace) -> StreamJob:
    """Write an initial map snapshot, then an incremental position patch every second."""
    home = Location(spark, args.home)
    patches = PositionPatches(home, FleetState(home).read())
    return JournalJob(home, "map_patches", _build_journal_source(args), [patches])


def _stream_colours(spark: SparkSession, args: Namespace) -> StreamJob:
    """Write a colour update whenever the status of a vehicle on the map is set."""
    return colour_job(Location(spark, args.home))


def _send_notices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Send maintenance notices to the affected vehicles."""
    vehicles = _build_registry(args.vehicles, args)
    return maintenance.send_notices(args.notices, vehicles, Location(spark, args.home))


def _load_cities(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the map file into the city table."""
    return loading.load_cities(args.map, Location(spark, args.home))


def _load_areas(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the areas of interest and report invalid and overlapping ones."""
    return loading.load_areas(args.areas, Location(spark, args.home))


def _extract_registry(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the vehicle registry from its source."""
    return loading.extract_registry(
        _build_registry(args.vehicles, args), Location(spark, args.home)
    )


def _load_vins(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a registry file into the stored registry."""
    return loading.load_vin_file(args.file, Location(spark, args.home))


def _restore_state(spark: SparkSession, args: Namespace) -> None:
    """Restore the vehicle state from saved documents."""
    state.restore_state(args.documents, Location(spark, args.home))


def _save_state(spark: SparkSession, args: Namespace) -> None:
    """Save the vehicle state as documents."""
    state.save_state(Location(spark, args.home), args.documents)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the vehicles that match a predicate."""
    return console.query(spark, args.home, args.predicate).select("vin", "doc")


def _mark(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set (select) or reset (deselect) the status of the vehicles that match a predicate."""
    fleet = FleetState(Location(spark, args.home))
    return (
        console.update_selection(fleet, args.command, args.predicate)
        .filter("is_match")
        .drop("is_match")
    )


def _run_plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a plan over a folder of recorded tables."""
    return all_plans()[args.plan](spark, args.data)


def _build_journal_source(args: Namespace) -> JournalSource:
    folder = args.journal or f"{args.home}/journal"
    return JournalSource(folder, not args.journal, args.from_end, args.batch_bytes)


def _build_registry(source: str, args: Namespace) -> Registry:
    properties = dict(setting.partition("=")[::2] for setting in args.jdbc_property)
    return Registry(source, args.jdbc_table, properties or None)


def _get_snapshot_location(spark: SparkSession, args: Namespace) -> Location:
    return Location(spark, args.snapshots or f"{args.home}/snapshots") / args.name


_INGEST_EXTRAS = {"ping-log": PingLog, "speeders": FeedSpeeders}
_OPTIONS = {
    "--home": {"required": True, "help": "folder for state, logs and checkpoints"},
    "--alpha": {"required": True, "help": "folder in which alpha's CSV files land"},
    "--beta": {
        "required": True,
        "help": "URL of the beta service, or a folder of its pages",
    },
    "--page-limit": {
        "type": int,
        "default": rules.POLL_LIMIT,
        "help": "pings per request",
    },
    "--poll-interval": {
        "type": float,
        "default": rules.POLL_INTERVAL_S,
        "help": "in seconds",
    },
    "--from-end": {
        "action": "store_true",
        "help": "at the first start, skip what is there",
    },
    "--journal": {
        "help": "a recorded journal's folder, instead of the one that ingest writes"
    },
    "--batch-bytes": {
        "type": int,
        "default": 2**28,
        "help": "files beyond this wait their turn",
    },
    "--also": {
        "action": "append",
        "default": [],
        "choices": _INGEST_EXTRAS,
        "help": "keep too",
    },
    "--enrich-from": {
        "help": "a registry, to also log the pings with make, model and square"
    },
    "--log-pings": {"action": "store_true", "help": "also log every ping"},
    "--snapshots": {"help": "folder of snapshots (default: that of the home)"},
    "--plans": {
        "required": True,
        "help": "folder in which Parquet files of route plans land",
    },
    "--jdbc-table": {"default": "vehicles", "help": "the registry's table"},
    "--jdbc-property": {"action": "append", "default": [], "metavar": "KEY=VALUE"},
    "--vehicles": {
        "required": True,
        "help": "JDBC URL of the registry, or a Parquet copy",
    },
    "--map": {"required": True, "help": "the map file"},
    "--areas": {"help": "Parquet table of areas (default: the three built-in ones)"},
    "--make": {
        "default": rules.PREMIUM_LIMIT.make,
        "help": "the make with a mileage limit",
    },
    "--daily-metres": {
        "type": float,
        "default": rules.PREMIUM_LIMIT.limit_m,
        "help": "its limit",
    },
    "--zone": {
        "default": rules.PREMIUM_LIMIT.zone,
        "help": "time zone of the daily reset",
    },
    "--notices": {"required": True, "help": "folder of notice files"},
    "--file": {"required": True, "help": "file of vin,year,make,model lines"},
    "--documents": {"required": True, "help": "Parquet table of vin and doc"},
    "--data": {"required": True, "help": "folder of recorded tables"},
    "--every": {
        "type": float,
        "default": rules.PROGRESS_INTERVAL_S,
        "help": "seconds per batch",
    },
    "--until": {
        "choices": ["caught-up", "closed"],
        "help": "stop instead of running on",
    },
    "--output": {"help": "new folder for the whole result, as Parquet"},
    "--show": {"type": int, "default": 20, "help": "rows to print without --output"},
    "predicate": {
        "help": "for example: latitude between 35 and 37 and longitude > -88"
    },
    "name": {"help": "the snapshot's name"},
    "follower": {"choices": JOURNAL_CONSUMERS},
    "plan": {
        "choices": all_plans(),
        "metavar": "plan",
        "help": "a name listed by 'plans'",
    },
}
_STREAM_OPTIONS = "--home --every --until"
_REGISTRY_OPTIONS = "--jdbc-table --jdbc-property"
_FEED_OPTIONS = "--alpha --beta --page-limit --poll-interval --from-end --batch-bytes"
_JOURNAL_OPTIONS = f"--journal --from-end --batch-bytes {_STREAM_OPTIONS}"
_MONITOR_OPTIONS = f"--vehicles --map --areas --make --daily-metres --zone --log-pings {_REGISTRY_OPTIONS}"
_OUTPUT_OPTIONS = "--output --show"
_COMMANDS: dict[str, tuple[Action, str]] = {
    "ingest": (
        _ingest,
        f"{_FEED_OPTIONS} --also --enrich-from {_REGISTRY_OPTIONS} {_STREAM_OPTIONS}",
    ),
    "monitor": (_monitor, f"{_MONITOR_OPTIONS} {_JOURNAL_OPTIONS}"),
    "export-snapshot": (
        _export_snapshot,
        f"name --snapshots {_MONITOR_OPTIONS} {_JOURNAL_OPTIONS}",
    ),
    "redeploy": (_redeploy, f"name --snapshots {_MONITOR_OPTIONS} {_JOURNAL_OPTIONS}"),
    "follow": (_run_consumer, f"follower {_JOURNAL_OPTIONS}"),
    "departures": (
        _monitor_departures,
        f"--plans --journal --batch-bytes {_STREAM_OPTIONS}",
    ),
    "dashboard": (_stream_dashboard, _JOURNAL_OPTIONS),
    "dashboard-positions": (_stream_positions, _JOURNAL_OPTIONS),
    "dashboard-colours": (_stream_colours, _STREAM_OPTIONS),
    "notices": (
        _send_notices,
        f"--notices --vehicles {_REGISTRY_OPTIONS} --home {_OUTPUT_OPTIONS}",
    ),
    "load-cities": (_load_cities, f"--map --home {_OUTPUT_OPTIONS}"),
    "load-areas": (_load_areas, f"--areas --home {_OUTPUT_OPTIONS}"),
    "extract-registry": (
        _extract_registry,
        f"--vehicles {_REGISTRY_OPTIONS} --home {_OUTPUT_OPTIONS}",
    ),
    "load-vins": (_load_vins, f"--file --home {_OUTPUT_OPTIONS}"),
    "restore-state": (_restore_state, "--documents --home"),
    "save-state": (_save_state, "--documents --home"),
    "query": (_query, f"predicate --home {_OUTPUT_OPTIONS}"),
    "select": (_mark, f"predicate --home {_OUTPUT_OPTIONS}"),
    "deselect": (_mark, f"predicate --home {_OUTPUT_OPTIONS}"),
    "run": (_run_plan, f"plan --data {_OUTPUT_OPTIONS}"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="milepost", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (action, options) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action, from_end=False)
        for option in options.split():
            command.add_argument(option, **_OPTIONS[option])
        if name.startswith("dashboard"):
            command.set_defaults(every=REFRESH_S)
    commands.add_parser("plans", help="List the plans that 'run' knows.")
    return parser
