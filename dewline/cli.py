"""Run the jobs and queries from a shell or a scheduler."""

import argparse
import inspect
import signal
import sys
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dewline import schemas
from dewline.functions.clock import MINUTE, as_utc
from dewline.jobs import (
    backup,
    bootstrap,
    export,
    ingest,
    maintenance,
    refresh,
    registration,
    serving,
)
from dewline.operators.messages import DEFAULT_NAMESPACE, MessageRules
from dewline.operators.rollups import REFRESH_LOOKBACK, ROLLUPS
from dewline.plans import extract
from dewline.plans.catalog import all_queries
from dewline.sources.message_log import BYTES_PER_BATCH, FILE_FORMATS, read_records
from dewline.sources.scratch import discarding_materialized
from dewline.sources.store import Store
from dewline.streaming import (
    alerts,
    current_state,
    ingestor,
    link_quality,
    unattended,
    windows,
)
from dewline.streaming.runner import run_until_stopped, wall_clock

# The streaming jobs that take one feed of decoded rows and no further settings.
_TRACKING_JOBS = {
    "readings": (ingestor.ingest_with_live_registry, schemas.READING_ARRIVALS),
    "latest-readings": (current_state.track_latest_readings, schemas.READING_ARRIVALS),
    "device-health": (current_state.track_device_health, schemas.HEARTBEAT_ARRIVALS),
    "rollups": (windows.track_rollups, schemas.READING_ARRIVALS),
    "site-windows": (windows.track_site_windows, schemas.READING_ARRIVALS),
    "temperature-alerts": (alerts.track_temperature_alerts, schemas.READING_ARRIVALS),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Missing or invalid settings are refused before Spark starts."""
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.builder.appName(f"dewline {options.command}").getOrCreate()
    # Times in SQL statements and in printed rows are in UTC, like the days of the tables.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    store = Store(spark, options.store)
    if (
        options.run not in (_init, _restore, _query)
        and not store.devices.version().number
    ):
        sys.exit(f"there is no store in {store.root}; create one with init")
    with discarding_materialized(spark):
        options.run(store, options)


def _init(store: Store, options: argparse.Namespace) -> None:
    """Create a store, and optionally load the core tables of an extract and roll them up."""
    bootstrap.create_store(store)
    if options.extract:
        dump = extract.read_all(store.spark, options.extract, *extract.CORE_TABLES)
        bootstrap.initialize_store(store, *dump)
        for rollup in ROLLUPS:
            refresh.build_rollup(
                store, rollup, store.readings.read(), until=options.as_of
            )
        _write_or_show(
            bootstrap.build_load_report(store).orderBy("table_name", "chunk"), options
        )


def _register_sites(store: Store, options: argparse.Namespace) -> None:
    """Add the sites in a folder of requests."""
    registration.register_sites(
        store, _read_source(store, options, schemas.SITE_REQUESTS), options.as_of
    )


def _register_devices(store: Store, options: argparse.Namespace) -> None:
    """Add the devices in a folder of requests."""
    requests = _read_source(store, options, schemas.DEVICE_REQUESTS)
    registration.register_devices(store, requests, options.as_of)


def _update_sites(store: Store, options: argparse.Namespace) -> None:
    """Rename and describe anew the sites in a folder of requests."""
    registration.update_sites(
        store, _read_source(store, options, schemas.SITE_REQUESTS), options.as_of
    )


def _update_devices(store: Store, options: argparse.Namespace) -> None:
    """Move the devices in a folder of requests to other sites."""
    requests = _read_source(store, options, schemas.DEVICE_REQUESTS)
    registration.update_devices(store, requests, options.as_of)


def _ingest(store: Store, options: argparse.Namespace) -> None:
    """Ingest a folder of message files in one batch."""
    ingest.ingest_log_files(
        store, options.source, options.format, _build_message_rules(options)
    )


def _upsert_readings(store: Store, options: argparse.Namespace) -> None:
    """Merge a folder of decoded readings."""
    ingest.upsert_readings(
        store, _read_source(store, options, schemas.READING_ARRIVALS)
    )


def _upsert_heartbeats(store: Store, options: argparse.Namespace) -> None:
    """Merge a folder of decoded heartbeats."""
    ingest.upsert_heartbeats(
        store, _read_source(store, options, schemas.HEARTBEAT_ARRIVALS)
    )


def _backfill(store: Store, options: argparse.Namespace) -> None:
    """Merge a folder of decoded readings, and repair the buckets too old for a refresh."""
    arrivals = _read_source(store, options, schemas.READING_ARRIVALS)
    _write_or_show(
        refresh.backfill_stale_rollups(store, arrivals, options.as_of), options
    )


def _repair(store: Store, options: argparse.Namespace) -> None:
    """Repair the buckets, too old for a refresh, that recently ingested backlog has changed."""
    refresh.repair_late_buckets(store, options.received_since, options.as_of)


def _replay_quarantine(store: Store, options: argparse.Namespace) -> None:
    """Recover the quarantined messages of devices that have been registered since."""
    _write_or_show(
        ingest.replay_quarantine(store, _build_message_rules(options)), options
    )


def _refresh(store: Store, options: argparse.Namespace) -> None:
    """Recompute the recent buckets of the rollups."""
    for minutes in options.minutes:
        refresh.refresh_rollup(
            store, minutes * MINUTE, options.as_of, timedelta(days=options.days)
        )


def _long_term_rollups(store: Store, _options: argparse.Namespace) -> None:
    """Rebuild the daily, weekly and monthly statistics from the hourly rollup."""
    refresh.rebuild_long_term_rollups(store)


def _retention(store: Store, options: argparse.Namespace) -> None:
    """Expire old days of both series, and print the folders that can now be removed."""
    _print_lines(maintenance.apply_retention(store, options.as_of, dict(options.keep)))


def _maintain(store: Store, options: argparse.Namespace) -> None:
    """Expire, refresh and compact, and print the expired folders that can now be removed."""
    _print_lines(maintenance.run_maintenance(store, options.as_of, dict(options.keep)))


def _unused(store: Store, _options: argparse.Namespace) -> None:
    """Print the paths that were replaced, expired or abandoned over six hours ago."""
    _print_lines([path for table in store.tables() for path in table.unused_paths()])


def _usage(store: Store, options: argparse.Namespace) -> None:
    """Show the files, bytes and rows of each table and day."""
    _write_or_show(
        maintenance.get_storage_usage(store).orderBy("table_name", "day"), options
    )


def _backup(store: Store, options: argparse.Namespace) -> None:
    """Copy every table to an empty folder."""
    backup.back_up(store, options.target)


def _restore(store: Store, options: argparse.Namespace) -> None:
    """Fill an empty store from a complete backup."""
    backup.restore(store, options.source)


def _export(store: Store, options: argparse.Namespace) -> None:
    """Export the readings received since the last export, and print the new folder."""
    readings = store.readings.read()
    devices = store.devices.read()
    if folder := export.export_changed_readings(
        readings, devices, options.target, options.limit
    ):
        print(folder)


def _dashboard(store: Store, options: argparse.Namespace) -> None:
    """Ingest a folder of message files, refresh the rollups and show every device."""
    messages = _read_source(store, options, schemas.MESSAGES)
    _write_or_show(
        serving.messages_to_dashboard(
            store, messages, options.as_of, _build_message_rules(options)
        ),
        options,
    )


def _sql(store: Store, options: argparse.Namespace) -> None:
    """Run a SQL query over the tables and views of the store."""
    serving.register_store_views(store, options.as_of)
    _write_or_show(store.spark.sql(options.statement), options)


def _query(store: Store, options: argparse.Namespace) -> None:
    """Run a ready-made query. The folder of an extract can stand in for the store."""
    query = all_queries()[options.name]
    parameters = inspect.signature(query).parameters
    values = {"as_of": options.as_of} if "as_of" in parameters else {}
    parsers = {datetime: _instant, int: int, str: str}
    for name, text in options.set:
        if name not in parameters or parameters[name].annotation not in parsers:
            sys.exit(f"{options.name} has no parameter {name} that can be set")
        values[name] = parsers[parameters[name].annotation](text)
    _write_or_show(query(store.spark, store.root, **values), options)


def _ingestor(store: Store, options: argparse.Namespace) -> None:
    """Ingest landed message files and refresh. With --every, stay up, expire and compact too."""
    messages = _read_source_stream(store, options, schemas.MESSAGES)
    rules = _build_message_rules(options)

    def refresh_rollups() -> None:
        refresh.refresh_rollups(store, wall_clock())

    with _stop_on_signal() as stop:
        if options.every is None:
            job = ingestor.ingest_stream(
                messages, store, rules, after_batch=refresh_rollups
            )
            run_until_stopped(job, stop)
        else:
            retention = dict(options.keep)
            unattended.run_unattended(
                messages, store, stop, rules, options.every, retention
            )


def _metrics(store: Store, options: argparse.Namespace) -> None:
    """Count the messages that land, by five-minute window and outcome."""
    messages = _read_source_stream(store, options, schemas.MESSAGES)
    with _stop_on_signal() as stop:
        job = ingestor.track_ingest_metrics(
            messages, store, _build_message_rules(options), options.every
        )
        run_until_stopped(job, stop)


def _track(store: Store, options: argparse.Namespace) -> None:
    """Keep a table current from decoded readings or heartbeats as they land."""
    start, schema = _TRACKING_JOBS[options.table]
    with _stop_on_signal() as stop:
        run_until_stopped(
            start(_read_source_stream(store, options, schema), store, options.every),
            stop,
        )


def _link_quality(store: Store, options: argparse.Namespace) -> None:
    """Match decoded readings with decoded heartbeats as both land."""
    readings = _read_source_stream(store, options, schemas.READING_ARRIVALS)
    heartbeats = _read_source_stream(
        store, options, schemas.HEARTBEAT_ARRIVALS, options.heartbeats
    )
    with _stop_on_signal() as stop:
        job = link_quality.track_readings_with_signal(
            readings, heartbeats, store, options.every
        )
        run_until_stopped(job, stop)


def _offline_alerts(store: Store, options: argparse.Namespace) -> None:
    """Alert on silent devices from decoded heartbeats, even when the whole fleet is silent."""
    heartbeats = _read_source_stream(store, options, schemas.HEARTBEAT_ARRIVALS)
    with _stop_on_signal() as stop:
        if options.every is None:
            run_until_stopped(alerts.track_offline_alerts(heartbeats, store), stop)
        else:
            alerts.monitor_offline_devices(
                heartbeats, store, options.every, stop, options.landing_delay
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dewline", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(run: Callable, *groups: Callable) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        added.add_argument(
            "--store", required=True, type=_folder, help="folder of the store"
        )
        for add_options in groups:
            add_options(added)
        return added

    command(_init, _clock, _output).add_argument(
        "--extract", type=_folder, help="folder to load"
    )
    command(_register_sites, _files, _clock)
    command(_register_devices, _files, _clock)
    command(_update_sites, _files, _clock)
    command(_update_devices, _files, _clock)
    command(_ingest, _files, _topics)
    command(_upsert_readings, _files)
    command(_upsert_heartbeats, _files)
    command(_backfill, _files, _clock, _output)
    command(_repair, _clock).add_argument(
        "--received-since", required=True, type=_instant
    )
    command(_replay_quarantine, _topics, _output)

    widths = [rollup.width // MINUTE for rollup in ROLLUPS]
    refreshing = command(_refresh, _clock)
    refreshing.add_argument(
        "--minutes", type=int, nargs="+", choices=widths, default=widths
    )
    refreshing.add_argument(
        "--days", type=int, default=REFRESH_LOOKBACK.days, help="how far back"
    )
    command(_long_term_rollups)
    command(_retention, _clock, _months)
    command(_maintain, _clock, _months)
    command(_unused)
    command(_usage, _output)
    command(_backup).add_argument(
        "--target", required=True, type=_folder, help="empty folder"
    )
    command(_restore).add_argument(
        "--source", required=True, type=_folder, help="a backup"
    )

    exporting = command(_export)
    exporting.add_argument(
        "--target", required=True, type=_folder, help="folder of the exports"
    )
    exporting.add_argument(
        "--limit", required=True, type=_instant, help="end of the receptions"
    )
    command(_dashboard, _files, _topics, _clock, _output)
    command(_sql, _clock, _output).add_argument("statement")
    querying = command(_query, _clock, _output)
    querying.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    querying.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    command(_ingestor, _files, _topics, _trigger, _months)
    command(_metrics, _files, _topics, _trigger)
    command(_track, _files, _trigger).add_argument("table", choices=_TRACKING_JOBS)
    command(_link_quality, _files, _trigger).add_argument(
        "--heartbeats",
        required=True,
        type=_folder,
        help="folder of the heartbeat files",
    )
    command(_offline_alerts, _files, _trigger).add_argument(
        "--landing-delay",
        type=_seconds,
        default=MINUTE,
        help="seconds from reception to landing",
    )
    return parser


def _files(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, type=_folder, help="folder of the input files"
    )
    parser.add_argument("--format", choices=FILE_FORMATS, default="parquet")


def _topics(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--namespace",
        type=_segment,
        default=DEFAULT_NAMESPACE,
        help="first segment of the topics",
    )
    parser.add_argument(
        "--apply-negative-offsets",
        action="store_true",
        help="read 10:00-05:00 as 15:00 UTC",
    )


def _clock(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", type=_instant, default=wall_clock(), help="default: now"
    )


def _months(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--keep",
        type=_table_and_months,
        action="append",
        default=list(maintenance.RETENTION.items()),
        metavar="TABLE=MONTHS",
        help="how long to keep a table that is partitioned by day; default: %(default)s",
    )


def _trigger(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        type=_seconds,
        help="seconds between batches; default: end when caught up",
    )
    parser.add_argument("--files-per-batch", type=int, help="most files in one batch")
    parser.add_argument(
        "--bytes-per-batch",
        type=int,
        help="default: 1 GiB, and no limit for the alert jobs",
    )


def _output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", type=_folder, help="new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )


def _folder(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _segment(text: str) -> str:
    return MessageRules(text).namespace


def _instant(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_message_rules(options: argparse.Namespace) -> MessageRules:
    return MessageRules(options.namespace, options.apply_negative_offsets)


def _table_and_months(text: str) -> tuple[str, int]:
    table, months = text.split("=")
    return table, int(months)


def _read_source(
    store: Store, options: argparse.Namespace, schema: StructType
) -> DataFrame:
    return read_records(store.spark, options.source, schema, options.format)


def _read_source_stream(
    store: Store,
    options: argparse.Namespace,
    schema: StructType,
    folder: str | None = None,
) -> DataFrame:
    # Alerts need their input in order, which cutting a backlog of unordered files would break.
    in_order = getattr(options, "table", options.command).endswith("-alerts")
    most_bytes = options.bytes_per_batch or (None if in_order else BYTES_PER_BATCH)
    read = partial(
        read_records, store.spark, folder or options.source, schema, options.format
    )
    return read(
        streaming=True,
        files_per_batch=options.files_per_batch,
        bytes_per_batch=most_bytes,
    )


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)


def _print_lines(lines: Sequence[str]) -> None:
    for line in lines:
        print(line)


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """An event that Ctrl+C or a termination request sets, instead of ending the process."""
    stop = threading.Event()
    requests = (signal.SIGINT, signal.SIGTERM)
    earlier = {
        number: signal.signal(number, lambda *_: stop.set()) for number in requests
    }
    try:
        yield stop
    finally:
        for number, handler in earlier.items():
            signal.signal(number, handler)
