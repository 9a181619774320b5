"""Hotel-booking warehouse jobs and reports. Secrets are read from settings files, never from arguments."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from staypipe.jobs import bookings as booking_jobs
from staypipe.jobs.bookings import (
    FollowNewestRow,
    FollowRunStart,
    IncrementalLoad,
    null_key_quarantine,
    stage_bookings,
)
from staypipe.jobs.hotels import take_in_deliveries, take_in_hotels
from staypipe.jobs.lakehouse import LakehouseRun
from staypipe.jobs.refresh import refresh_lakehouse
from staypipe.jobs.weather import (
    daily_store,
    load_daily_store,
    publish_weather,
    refresh_daily_store,
)
from staypipe.operators.hotels import build_directory
from staypipe.operators.sampling import sample_rows
from staypipe.plans.catalog import named_queries
from staypipe.plans.lakehouse import everything_in, sql_over_named_views
from staypipe.schemas import BOOKING_CHANGES, BOOKING_KEY
from staypipe.scratch import materialize
from staypipe.session import build_session
from staypipe.sources.control import ControlTable, UnregisteredSource
from staypipe.sources.dataset import Dataset
from staypipe.sources.files import (
    RECORD_FORMATS,
    Files,
    read_hotel_csv,
    read_lines,
    read_records,
    stream_records,
)
from staypipe.sources.geocoder import Geocoder, HttpGeocoder
from staypipe.sources.jdbc import Database
from staypipe.sources.lakehouse import Lakehouse
from staypipe.sources.table import KeyedTable, Quarantine, Table
from staypipe.sources.topic import KafkaTopic, Topic
from staypipe.streaming import bookings as booking_streams
from staypipe.streaming import weather as weather_streams
from staypipe.streaming.batches import StreamJob

Arguments = argparse.Namespace

WEATHER_STREAMS = {
    "readings": weather_streams.ingest_readings,
    "latest": weather_streams.track_latest,
    "cell-days": weather_streams.track_cell_days,
    "health": weather_streams.track_health,
    "sessions": weather_streams.track_sessions,
}
BOOKING_STREAMS = {
    "upsert": booking_streams.upsert_deliveries,
    "preferences": booking_streams.track_preferences,
    "idle-days": booking_streams.track_idle_days,
}


def _deliver(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=40)


def _get_control_table(spark: SparkSession, args: Arguments) -> ControlTable:
    return Lakehouse(spark, args.root).control


def _get_topic(spark: SparkSession, args: Arguments) -> Topic:
    return (
        KafkaTopic(spark, **args.kafka)
        if args.kafka
        else Lakehouse(spark, args.root).topic
    )


def _build_geocoder(args: Arguments) -> Geocoder | None:
    return HttpGeocoder(**args.geocoder) if args.geocoder else None


def _build_dataset(spark: SparkSession, args: Arguments) -> Dataset:
    return Dataset(
        spark,
        args.data,
        booking_files=args.bookings and Files(args.bookings, args.bookings_format),
        hotel_files=args.hotels and Files(args.hotels, args.hotels_format),
        weather_files=args.weather and Files(args.weather, args.weather_format),
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a dataset, or a report on the stored tables under a root."""
    _deliver(named_queries()[args.name](spark, args.data or args.root), args)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL on the views of a dataset, or on those of the stored tables under a root. SHOW VIEWS lists them."""
    _deliver(sql_over_named_views(spark, args.data or args.root, args.statement), args)


def run(spark: SparkSession, args: Arguments) -> None:
    """Run all loads and reports. To resume after a stop, give the same run start again."""
    database = Database(spark, **args.database) if args.database else None
    connections = {
        "database": database,
        "broker": _get_topic(spark, args),
        "geocoder": _build_geocoder(args),
    }
    whole = LakehouseRun(
        _build_dataset(spark, args),
        args.root,
        args.run_start,
        keep_pairs=args.keep_pairs,
        **connections,
    )
    whole.run().show()


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Take in what is new, and keep the stored matches and the warehouse's stay rows current."""
    store = Lakehouse(spark, args.root)
    data = _build_dataset(spark, args)
    store.start_from(data.booking_warehouse, data.load_control)
    print(
        refresh_lakehouse(
            store, everything_in(data), args.run_start, _build_geocoder(args)
        )
    )


def register(spark: SparkSession, args: Arguments) -> None:
    """Add sources to the control table as never loaded, and show all watermarks."""
    control = _get_control_table(spark, args)
    control.register(*args.sources)
    control.read().show(truncate=False)


def stage(spark: SparkSession, args: Arguments) -> None:
    """Replace the staging table with delivered booking files."""
    stage_bookings(
        read_records(spark, args.files, args.format),
        Table(spark, f"{args.root}/booking_staging"),
    )


def upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert the staged bookings from a source's watermark on into the warehouse, and advance the watermark."""
    staged = Table(spark, f"{args.root}/booking_staging").read()
    load = IncrementalLoad(
        args.source,
        KeyedTable(
            spark, f"{args.root}/booking_warehouse", staged.schema, keys=BOOKING_KEY
        ),
        _get_control_table(spark, args),
        (
            FollowRunStart()
            if args.lookback_days is None
            else FollowNewestRow(timedelta(days=args.lookback_days))
        ),
        null_key_quarantine(spark, f"{args.root}/keyless_bookings", staged.schema),
    )
    load.run_and_count(staged, args.run_start)


def resync(spark: SparkSession, args: Arguments) -> None:
    """Make the warehouse agree, below a source's watermark, with staged files that hold the whole of that source."""
    staged = Table(spark, f"{args.root}/booking_staging").read()
    target = KeyedTable(
        spark, f"{args.root}/booking_warehouse", staged.schema, keys=BOOKING_KEY
    )
    pending_from = FollowRunStart().lower_bound(
        _get_control_table(spark, args).watermark(args.source)
    )
    removed = Quarantine(spark, f"{args.root}/removed_bookings")
    booking_jobs.resync(staged, target, removed, pending_from).groupBy(
        "action"
    ).count().show()


def hotels(spark: SparkSession, args: Arguments) -> None:
    """Clean the well-formed hotel CSV files that are not loaded yet, and append them to the hotel table."""
    files = read_hotel_csv(spark, args.files)
    places = read_records(spark, args.gazetteer)
    take_in_hotels(Lakehouse(spark, args.root), files, places, _build_geocoder(args))


def deliveries(spark: SparkSession, args: Arguments) -> None:
    """Append the hotel CSV files that are not loaded yet, setting broken lines aside."""
    lines = read_lines(spark, args.files)
    places = read_records(spark, args.gazetteer)
    take_in_deliveries(
        Lakehouse(spark, args.root), lines, places, _build_geocoder(args)
    )


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish weather files, or a repeatable sample of them, to the topic."""
    publish_weather(
        sample_rows(read_records(spark, args.files), args.fraction, args.seed),
        _get_topic(spark, args),
    )


def store_weather(spark: SparkSession, args: Arguments) -> None:
    """Load weather files into the daily store, replacing the days that they hold."""
    store = daily_store(spark, f"{args.root}/daily_weather")
    unusable = Table(spark, f"{args.root}/unusable_readings")
    load_daily_store(read_records(spark, args.files), store, unusable)


def refresh_weather(spark: SparkSession, args: Arguments) -> None:
    """Upsert the topic's messages from a source's stored position on into the daily store."""
    store = daily_store(spark, f"{args.root}/daily_weather")
    refresh_daily_store(
        _get_topic(spark, args), store, _get_control_table(spark, args), args.source
    )


def _run_stream(job: StreamJob, args: Arguments) -> None:
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.writer.trigger(**trigger).start().awaitTermination()


def stream_weather(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the weather topic."""
    _run_stream(
        WEATHER_STREAMS[args.job](
            _get_topic(spark, args).stream(), f"{args.root}/streams/{args.job}"
        ),
        args,
    )


def stream_matches(spark: SparkSession, args: Arguments) -> None:
    """Match the topic's messages to the hotels that the hotel table holds when the stream starts."""
    directory = materialize(build_directory(Lakehouse(spark, args.root).hotels.read()))
    messages = _get_topic(spark, args).stream()
    _run_stream(
        weather_streams.match_hotels(
            messages, directory, f"{args.root}/streams/matches"
        ),
        args,
    )


def stream_bookings(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the booking deliveries that land in a folder."""
    changes = stream_records(spark, args.files, BOOKING_CHANGES, args.batch_bytes)
    _run_stream(
        BOOKING_STREAMS[args.job](changes, f"{args.root}/streams/{args.job}"), args
    )


def _settings_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text())
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"cannot read settings from {path}: {error}"
        ) from error


def _argument_specs() -> dict[str, dict]:
    """Every argument of any command. The default run start is taken here, before a source is opened."""
    settings = {"type": _settings_file, "metavar": "FILE"}
    return {
        "name": {
            "choices": named_queries(),
            "metavar": "NAME",
            "help": "one of those that 'list' shows",
        },
        "statement": {"help": "a Spark SQL query"},
        "files": {"help": "a file, folder or name pattern"},
        "source": {"help": "the name of the watermark in the control table"},
        "sources": {"nargs": "*", "help": "names for new watermarks"},
        "--data": {"required": True, "help": "the dataset folder"},
        "--root": {"required": True, "help": "the folder of the warehouse's tables"},
        "--gazetteer": {"required": True, "help": "Parquet files of known places"},
        "--output": {
            "help": "a new folder for the result as Parquet; without it, rows are printed"
        },
        "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
        "--bookings": {"help": "booking files to take in place of the dataset's"},
        "--bookings-format": {"choices": RECORD_FORMATS, "default": "avro"},
        "--hotels": {"help": "hotel files to take in place of the dataset's"},
        "--hotels-format": {"choices": ["csv", *RECORD_FORMATS], "default": "csv"},
        "--weather": {
            "help": "weather files or folders to take in place of the dataset's"
        },
        "--weather-format": {"choices": RECORD_FORMATS, "default": "parquet"},
        "--keep-pairs": {
            "action": "store_true",
            "help": "store the matches and stay rows, and not just count them",
        },
        "--format": {"choices": RECORD_FORMATS, "default": "parquet"},
        "--run-start": {
            "type": datetime.fromisoformat,
            "default": datetime.now(UTC),
            "help": "UTC; by default now",
        },
        "--lookback-days": {
            "type": float,
            "help": "follow the newest row, and read this far back for late ones",
        },
        "--fraction": {
            "type": float,
            "default": 1.0,
            "help": "the share of the rows to take",
        },
        "--seed": {"type": int, "default": 42},
        "--every": {
            "help": "an interval such as '5 minutes'; without it, work off the backlog and end"
        },
        "--batch-bytes": {"type": int, "help": "the most input for one micro-batch"},
        "--database": {
            **settings,
            "help": 'JSON: {"url": ..., "settings": {"user": ..., "password": ...}}',
        },
        "--kafka": {
            **settings,
            "help": 'JSON: {"servers": ..., "name": ..., "settings": {...}}',
        },
        "--geocoder": {
            **settings,
            "help": 'JSON: {"url": "...{query}...", "headers": {...}}',
        },
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staypipe", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    options = _argument_specs()

    def add(
        action: Callable[[SparkSession, Arguments], None], *arguments: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        command.set_defaults(action=action)
        for argument in arguments:
            command.add_argument(argument, **options[argument])
        return command

    commands.add_parser("list", help="Show the named queries.").set_defaults(
        action=None
    )
    for command in (
        add(query, "name", "--output", "--rows"),
        add(sql, "statement", "--output", "--rows"),
    ):
        location = command.add_mutually_exclusive_group(required=True)
        for argument in ("--data", "--root"):
            location.add_argument(argument, help=options[argument]["help"])
    delivered = [
        f"--{name}{end}"
        for name in ("bookings", "hotels", "weather")
        for end in ("", "-format")
    ]
    add(
        run,
        "--data",
        "--root",
        "--run-start",
        *delivered,
        "--geocoder",
        "--keep-pairs",
        "--database",
        "--kafka",
    )
    add(refresh, "--data", "--root", "--run-start", *delivered, "--geocoder")
    add(register, "sources", "--root")
    add(stage, "files", "--root", "--format")
    add(upsert, "source", "--root", "--run-start", "--lookback-days")
    add(resync, "source", "--root")
    add(hotels, "files", "--root", "--gazetteer", "--geocoder")
    add(deliveries, "files", "--root", "--gazetteer", "--geocoder")
    add(publish, "files", "--root", "--fraction", "--seed", "--kafka")
    add(store_weather, "files", "--root")
    add(refresh_weather, "source", "--root", "--kafka")
    add(stream_weather, "--root", "--every", "--kafka").add_argument(
        "job", choices=WEATHER_STREAMS
    )
    add(stream_matches, "--root", "--every", "--kafka")
    add(stream_bookings, "files", "--root", "--every", "--batch-bytes").add_argument(
        "job", choices=BOOKING_STREAMS
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.action is None:
        for name, function in named_queries().items():
            print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("staypipe").setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except UnregisteredSource as error:
        parser.exit(1, f"staypipe: {error}\n")
