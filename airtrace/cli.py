"""Run the aircraft position jobs from the command line."""

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airtrace import catalog, files
from airtrace.flights.paths import export_daily_lines
from airtrace.functions.readings import MAX_ALTITUDE_M, MAX_SPEED_MS
from airtrace.models.ground import (
    load_ground_model,
    train_ground_model,
    with_ground_probability,
)
from airtrace.operators.cleaning import to_points
from airtrace.operators.feed import to_flagged_observations
from airtrace.operators.messages import decode_messages
from airtrace.plans.compaction import DEFAULT_ROWS_PER_FILE, compact_bronze
from airtrace.plans.correction import CorrectedLayers, rebuild_corrected
from airtrace.plans.incremental import merge_into_silver
from airtrace.plans.producer import publish_snapshots
from airtrace.plans.refresh import (
    Lake,
    rebuild_gold,
    rebuild_silver,
    reconcile_layers,
    refresh,
)
from airtrace.plans.replay import replay_from
from airtrace.plans.serving import add_to_history, export_gold, upsert_gold
from airtrace.quality.bronze import get_latest_with_total
from airtrace.quality.sensors import repair_altitudes, validate_ranges
from airtrace.quality.topic import quarantine_messages
from airtrace.reports import silver as silver_reports
from airtrace.schemas import OBSERVATION, REGION, SNAPSHOT, TRACK
from airtrace.scratch import temporary_tables
from airtrace.session import build_session
from airtrace.sources.layers import read_layer, replace_layer, stream_layer
from airtrace.sources.serving import JdbcServingTable, ServingTable
from airtrace.sources.tables import PERIODS, reading_table, track_table
from airtrace.sources.topics import FolderTopic, KafkaTopic, Topic
from airtrace.streaming.alerts import QualityStream, RegionAlertStream, SignalLossStream
from airtrace.streaming.end_to_end import serve_feed
from airtrace.streaming.ingest import run_producer_and_consumer, start_consumer
from airtrace.streaming.layers import GoldStream, SilverStream, TimelyStream
from airtrace.streaming.live import CountryWindowStream, FlightStream, PositionStream
from airtrace.streaming.running import await_queries

Command = Callable[[SparkSession, Namespace], None]

# Read credentials from the environment to keep them out of process lists and shell history.
JDBC_CREDENTIALS = {"user": "AIRTRACE_JDBC_USER", "password": "AIRTRACE_JDBC_PASSWORD"}

OBSERVATION_STREAMS = {
    "silver": SilverStream,
    "hourly-silver": partial(SilverStream, period="hour"),
    "gold": GoldStream,
    "positions": PositionStream,
    "country-windows": CountryWindowStream,
    "flights": FlightStream,
    "signal-loss": SignalLossStream,
}


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_OPTIONS = {
    "snapshots": {"help": "folder of landed feed responses"},
    "topic": {"help": "topic name with --servers, otherwise a folder of records"},
    "servers": {"help": "the brokers' bootstrap servers"},
    "broker-option": {
        "action": "append",
        "nargs": 2,
        "metavar": ("NAME", "VALUE"),
        "help": "an option for the Kafka connector; may be repeated",
    },
    "bronze": {"help": "Bronze folder"},
    "silver": {"help": "Silver folder"},
    "gold": {"help": "Gold folder"},
    "regions": {"help": "table of watched boxes"},
    "serving": {"help": "table name with --jdbc-url, otherwise a folder"},
    "jdbc-url": {
        "help": f"database address; set {' and '.join(JDBC_CREDENTIALS.values())}"
    },
    "checkpoint": {"help": "folder in which streams record their progress"},
    "every": {
        "help": "keep running at this interval, such as '30 seconds', instead of draining"
    },
    "start": {
        "choices": ("latest", "earliest"),
        "default": "latest",
        "help": "on a first start",
    },
    "output": {"help": "folder to write to"},
    "period": {
        "choices": tuple(PERIODS),
        "help": "how a Silver that is merged into is divided",
    },
    "batch-name": {"help": "identifies this Gold; a name is added only once"},
    "since": {
        "type": _parse_timestamp,
        "help": "ISO time, UTC unless it has an offset",
    },
    "max-rows-per-file": {"type": int, "default": DEFAULT_ROWS_PER_FILE},
    "max-altitude-m": {"type": float, "default": MAX_ALTITUDE_M},
    "max-speed-ms": {"type": float, "default": MAX_SPEED_MS},
    "table": {"choices": tuple(OBSERVATION_STREAMS), "help": "what to keep current"},
    "model": {"help": "folder of the saved model"},
    "statement": {"help": f"SQL over the view '{silver_reports.SILVER_VIEW}'"},
    "name": {
        "choices": sorted(catalog.queries()),
        "metavar": "NAME",
        "help": "see 'list'",
    },
    "data": {"help": "folder of input tables"},
}
_BROKER_OPTIONS = ("servers", "broker-option")
_COMMANDS: dict[str, tuple[Command, Sequence[str], Sequence[str]]] = {}


def _command(name: str, *required: str, optional: Sequence[str] = ()) -> Callable:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, required, optional)
        return handler

    return register


def _build_topic(args: Namespace) -> Topic:
    if not args.servers:
        return FolderTopic(args.topic)
    return KafkaTopic(args.servers, args.topic, dict(args.broker_option or ()))


def _build_serving_table(spark: SparkSession, args: Namespace) -> ServingTable:
    if not args.jdbc_url:
        return track_table(spark, args.serving)
    credentials = {
        key: os.environ[name]
        for key, name in JDBC_CREDENTIALS.items()
        if name in os.environ
    }
    return JdbcServingTable(spark, args.jdbc_url, args.serving, credentials)


def _readings_for_output(spark: SparkSession, path: str, args: Namespace) -> DataFrame:
    files.require_disjoint_paths(spark, path, args.output)
    return read_layer(spark, path, OBSERVATION)


def _show(df: DataFrame) -> None:
    df.show(50, truncate=False)


@_command("publish", "snapshots", "topic", optional=_BROKER_OPTIONS)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish one message per aircraft state from all feed snapshots."""
    publish_snapshots(spark, args.snapshots, _build_topic(args))


@_command(
    "ingest",
    "topic",
    "bronze",
    "checkpoint",
    optional=[*_BROKER_OPTIONS, "start", "every"],
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append the topic's messages to Bronze."""
    topic = _build_topic(args)
    await_queries(
        start_consumer(
            spark, topic, args.bronze, args.checkpoint, args.start, args.every
        )
    )


@_command(
    "relay",
    "snapshots",
    "topic",
    "bronze",
    "checkpoint",
    optional=[*_BROKER_OPTIONS, "every"],
)
def _relay(spark: SparkSession, args: Namespace) -> None:
    """Publish feed snapshots as they arrive and append the messages to Bronze."""
    run_producer_and_consumer(
        spark,
        args.snapshots,
        _build_topic(args),
        args.bronze,
        args.checkpoint,
        args.every,
    )


@_command("silver", "bronze", "silver", optional=["period"])
def _rebuild_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver from Bronze and preview its latest readings."""
    rebuild_silver(spark, args.bronze, args.silver, args.period)
    _show(
        silver_reports.latest_observations(
            read_layer(spark, args.silver, OBSERVATION), 10
        )
    )


@_command("gold", "silver", "gold")
def _rebuild_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Gold from Silver."""
    rebuild_gold(spark, args.silver, args.gold)


@_command("export", "gold", "serving", optional=["jdbc-url"])
def _export(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the serving table with Gold."""
    export_gold(spark, args.gold, _build_serving_table(spark, args))


@_command("upsert", "gold", "serving", optional=["jdbc-url"])
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert Gold into the serving table, preserving newer and unmatched tracks."""
    with temporary_tables(spark) as materializer:
        upsert_gold(
            read_layer(spark, args.gold, TRACK),
            _build_serving_table(spark, args),
            materializer,
        )


@_command("history", "gold", "output", "batch-name")
def _update_history(spark: SparkSession, args: Namespace) -> None:
    """Add Gold to a table of lifetime track totals, exactly once per batch name."""
    gold = read_layer(spark, args.gold, TRACK)
    add_to_history(gold, track_table(spark, args.output), args.batch_name)


@_command("refresh", "bronze", "silver", "gold", "serving", optional=["jdbc-url"])
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver, Gold and the serving table, and reconcile them."""
    lake = Lake(args.bronze, args.silver, args.gold)
    serving = _build_serving_table(spark, args)
    refresh(spark, lake, serving)
    _show(reconcile_layers(spark, lake, serving))


@_command(
    "serve-feed",
    *("snapshots", "topic", "bronze", "checkpoint", "silver", "gold", "serving"),
    optional=[*_BROKER_OPTIONS, "jdbc-url"],
)
def _serve_feed(spark: SparkSession, args: Namespace) -> None:
    """Process new feed snapshots through every layer into the serving table."""
    lake = Lake(args.bronze, args.silver, args.gold)
    serve_feed(
        spark,
        args.snapshots,
        _build_topic(args),
        lake,
        args.checkpoint,
        _build_serving_table(spark, args),
    )


@_command("inspect", "bronze")
def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Show the Bronze row count and latest rows."""
    _show(get_latest_with_total(read_layer(spark, args.bronze, OBSERVATION)))


@_command("report", "silver")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Show the busiest countries, the highest-altitude readings and the mean speed by country."""
    silver = silver_reports.register_silver(spark, args.silver)
    _show(silver_reports.top_countries(silver))
    _show(silver_reports.highest_observations(silver))
    _show(silver_reports.speed_by_country(silver))


@_command("sql", "silver", "statement", optional=["output"])
def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run ad hoc SQL on Silver, show a preview, and optionally write the full result to --output."""
    if args.output:
        _show(
            silver_reports.export_sql(spark, args.silver, args.statement, args.output)
        )
    else:
        silver_reports.register_silver(spark, args.silver)
        _show(spark.sql(args.statement))


@_command("merge", "topic", "silver", "period", optional=_BROKER_OPTIONS)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the topic's messages into a Silver layer partitioned by the same period."""
    observations = decode_messages(_build_topic(args).read(spark))
    silver = reading_table(spark, args.silver, args.period)
    with temporary_tables(spark) as materializer:
        _show(
            merge_into_silver(silver, observations, materializer)
            .groupBy("merge_action")
            .count()
        )


@_command(
    "maintain",
    "table",
    "output",
    optional=["bronze", "topic", *_BROKER_OPTIONS, "every"],
)
def _maintain(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table by streaming from Bronze or from the topic."""
    if bool(args.bronze) == bool(args.topic):
        raise SystemExit("Give either --bronze or --topic")
    if args.bronze:
        observations = stream_layer(spark, args.bronze, OBSERVATION)
    else:
        observations = decode_messages(_build_topic(args).subscribe(spark))
    await_queries(
        OBSERVATION_STREAMS[args.table](spark, args.output).start(
            observations, args.every
        )
    )


@_command(
    "watch-regions", "topic", "regions", "output", optional=[*_BROKER_OPTIONS, "every"]
)
def _watch_regions(spark: SparkSession, args: Namespace) -> None:
    """Raise alerts for aircraft inside the monitored regions."""
    job = RegionAlertStream(spark, args.output, read_layer(spark, args.regions, REGION))
    await_queries(
        job.start(decode_messages(_build_topic(args).subscribe(spark)), args.every)
    )


@_command("timely", "topic", "output", optional=[*_BROKER_OPTIONS, "every"])
def _route_late_readings(spark: SparkSession, args: Namespace) -> None:
    """Write clean, on-time readings to an append-only table and route the rest to a side table."""
    await_queries(
        TimelyStream(spark, args.output).start(
            _build_topic(args).subscribe(spark), args.every
        )
    )


@_command("monitor", "topic", "output", optional=[*_BROKER_OPTIONS, "every"])
def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Track throughput and invalid-message metrics for the topic."""
    await_queries(
        QualityStream(spark, args.output).start(
            _build_topic(args).subscribe(spark), args.every
        )
    )


@_command("compact", "bronze", "output", optional=["max-rows-per-file"])
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of Bronze with few files per day."""
    compact_bronze(spark, args.bronze, args.output, args.max_rows_per_file)


@_command("replay", "topic", "since", "output", optional=_BROKER_OPTIONS)
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay the topic from a timestamp and write the decoded messages to a new directory."""
    replay_from(_build_topic(args).read(spark), args.since, args.output)


@_command("quarantine", "topic", "output", optional=_BROKER_OPTIONS)
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split the topic into accepted and quarantined messages."""
    if not args.servers:
        files.require_disjoint_paths(spark, args.topic, args.output)
    _, quarantined = quarantine_messages(_build_topic(args).read(spark), args.output)
    _show(quarantined.groupBy("reason").count())


@_command("validate", "silver", "output", optional=["max-altitude-m", "max-speed-ms"])
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Split Silver into valid and quarantined readings using range checks."""
    silver = _readings_for_output(spark, args.silver, args)
    _, quarantined = validate_ranges(
        silver, args.output, args.max_altitude_m, args.max_speed_ms
    )
    _show(quarantined.groupBy("violations").count())


@_command("repair", "bronze", "output")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Write the flight-path points with their altitude spikes corrected."""
    points = to_points(_readings_for_output(spark, args.bronze, args))
    replace_layer(repair_altitudes(points), args.output)


@_command("correct", "silver", "output")
def _correct(spark: SparkSession, args: Namespace) -> None:
    """Validate and repair Silver, then aggregate the result into a separate Gold layer."""
    rebuild_corrected(spark, args.silver, CorrectedLayers.under(args.output))


@_command("geojson", "bronze", "output")
def _export_geojson(spark: SparkSession, args: Namespace) -> None:
    """Export each day's flight paths as GeoJSON lines."""
    export_daily_lines(
        to_points(_readings_for_output(spark, args.bronze, args)), args.output
    )


@_command("train-ground", "snapshots", "model")
def _train_ground(spark: SparkSession, args: Namespace) -> None:
    """Train a classifier on the feed's on-ground flag and save it to a new directory."""
    labelled = to_flagged_observations(read_layer(spark, args.snapshots, SNAPSHOT))
    train_ground_model(labelled, args.model)


@_command("score-ground", "bronze", "model", "output")
def _score_ground(spark: SparkSession, args: Namespace) -> None:
    """Write the Bronze readings with their predicted on-ground probability."""
    bronze = _readings_for_output(spark, args.bronze, args)
    replace_layer(
        with_ground_probability(bronze, load_ground_model(args.model)), args.output
    )


@_command("query", "name", "data", optional=["output"])
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on the input tables and show the result or write it to a new directory."""
    result = catalog.queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="airtrace", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries that 'query' can run.")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, using the given Spark session or creating one if needed."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("airtrace").setLevel(logging.INFO)
    args.run(spark or build_session(f"airtrace {args.command}"), args)
