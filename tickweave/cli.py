"""Market tick analytics on Spark: feed ingestion, OHLCV bars and labelled anomalies."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickweave.anomalies import placement
from tickweave.anomalies.export import (
    export_placement_result,
    export_training_set,
    write_ground_truth,
)
from tickweave.anomalies.injection import Injected, apply_scenario
from tickweave.anomalies.scenarios import STANDARD_SCENARIO, build_scenario_specs
from tickweave.anomalies.shapes import SHAPES
from tickweave.detection.incidents import find_incidents
from tickweave.jobs.catalog import discover_jobs, writes_output
from tickweave.operators.bars import BAR_WIDTH
from tickweave.operators.frames import FRAME_ORDER_COLUMNS
from tickweave.operators.records import inspect_records
from tickweave.operators.replay import FILE_ORDER, FILE_TAGS, price_lines_to_records
from tickweave.operators.series import index_rows
from tickweave.operators.watchlist import watchlist_symbols
from tickweave.plans.scratch import materialize
from tickweave.session import build_session
from tickweave.sources.price_files import read_price_lines
from tickweave.sources.sinks import CONSOLE, append_stream
from tickweave.sources.tables import SCHEMAS, stream_parquet
from tickweave.sources.topics import get_connector_settings, resolve_topic
from tickweave.sources.versioned import VersionedTable
from tickweave.sources.watchlist_file import read_watchlist_lines
from tickweave.streaming.bar_alerts import start_bar_anomalies
from tickweave.streaming.delivery import run_delivery
from tickweave.streaming.live import run_live_flow, start_ingestion, start_live_bars
from tickweave.streaming.replay import replay_export, run_replay_flow
from tickweave.streaming.windows import DEFAULT_LATENESS


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


OPTIONS = {
    "--frames": {
        "required": True,
        "help": "Parquet file or growing folder of captured feed frames",
    },
    "--watchlist": {"help": "text file of lines 'name, symbol' (default: all symbols)"},
    "--topic": {
        "required": True,
        "help": "kafka://host:port/name, or a folder that stands in for a topic",
    },
    "--partitions": {
        "type": int,
        "default": 1,
        "help": "partitions of a folder topic (default: %(default)s)",
    },
    "--sink": {"default": CONSOLE, "help": "a Parquet folder, or 'console' (default)"},
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--width": {"default": BAR_WIDTH, "help": "length of a bar (default: %(default)s)"},
    "--lateness": {
        "default": DEFAULT_LATENESS,
        "help": "how long a bar waits for late ticks (default: %(default)s)",
    },
    "--frame-order": {
        "action": "store_true",
        "help": "order ticks by the tags that 'ingest' adds, not by offset",
    },
    "--follow": {
        "action": "store_true",
        "help": "keep running after the backlog is done",
    },
    "--series": {
        "required": True,
        "help": "Parquet table of row_id, symbol, day_no, price and volume",
    },
    "--history": {
        "required": True,
        "help": "Parquet table of symbol, idx, price and volume",
    },
    "--labels": {
        "help": "Parquet table of symbol, label_type, start_idx and end_idx (default: none)"
    },
    "--scenario": {
        "help": "Parquet table of specs (default: the standard sixteen anomalies)"
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on an invalid spec instead of skipping it",
    },
    "--output": {"required": True, "help": "folder for the results"},
    "--count": {
        "type": int,
        "default": placement.DEFAULT_COUNT,
        "help": "anomalies per series (default: %(default)s)",
    },
    "--kinds": {
        "nargs": "+",
        "choices": list(SHAPES),
        "default": list(SHAPES),
        "help": "kinds to draw from",
    },
    "--min-gap": {
        "type": int,
        "default": placement.DEFAULT_MIN_GAP,
        "help": "padding in rows (default: %(default)s)",
    },
    "--seed": {
        "type": int,
        "default": placement.DEFAULT_SEED,
        "help": "seed of the draws (default: %(default)s)",
    },
    "--files": {"required": True, "help": "CSV file, folder or pattern"},
    "--ticker": {
        "help": "key and ticker field of the records (default: each line's Symbol, if it has one)"
    },
    "--start": {"type": utc_time, "help": "time of the first row (default: now)"},
    "--delay": {
        "type": float,
        "default": 1,
        "help": "seconds between the times of two rows (default: %(default)s)",
    },
    "--data": {"required": True, "help": "folder of input tables"},
    "job": {
        "choices": list(discover_jobs()),
        "metavar": "JOB",
        "help": "one of: %(choices)s",
    },
}


def ingest(spark: SparkSession, given: Namespace) -> None:
    """Publish the trades in feed frames to a topic."""
    topic = resolve_topic(given.topic, FRAME_ORDER_COLUMNS, given.partitions)
    query = start_ingestion(
        _read_frame_stream(spark, given),
        topic,
        given.checkpoint,
        _load_watchlist(spark, given),
        given.follow,
    )
    query.awaitTermination()


def live_bars(spark: SparkSession, given: Namespace) -> None:
    """Turn a trade topic into finished bars."""
    topic = resolve_topic(given.topic, FRAME_ORDER_COLUMNS if given.frame_order else ())
    query = start_live_bars(
        spark,
        topic,
        given.sink,
        given.checkpoint,
        given.width,
        given.lateness,
        given.follow,
    )
    query.awaitTermination()


def live(spark: SparkSession, given: Namespace) -> None:
    """Run 'ingest' and 'live-bars' together."""
    frames = _read_frame_stream(spark, given)
    watchlist = _load_watchlist(spark, given)
    topic = resolve_topic(given.topic, FRAME_ORDER_COLUMNS, given.partitions)
    run_live_flow(
        frames,
        watchlist,
        topic,
        given.sink,
        given.checkpoint,
        given.width,
        given.lateness,
        given.follow,
    )


def deliver(spark: SparkSession, given: Namespace) -> None:
    """Carry feed frames through a partitioned topic to a table of ticks numbered in feed order."""
    topic = resolve_topic(given.topic, FRAME_ORDER_COLUMNS, given.partitions)
    run_delivery(
        _read_frame_stream(spark, given),
        topic,
        given.output,
        given.checkpoint,
        given.follow,
    )


def watch_bars(spark: SparkSession, given: Namespace) -> None:
    """Turn a trade topic into finished bars, and flag those that move abnormally."""
    records = resolve_topic(given.topic).read_stream(spark)
    bar_args = (given.width, given.lateness)
    start_bar_anomalies(
        records, given.output, given.checkpoint, *bar_args, follow=given.follow
    ).awaitTermination()


def incidents(spark: SparkSession, given: Namespace) -> None:
    """Run the shape and volume detectors over recorded series, and store their merged findings."""
    labels = spark.read.parquet(given.labels) if given.labels else None
    find_incidents(spark.read.parquet(given.history), labels).write.parquet(
        given.output
    )


def inject(spark: SparkSession, given: Namespace) -> None:
    """Write a scenario of anomalies into series, and export them with their labels."""
    export_training_set(_run_injection(spark, given), given.output)


def inject_random(spark: SparkSession, given: Namespace) -> None:
    """Scatter random anomalies over series, and export them with their labels."""
    result = placement.inject_random(
        _load_series(spark, given), given.count, given.kinds, given.min_gap, given.seed
    )
    export_placement_result(result, given.output)


def replay(spark: SparkSession, given: Namespace) -> None:
    """Publish the rows of price CSVs to a topic."""
    lines = read_price_lines(spark, given.files, given.ticker, given.start)
    records = price_lines_to_records(
        lines, given.delay, own_symbols=given.ticker is None
    )
    resolve_topic(given.topic, FILE_TAGS, given.partitions).publish(records, FILE_ORDER)


def replay_series(spark: SparkSession, given: Namespace) -> None:
    """Publish an export of 'inject' to a topic. This is quicker than 'replay', as the columns are known."""
    topic = resolve_topic(given.topic, partitions=given.partitions)
    replay_export(
        spark, given.files, topic, given.start or datetime.now(UTC), given.delay
    )


def replay_scenario(spark: SparkSession, given: Namespace) -> None:
    """Write a scenario into series, export them, publish the files and consume them as ticks."""
    result = _run_injection(spark, given)
    write_ground_truth(result, given.output)
    run_replay_flow(
        result.series,
        resolve_topic(given.topic),
        given.output,
        given.start or datetime.now(UTC),
        given.delay,
    )


def log_topic(spark: SparkSession, given: Namespace) -> None:
    """Log any topic's records in readable form."""
    lines = inspect_records(resolve_topic(given.topic).read_stream(spark))
    append_stream(lines, given.sink, given.checkpoint, given.follow).awaitTermination()


def run(spark: SparkSession, given: Namespace) -> None:
    """Run a ready-made job on a folder of input tables, and store what it returns in the table 'result'."""
    job = discover_jobs()[given.job]
    result = (
        job(spark, given.data, given.output)
        if writes_output(job)
        else job(spark, given.data)
    )
    VersionedTable(spark, f"{given.output}/result").replace(result, given.job)


COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    ingest: "--frames --watchlist --topic --partitions --checkpoint --follow",
    live_bars: "--topic --sink --checkpoint --width --lateness --frame-order --follow",
    live: "--frames --watchlist --topic --partitions --sink --checkpoint --width --lateness --follow",
    deliver: "--frames --topic --partitions --output --checkpoint --follow",
    watch_bars: "--topic --output --checkpoint --width --lateness --follow",
    incidents: "--history --labels --output",
    inject: "--series --scenario --output --strict",
    inject_random: "--series --output --count --kinds --min-gap --seed",
    replay: "--files --topic --partitions --ticker --start --delay",
    replay_series: "--files --topic --partitions --start --delay",
    replay_scenario: "--series --scenario --topic --output --start --delay --strict",
    log_topic: "--topic --sink --checkpoint --follow",
    run: "job --data --output",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    parser = ArgumentParser(prog="tickweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(action=handler)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    args.action(
        build_session(settings=get_connector_settings(getattr(args, "topic", ""))), args
    )


def _read_frame_stream(spark: SparkSession, given: Namespace) -> DataFrame:
    return stream_parquet(spark, given.frames, SCHEMAS["feed_frames"])


def _load_watchlist(spark: SparkSession, given: Namespace) -> DataFrame | None:
    return (
        watchlist_symbols(read_watchlist_lines(spark, given.watchlist))
        if given.watchlist
        else None
    )


def _load_series(spark: SparkSession, given: Namespace) -> DataFrame:
    return materialize(
        index_rows(
            spark.read.parquet(given.series).dropna(subset=["price"]), ("row_id",)
        )
    )


def _run_injection(spark: SparkSession, given: Namespace) -> Injected:
    series = _load_series(spark, given)
    specs = (
        spark.read.parquet(given.scenario)
        if given.scenario
        else build_scenario_specs(series, STANDARD_SCENARIO)
    )
    return apply_scenario(series, specs, strict=given.strict)
