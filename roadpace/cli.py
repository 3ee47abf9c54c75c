"""Command-line interface for running jobs and queries and inspecting job output."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadpace.jobs.anchored_route import AnchoredRouteJob
from roadpace.jobs.history import list_history
from roadpace.jobs.line_frames import InstantRouteJob, JamAlertJob
from roadpace.jobs.loads import DailyTotals, ReplaceWindows, UpsertMeans
from roadpace.jobs.log_files import load_logs, load_whole_files
from roadpace.jobs.publishing import PublishStream, publish_readings
from roadpace.jobs.reader_groups import ConsumerGroupReader
from roadpace.jobs.repairs import repair_quarantine
from roadpace.jobs.topic_windows import (
    ArrivalMeanJob,
    GroupedSpeedsJob,
    TumblingSpeedJob,
)
from roadpace.operators.offsets import get_start_offsets
from roadpace.plans.catalog import all_queries
from roadpace.session import build_session
from roadpace.sources.files import Location
from roadpace.sources.reports import VERSIONS_DIR, read_report
from roadpace.sources.store import Store
from roadpace.sources.synthetic import SyntheticFeed
from roadpace.sources.tables import read_parquet
from roadpace.sources.topic import PARTITIONS, SENSOR_TOPIC
from roadpace.streaming.closing import ClosedWindowMeans
from roadpace.streaming.episodes import JamEpisodes
from roadpace.streaming.job import CATCH_UP_S
from roadpace.streaming.landing import DeduplicateReadings, LandReadings
from roadpace.streaming.moving import LiveJamAlerts, LiveMovingMeans
from roadpace.streaming.records import ArchiveRecords, ReplayTopic
from roadpace.streaming.sensors import SensorBoard, SilentSensors
from roadpace.streaming.windows import (
    ActiveSensors,
    AnchoredMeans,
    NamedRouteMeans,
    RevisedMeans,
    RouteMeans,
)

STREAM_JOBS = {
    "tumbling-speed": TumblingSpeedJob,
    "grouped-speeds": GroupedSpeedsJob,
    "anchored-route": AnchoredRouteJob,
    "arrival-mean": ArrivalMeanJob,
    "jam-alert": JamAlertJob,
    "instant-route": InstantRouteJob,
    "publish-stream": PublishStream,
    "replay-topic": ReplayTopic,
    "archive-records": ArchiveRecords,
    "land-readings": LandReadings,
    "drop-resends": DeduplicateReadings,
    "closed-window-means": ClosedWindowMeans,
    "revised-means": RevisedMeans,
    "anchored-means": AnchoredMeans,
    "route-means": RouteMeans,
    "named-route-means": NamedRouteMeans,
    "live-moving-means": LiveMovingMeans,
    "live-jam-alerts": LiveJamAlerts,
    "jam-episodes": JamEpisodes,
    "sensor-board": SensorBoard,
    "silent-sensors": SilentSensors,
    "active-sensors": ActiveSensors,
}
LOAD_JOBS = {
    "upsert-means": UpsertMeans,
    "replace-windows": ReplaceWindows,
    "daily-totals": DailyTotals,
}

_ARGUMENTS = {
    "source": "the input: a file, a folder, or kafka://host:port for a topic",
    "output": "the folder of the job's tables and reports",
    "progress": "the folder of the stream's checkpoint",
    "destination": "where the result goes",
    "commits": "the Parquet table of the readers' commits",
    "group": "the name of the reader group",
    "table": "the name of the table or report",
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        print(_describe_queries(args.name))
        return
    logging.basicConfig()
    logging.getLogger("roadpace").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"roadpace {args.command}")
    result = args.run(spark, args)
    if result is not None and args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    if result is not None and args.show:
        result.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job: paths are positional, parameters are options."""
    parser = argparse.ArgumentParser(
        "roadpace", description="Road-sensor speed analytics."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str, doc_source: object, handler: Command, *arg_names: str
    ) -> argparse.ArgumentParser:
        description = _build_description(doc_source)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for arg_name in arg_names:
            command.add_argument(arg_name, help=_ARGUMENTS[arg_name])
        command.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        command.add_argument(
            "--save", help="a new folder for the result, as plain Parquet"
        )
        command.set_defaults(run=handler)
        return command

    def add_stream_command(
        name: str, doc_source: object, handler: Command, *extra_args: str
    ) -> argparse.ArgumentParser:
        command = _add_trigger_arguments(
            add_command(
                name, doc_source, handler, "source", "output", "progress", *extra_args
            )
        )
        command.add_argument(
            "--catch-up-s",
            type=float,
            default=CATCH_UP_S,
            help="longest wait of a correction",
        )
        command.add_argument(
            "--end-of-input", action="store_true", help="emit what is held back"
        )
        return command

    for name, job in STREAM_JOBS.items():
        _add_parameters(add_stream_command(name, job, partial(_run_stream, job)), job)
    command = add_stream_command(
        "resume-topic", _resume_topic, _resume_topic, "commits", "group"
    )
    command.add_argument("--topic", default=SENSOR_TOPIC, help="default: %(default)s")
    command.add_argument(
        "--partitions", type=int, default=PARTITIONS, help="default: %(default)s"
    )
    command = add_command(
        "consume-topic",
        ConsumerGroupReader,
        _consume_topic,
        "source",
        "output",
        "commits",
    )
    _add_parameters(_add_trigger_arguments(command), ConsumerGroupReader)
    for name, job in LOAD_JOBS.items():
        command = add_command(name, job, partial(_run_loads, job), "source", "output")
        command.add_argument(
            "--until", help="leave out slots that end after this ISO instant"
        )
        _add_parameters(command, job)
    add_command(
        "publish", publish_readings, _publish, "source", "destination", "output"
    )
    add_command("load-logs", load_logs, _load_logs, "source", "output")
    add_command("repair", repair_quarantine, _repair, "output")
    add_command(
        "load-whole-files", load_whole_files, _load_whole_files, "source", "output"
    )
    command = add_command("generate", SyntheticFeed, _generate, "destination")
    command.add_argument("rows", type=int)
    _add_parameters(command, SyntheticFeed)
    query_name_kwargs = {"choices": sorted(all_queries()), "metavar": "name"}
    command = add_command("query", _query, _query)
    command.add_argument(
        "name", help="as listed by the command queries", **query_name_kwargs
    )
    command.add_argument("data_dir")
    command = subparsers.add_parser("queries", help=inspect.getdoc(_describe_queries))
    command.add_argument("name", nargs="?", **query_name_kwargs)
    add_command("read", _read, _read, "output", "table")
    add_command("history", list_history, _history, "output")
    add_command("compact", _compact, _compact, "output")
    return parser


def _add_trigger_arguments(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
    command.add_argument("--every-s", type=float, help="keep running, at this interval")
    command.add_argument(
        "--batch-limit", type=int, help="files or offsets per micro-batch"
    )
    return command


def _build_description(doc_source: object) -> str:
    """Join a command's docstring with those of any base classes that define job parameters."""
    bases = doc_source.__mro__[1:] if inspect.isclass(doc_source) else ()
    bases_with_fields = [
        base
        for base in bases
        if dataclasses.is_dataclass(base) and dataclasses.fields(base)
    ]
    return "\n\n".join(map(inspect.getdoc, [doc_source, *bases_with_fields]))


def _parse_limit(text: str) -> float | None:
    return None if text == "none" else float(text)


def _parse_offsets(text: str) -> dict[int, int]:
    """Parse ``partition=offset,partition=offset`` into a partition-to-offset mapping."""
    pairs = (pair.split("=") for pair in text.split(","))
    return {int(partition): int(offset) for partition, offset in pairs}


def _add_parameters(command: argparse.ArgumentParser, job: type) -> None:
    converters = {float | None: _parse_limit, dict[int, int]: _parse_offsets}
    for field in dataclasses.fields(job):
        has_default = field.default is not dataclasses.MISSING
        type_kwargs = {"type": converters.get(field.type, field.type)}
        command.add_argument(
            f"--{field.name.replace('_', '-')}",
            default=argparse.SUPPRESS,
            required=not has_default and field.default_factory is dataclasses.MISSING,
            help=f"default: {field.default}" if has_default else None,
            **(
                {"action": argparse.BooleanOptionalAction}
                if field.type is bool
                else type_kwargs
            ),
        )


def _build_job(job: type, args: argparse.Namespace):
    field_names = {field.name for field in dataclasses.fields(job)}
    return job(
        **{name: value for name, value in vars(args).items() if name in field_names}
    )


def _run_stream(job: type, spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _build_job(job, args).run(
        spark,
        args.source,
        args.output,
        args.progress,
        every_s=args.every_s,
        batch_limit=args.batch_limit,
        end_of_input=args.end_of_input,
        catch_up_s=args.catch_up_s,
    )


def _resume_topic(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Resume a topic from a consumer group's offsets in the commits table."""
    commits = read_parquet(spark, args.commits, "offset_commits")
    args.start = get_start_offsets(commits, args.group, args.topic)
    return _run_stream(ReplayTopic, spark, args)


def _consume_topic(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    trigger_kwargs = {"every_s": args.every_s, "batch_limit": args.batch_limit}
    return _build_job(ConsumerGroupReader, args).run(
        spark, args.source, args.output, args.commits, **trigger_kwargs
    )


def _run_loads(job: type, spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    readings = read_parquet(spark, args.source, "sensor_readings")
    return _build_job(job, args).run(readings, args.output, args.until)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    readings = read_parquet(spark, args.source, "sensor_readings")
    return publish_readings(readings, args.destination, args.output)


def _load_logs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_logs(spark, args.source, args.output)


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return repair_quarantine(spark, args.output, args.output)


def _load_whole_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_whole_files(
        read_parquet(spark, args.source, "sensor_lines"), args.output
    )


def _generate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    feed = _build_job(SyntheticFeed, args).generate(spark, args.rows)
    feed.select("line").write.text(args.destination)
    return feed


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a directory of input tables."""
    return all_queries()[args.name](spark, args.data_dir)


def _describe_queries(name: str | None) -> str:
    """List the built-in queries, or describe one of them in full."""
    descriptions = {
        query_name: inspect.getdoc(query)
        for query_name, query in sorted(all_queries().items())
    }
    if name:
        return descriptions[name]
    return "\n".join(
        f"{query_name}: {text.splitlines()[0]}"
        for query_name, text in descriptions.items()
    )


def _read(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a table or report from a job's output directory."""
    store = Store(spark, args.output)
    if args.table in store.tables:
        return store.read(args.table)
    reports = [
        path.rpartition("/")[2] for path in Location(spark, args.output).glob("*report")
    ]
    if args.table in reports:
        return read_report(spark, args.output, args.table)
    available = ", ".join(sorted({*store.tables, *reports}))
    raise SystemExit(f"{args.output} holds only: {available or 'nothing'}")


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return list_history(spark, args.output)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files in a stopped job's output and list the obsolete paths."""
    store = Store(spark, args.output)
    for table in store.tables:
        store.commit(partial(store.compact, table))
    report_versions = Location(spark, args.output).glob(f"{VERSIONS_DIR}/*")
    print(
        *store.obsolete_folders(), *store.obsolete_markers(), *report_versions, sep="\n"
    )
