"""Command-line interface to run the consumer, index an archive, or run a job."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession

from logflow.jobs.catalog import discover_jobs
from logflow.model import Scope
from logflow.plans.workspace import new_scratch_path, working_tables
from logflow.session import session_builder
from logflow.sources.sinks import write_table
from logflow.sources.spans import SpanIndex
from logflow.streaming.report import RunReport
from logflow.streaming.settings import JobSettings, parse_topics

# Number of result rows to display. The full result is always written.
PREVIEW_ROWS = 50
# Help text describing the fallback for each option that defaults to None.
_UNSET_PARAM_HELP = {
    "out_dir": "a new shared folder",
    "store_dir": "a trial store in the output folder",
    "archive_dir": "a copy of the log in the output folder",
    "moment": "a sample date, in a trial only",
    "keep_since": "a sample date, in a trial only",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("logflow").setLevel(logging.INFO)
    command = options.pop("command")
    spark = session_builder(f"logflow {command}").getOrCreate()
    if command == "consume":
        _run_consumer(spark, **options)
        return
    if command == "index":
        SpanIndex(spark, options["archive"]).update()
        return
    result_dir = options.pop("save_result") or new_scratch_path(spark, command)
    with working_tables(spark):
        result_df = write_table(discover_jobs()[command](spark, **options), result_dir)
    result_df.show(PREVIEW_ROWS, truncate=60)
    print(f"{result_df.count()} rows in {result_dir}")


def _run_consumer(
    spark: SparkSession, conf: list[str], once: bool, report: bool
) -> None:
    overrides = dict(setting.split("=", 1) for setting in conf)
    settings = JobSettings.from_conf({**spark.conf.getAll, **overrides})
    consumer = settings.consumer(spark, report=RunReport() if report else None)
    if once:
        consumer.catch_up()
        return
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: consumer.stop())
    consumer.follow(settings.interval, settings.keep_reports)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    consume_parser = subparsers.add_parser(
        "consume", help="Run the consumer that spark.app.* describes."
    )
    consume_parser.add_argument(
        "--conf", action="append", default=[], metavar="spark.app.NAME=VALUE"
    )
    consume_parser.add_argument(
        "--once", action="store_true", help="stop when caught up"
    )
    consume_parser.add_argument(
        "--report", action="store_true", help="print all offsets and ranges"
    )
    index_parser = subparsers.add_parser(
        "index", help="Add an archive's new files to its index of offsets."
    )
    index_parser.add_argument("archive", help="a folder of Parquet files")
    for name, job in discover_jobs().items():
        help_text = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        job_parser.add_argument("data_dir", help="the folder of input tables")
        job_parser.add_argument(
            "--save-result", metavar="DIR", help="where to write the result"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            is_timestamp = parameter.annotation == datetime | None
            parse, metavar = _get_value_parser(
                datetime.min if is_timestamp else parameter.default
            )
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            help_text = f"default: {_UNSET_PARAM_HELP[parameter.name] if default is None else default}"
            job_parser.add_argument(
                option, type=parse, default=default, metavar=metavar, help=help_text
            )
    return parser


def _get_value_parser(default: Any) -> tuple[Callable[[str], Any], str]:
    """Return the parser function and metavar for a job parameter, inferred from its default."""
    match default:
        case datetime():
            return _parse_timestamp, "ISO_TIME"
        case timedelta():
            return lambda text: timedelta(seconds=float(text)), "SECONDS"
        case Scope():
            return _scope, "/NAMESPACE/ROOT/GROUP"
        case int():
            return int, "N"
        case (first, *_):
            parse, metavar = _get_value_parser(first)
            return lambda text: tuple(map(parse, parse_topics(text))), f"{metavar},..."
        case None:
            return str, "DIR"
    return str, "TEXT"


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _scope(text: str) -> Scope:
    namespace, *root_parts, group_id = text.strip("/").split("/")
    return Scope(group_id, namespace, "/" + "/".join(root_parts))


if __name__ == "__main__":
    main()
