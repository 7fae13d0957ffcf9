"""Count place-tagged posts, publish the counts, and analyse the feed.

Specify a topic as kafka://host:port/name or a directory path. Arguments can be stored in a file and
passed as @file.
"""

import argparse
import inspect
import logging
import re
import shlex
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession

from placetally.catalog import get_streaming_jobs, get_queries
from placetally.defaults import IDLE_MINUTES
from placetally.loads.retention import expire_posts
from placetally.session import job_session
from placetally.sources.topics import Topic, topic_at
from placetally.streaming.folder_jobs import count_folder, start_preview
from placetally.streaming.lookup import follow_country
from placetally.streaming.publish import publish_counts
from placetally.streaming.recovery import recover_counts
from placetally.streaming.runner import Run, await_idle, follow_topic

# Command-line parser for each parameter type. Parameters of other types aren't exposed as options.
_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Topic: topic_at,
    Iterable[int]: lambda text: [int(number) for number in text.split(",")],
}
_ARGUMENT_PARSERS |= {
    arg_type | None: parse for arg_type, parse in _ARGUMENT_PARSERS.items()
}
_SHORT_FLAGS = {"country": ["-c"]}

# Default help text for shared parameters. A job's own docstring takes precedence.
_COMMON_HELP = {
    "archive": "The Parquet table of archived posts.",
    "data_dir": "The folder of the input tables.",
    "directory": "The Parquet table of known places.",
    "drop_folder": "A folder in which files of JSON lines land.",
    "lateness_minutes": "How far the watermark trails the latest event time.",
    "model_dir": "The folder of the saved model.",
    "size": "How many rows to keep of each group.",
    "target": "The folder to write to.",
    "window_minutes": "The length of a window.",
    "work_dir": "Holds what the query stores; a new folder below spark.checkpoint.dir by default.",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that the process exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("placetally").setLevel(options.log_level)
    options.run(job_session(dict(options.conf)), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "placetally", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.convert_arg_line_to_args = partial(shlex.split, comments=True)
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    _add_command(commands, "publish", _run_job, publish_counts)
    _add_command(commands, "recover", _run_job, recover_counts)
    _add_command(commands, "lookup", _lookup, follow_country, shows_rows=True)
    _add_command(commands, "count-folder", _run_job, count_folder)
    _add_command(commands, "expire", _run_job, expire_posts)
    preview = _add_command(
        commands, "preview", _preview, start_preview, shows_rows=True
    )
    preview.add_argument("--idle-seconds", type=float, default=IDLE_MINUTES * 60)

    jobs = commands.add_parser("follow", help="Run another job on a live topic.")
    jobs = jobs.add_subparsers(required=True, metavar="JOB")
    for name, job in get_streaming_jobs().items():
        command = _add_command(jobs, name, _follow, job)
        _add_options(command, follow_topic, skip={"name"})
        _add_options(command, Run)

    queries = commands.add_parser(
        "query", help="Run a query over the tables of a data folder."
    )
    queries = queries.add_subparsers(required=True, metavar="QUERY")
    for name, query in get_queries().items():
        command = _add_command(queries, name, _query, query, shows_rows=True)
        command.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    return parser


def _add_command(
    commands: argparse.Action,
    name: str,
    handler: Callable,
    function: Callable,
    shows_rows: bool = False,
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).partition("Args:")[0].replace("``", "")
    command = commands.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(run=handler, function=function)
    _add_options(command, function)
    if shows_rows:
        command.add_argument(
            "--show", type=int, default=20, help="how many rows to print at a time"
        )
    return command


def _add_options(
    command: argparse.ArgumentParser, function: Callable, skip: Iterable[str] = ()
) -> None:
    """Add the function's parameters as CLI options, with help text from the Args section of its docstring."""
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.annotation not in _ARGUMENT_PARSERS or name in skip:
            continue
        required = parameter.default is parameter.empty
        help_match = re.search(
            rf"^ {{4}}{name}: (.+(?:\n {{8}}.+)*)",
            inspect.getdoc(function),
            re.MULTILINE,
        )
        help_text = (
            help_match[1].replace("``", "")
            if help_match
            else _COMMON_HELP.get(name, "")
        )
        command.add_argument(
            *_SHORT_FLAGS.get(name, []),
            f"--{name.replace('_', '-')}",
            type=_ARGUMENT_PARSERS[parameter.annotation],
            required=required,
            default=None if required else parameter.default,
            help=(
                help_text
                if required or parameter.default is None
                else f"{help_text} (default: %(default)s)"
            ),
        )


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _call(
    function: Callable, options: argparse.Namespace, *leading: object, **further: object
):
    """Call the function, passing the options that match its signature as keyword arguments."""
    option_kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in inspect.signature(function).parameters
    }
    return function(*leading, **option_kwargs | further)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    _call(options.function, options, spark)


def _lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    matches = _call(
        follow_country,
        options,
        spark,
        report=lambda new_matches: new_matches.show(options.show, truncate=False),
    )
    print(f"{matches.count()} matches")


def _preview(spark: SparkSession, options: argparse.Namespace) -> None:
    query = _call(start_preview, options, spark)
    try:
        await_idle(query, options.idle_seconds)
    finally:
        query.stop()
    spark.table(options.table).show(options.show)


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    job = partial(_call, options.function, options)
    _call(
        follow_topic,
        options,
        spark,
        job=job,
        name=options.function.__name__,
        run=_call(Run, options),
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = _call(options.function, options, spark)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)
