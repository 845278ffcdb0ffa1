"""Ingest, load and report on the call records and account changes of a mobile network."""

from __future__ import annotations

import inspect
import typing
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ringlake.catalog import discover_jobs
from ringlake.messages.changes import BILLS, BILLS_WITH_BINARY_AMOUNTS
from ringlake.messages.feeds import FEEDS, Feed, change_feed
from ringlake.plans.balance import reconcile_layers
from ringlake.plans.daily import backfill, catch_up, run_daily
from ringlake.plans.silver import VersionPolicy
from ringlake.session import build_session
from ringlake.sources.lake import Lake
from ringlake.sources.topics import EARLIEST, FileTopic, KafkaTopic
from ringlake.streaming.consumers import replay_quarantine, start_consumer
from ringlake.streaming.jobs import Pace, await_queries

_ARGUMENT_CONVERTERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    spark = build_session(arguments.master, dict(arguments.conf))
    return arguments.command(spark, arguments) or 0


def _run_job(spark: SparkSession, arguments: Namespace) -> None:
    """Run one job on a folder of exports or on a lake."""
    options = {
        name: (
            Pace(arguments.every, arguments.files_per_batch)
            if option_type is Pace
            else getattr(arguments, name)
        )
        for name, option_type in _get_job_options(arguments.job).items()
    }
    _deliver(arguments.job(spark, arguments.data_dir, **options), arguments)


def _consume(spark: SparkSession, arguments: Namespace) -> None:
    """Append a topic's messages to its table and quarantine those that cannot be decoded."""
    if arguments.brokers:
        topic_name = arguments.topic or arguments.feed
        topic = KafkaTopic(
            arguments.brokers, topic_name, arguments.start, dict(arguments.option)
        )
    else:
        topic = FileTopic(arguments.path, arguments.start, arguments.files_per_batch)
    await_queries(
        [
            start_consumer(
                _get_feed(arguments),
                topic,
                _open_lake(spark, arguments),
                arguments.every,
            )
        ]
    )


def _replay(spark: SparkSession, arguments: Namespace) -> None:
    """Reprocess a feed's quarantined messages and store those that now pass validation."""
    replay_quarantine(_get_feed(arguments), _open_lake(spark, arguments))


def _run_daily_load(spark: SparkSession, arguments: Namespace) -> None:
    """Move calls from the hot table to bronze and load one day of silver and gold."""
    run_daily(
        _open_lake(spark, arguments), arguments.date, VersionPolicy(arguments.versions)
    )


def _catch_up(spark: SparkSession, arguments: Namespace) -> None:
    """Move calls from the hot table to bronze and load every day made stale by new calls or log rows."""
    print(
        *sorted(
            catch_up(_open_lake(spark, arguments), VersionPolicy(arguments.versions))
        ),
        sep="\n",
    )


def _backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild silver and gold from bronze for a date range."""
    days = backfill(
        _open_lake(spark, arguments),
        arguments.first_day,
        arguments.last_day,
        VersionPolicy(arguments.versions),
    )
    print(*sorted(days), sep="\n")


def _check_consistency(spark: SparkSession, arguments: Namespace) -> int:
    """List the days on which bronze, silver and gold do not reconcile, and fail if there are any."""
    mismatched_days = (
        reconcile_layers(_open_lake(spark, arguments))
        .filter("NOT is_balanced")
        .orderBy("call_date")
        .collect()
    )
    for row in mismatched_days:
        print(*(f"{name}={value}" for name, value in row.asDict().items()))
    return 1 if mismatched_days else 0


def _run_sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run Spark SQL on the tables of a lake."""
    _open_lake(spark, arguments).create_views(arguments.first_day, arguments.last_day)
    _deliver(spark.sql(arguments.query), arguments)


def _list_unused_folders(spark: SparkSession, arguments: Namespace) -> None:
    """List the folders of the hot table whose calls have been moved to bronze."""
    print(*_open_lake(spark, arguments)["hot_calls"].unused_folders(), sep="\n")


def _open_lake(spark: SparkSession, arguments: Namespace) -> Lake:
    return Lake(spark, arguments.lake, dict(arguments.table))


def _get_feed(arguments: Namespace) -> Feed:
    if arguments.binary_amounts and arguments.feed == BILLS.topic:
        return change_feed(BILLS_WITH_BINARY_AMOUNTS)
    return FEEDS[arguments.feed]


def _deliver(rows: DataFrame, arguments: Namespace) -> None:
    if arguments.save:
        rows.write.parquet(arguments.save)
    else:
        rows.show(arguments.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("ringlake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    _add_key_value_option(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[..., int | None],
        *option_groups: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_group in option_groups:
            add_group(subparser)
        return subparser

    add_command("run", _run_job, _add_job_subcommands)
    add_command(
        "consume",
        _consume,
        _add_feed_options,
        _add_lake_options,
        _add_topic_options,
        _add_trigger_options,
    )
    add_command("replay", _replay, _add_feed_options, _add_lake_options)
    daily_parser = add_command(
        "daily", _run_daily_load, _add_lake_options, _add_versions_option
    )
    daily_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the day to load; by default today in UTC",
    )
    add_command("catch-up", _catch_up, _add_lake_options, _add_versions_option)
    add_command(
        "backfill",
        _backfill,
        _add_lake_options,
        _add_date_range_options,
        _add_versions_option,
    )
    add_command("check", _check_consistency, _add_lake_options)
    add_command(
        "sql", _run_sql, _add_lake_options, _add_date_range_options, _add_output_options
    ).add_argument("query")
    add_command("unused", _list_unused_folders, _add_lake_options)
    return parser


def _add_job_subcommands(parser: ArgumentParser) -> None:
    """Add one subcommand per job, with an option for each parameter after `spark` and `data_dir`."""
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        for option, option_type in _get_job_options(job).items():
            if option_type is Pace:
                _add_trigger_options(subparser)
            else:
                default = inspect.signature(job).parameters[option].default
                flag = f"--{option.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    type=_ARGUMENT_CONVERTERS[option_type],
                    default=default,
                    help=f"default: {default}",
                )
        _add_output_options(subparser)


def _get_job_options(job: Callable[..., DataFrame]) -> dict[str, type]:
    """Return the type of each parameter after `spark` and `data_dir`, unwrapping optional types."""
    hints = typing.get_type_hints(job)
    _spark, _data_dir, *option_names = inspect.signature(job).parameters
    return {
        name: next(iter(typing.get_args(hints[name])), hints[name])
        for name in option_names
    }


def _add_lake_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lake", required=True, help="the folder that holds the lake's tables"
    )
    _add_key_value_option(parser, "--table", "another location for one table")


def _add_feed_options(parser: ArgumentParser) -> None:
    parser.add_argument("feed", choices=list(FEEDS))
    parser.add_argument(
        "--binary-amounts",
        action="store_true",
        help="also accept bill amounts sent as base64",
    )


def _add_topic_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--path", help="Parquet files of archived messages")
    source_group.add_argument("--brokers", help="Kafka bootstrap servers")
    parser.add_argument(
        "--topic", help="the topic's name on the brokers; by default that of the feed"
    )
    parser.add_argument(
        "--start",
        default=EARLIEST,
        help="where the first run starts: earliest, latest or an offset",
    )
    _add_key_value_option(parser, "--option", "an option of the Kafka connector")


def _add_trigger_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", help='keep running, with a batch this often, such as "1 minute"'
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="by default a batch takes all files that wait",
    )


def _add_date_range_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--first-day", type=date.fromisoformat, help="by default the first stored day"
    )
    parser.add_argument(
        "--last-day", type=date.fromisoformat, help="by default the last stored day"
    )


def _add_versions_option(parser: ArgumentParser) -> None:
    choices = [policy.value for policy in VersionPolicy]
    parser.add_argument(
        "--versions",
        choices=choices,
        default="latest",
        help="the log versions that calls join",
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="otherwise, the number of rows to print"
    )


def _add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )
