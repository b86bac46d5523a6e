"""The command line: load feeds, run a report or job, answer SQL, or follow a landing folder."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from netcord.catalog import JOBS
from netcord.feeds.mapping import COMPLEX_FEED, FEEDS, RANKING_FEED
from netcord.plans.loads import FeedLoadError, load_feeds
from netcord.schema import FEED_NAMES, RANKINGS, get_schema
from netcord.session import build_session
from netcord.sources.database import Database
from netcord.sources.feed_files import stream_jsonl, read_bundles, read_responses
from netcord.sources.store import MissingTableError, Store
from netcord.sources.tables import Tables, open_tables, run_sql
from netcord.streaming import feeds, loading, rankings
from netcord.streaming.landing import read_landing

FEED_READERS = {"bundles": read_bundles, "responses": read_responses}
LIVE_LOADS = {f"load_{feed.name}": feed for feed in FEEDS}


def _track_country_stats(stream: DataFrame, root: str) -> DataStreamWriter:
    competitors = open_tables(stream.sparkSession, root)["competitors"]
    return rankings.track_country_figures(stream, root, competitors)


# Maps each streaming job name to its (input table or feed, job function).
STREAMS = {
    "append_ranking_lines": (RANKING_FEED.name, feeds.append_ranking_lines),
    "track_weekly_leaders": (RANKING_FEED.name, feeds.track_weekly_leaders),
    "upsert_venues": (COMPLEX_FEED.name, feeds.upsert_venues),
    "track_current_standings": (RANKINGS.name, rankings.track_current_standings),
    "track_country_figures": (RANKINGS.name, _track_country_stats),
    **{
        f"monitor_{f.name}": (f.name, partial(feeds.monitor_health, feed=f))
        for f in FEEDS
    },
    **{
        name: (f.name, partial(loading.load_live, feed=f))
        for name, f in LIVE_LOADS.items()
    },
}


class UsageError(Exception):
    """Raised when the arguments parse but are invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("netcord").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (UsageError, MissingTableError) as error:
        parser.error(str(error))
    except FeedLoadError as error:
        _output_result(error.report, options)
        return 1
    return 0


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in sorted(JOBS.items()):
        defaults = ", ".join(
            f"{key}={value!r}" for key, value in _get_job_defaults(job).items()
        )
        print(f"{name}({defaults})\n    {inspect.getdoc(job).splitlines()[0]}")


def _run_load(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    selected_feeds = [
        feed for feed in FEEDS if not options.only or feed.name in options.only
    ]
    _output_result(
        load_feeds(spark, _read_feeds(spark, options), options.store, selected_feeds),
        options,
    )


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.name]
    defaults, parameters = _get_job_defaults(job), {}
    for name, value in options.parameters:
        if name not in defaults:
            raise UsageError(
                f"{options.name} has no parameter {name}; it takes {list(defaults)}"
            )
        try:
            parameters[name] = int(value) if isinstance(defaults[name], int) else value
        except ValueError:
            raise UsageError(f"{name} must be a whole number, not {value!r}") from None
    spark = _create_session(options)
    _output_result(job(spark, _read_source(spark, options), **parameters), options)


def _run_sql_command(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    parameters = dict(options.parameters)
    _output_result(
        run_sql(spark, _read_source(spark, options), options.statement, parameters),
        options,
    )


def _run_stream(options: argparse.Namespace) -> None:
    table, job = STREAMS[options.name]
    spark = _create_session(options)
    landing_dir = options.landing
    batch_bytes = options.batch_bytes
    if options.format == "parquet":
        writer = job(
            read_landing(spark, landing_dir, get_schema(table), batch_bytes),
            options.store,
        )
    elif options.format == "responses" and options.name in LIVE_LOADS:
        feed = LIVE_LOADS[options.name]
        writer = loading.load_live_responses(
            spark, landing_dir, options.store, feed, batch_bytes
        )
    elif options.format == "bundles" and table in FEED_NAMES:
        writer = job(stream_jsonl(spark, landing_dir, batch_bytes), options.store)
    else:
        raise UsageError(f"{options.name} cannot follow {options.format}")
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _list_obsolete_folders(options: argparse.Namespace) -> None:
    for folder in (
        Store(_create_session(options), options.store).snapshot().obsolete_folders()
    ):
        print(folder)


def _get_job_defaults(job: Callable[..., DataFrame]) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(dict(options.conf))


def _read_source(spark: SparkSession, options: argparse.Namespace) -> Tables:
    if options.source.startswith("jdbc:"):
        tables = Database(options.source).tables(spark)
    else:
        tables = open_tables(spark, options.source)
    return tables.overlaid(_read_feeds(spark, options)) if options.feeds else tables


def _read_feeds(spark: SparkSession, options: argparse.Namespace) -> Tables:
    if options.format == "parquet":
        return Tables(FEED_NAMES, open_tables(spark, options.feeds).__getitem__)
    reader = FEED_READERS[options.format]
    return Tables(FEED_NAMES, lambda name: reader(spark, f"{options.feeds}/{name}"))


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _validate_location(text: str) -> str:
    if not text:
        raise argparse.ArgumentTypeError("the location is not set")
    return text


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    location_kwargs = {
        "type": _validate_location,
        "required": True,
        "metavar": "FOLDER",
    }
    format_kwargs = {
        "choices": ["parquet", *FEED_READERS],
        "default": "parquet",
        "help": "of feeds",
    }

    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    output_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    output_parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to a new folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=50, metavar="N", help="rows to print otherwise"
    )
    query_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    query_parser.add_argument(
        "--source", help="a store, an export or a JDBC URL", **location_kwargs
    )
    query_parser.add_argument(
        "--feeds", metavar="FOLDER", help="take the feeds from here instead"
    )
    query_parser.add_argument("--format", **format_kwargs)
    query_parser.add_argument(
        "--set", dest="parameters", help="a parameter", **key_value_kwargs
    )

    parser = argparse.ArgumentParser(prog="netcord", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(name, help=help_text, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs, "list the reports and jobs with their parameters")

    run_parser = add_command("run", _run, "run a report or job", query_parser)
    run_parser.add_argument("name", choices=JOBS, metavar="NAME")

    sql_parser = add_command(
        "sql", _run_sql_command, "answer a statement over the six tables", query_parser
    )
    sql_parser.add_argument("statement")

    load_parser = add_command(
        "load", _run_load, "load new feed documents into a store", output_parser
    )
    load_parser.add_argument(
        "--feeds", help="holds one entry per feed", **location_kwargs
    )
    load_parser.add_argument(
        "--store", help="created if it does not exist", **location_kwargs
    )
    load_parser.add_argument("--format", **format_kwargs)
    load_parser.add_argument("--only", action="append", choices=FEED_NAMES)

    stream_parser = add_command(
        "stream",
        _run_stream,
        "keep a store's table current from landing files",
        session_parser,
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", help="where files appear", **location_kwargs
    )
    stream_parser.add_argument("--format", **format_kwargs)
    stream_parser.add_argument(
        "--store", help="holds the output and the progress", **location_kwargs
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, metavar="N", help="input size of one batch"
    )

    obsolete_parser = add_command(
        "obsolete",
        _list_obsolete_folders,
        "list the folders that a store no longer reads",
        session_parser,
    )
    obsolete_parser.add_argument("--store", **location_kwargs)
    return parser
