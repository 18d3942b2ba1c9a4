"""The command line: run jobs and streams on a warehouse, look after its tables, run queries."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rosterlake.catalog import all_queries
from rosterlake.conduct.strikes import run_strike_job
from rosterlake.conduct.wording import reflag_history
from rosterlake.operators.words import WordMatcher
from rosterlake.plans import daily_run, feed_streams, history_days, topic_streams
from rosterlake.quality.csv_intake import audit_incoming
from rosterlake.session import build_session
from rosterlake.sources.database import Database
from rosterlake.sources.feeds import FEEDS
from rosterlake.sources.table import Table
from rosterlake.sources.topic import read_folder_stream, read_kafka_stream, tail_folder
from rosterlake.sources.word_list import read_word_list
from rosterlake.warehouse import Warehouse

Command = Callable[[Namespace], None]

# Database credentials come from the environment, as arguments show in process lists.
_CREDENTIAL_ENV_VARS = {
    "user": "ROSTERLAKE_DB_USER",
    "password": "ROSTERLAKE_DB_PASSWORD",
}
_FEEDS = {feed.name: feed for feed in FEEDS}
_EXTRACT_HELP = "a folder with one Parquet dataset per archived feed or stored table"


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rosterlake").setLevel(logging.INFO)
    options.command(options)


def daily(options: Namespace) -> None:
    """Run the loads and reports that are due, or resume a run that failed."""
    daily_run.run_due_jobs(_get_warehouse(options), options.at)


def job(options: Namespace) -> None:
    """Run one load or report, whether or not it is due."""
    jobs = {
        job.name: job
        for job in daily_run.build_jobs(_get_warehouse(options), options.at)
    }
    _show(jobs[options.name].run())


def strikes(options: Namespace) -> None:
    """Move staged messages into the history, recount strikes and deactivate."""
    run_strike_job(_get_warehouse(options), options.at, options.follow_raises)


def days(options: Namespace) -> None:
    """Merge waiting timeframe deliveries day by day, each followed by that day's dismissals."""
    _show(history_days.process_pending_days(_get_warehouse(options)))


def stream(options: Namespace) -> None:
    """Run a streaming job on the message topic."""
    warehouse = _get_warehouse(options)
    if options.kafka:
        records = read_kafka_stream(warehouse.spark, *options.kafka, tail=options.tail)
    elif options.tail:
        records = tail_folder(options.folder, warehouse.start_offsets(options.name))
    else:
        records = read_folder_stream(warehouse.spark, options.folder)
    words = WordMatcher(read_word_list(warehouse.spark, options.words))
    start = topic_streams.STREAMS[options.name]
    start(records, words, warehouse, **_get_trigger_kwargs(options)).awaitTermination()


def follow(options: Namespace) -> None:
    """Run a streaming job on the leave or the timeframe feed."""
    arguments = (options.name, options.folder, _get_warehouse(options), options.at.year)
    feed_streams.start(*arguments, **_get_trigger_kwargs(options)).awaitTermination()


def reflag(options: Namespace) -> None:
    """Flag the stored message history again with a new word list."""
    warehouse = _get_warehouse(options)
    _show(
        reflag_history(
            warehouse, WordMatcher(read_word_list(warehouse.spark, options.words))
        )
    )


def audit(options: Namespace) -> None:
    """Check the files that wait in a feed's drop folder, without loading them."""
    _show(audit_incoming(_get_warehouse(options), _FEEDS[options.feed]))


def redeliver(options: Namespace) -> None:
    """Put the archived feeds of an extract into the drop folders, to rebuild a warehouse."""
    daily_run.replay_all_feeds(_get_warehouse(options), options.extract)


def adopt(options: Namespace) -> None:
    """Start a table from existing Parquet data, which stays where it is."""
    _get_table(options).adopt(options.parquet)


def show(options: Namespace) -> None:
    """Print the first rows of a table."""
    _show(_get_table(options).read())


def export(options: Namespace) -> None:
    """Replace the table of the same name in a relational database with a table's rows."""
    _get_database(options).replace(_get_table(options).read(), options.table)


def fetch(options: Namespace) -> None:
    """Replace a table with a database table or view that has the same column names."""
    rows = _get_database(options).read(
        options.source or options.table, options.split_by
    )
    _get_table(options).replace(rows, keep_if_empty=True)


def restore(options: Namespace) -> None:
    """Undo the last change of a table."""
    _get_table(options).restore()


def compact(options: Namespace) -> None:
    """Rewrite the small files that frequent appends have left in a table."""
    _get_table(options).compact()


def expired(options: Namespace) -> None:
    """List the folders of a table that only old versions need."""
    warehouse = _get_warehouse(options)
    # Listing folders reads no row, so the table's columns need not be known.
    for folder in warehouse.table(options.table, "unread string").expired_folders(
        options.keep
    ):
        print(folder)


def queries(options: Namespace) -> None:
    """List the queries."""
    for name, function in all_queries().items():
        print(f"{name}: {function.__doc__.splitlines()[0]}")


def query(options: Namespace) -> None:
    """Run a query over an extract."""
    result = all_queries()[options.name](_session(options), options.extract)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _session(options: Namespace) -> SparkSession:
    return build_session(dict(options.conf))


def _get_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_session(options), options.warehouse, options.multiline_csv)


def _get_table(options: Namespace) -> Table:
    return getattr(_get_warehouse(options), options.table)


def _get_database(options: Namespace) -> Database:
    login = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    properties = dict(options.property) | login
    return Database(
        _session(options), options.jdbc_url, properties, options.connections
    )


def _get_trigger_kwargs(options: Namespace) -> dict[str, str | None]:
    """The `interval` argument for a stream, unless the stream is to use its own default."""
    return {"interval": options.interval} if options.once or options.interval else {}


def _show(rows: DataFrame) -> None:
    rows.show(50, truncate=100)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rosterlake", description=__doc__)
    _add_key_value_arg(parser, "--conf", "a Spark setting")
    parser.add_argument(
        "--multiline-csv", action="store_true", help="allow breaks inside quotes"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    now = datetime.now(UTC)

    def add(command: Command) -> ArgumentParser:
        summary = command.__doc__
        added = commands.add_parser(command.__name__, help=summary, description=summary)
        added.set_defaults(command=command)
        return added

    def on_warehouse(
        command: Command, run_time: datetime | None = None
    ) -> ArgumentParser:
        added = add(command)
        added.add_argument("warehouse", help="the warehouse folder")
        if run_time:
            about = (
                "the run time in ISO format, UTC unless it says otherwise (%(default)s)"
            )
            added.add_argument(
                "--at", type=datetime.fromisoformat, default=run_time, help=about
            )
        return added

    def on_table(command: Command, but: str | None = None) -> ArgumentParser:
        added = on_warehouse(command)
        names = [name for name in Warehouse.table_names() if name != but]
        added.add_argument("table", choices=names, metavar="table", help="%(choices)s")
        return added

    morning = daily_run.latest_run_time(now)
    on_warehouse(daily, morning)
    on_warehouse(job, morning).add_argument(
        "name", choices=daily_run.LOAD_JOBS + daily_run.REPORT_JOBS
    )
    on_warehouse(strikes, now).add_argument(
        "--follow-raises",
        action="store_true",
        help="cut today's salary, not the first tracked",
    )
    on_warehouse(days)
    _add_topic_args(_add_trigger_args(on_warehouse(stream)))
    following = _add_trigger_args(on_warehouse(follow, now))
    following.add_argument("name", choices=feed_streams.FEED_BY_STREAM)
    following.add_argument(
        "folder", help="where the feed's deliveries arrive as Parquet files"
    )
    on_warehouse(reflag).add_argument(
        "--words", required=True, help="a JSON array of words"
    )
    on_warehouse(audit).add_argument("feed", choices=_FEEDS)
    on_warehouse(redeliver).add_argument("extract", help=_EXTRACT_HELP)
    on_table(adopt).add_argument("parquet", help="a Parquet file or folder")
    on_table(show)
    for command in (restore, compact):
        # Either could stage messages anew that are already in the history.
        on_table(command, but="staged_messages")
    expiring = on_warehouse(expired)
    expiring.add_argument("table", help="the name of any folder under tables/")
    expiring.add_argument("--keep", type=int, default=2, help="versions to keep (2)")
    _add_database_args(on_table(export))
    fetching = _add_database_args(on_table(fetch))
    fetching.add_argument(
        "--source", help="its name in the database, if that is another"
    )
    fetching.add_argument(
        "--split-by", default="emp_id", help="an integer column (emp_id)"
    )
    add(queries)
    querying = add(query)
    querying.add_argument(
        "name", choices=all_queries(), metavar="name", help="see `queries`"
    )
    querying.add_argument("extract", help=_EXTRACT_HELP)
    querying.add_argument(
        "--output", help="a new folder for the result, in place of printing it"
    )
    return parser


def _add_key_value_arg(parser: ArgumentParser, flag: str, about: str) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag, type=pair, action="append", default=[], metavar="KEY=VALUE", help=about
    )


def _add_database_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "jdbc_url", help=f"log in with {' and '.join(_CREDENTIAL_ENV_VARS.values())}"
    )
    _add_key_value_arg(parser, "--property", "a JDBC connection property")
    parser.add_argument(
        "--connections", type=int, default=4, help="how many to use at once (4)"
    )
    return parser


def _add_topic_args(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=topic_streams.STREAMS)
    parser.add_argument("--words", required=True, help="a JSON array of reserved words")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="a live topic"
    )
    source.add_argument(
        "--folder", help="a folder into which the topic is mirrored as Parquet"
    )
    parser.add_argument(
        "--tail", action="store_true", help="start at the end, skip lost offsets"
    )


def _add_trigger_args(parser: ArgumentParser) -> ArgumentParser:
    trigger = parser.add_mutually_exclusive_group()
    trigger.add_argument(
        "--interval", help='the time between batches, such as "10 seconds"'
    )
    trigger.add_argument(
        "--once", action="store_true", help="process what is there, then stop"
    )
    return parser
