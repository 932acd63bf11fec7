"""Which commands there are and what each of them takes."""

import re
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from loadbay.cli import commands
from loadbay.jobs.maintenance import DEFAULT_FILE_BYTES
from loadbay.operators.offsets import DEFAULT_BATCH_SIZE, DEFAULT_INTERVAL
from loadbay.plans.registry import discover_queries
from loadbay.schemas import CONTACT_FIELDS, CONTACT_TABLE, CONTACT_TOPIC, EMPLOYEE_TABLE
from loadbay.sinks.catalog import DEFAULT_NAMESPACE
from loadbay.sinks.versions import RETAINED_VERSIONS

# Makes a function of ``commands`` a command, and returns the parser for its arguments.
CommandAdder = Callable[[Callable], ArgumentParser]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "loadbay", description="Load CSV files and topics into tables."
    )
    choices = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(run: Callable) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        subparser = choices.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        return subparser

    _add_csv_commands(command)
    _add_consumer_commands(command)
    _add_monitoring_commands(command)
    _add_staging_commands(command)
    _add_producer_commands(command)
    _add_table_commands(command)
    _add_maintenance_commands(command)
    return parser


def _add_csv_commands(command: CommandAdder) -> None:
    load, append, watch = map(
        command, (commands.load_csv, commands.append_csv, commands.watch_csv)
    )
    for parser in (load, append):
        parser.add_argument("sources", nargs="+", help="files, folders or http(s) URLs")
        _add_load_time(parser)
    for parser in (load, append, watch):
        _add_target_args(parser, EMPLOYEE_TABLE)
    reading = load.add_mutually_exclusive_group()
    reading.add_argument(
        "--header", type=_names, help="a,b,...: report files with another header"
    )
    reading.add_argument(
        "--option",
        type=_setting,
        action="append",
        default=[],
        help="of Spark's reader, as sep=;",
    )
    load.add_argument(
        "--columns", type=_columns, help="a:int,b:date,...: instead of inference"
    )
    load.add_argument(
        "--preserve-types", action="store_true", help="keep bigint, date and so on"
    )
    append.add_argument(
        "--widen", action="store_true", help="add new columns to the table"
    )
    watch.add_argument("folder", help="where the files arrive")
    watch.add_argument(
        "--columns", type=_columns, required=True, help="a:int,b:string,..."
    )
    _add_stream_args(watch)


def _add_consumer_commands(command: CommandAdder) -> None:
    runs = commands.load_topic, commands.stream_topic, commands.replay_topic
    load, stream, replay = map(command, runs)
    for parser in (load, stream, replay):
        _add_topic_args(parser)
        _add_target_args(parser, CONTACT_TABLE)
        _add_record_format(parser)
    for parser in (load, stream):
        parser.add_argument(
            "--start",
            choices=("earliest", "latest"),
            default="earliest",
            help="of a new consumer",
        )
        parser.add_argument(
            "--after",
            type=_markers,
            help="go on after this offset, or partition:offset,...",
        )
        _add_group(parser)
    _add_state(load)
    load.add_argument(
        "--cap",
        type=_cap,
        default=DEFAULT_BATCH_SIZE,
        help="messages per partition, or 'all'",
    )
    load.add_argument(
        "--on-error", choices=("quarantine", "stop", "fail"), default="quarantine"
    )
    load.add_argument(
        "--staging", help="a folder of its own, where the records pass as text"
    )
    _add_stream_args(stream)
    replay.add_argument("--since", type=_instant, required=True)
    replay.add_argument("--until", type=_instant, required=True, help="exclusive")
    _add_target_args(command(commands.repair_quarantine), CONTACT_TABLE)


def _add_monitoring_commands(command: CommandAdder) -> None:
    lag, track, archive = map(
        command, (commands.lag, commands.track_topic, commands.archive_topic)
    )
    for parser in (lag, track, archive):
        _add_topic_args(parser)
    _add_warehouse_table_args(lag, CONTACT_TABLE)
    _add_state(lag)
    _add_group(lag)
    lag.add_argument("--rows", type=int, default=20)
    track.add_argument("what", choices=commands.TRACKERS)
    _add_warehouse_table_args(track, default=None)
    _add_stream_args(track)
    archive.add_argument("folder", help="the archive")


def _add_staging_commands(command: CommandAdder) -> None:
    load = command(commands.load_staged)
    watch = command(commands.watch_staged)
    for parser in (load, watch):
        parser.add_argument("folder", help="the staging area")
        _add_target_args(parser, CONTACT_TABLE)
        _add_record_format(parser)
    _add_load_time(load)
    _add_stream_args(watch)


def _add_producer_commands(command: CommandAdder) -> None:
    publish = command(commands.publish)
    invent = command(commands.publish_invented)
    for parser in (publish, invent):
        _add_topic_args(parser)
        _add_namespace_args(parser)
        parser.add_argument(
            "--any-order", action="store_true", help="let all tasks send to Kafka"
        )
    publish.add_argument("source", help="a Parquet file or folder")
    publish.add_argument("--order-by", default="id", help="a unique integer column")
    publish.add_argument(
        "--key", help="the column to key and partition by, instead of 'raw'"
    )
    _add_record_format(publish)
    amount = invent.add_mutually_exclusive_group(required=True)
    amount.add_argument("--count", type=int, help="publish so many and stop")
    amount.add_argument("--per-second", type=int, help="keep publishing at this rate")
    invent.add_argument("--seed", type=int, default=42)
    _add_runner_args(invent)


def _add_table_commands(command: CommandAdder) -> None:
    tables = command(commands.tables)
    _add_namespace_args(tables)
    _add_database_args(tables)

    preview = command(commands.preview)
    export = command(commands.export)
    for parser in (preview, export):
        _add_target_args(parser, EMPLOYEE_TABLE)
        parser.add_argument(
            "--select", type=_names, default=(), help="a,b,...: by default all"
        )
    preview.add_argument("--rows", type=int, default=5)
    export.add_argument("folder", help="a new folder for the Parquet files")

    compact = command(commands.compact)
    dedup = command(commands.dedup)
    for parser in (compact, dedup):
        _add_warehouse_table_args(parser, default=None)
    compact.add_argument("--file-bytes", type=int, default=DEFAULT_FILE_BYTES)
    dedup.add_argument(
        "--by", type=_names, help="a,b,...: by default all but id and date_created"
    )

    query = command(commands.query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir", help="a folder of recorded tables")
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")


def _add_maintenance_commands(command: CommandAdder) -> None:
    backfill = command(commands.backfill_positions)
    erase = command(commands.erase)
    for parser in (backfill, erase):
        _add_topic_args(parser)
        _add_warehouse_table_args(parser, CONTACT_TABLE)
    for add in (_add_state, _add_group, _add_load_time, _add_record_format):
        add(backfill)
    erase.add_argument(
        "--row-id", default="id", help="the column that names a row in the log"
    )

    superseded = command(commands.superseded)
    superseded.add_argument("folders", nargs="+", help="one for each table")
    superseded.add_argument(
        "--keep", type=int, default=RETAINED_VERSIONS, help="so many versions"
    )


def _add_namespace_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the shared folder for Parquet tables"
    )
    parser.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="or database schema"
    )


def _add_database_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-url", help="keep the target in this database, not in the warehouse"
    )
    parser.add_argument(
        "--user", help=f"whose password is in ${commands.PASSWORD_ENV_VAR}"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="at most, at the same time"
    )
    parser.add_argument(
        "--direct",
        action="store_true",
        help="write CSV loads in parallel, not all or nothing",
    )


def _add_warehouse_table_args(parser: ArgumentParser, default: str | None) -> None:
    _add_namespace_args(parser)
    hint = f"default: {default}" if default else None
    parser.add_argument("--table", default=default, required=default is None, help=hint)


def _add_target_args(parser: ArgumentParser, default: str) -> None:
    _add_warehouse_table_args(parser, default)
    _add_database_args(parser)


def _add_load_time(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--load-time", type=_instant, help="for date_created, instead of now"
    )


def _add_topic_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--broker", required=True, help="kafka://host:port, or a folder"
    )
    parser.add_argument("--topic", default=CONTACT_TOPIC, help="default: %(default)s")
    parser.add_argument(
        "--partitions", type=int, default=1, help="how many to publish to"
    )
    parser.add_argument(
        "--kafka-option",
        type=_setting,
        action="append",
        default=[],
        help="as kafka.group.id=a",
    )
    parser.set_defaults(any_order=False)


def _add_group(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--group", type=_group, help="whose progress to use; default: the table's"
    )


def _add_record_format(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--fields", type=_names, default=CONTACT_FIELDS, help="a,b,... in order"
    )
    parser.add_argument("--delimiter", default=";")


def _add_state(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--state", help="the job's progress; by default kept in the warehouse"
    )


def _add_stream_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--batch-limit", type=int, help="files, or Kafka messages, in one batch"
    )
    _add_runner_args(parser)


def _add_runner_args(parser: ArgumentParser) -> None:
    _add_state(parser)
    pace = parser.add_mutually_exclusive_group()
    pace.add_argument(
        "--interval", type=_seconds, default=DEFAULT_INTERVAL, help="default: 300 s"
    )
    pace.add_argument(
        "--drain", action="store_true", help="work off what is there, then stop"
    )


def _names(text: str) -> tuple[str, ...]:
    return tuple(text.lower().split(","))


def _columns(text: str) -> dict[str, str]:
    pairs = [entry.rsplit(":", 1) for entry in _names(text)]
    if any(len(pair) != 2 for pair in pairs):
        raise ArgumentTypeError("expected name:type,name:type,...")
    return dict(pairs)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _group(text: str) -> str:
    if not re.fullmatch(r"[\w.-]+", text):
        raise ArgumentTypeError("expected letters, digits, '_', '.' or '-'")
    return text


def _markers(text: str) -> int | dict[int, int]:
    if ":" not in text:
        return int(text)
    return dict(map(int, entry.split(":")) for entry in text.split(","))


def _cap(text: str) -> int | None:
    return None if text == "all" else int(text)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _instant(text: str) -> datetime:
    """An ISO 8601 time. One without a zone is in UTC."""
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)
