"""Command-line interface with one subcommand per function in ``hashmark.commands``."""

import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from hashmark import commands
from hashmark.catalog import QUERIES
from hashmark.jobs.landing import LandingError, get_season_for_date, today_utc
from hashmark.jobs.publishing import refresh_registrations
from hashmark.operators.quadrants import Labels
from hashmark.plans.silver import CORE_TABLES, TABLES
from hashmark.reports.standing import POOLS, REPORTS
from hashmark.runtime import build_session
from hashmark.sources.feeds import BRONZE_TABLES
from hashmark.sources.raw import DEFAULT_PREFIX
from hashmark.sources.warehouse import Warehouse

OUTPUT_OPTIONS = ("out", "file_format", "show", "fail_if")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit with a message and status 1 on request or data errors."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    output_options = {
        name: options.pop(name) for name in OUTPUT_OPTIONS if name in options
    }
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hashmark").setLevel(logging.INFO)
    try:
        spark = build_session(f"hashmark {command.__name__}")
        try:
            result = command(spark, **options)
        finally:
            if "warehouse" in options and command is not commands.publish:
                refresh_registrations(Warehouse(spark, options["warehouse"]))
        if output_options:
            _write_output(result, **output_options)
    except (
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
        LandingError,
        ValueError,
    ) as error:
        raise SystemExit(f"hashmark: {error}") from error


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``command``."""
    option_groups = {
        commands.land: [_landing, _raw_layer, _output],
        commands.ingest: [_raw_layer, _warehouse],
        commands.rebuild: [_raw_layer, _warehouse, _bronze_tables],
        commands.silver: [_warehouse, _source, _silver_tables, _output],
        commands.gold: [_warehouse, _source, _seasons, _output],
        commands.refresh: [_raw_layer, _warehouse, _seasons, _silver_tables, _output],
        commands.update: [_warehouse, _source],
        commands.stream: [_stream_name, _warehouse],
        commands.weekly: [_warehouse, _source, _reports, _output],
        commands.publish: [_warehouse, _database_prefix],
        commands.query: [_query_name, _location, _parameters, _output],
        commands.sql: [_location, _sql_text, _parameters, _output],
        commands.scatter: [_location, _sql_text, _parameters, _axes, _output],
        commands.reconcile: [_location, _published, _output],
    }
    parser = ArgumentParser(
        prog="hashmark",
        description="A Spark warehouse for American-football play-by-play.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, groups in option_groups.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in groups:
            add_options(subparser)
    return parser


def _write_output(
    rows: DataFrame, out: str | None, file_format: str, show: int, fail_if: str | None
) -> None:
    if out:
        rows.write.format(file_format).option("header", True).save(out)
    else:
        rows.show(show, truncate=False)
    if fail_if and (failure_count := rows.filter(fail_if).count()):
        raise SystemExit(f"hashmark: {fail_if} holds for {failure_count} of the rows")


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _file_text(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8")
    except OSError as error:
        raise ArgumentTypeError(str(error)) from error


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--out", help="write all rows to this new folder instead of printing some"
    )
    parser.add_argument(
        "--format",
        dest="file_format",
        choices=["parquet", "csv", "json"],
        default="parquet",
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="how many rows to print"
    )
    parser.add_argument(
        "--fail-if",
        metavar="CONDITION",
        help="end with status 1 if this SQL is true of any row",
    )


def _landing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="a folder with one <feed>.parquet per dataset"
    )
    parser.add_argument(
        "--datasets",
        default="",
        help="a comma-separated list or 'all'; by default the routine ones",
    )
    parser.add_argument(
        "--seasons",
        default="",
        help="a comma-separated list or 'all'; by default the latest",
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=today_utc(),
        help="by default today in UTC",
    )
    parser.add_argument(
        "--current-season", type=int, help="by default the season of the run date"
    )
    parser.add_argument(
        "--dry-run", action="store_true", help="only tell what would land"
    )


def _raw_layer(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--target", required=True, help="the location that holds the raw layer"
    )
    parser.add_argument(
        "--prefix",
        default=DEFAULT_PREFIX,
        help="the raw layer's folder within the target",
    )


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the location of the stored tables"
    )


def _source(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        help="an archive or another warehouse to read; by default this warehouse",
    )


def _location(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--location",
        required=True,
        help="a warehouse, or a folder of <feed>.parquet histories",
    )


def _bronze_tables(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables",
        nargs="+",
        choices=BRONZE_TABLES,
        required=True,
        help="the tables to rebuild",
    )


def _silver_tables(parser: ArgumentParser) -> None:
    default_tables = [table.name for table in CORE_TABLES]
    parser.add_argument(
        "--tables",
        nargs="+",
        choices=TABLES,
        default=default_tables,
        help="the silver tables to store",
    )


def _seasons(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--seasons", nargs="+", type=int, help="keep only these seasons in gold"
    )


def _database_prefix(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database-prefix",
        default="",
        help="put before the database names bronze, silver and gold",
    )


def _stream_name(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=commands.STREAMS)


def _query_name(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )


def _reports(parser: ArgumentParser) -> None:
    default_cutoffs = ", ".join(f"{name}={pool.cutoff}" for name, pool in POOLS.items())
    parser.add_argument(
        "--season",
        type=int,
        default=get_season_for_date(today_utc()),
        help="by default the current one",
    )
    parser.add_argument("--report", choices=REPORTS, help="store only this report")
    parser.add_argument(
        "--no-refresh", action="store_true", help="report from gold as it stands"
    )
    parser.add_argument(
        "--cutoff",
        dest="cutoffs",
        type=_assignment,
        action="append",
        default=[],
        metavar="POOL=PLAYS",
        help=f"the plays per team game at which a player qualifies ({default_cutoffs})",
    )


def _sql_text(parser: ArgumentParser) -> None:
    sql_group = parser.add_mutually_exclusive_group(required=True)
    sql_group.add_argument("--sql", dest="text", help="the statement")
    sql_group.add_argument(
        "--sql-file",
        dest="text",
        type=_file_text,
        metavar="PATH",
        help="a local file that holds it",
    )
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        metavar="DATE",
        help="see gold as it stood on this day",
    )


def _parameters(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--parameter",
        dest="parameters",
        type=_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the named query, or the value of :NAME in SQL",
    )


def _axes(parser: ArgumentParser) -> None:
    for axis in "xy":
        parser.add_argument(f"--{axis}", required=True, metavar="COLUMN")
        parser.add_argument(
            f"--invert-{axis}", action="store_true", help=f"a lower {axis} is better"
        )
    parser.add_argument(
        "--labels",
        nargs=4,
        default=Labels(),
        metavar=Labels._fields,
        help="the quadrants' names",
    )
    parser.add_argument(
        "--volume",
        metavar="COLUMN",
        help="number the points for drawing, smallest first",
    )
    parser.add_argument(
        "--ties",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="the order within equal volumes",
    )


def _published(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--published",
        required=True,
        help="a Parquet table of published player statistics",
    )
