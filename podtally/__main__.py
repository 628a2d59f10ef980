"""CLI entry point: ``python -m podtally`` with subcommand ``prepare``, ``count`` or ``query``."""

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from podtally.errors import PodtallyError
from podtally.functions.log_syntax import LOG_FORMATS
from podtally.jobs.count import count_downloads
from podtally.jobs.prepare import prepare_logs
from podtally.operators.datacenters import DatacenterList
from podtally.operators.players import RuleList
from podtally.plans.directory import discover_queries
from podtally.session import get_session, get_local_session
from podtally.sources.folders import claim_output_path
from podtally.sources.lists import read_agent_rules, read_datacenter_ranges
from podtally.sources.record_files import RECORD_FORMATS
from podtally.sources.tables import write_table

# Spark logs its command line, so the salt is read from an environment variable.
SALT_ENV_VAR = "PODTALLY_SALT"


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = get_local_session(memory=options.local) if options.local else get_session()
    try:
        print(options.run(spark, options))
    except PodtallyError as error:
        parser.exit(1, f"{error}\n")


def _prepare(spark: SparkSession, options: argparse.Namespace) -> str:
    result = prepare_logs(
        spark,
        options.input,
        options.output,
        DatacenterList(read_datacenter_ranges(spark, options.datacenters)),
        log_format=options.format,
        mappings=dict(options.mapping),
        salt=os.environ.get(SALT_ENV_VAR),
        strict=options.strict,
        by_record=options.by_row,
        with_manifest=True,
        record_format=options.record_format,
    )
    file_count, event_count = result.manifest.selectExpr(
        "count(*)", "zeroifnull(sum(events))"
    ).first()
    return (
        f"Events: {event_count}, files: {file_count}, refused: {result.refused.count()}"
    )


def _count(spark: SparkSession, options: argparse.Namespace) -> str:
    result = count_downloads(
        spark,
        options.input,
        options.output,
        RuleList(read_agent_rules(spark, options.agents)),
        options.offset,
        events_format=options.record_format,
        record_format=options.record_format,
    )
    total_row = result.reports.filter("report = 'count'").first()
    return f"Downloads: {total_row.downloads if total_row else 0}"


def _query(spark: SparkSession, options: argparse.Namespace) -> str:
    path = claim_output_path(spark, options.output, options.name)
    result_df = write_table(
        discover_queries()[options.name](spark, options.tables), path
    )
    return f"Rows: {result_df.count()}, in {path}"


def _parse_mapping(text: str) -> tuple[str, str]:
    key, separator, field = text.rpartition(":")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY:FIELD")
    return key, field


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("input", help="a file, folder or glob")
    io_parser.add_argument("output", help="the folder to write to")
    io_parser.add_argument("--record-format", choices=RECORD_FORMATS, default="avro")

    parser = argparse.ArgumentParser(prog="podtally")
    parser.add_argument(
        "--local", metavar="MEMORY", help="run on this machine, say with 8g"
    )
    subparsers = parser.add_subparsers(required=True)

    prepare_parser = subparsers.add_parser(
        "prepare",
        parents=[io_parser],
        help="turn raw logs into event files",
        epilog=f"Set {SALT_ENV_VAR} to encode addresses alike in all files and runs.",
    )
    prepare_parser.add_argument(
        "--datacenters", required=True, help="CSV file of address ranges"
    )
    prepare_parser.add_argument(
        "--format", choices=LOG_FORMATS, help="default: by file extension"
    )
    prepare_parser.add_argument(
        "-m",
        "--mapping",
        type=_parse_mapping,
        action="append",
        default=[],
        metavar="KEY:FIELD",
    )
    prepare_parser.add_argument(
        "--strict", action="store_true", help="fail on the first bad record"
    )
    prepare_parser.add_argument(
        "--by-row", action="store_true", help="leave out bad records only"
    )
    prepare_parser.set_defaults(run=_prepare)

    count_parser = subparsers.add_parser(
        "count", parents=[io_parser], help="count downloads from event files"
    )
    count_parser.add_argument(
        "--agents", required=True, help="JSON file of players and bots"
    )
    count_parser.add_argument(
        "--offset", type=int, default=0, help="window start, in seconds from UTC"
    )
    count_parser.set_defaults(run=_count)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query and store its result"
    )
    query_parser.set_defaults(run=_query)
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query_fn in discover_queries().items():
        subparser = query_subparsers.add_parser(
            name, help=query_fn.__doc__.replace("%", "%%")
        )
        subparser.add_argument("tables", help="the folder of Parquet tables")
        subparser.add_argument("output", help="the folder to write to")
    return parser


if __name__ == "__main__":
    main()
