"""Close approaches, tracks and traffic from ship position reports (AIS).

Without a command, runs "search" on the CSV files in $DATA_PATH and writes to $OUTPUT_DIR.
"""

from __future__ import annotations

import inspect
import logging
import os
import sys
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from keelwatch import catalog
from keelwatch.config import DEFAULT_SEARCH, Area, NameRule, Period, Search
from keelwatch.jobs import archive, closest_approach, daily_closest, name_history
from keelwatch.operators.cleaning import valid_pings
from keelwatch.session import build_session
from keelwatch.sources import csv_folder
from keelwatch.sources.feed_folder import read_feed
from keelwatch.sources.scratch import scratch_scope
from keelwatch.sources.stored import replace_partitions
from keelwatch.sources.tables import read_table
from keelwatch.streaming import alerts, csv_load, ingest, summaries
from keelwatch.streaming.runner import StreamOutput

STREAMS = {
    "ingest": ingest.ingest_fixes,
    "jumps": alerts.flag_jumps,
    "contacts": alerts.alert_on_contacts,
    "hourly-closest": alerts.track_hourly_closest,
    "crossings": alerts.report_crossings,
    "silences": alerts.alert_on_silence,
    "cell-traffic": summaries.count_cell_traffic,
    "voyages": summaries.close_voyages,
    "latest-positions": summaries.track_latest_positions,
    "health": summaries.monitor_health,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args((sys.argv[1:] if argv is None else argv) or ["search"])
    try:
        args.search = _build_search_config(args) if "centre" in args else None
    except ValueError as error:
        parser.error(str(error))
    if getattr(args, "stream", None) == "crossings" and not args.areas:
        parser.error("the stream crossings needs --areas")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with scratch_scope():
        return args.run(args) or 0


def _run_search(args: Namespace) -> int:
    """Find the closest approach and write its summary, tracks and map. Exits with 1 if there is none."""
    event_df = closest_approach.run(
        _read_valid_pings(build_session(), args),
        args.output_dir,
        args.search,
        args.full_tracks,
    )
    return 1 if event_df.isEmpty() else 0


def _run_backfill(args: Namespace) -> None:
    """Backfill the daily_closest table for a date range, skipping days that are already present."""
    period = args.search.period
    first_day = args.first_day or period.start.date()
    last_day = args.last_day or period.end.date()
    pings = _read_valid_pings(build_session(), args)
    path = f"{args.output_dir}/daily_closest"
    daily_closest.backfill(pings, path, first_day, last_day, args.search, args.redo)


def _run_header_audit(args: Namespace) -> None:
    """Write each CSV file's column-to-field mapping to header_audit, flagging unusable files."""
    headers = csv_folder.read_file_headers(
        csv_folder.read_lines(build_session(), args.data_path)
    )
    replace_partitions(
        csv_folder.audit_headers(headers), f"{args.output_dir}/header_audit", "field"
    )


def _run_archive(args: Namespace) -> None:
    """Store raw reports as fixes partitioned by day, and quarantine rejected reports."""
    archive.load_reports(
        _read_reports(build_session(), args),
        args.output_dir,
        source=args.data_path,
        add=args.add,
    )


def _run_merge_feed(args: Namespace) -> None:
    """Merge recorded live messages (Parquet) into the archive in the output directory."""
    archive.merge_feed(
        read_table(build_session(), args.data_path, "ais_feed"), args.output_dir
    )


def _run_merge_names(args: Namespace) -> None:
    """Merge a batch of static reports (Parquet) into the vessel name history."""
    name_history.merge_delivery(
        read_table(build_session(), args.data_path, "static_reports"), args.output_dir
    )


def _run_load(args: Namespace) -> None:
    """Load the CSV files that have landed since the last run, each exactly once."""
    csv_load.load_files(
        build_session(), args.data_path, StreamOutput(args.output_dir, args.interval)
    ).wait()


def _run_stream(args: Namespace) -> None:
    """Run a streaming job on a directory that receives live messages as Parquet files."""
    spark = build_session()
    start_stream = STREAMS[args.stream]
    areas = read_table(spark, args.areas, "watch_areas") if args.areas else None
    output = StreamOutput(args.output_dir, args.interval, args.state_partitions)
    start_stream(
        read_feed(spark, args.data_path),
        output,
        **_filter_supported_options(start_stream, search=args.search, areas=areas),
    ).wait()


def _run_query(args: Namespace) -> None:
    """Run a built-in query on a directory of input tables, and show or save its result."""
    query = catalog.QUERIES[args.name]
    result = query(
        build_session(),
        args.data_path,
        **_filter_supported_options(
            query, search=args.search, output_dir=args.output_dir
        ),
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


def _list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for topic, queries in catalog.TOPICS.items():
        print(topic)
        for name, query in queries.items():
            print(f"  {name:<30} {catalog.get_query_description(query)}")


def _filter_supported_options(
    function: Callable, **options: object
) -> dict[str, object]:
    """Return only the options named in the function's signature."""
    return {
        name: value
        for name, value in options.items()
        if name in inspect.signature(function).parameters
    }


def _read_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "csv":
        return csv_folder.read_reports(spark, args.data_path)
    return read_table(spark, args.data_path, "ais_reports")


def _read_valid_pings(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "archive":
        return archive.read_fixes(spark, args.data_path, args.search.period)
    return valid_pings(_read_reports(spark, args))


def _build_search_config(args: Namespace) -> Search:
    return Search(
        area=Area(*args.centre, args.radius_nm),
        period=Period(args.start, args.end),
        names=NameRule(tuple(args.keywords), args.whole_words, args.keep_unnamed),
        min_knots=args.min_knots,
        max_knots=args.max_knots,
        jump_nm=args.jump_nm,
        cell_deg=args.cell_deg,
    )


def _add_directory_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data-path",
        default=os.environ.get("DATA_PATH", "/data"),
        help="input, or $DATA_PATH",
    )
    parser.add_argument(
        "--output-dir",
        default=os.environ.get("OUTPUT_DIR", "/output"),
        help="output, or $OUTPUT_DIR",
    )


def _add_interval_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        help="keep running and look for new files this often, such as '1 minute'",
    )


def _add_search_options(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument_group("search").add_argument
    defaults = DEFAULT_SEARCH
    area = DEFAULT_SEARCH.area
    period = DEFAULT_SEARCH.period
    add_arg(
        "--centre",
        nargs=2,
        type=float,
        metavar=("LAT", "LON"),
        default=(area.lat, area.lon),
        help="of the area",
    )
    add_arg("--radius-nm", type=float, default=area.radius_nm, help="of the area")
    add_arg(
        "--start",
        type=datetime.fromisoformat,
        default=period.start,
        help="first instant, UTC",
    )
    add_arg(
        "--end",
        type=datetime.fromisoformat,
        default=period.end,
        help="last instant, UTC",
    )
    add_arg(
        "--keywords",
        nargs="*",
        default=defaults.names.keywords,
        help="leave out vessels with these in their name",
    )
    add_arg(
        "--whole-words", action="store_true", help="match keywords only as whole words"
    )
    add_arg("--keep-unnamed", action="store_true", help="keep pings that have no name")
    add_arg("--min-knots", type=float, default=defaults.min_knots, help="lowest speed")
    add_arg("--max-knots", type=float, default=defaults.max_knots, help="highest speed")
    add_arg(
        "--jump-nm",
        type=float,
        default=defaults.jump_nm,
        help="longest believable move between two reports",
    )
    add_arg(
        "--cell-deg", type=float, default=defaults.cell_deg, help="side of a grid cell"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="keelwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *shared_options: Callable[[ArgumentParser], None]
    ) -> Callable:
        """Register a subcommand and return its ``add_argument`` method."""
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for add_options in shared_options:
            add_options(subparser)
        return subparser.add_argument

    raw_formats = ("csv", "parquet")
    add_arg = add_command(
        "search", _run_search, _add_directory_options, _add_search_options
    )
    add_arg(
        "--format",
        choices=(*raw_formats, "archive"),
        default="csv",
        help="of the input",
    )
    add_arg(
        "--full-tracks",
        action="store_true",
        help="also draw the pings that the search leaves out",
    )

    add_arg = add_command(
        "backfill", _run_backfill, _add_directory_options, _add_search_options
    )
    add_arg(
        "--format",
        choices=(*raw_formats, "archive"),
        default="csv",
        help="of the input",
    )
    add_arg(
        "--first-day",
        type=date.fromisoformat,
        help="instead of the first day of the search",
    )
    add_arg(
        "--last-day",
        type=date.fromisoformat,
        help="instead of the last day of the search",
    )
    add_arg("--redo", action="store_true", help="also search finished days again")

    add_arg = add_command("archive", _run_archive, _add_directory_options)
    add_arg("--format", choices=raw_formats, default="csv", help="of the input")
    add_arg(
        "--add",
        action="store_true",
        help="add to the stored days instead of replacing them",
    )

    add_command("headers", _run_header_audit, _add_directory_options)
    add_command("merge-feed", _run_merge_feed, _add_directory_options)
    add_command("merge-names", _run_merge_names, _add_directory_options)
    add_command("load", _run_load, _add_directory_options, _add_interval_option)

    add_arg = add_command(
        "stream",
        _run_stream,
        _add_directory_options,
        _add_interval_option,
        _add_search_options,
    )
    add_arg("stream", choices=STREAMS)
    add_arg("--areas", help="Parquet table of the watched areas, for crossings")
    add_arg(
        "--state-partitions",
        type=int,
        help="fixed at the job's first start; one per core if not given",
    )

    add_arg = add_command(
        "query", _run_query, _add_directory_options, _add_search_options
    )
    add_arg(
        "name", choices=catalog.QUERIES, metavar="NAME", help="see the command list"
    )
    add_arg(
        "--save",
        help="write the whole result as Parquet to this new path instead of showing its first rows",
    )

    add_command("list", _list_queries)
    return parser
