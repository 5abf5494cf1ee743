"""Shipment and account analytics for freight brokers."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.errors import InputError
from tallyhaul.functions.dates import Period
from tallyhaul.jobs.alias_directory import AliasDirectory
from tallyhaul.jobs.archive import ShipmentArchive
from tallyhaul.jobs.charge_screen import ChargeOutlierDetector
from tallyhaul.jobs.loading import run_load_job, run_record_job, write_by_month
from tallyhaul.jobs.monthly_history import MonthlyHistory
from tallyhaul.jobs.releases import Releases
from tallyhaul.jobs.rolling_store import RollingStore
from tallyhaul.jobs.status_feed import StatusFeed
from tallyhaul.jobs.tier_changes import run_tier_job
from tallyhaul.jobs.tier_history import backfill_tier_history
from tallyhaul.jobs.typed_loading import MIN_TYPE_MATCH_RATIO, run_schema_inference_job
from tallyhaul.jobs.volume_report import run_alert_job
from tallyhaul.operators.periods import REPORT_ORDER
from tallyhaul.operators.volume_checks import check_volumes
from tallyhaul.plans.catalog import get_all_queries
from tallyhaul.session import build_session
from tallyhaul.sources import layouts
from tallyhaul.sources.exports import read_input
from tallyhaul.sources.tables import get_table_path, write_table
from tallyhaul.streaming.ingest import build_export_ingest_job

LOADABLE_LAYOUTS = {
    layout.name: layout
    for layout in (layouts.SHIPMENTS, layouts.ACCOUNTS, layouts.ROSTERS)
}
ALERTS_BY_NAME = {alert.column.removesuffix("_alert"): alert for alert in REPORT_ORDER}
INPUT_PATH_HELP = "a CSV file, a folder of CSV files or a Parquet table"
OUTPUT_DIR_HELP = "the folder to write into (default: show the first rows)"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if arguments.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return 0
    spark = build_session(arguments.master)
    spark.sparkContext.setLogLevel(arguments.spark_log_level)
    try:
        arguments.run(spark, arguments)
    except InputError as error:
        print(f"tallyhaul: {error}", file=sys.stderr)
        return 1
    return 0


def _cmd_volume(spark: SparkSession, arguments: Namespace) -> None:
    inputs = (spark, arguments.shipments, arguments.rosters)
    options = {
        "manual_assignments": arguments.manual,
        "aliases": arguments.aliases,
        "rep_name_fixes": dict(arguments.fix_rep),
        "date_formats": arguments.date_format,
        "report_only": arguments.report_only,
    }
    if arguments.publish:
        print(
            Releases(arguments.output)
            .publish(*inputs, arguments.as_of, **options)
            .folder
        )
    else:
        run_alert_job(*inputs, arguments.output, arguments.as_of, **options)


def _cmd_release(spark: SparkSession, arguments: Namespace) -> None:
    releases = Releases(arguments.folder)
    if arguments.restore is not None:
        releases.restore(spark, arguments.restore)
    release = releases.get(spark)
    print(f"Release {release.number} of {release.run_date}: {release.folder}")
    _write_or_show(release.control_totals(), "control_totals", arguments.output)
    for folder in releases.unpublished(spark):
        print(f"Not published: {folder}")


def _cmd_tiers(spark: SparkSession, arguments: Namespace) -> None:
    run_tier_job(spark, arguments.accounts, arguments.output)


def _cmd_records(spark: SparkSession, arguments: Namespace) -> None:
    run_record_job(spark, arguments.details, arguments.output)


def _cmd_load(spark: SparkSession, arguments: Namespace) -> None:
    layout = LOADABLE_LAYOUTS[arguments.kind]
    if arguments.date_format and layouts.DATE_COLUMN not in layout.headers:
        raise InputError(f"The {layout.name} files have no date column.")
    layout = replace(layout, date_formats=tuple(arguments.date_format))
    run_load_job(spark, arguments.path, arguments.output, layout)


def _cmd_by_month(spark: SparkSession, arguments: Namespace) -> None:
    shipments_df, _ = read_input(
        spark, arguments.shipments, layouts.SHIPMENTS, arguments.output
    )
    write_by_month(shipments_df, get_table_path(arguments.output, "shipments"))


def _cmd_infer(spark: SparkSession, arguments: Namespace) -> None:
    for table in run_schema_inference_job(
        spark, arguments.path, arguments.output, arguments.share
    ):
        columns = (f"{column.name} ({column.type})" for column in table.columns)
        print(f"{table.folder}: {', '.join(columns)}")


def _cmd_tier_history(spark: SparkSession, arguments: Namespace) -> None:
    backfill_tier_history(spark, arguments.accounts, arguments.output, arguments.month)


def _read_incremental_load(
    spark: SparkSession,
    arguments: Namespace,
    layout: layouts.Layout = layouts.SHIPMENTS,
) -> DataFrame:
    """Read one incremental load. Malformed lines are quarantined separately per load number."""
    load_dir = f"{arguments.output}/{arguments.command}_loads/{arguments.load}"
    return read_input(spark, arguments.input, layout, load_dir)[0]


def _cmd_store(spark: SparkSession, arguments: Namespace) -> None:
    shipments_df = _read_incremental_load(spark, arguments)
    RollingStore(arguments.output).add(shipments_df, arguments.load, arguments.run_date)


def _cmd_from_store(spark: SparkSession, arguments: Namespace) -> None:
    store = RollingStore(arguments.folder)
    if period := Period(*arguments.period) if arguments.period else arguments.year:
        _write_or_show(store.look_up(spark, period), "rows", arguments.output)
    else:
        _write_or_show(
            store.standing(spark, arguments.run_date), "standing", arguments.output
        )


def _history(spark: SparkSession, arguments: Namespace) -> None:
    MonthlyHistory(arguments.output).add(
        _read_incremental_load(spark, arguments), arguments.load
    )


def _cmd_from_history(spark: SparkSession, arguments: Namespace) -> None:
    history = MonthlyHistory(arguments.folder)
    if arguments.period or arguments.year:
        if arguments.alert:
            raise InputError("An alert takes a --run-date, not a period.")
        period = (
            Period(*arguments.period)
            if arguments.period
            else Period.year(arguments.year)
        )
        _write_or_show(history.summary(spark, period), "summary", arguments.output)
    elif alerts := [
        alert for name, alert in ALERTS_BY_NAME.items() if name in arguments.alert
    ]:
        _write_or_show(
            history.check(spark, arguments.run_date, alerts), "checks", arguments.output
        )
    else:
        _write_or_show(
            history.standing(spark, arguments.run_date), "standing", arguments.output
        )


def _cmd_feed(spark: SparkSession, arguments: Namespace) -> None:
    feed = StatusFeed(arguments.output)
    feed.add(_read_incremental_load(spark, arguments), arguments.load)
    if arguments.run_date:
        _write_or_show(
            feed.with_statuses(spark, arguments.run_date),
            "status_feed",
            arguments.output,
        )


def _cmd_screen(spark: SparkSession, arguments: Namespace) -> None:
    detector = ChargeOutlierDetector(arguments.output)
    detector.add(_read_incremental_load(spark, arguments), arguments.load)
    detector.figures(spark).filter(f"load_no = {arguments.load}").orderBy("mode").show()
    _write_or_show(detector.outliers(spark), "charge_outliers", arguments.output)


def _cmd_aliases(spark: SparkSession, arguments: Namespace) -> None:
    directory = AliasDirectory(arguments.output)
    directory.add(
        _read_incremental_load(spark, arguments, layouts.NUMBERED_ALIASES),
        arguments.load,
    )
    directory.changes(spark).filter(f"batch_no = {arguments.load}").orderBy(
        "company"
    ).show()


def _cmd_archive(spark: SparkSession, arguments: Namespace) -> None:
    archive = ShipmentArchive(arguments.output)
    archive.add(_read_incremental_load(spark, arguments), arguments.load)
    if arguments.compact:
        archive.compact(spark)


def _cmd_look_up(spark: SparkSession, arguments: Namespace) -> None:
    archive = ShipmentArchive(arguments.folder)
    if arguments.period:
        results = {
            "rows": archive.look_up(spark, arguments.company, Period(*arguments.period))
        }
    else:
        results = archive.check(spark, arguments.company, arguments.run_date)._asdict()
    for name, df in results.items():
        _write_or_show(df, name, arguments.output)


def _cmd_look_up_all(spark: SparkSession, arguments: Namespace) -> None:
    companies_df, _ = read_input(
        spark, arguments.companies, layouts.COMPANY_LIST, arguments.output
    )
    period = Period(*arguments.period) if arguments.period else None
    shipments_df = ShipmentArchive(arguments.folder).look_up_all(companies_df, period)
    if period:
        _write_or_show(shipments_df, "rows", arguments.output)
    else:
        _write_or_show(
            check_volumes(shipments_df, arguments.run_date),
            "statuses",
            arguments.output,
        )


def _cmd_find_bill(spark: SparkSession, arguments: Namespace) -> None:
    shipments_df = ShipmentArchive(arguments.folder).find_bill(spark, arguments.bill)
    _write_or_show(shipments_df, "rows", arguments.output)


def _write_or_show(df: DataFrame, name: str, output_dir: str | None) -> None:
    if output_dir:
        write_table(df, f"{output_dir}/results/{name}")
    else:
        df.show(truncate=40)


def _cmd_watch(spark: SparkSession, arguments: Namespace) -> None:
    job = build_export_ingest_job(spark, arguments.inbox, arguments.output)
    job.start(arguments.every).awaitTermination()


def _cmd_query(spark: SparkSession, arguments: Namespace) -> None:
    query = get_all_queries()[arguments.name]
    query_params = inspect.signature(query).parameters
    for name in ("run_date", "company"):
        if getattr(arguments, name) is not None and name not in query_params:
            raise InputError(f"{arguments.name} takes no --{name.replace('_', '-')}.")
    cli_options = {
        "run_date": arguments.run_date or date.today(),
        "company": arguments.company,
        "output_dir": arguments.output,
    }
    options = {
        name: cli_options[name]
        for name in query_params
        if cli_options.get(name) is not None
    }
    _write_or_show(
        query(spark, arguments.data, **options), arguments.name, arguments.output
    )


def _add_date_format(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date-format",
        action="append",
        default=[],
        metavar="FORMAT",
        help='such as "M/d/yyyy H:mm"; if repeated, each file takes the one that fits it best',
    )


def _add_run_date(parser) -> None:
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )


def _add_run_date_or_period(parser: ArgumentParser):
    date_group = parser.add_mutually_exclusive_group()
    _add_run_date(date_group)
    date_group.add_argument(
        "--period", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    return date_group


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhaul", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--spark-log-level", default="ERROR", choices=("ERROR", "WARN", "INFO")
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job_parser(name: str, handler, summary: str) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--output", required=True, help="the folder to write into"
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_load_parser(name: str, handler, summary: str) -> ArgumentParser:
        subparser = add_job_parser(name, handler, summary)
        subparser.add_argument("input", help=INPUT_PATH_HELP)
        subparser.add_argument(
            "--load", type=int, required=True, help="each number is added once"
        )
        return subparser

    def add_read_parser(
        name: str, handler, summary: str, source: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "folder", help=f"the output folder of the {source} command"
        )
        subparser.add_argument("--output", help=OUTPUT_DIR_HELP)
        subparser.set_defaults(run=handler)
        return subparser

    volume = add_job_parser(
        "volume", _cmd_volume, "find companies whose shipment volume has changed"
    )
    volume.add_argument("shipments", help=INPUT_PATH_HELP)
    volume.add_argument("rosters", nargs="?", help=INPUT_PATH_HELP)
    _add_date_format(volume)
    volume.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=date.today(),
        help="the run date, optionally with a time (default: today)",
    )
    volume.add_argument(
        "--manual", help="fallback assignments, with Sales Rep and Company"
    )
    volume.add_argument("--aliases", help="ordered rules, with Alias and Canonical")
    volume.add_argument(
        "--fix-rep",
        nargs=2,
        action="append",
        default=[],
        metavar=("WRONG", "RIGHT"),
        help="correct the spelling of a rep's name; may be repeated",
    )
    output_group = volume.add_mutually_exclusive_group()
    output_group.add_argument(
        "--report-only", action="store_true", help="skip intervals and extracts"
    )
    output_group.add_argument(
        "--publish", action="store_true", help="release all outputs together"
    )

    release = add_read_parser(
        "release",
        _cmd_release,
        "show the current release and its totals",
        source="volume",
    )
    release.add_argument(
        "--restore", type=int, metavar="NUMBER", help="go back to that release"
    )

    tiers = add_job_parser("tiers", _cmd_tiers, "list accounts entering a tenure tier")
    tiers.add_argument("accounts", help=INPUT_PATH_HELP)

    tier_history = add_job_parser(
        "tier-history", _cmd_tier_history, "rerun the tier job for past report months"
    )
    tier_history.add_argument(
        "accounts", help=f"{INPUT_PATH_HELP}, with a Report Month"
    )
    tier_history.add_argument(
        "--month",
        type=date.fromisoformat,
        action="append",
        help="a day of a month to rerun; may be repeated (default: all months)",
    )

    records = add_job_parser(
        "records", _cmd_records, "turn detail exports into typed records"
    )
    records.add_argument("details", help="a CSV file or a folder of them")

    load = add_job_parser(
        "load", _cmd_load, "load CSV exports into a typed table and a quarantine"
    )
    load.add_argument("kind", choices=LOADABLE_LAYOUTS)
    load.add_argument("path", help="a CSV file or a folder of them")
    _add_date_format(load)

    by_month = add_job_parser(
        "by-month", _cmd_by_month, "copy shipments into a table that is read by month"
    )
    by_month.add_argument("shipments", help=INPUT_PATH_HELP)

    infer = add_job_parser(
        "infer",
        _cmd_infer,
        "stack each folder of CSV files into a table with inferred types",
    )
    infer.add_argument("path", help="a folder of CSV files, or of such folders")
    infer.add_argument(
        "--share",
        type=float,
        default=MIN_TYPE_MATCH_RATIO,
        help="the share of a column's values that its type must hold (default: %(default)s)",
    )

    archive = add_load_parser(
        "archive", _cmd_archive, "add a load of shipments to the look-up archive"
    )
    archive.add_argument(
        "--compact", action="store_true", help="merge small files afterwards"
    )
    look_up = add_read_parser(
        "look-up",
        _cmd_look_up,
        "show one company's statuses and shipments",
        source="archive",
    )
    look_up.add_argument("company")
    _add_run_date_or_period(look_up)
    look_up_all = add_job_parser(
        "look-up-all",
        _cmd_look_up_all,
        "give the statuses or shipments of listed companies",
    )
    look_up_all.add_argument("folder", help="the output folder of the archive command")
    look_up_all.add_argument("companies", help=f"{INPUT_PATH_HELP}, with a Company")
    _add_run_date_or_period(look_up_all)
    add_read_parser(
        "find-bill", _cmd_find_bill, "show the rows of one bill", source="archive"
    ).add_argument("bill")

    _add_run_date(
        add_load_parser(
            "store", _cmd_store, "add a load of shipments to the two-year store"
        )
    )
    from_store = add_read_parser(
        "from-store",
        _cmd_from_store,
        "show the report or a period's rows",
        source="store",
    )
    _add_run_date_or_period(from_store).add_argument("--year", type=int)

    add_load_parser(
        "history", _history, "add a load of shipments to the monthly history"
    )
    from_history = add_read_parser(
        "from-history",
        _cmd_from_history,
        "show the report or a period's totals",
        "history",
    )
    _add_run_date_or_period(from_history).add_argument("--year", type=int)
    from_history.add_argument(
        "--alert",
        action="append",
        default=[],
        choices=ALERTS_BY_NAME,
        help="run just this check instead of the report; may be repeated",
    )

    feed = add_load_parser(
        "feed", _cmd_feed, "add a load of shipments to the dashboard feed"
    )
    feed.add_argument(
        "--run-date", type=date.fromisoformat, help="then label all rows as of it"
    )
    add_load_parser(
        "screen",
        _cmd_screen,
        "screen a load's charges against the fences of all history",
    )
    add_load_parser(
        "aliases",
        _cmd_aliases,
        "add rules (Rule Order, Alias, Canonical) to the name directory",
    )

    watch = add_job_parser(
        "watch", _cmd_watch, "load each new shipment CSV in a folder exactly once"
    )
    watch.add_argument("inbox")
    watch.add_argument(
        "--every", help='an interval such as "1 hour" (default: catch up and stop)'
    )

    subparsers.add_parser("list", help="list the ready-made queries")
    query = subparsers.add_parser(
        "query", help="run a ready-made query on a data folder"
    )
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument("data", help="the folder that holds the Parquet tables")
    query.add_argument("--run-date", type=date.fromisoformat, help="default: today")
    query.add_argument("--company", help="the exact name of the company to look into")
    query.add_argument("--output", help=OUTPUT_DIR_HELP)
    query.set_defaults(run=_cmd_query)
    return parser
