"""Manage an outreach warehouse on Spark. Directories can be paths or any URI that Spark can access."""

import argparse
import inspect
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from coldtrail.catalog import QUERIES
from coldtrail.errors import JobError
from coldtrail.jobs.build import BuildResult, build, landing_of, run_daily_build
from coldtrail.jobs.dashboard import publish
from coldtrail.jobs.export import EXPORTS, write_exports
from coldtrail.jobs.refresh import refresh_replies
from coldtrail.jobs.rerun import check_rerun
from coldtrail.jobs.steps import CORE_LAYERS, BuildOptions, Run
from coldtrail.ml.model import ReplyModel
from coldtrail.ml.scoring import most_common_campaign, rank_leads, uncontacted_leads
from coldtrail.ml.training import train_and_log
from coldtrail.ml.trees import TREES
from coldtrail.plans.facts import LOOKBACK_DAYS
from coldtrail.plans.star import RELATIONS
from coldtrail.quality.checks import run_checks
from coldtrail.quality.manifest import store_manifest, stored_relations
from coldtrail.reports.adhoc import run_query
from coldtrail.reports.stored import STORED_REPORTS, build_stored_report
from coldtrail.session import get_session
from coldtrail.sources.delivery import INPUT_FILES
from coldtrail.storage.location import Location
from coldtrail.storage.warehouse import Warehouse
from coldtrail.streaming.inbox import Inbox
from coldtrail.streaming.leads import feed_lead_changes
from coldtrail.streaming.replies import alert_on_replies, ingest_replies
from coldtrail.streaming.sends import count_weekly_sends

_MAX_DISPLAY_ROWS = 100

# Stream name -> (job, inputs in delivery order, warehouse lookup tables).
_STREAMS = {
    "replies": (ingest_replies, ["reply_log"], []),
    "alerts": (alert_on_replies, ["reply_log"], ["fact_sends"]),
    "weekly-sends": (count_weekly_sends, ["send_log"], ["message_types"]),
    "lead-changes": (feed_lead_changes, ["address_status", "listings"], []),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _create_parser().parse_args(argv)
    try:
        return args.command(get_session(), args) or 0
    except JobError as error:
        print(f"coldtrail: {error}", file=sys.stderr)
        return 1


def _build(spark: SparkSession, args: Namespace) -> int:
    """Ingest the input files into the landing zone and build the warehouse from them."""
    result = run_daily_build(
        spark,
        args.input,
        args.warehouse,
        args.run_time or datetime.now().replace(microsecond=0),
        _build_options(args),
        lookup_dir=args.lookups,
        file_names={name: getattr(args, name) for name in INPUT_FILES},
    )
    return _summarize(result, args)


def _rebuild(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the warehouse from one day's files in its own or another warehouse's landing zone."""
    landed = landing_of(Warehouse.open(spark, args.landed_in or args.warehouse)).read(
        args.day
    )
    warehouse = Warehouse.open(spark, args.warehouse)
    lookups = Location(spark, args.lookups)
    return _summarize(
        build(
            Run(landed.files, lookups, warehouse, landed.run_time, _build_options(args))
        ),
        args,
    )


def _check(spark: SparkSession, args: Namespace) -> int:
    """Run all data quality checks on the warehouse tables, show the failures, and exit 1 if there are any."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    report_df = warehouse.replace(
        "quality_report", run_checks({name: warehouse.read(name) for name in RELATIONS})
    )
    failed_df = report_df.filter("NOT passed")
    _show_or_write(failed_df.orderBy("relation", "check_name", "column_name"))
    return int(not failed_df.isEmpty())


def _check_rerun(spark: SparkSession, args: Namespace) -> None:
    """Check idempotency: repeat the latest run with the same files and options, and fail if any relation changes."""
    _show_or_write(
        check_rerun(
            Warehouse.existing(spark, args.warehouse), Location(spark, args.lookups)
        )
    )


def _refresh_replies(spark: SparkSession, args: Namespace) -> None:
    """Upsert late-arriving replies from the reply log, leaving all other relations unchanged."""
    result = refresh_replies(
        spark, args.input, args.warehouse, args.lookback_days, args.reply_log
    )
    _show_or_write(result.actions().groupBy("action").count().orderBy("action"))


def _manifest(spark: SparkSession, args: Namespace) -> None:
    """Store and show the row count and content hash of every relation."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    _show_or_write(store_manifest(warehouse, stored_relations(warehouse)))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the marts and the campaign dimension as sorted CSV, and print the output directory."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    print(
        write_exports(
            {name: warehouse.read(name) for name in EXPORTS},
            Location(spark, args.output),
        ).path
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the four exports as single CSV files at fixed paths, and print the paths."""
    for file in publish(spark, args.warehouse, args.output):
        print(file.path)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Retrain, save and evaluate the reply model, and append the result to the warehouse's model_runs."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    _show_or_write(
        train_and_log(
            warehouse.read("mart_ml_training_set"), warehouse, args.trees, args.tasks
        )
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Rank uncontacted leads with the saved model and write them to ranked_leads."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    leads_df = uncontacted_leads(
        warehouse.read("dim_lead"), warehouse.read("fact_sends")
    )
    campaign_id = args.campaign or most_common_campaign(
        warehouse.read("mart_ml_training_set")
    )
    ranked_df = rank_leads(leads_df, ReplyModel.load(warehouse), campaign_id)
    _show_or_write(warehouse.replace("ranked_leads", ranked_df).orderBy("position"))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on all files that have landed since it last ran."""
    job, inputs, lookup_tables = _STREAMS[args.name]
    warehouse = Warehouse.existing(spark, args.warehouse)
    inbox = Inbox(warehouse.root / "streams" / "inbox")
    for name in inputs:
        inbox.catch_up(name, landing_of(warehouse))
    _show_or_write(
        job(
            inbox,
            warehouse.root / "streams" / args.name,
            *map(warehouse.read, lookup_tables),
        )
    )


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the directories of superseded table and landing versions, which are safe to expire."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    landing_dirs = [
        f"{landing_of(warehouse).root.name}/{day}"
        for day in landing_of(warehouse).versions()
    ]
    for name in warehouse.root.child_names() + landing_dirs:
        for version_dir in warehouse.superseded(name):
            print(version_dir.path)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query that references warehouse relations by name."""
    _show_or_write(run_query(spark, args.warehouse, args.question), args.output)


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Run a report against the warehouse tables."""
    _show_or_write(
        build_stored_report(Warehouse.existing(spark, args.warehouse), args.name),
        args.output,
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query against an archive."""
    _show_or_write(QUERIES[args.name](spark, args.archive), args.output)


def _show_or_write(df: DataFrame, output_dir: str | None = None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _summarize(result: BuildResult, args: Namespace) -> int:
    for relation, outcome in result.outcomes.items():
        print(f"{outcome:8}{relation}")
    for problem in result.problems:
        print(problem)
    return int(args.gated and not result.succeeded)


def _build_options(args: Namespace) -> BuildOptions:
    return BuildOptions(
        **{option.name: getattr(args, option.name) for option in fields(BuildOptions)}
    )


def _add_lookback_option(parser: argparse.ArgumentParser) -> None:
    help_text = "how late a reply may be entered (%(default)s)"
    parser.add_argument(
        "--lookback-days", type=int, default=LOOKBACK_DAYS, help=help_text
    )


def _add_build_options(parser: argparse.ArgumentParser) -> None:
    _add_lookback_option(parser)
    parser.add_argument(
        "--full-refresh", action="store_true", help="reload all replies, however late"
    )
    parser.add_argument(
        "--gated",
        action="store_true",
        help="let a failure block what follows, and exit 1",
    )
    stop_choices = [
        name for layer in CORE_LAYERS for name in layer if name in RELATIONS
    ]
    parser.add_argument(
        "--stop-after",
        choices=stop_choices,
        metavar="RELATION",
        help="end the build early",
    )
    parser.add_argument(
        "--calendar-start", type=date.fromisoformat, help="first day (%(default)s)"
    )
    parser.add_argument(
        "--calendar-end", type=date.fromisoformat, help="last day (%(default)s)"
    )
    parser.set_defaults(**asdict(BuildOptions()))


def _parse_naive_datetime(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise argparse.ArgumentTypeError("run times have no time zone")
    return timestamp


def _create_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coldtrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, **kwargs) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(command=handler)
        if handler is not _run_query:
            subparser.add_argument(
                "--warehouse", required=True, help="the warehouse's folder"
            )
        return subparser

    subparser = add_command("build", _build)
    subparser.add_argument(
        "--input", required=True, help="the folder with the four raw files"
    )
    subparser.add_argument(
        "--lookups", help="the folder with the two lookups (the input folder)"
    )
    subparser.add_argument(
        "--run-time",
        type=_parse_naive_datetime,
        help="the clock, like 2026-09-13T07:15 (now)",
    )
    for name, file_name in INPUT_FILES.items():
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            default=file_name,
            help="file name (%(default)s)",
        )
    _add_build_options(subparser)

    subparser = add_command("rebuild", _rebuild)
    subparser.add_argument(
        "--lookups", required=True, help="the folder with the two lookups"
    )
    subparser.add_argument(
        "--landed-in", help="the warehouse that the files landed in (the same)"
    )
    subparser.add_argument(
        "--day", type=date.fromisoformat, help="the landed day (the latest)"
    )
    _add_build_options(subparser)

    subparser = add_command("refresh-replies", _refresh_replies)
    subparser.add_argument(
        "--input", required=True, help="the folder with the reply log"
    )
    subparser.add_argument(
        "--reply-log", default=INPUT_FILES["reply_log"], help="file name (%(default)s)"
    )
    _add_lookback_option(subparser)

    add_command("check-rerun", _check_rerun).add_argument(
        "--lookups", required=True, help="the folder with the two lookups"
    )
    add_command("check", _check)
    add_command("manifest", _manifest)
    add_command("export", _export).add_argument(
        "--output", required=True, help="the folder for the exports"
    )
    add_command("publish", _publish).add_argument(
        "--output", required=True, help="the folder for the files"
    )
    subparser = add_command("train", _train)
    subparser.add_argument("--trees", type=int, default=TREES)
    subparser.add_argument(
        "--tasks",
        type=int,
        help="how many tasks share the rows (by their number and the cores)",
    )
    add_command("score", _score).add_argument(
        "--campaign", help="the campaign to score for (the commonest so far)"
    )
    add_command("stream", _stream).add_argument("name", choices=_STREAMS)
    add_command("superseded", _list_superseded)

    output_help = "a new folder for all rows as Parquet, instead of showing the first"
    subparser = add_command("report", _run_report)
    subparser.add_argument(
        "name", choices=STORED_REPORTS, metavar="NAME", help=", ".join(STORED_REPORTS)
    )
    subparser.add_argument("--output", help=output_help)

    subparser = add_command("sql", _run_sql)
    subparser.add_argument(
        "question", help="a query, such as 'SELECT count(*) FROM fact_sends'"
    )
    subparser.add_argument("--output", help=output_help)

    epilog = "\n".join(
        f"  {name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    subparser = add_command(
        "query",
        _run_query,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    subparser.add_argument(
        "--archive", required=True, help="the folder with the archive's tables"
    )
    subparser.add_argument("--output", help=output_help)
    return parser
