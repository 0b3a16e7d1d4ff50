"""Run the electricity price and demand jobs. The exit status is 1 when a data check fails."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection, Sequence
from datetime import date
from json import loads

from pyspark.sql import DataFrame, SparkSession

from gridspark import market
from gridspark.models import regions, silver
from gridspark.models.inputs import CURRENT_SETTING
from gridspark.models.publish import publish_trading_prices
from gridspark.plans import (
    billing,
    build,
    compaction,
    dashboard,
    export,
    ingest,
    release,
    serving,
)
from gridspark.plans.backfill import Backfill
from gridspark.plans.fact_refresh import IncrementalFact
from gridspark.plans.production import Lakehouse
from gridspark.plans.upsert import CurrentIntervals
from gridspark.quality.suite import run_ungated_checks, build_model_checks
from gridspark.registry import discover_queries
from gridspark.reports.daily import aggregate_daily_totals
from gridspark.session import build_session
from gridspark.sources.bronze import read_bronze
from gridspark.sources.download import read_landing
from gridspark.sources.tables import read_with_schema
from gridspark.storage import files
from gridspark.storage.catalog import Target
from gridspark.storage.versions import VersionedFolder
from gridspark.storage.warehouse import Warehouse
from gridspark.streaming.alerts import SpikeAlerts
from gridspark.streaming.bronze import FeedToBronze
from gridspark.streaming.job import read_feed_stream
from gridspark.streaming.pairing import DispatchTradingPairs
from gridspark.streaming.prices import HalfHourBars, LiveFact, PriceBoard
from gridspark.streaming.silver import QualityMonitor, SilverMessages

log = logging.getLogger(__name__)

CHECKS_FAILED = 1
STREAM_JOBS = {
    "bronze": FeedToBronze,
    "silver": SilverMessages,
    "quality": QualityMonitor,
    "board": PriceBoard,
    "bars": HalfHourBars,
    "fact": LiveFact,
    "alerts": SpikeAlerts,
    "pairs": DispatchTradingPairs,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "base_url", None) and not args.landing:
        parser.error("--base-url needs --landing, the folder to download into")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark_conf = (
        {CURRENT_SETTING: args.current} if getattr(args, "current", None) else {}
    )
    try:
        return (
            args.run(build_session(f"gridspark {args.command}", spark_conf), args) or 0
        )
    except release.ReleaseBlockedError as exc:
        log.error("nothing was released: %s", exc)
        return CHECKS_FAILED


def _cmd_ingest(spark: SparkSession, args: Namespace) -> None:
    responses = _responses(spark, args)
    ingest.ingest(
        responses, args.bronze, args.lookback_days, args.as_of, args.by_region
    )


def _cmd_backfill(spark: SparkSession, args: Namespace) -> None:
    Backfill(_responses(spark, args), args.bronze).run(args.max_months)


def _cmd_import(spark: SparkSession, args: Namespace) -> None:
    ingest.import_files(spark, args.prefix, args.bronze)


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    compaction.compact(read_bronze(spark, args.archive), args.bronze)


def _cmd_build(spark: SparkSession, args: Namespace) -> int:
    target = Target(spark, args.target, args.schema_prefix)
    result = build.build(target, args.bronze, _get_region_ids(spark, args), args.strict)
    return 0 if result.passed else CHECKS_FAILED


def _cmd_daily(spark: SparkSession, args: Namespace) -> int:
    target = Target(spark, args.target, args.schema_prefix)
    lakehouse = Lakehouse(target, args.bronze, _load_region_catalog(spark, args))
    result = lakehouse.run(_responses(spark, args), args.lookback_days, args.as_of)
    return 0 if result.passed else CHECKS_FAILED


def _cmd_run(spark: SparkSession, args: Namespace) -> None:
    target = Target(spark, args.target, args.schema_prefix)
    build.build_unchecked(target, args.bronze, args.strict)
    if args.trading_prices:
        publish_trading_prices(
            target, read_with_schema(spark, "trading_prices", args.trading_prices)
        )


def _cmd_check(spark: SparkSession, args: Namespace) -> int:
    silver_df = silver.clean_bronze(read_bronze(spark, args.bronze))
    report = run_ungated_checks(
        silver_df, build_model_checks(_get_region_ids(spark, args)), args.output
    )
    report.show(truncate=False)
    return 0 if report.filter("should_error").isEmpty() else CHECKS_FAILED


def _cmd_ci(spark: SparkSession, args: Namespace) -> int:
    responses = _responses(spark, args)
    region_ids = _get_region_ids(spark, args)
    result = build.ci_build(
        responses, args.output, args.lookback_days, args.as_of, region_ids
    )
    return 0 if result.passed else CHECKS_FAILED


def _cmd_quick_start(spark: SparkSession, args: Namespace) -> None:
    responses = _responses(spark, args)
    catalog = _load_region_catalog(spark, args)
    lookback_args = (args.lookback_days, args.as_of)
    release.quick_start(responses, catalog, args.output, *lookback_args, args.schema)


def _cmd_release(spark: SparkSession, args: Namespace) -> None:
    bronze_df = read_bronze(spark, args.bronze)
    release.release(
        bronze_df, _load_region_catalog(spark, args), args.output, schema=args.schema
    )


def _cmd_export(spark: SparkSession, args: Namespace) -> None:
    export.export(
        read_bronze(spark, args.bronze), _load_region_catalog(spark, args), args.output
    )


def _cmd_bill(spark: SparkSession, args: Namespace) -> None:
    daily_totals = aggregate_daily_totals(
        silver.current(silver.clean_bronze(read_bronze(spark, args.bronze)))
    )
    billing.bill(
        read_with_schema(spark, "load_plans", args.plans),
        daily_totals,
        args.output,
        args.schema,
    )


def _cmd_refresh_fact(spark: SparkSession, args: Namespace) -> None:
    IncrementalFact(spark, args.output).refresh(
        read_bronze(spark, args.archive), args.since
    )


def _cmd_upsert(spark: SparkSession, args: Namespace) -> None:
    intervals = CurrentIntervals(spark, args.output)
    if args.rebuild_from:
        intervals.rebuild(silver.clean_bronze(read_bronze(spark, args.rebuild_from)))
    intervals.merge(read_with_schema(spark, "dispatch_prices", args.messages))


def _cmd_publish(spark: SparkSession, args: Namespace) -> None:
    jdbc_options = loads(files.read_text(spark, args.connection))
    serving.publish(
        spark,
        args.bronze,
        Warehouse(jdbc_options.pop("url"), jdbc_options, args.connections),
    )


def _cmd_dashboard(spark: SparkSession, args: Namespace) -> None:
    silver_df = silver.drop_null_keys(
        silver.clean_bronze(read_bronze(spark, args.bronze))
    )
    plans = read_with_schema(spark, "load_plans", args.plans)
    dashboard.refresh_extracts(
        silver_df, plans, _load_region_catalog(spark, args), args.output, args.schema
    )


def _cmd_stream(spark: SparkSession, args: Namespace) -> None:
    job_cls = STREAM_JOBS[args.job]
    if len(args.inbox) != len(job_cls.inputs):
        raise SystemExit(
            f"{args.job} needs one inbox for each of: {', '.join(job_cls.inputs)}"
        )
    job = job_cls(
        spark,
        args.output,
        *([_load_region_catalog(spark, args)] if job_cls is QualityMonitor else []),
    )
    read_options = {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}
    streams = [
        read_feed_stream(spark, *source, **read_options)
        for source in zip(job.inputs, args.inbox)
    ]
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(*streams, **trigger).awaitTermination()


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    result_df = discover_queries()[args.name](spark, args.source)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _cmd_superseded(spark: SparkSession, args: Namespace) -> None:
    for path in VersionedFolder(spark, args.table).superseded():
        print(path)


def _responses(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.responses:
        return read_with_schema(spark, "feed_responses", args.responses)
    if getattr(args, "base_url", None):
        download_args = (args.lookback_days, args.as_of, _get_region_ids(spark, args))
        return ingest.download_recent_files(
            spark, args.base_url, args.landing, *download_args, args.connections
        )
    return read_landing(spark, args.landing)


def _load_region_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.catalog:
        return read_with_schema(spark, "region_catalog", args.catalog)
    return regions.build_default_regions(spark)


def _get_region_ids(
    spark: SparkSession, args: Namespace
) -> Collection[str] | DataFrame:
    if getattr(args, "regions", None):
        return args.regions
    return (
        _load_region_catalog(spark, args).select("region_id")
        if args.catalog
        else market.HOME_REGION_IDS
    )


_PATH_HELP = {
    "archive": "append-only bronze, as a table or as plain Parquet",
    "bronze": "the bronze folder",
    "connection": "JSON file with the JDBC url and further properties, such as user and password",
    "messages": "Parquet of dispatch messages",
    "output": "the folder to write to",
    "plans": "Parquet of load plans",
    "prefix": "folder with bronze Parquet files at any depth",
    "source": "folder with the input tables, each as NAME.parquet",
    "table": "folder of a table or of a release",
    "target": "folder for the models and the run report",
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gridspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, *path_options: str
    ) -> ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(run=handler)
        for option in path_options:
            sub.add_argument(f"--{option}", required=True, help=_PATH_HELP[option])
        return sub

    for name, summary, lookback_days in (
        ("ingest", "load recent feed files into bronze", ingest.LOOKBACK_DAYS),
        (
            "refresh",
            "the daily run: reload the latest months",
            ingest.DAILY_LOOKBACK_DAYS,
        ),
    ):
        sub = add_command(name, _cmd_ingest, summary, "bronze")
        _add_feed_options(sub, lookback_days)
        _add_region_options(sub, codes=True)
        sub.add_argument(
            "--by-region", action="store_true", help="keep regions whose file failed"
        )

    sub = add_command(
        "backfill", _cmd_backfill, "load all history, resuming after a stop", "bronze"
    )
    _add_feed_options(sub)
    sub.add_argument("--max-months", type=int, help="stop after this many months")

    add_command(
        "import",
        _cmd_import,
        "start bronze from existing Parquet files",
        "prefix",
        "bronze",
    )
    add_command(
        "compact",
        _cmd_compact,
        "keep only each file's newest download",
        "archive",
        "bronze",
    )

    sub = add_command(
        "build", _cmd_build, "build and check the three models", "bronze", "target"
    )
    _add_region_options(sub, codes=True)
    _add_model_options(sub)

    sub = add_command(
        "daily",
        _cmd_daily,
        "refresh bronze, then check and rebuild",
        "bronze",
        "target",
    )
    _add_feed_options(sub, ingest.DAILY_LOOKBACK_DAYS)
    _add_region_options(sub)
    _add_schema_prefix_option(sub)

    sub = add_command(
        "run", _cmd_run, "build the models without checking them", "bronze", "target"
    )
    _add_model_options(sub)
    sub.add_argument(
        "--trading-prices", help="Parquet of the half-hourly feed, to stage as well"
    )

    sub = add_command(
        "check", _cmd_check, "run all checks without building", "bronze", "output"
    )
    _add_region_options(sub, codes=True)

    sub = add_command("ci", _cmd_ci, "ingest and build apart from production", "output")
    _add_feed_options(sub, build.CI_LOOKBACK_DAYS)
    _add_region_options(sub, codes=True)

    sub = add_command(
        "quick-start",
        _cmd_quick_start,
        "from feed files to a checked release",
        "output",
    )
    _add_feed_options(sub, release.QUICK_START_LOOKBACK_DAYS)
    _add_region_options(sub)
    _add_schema_option(sub, "released")

    sub = add_command(
        "release",
        _cmd_release,
        "check all tables, then publish them",
        "bronze",
        "output",
    )
    _add_region_options(sub)
    _add_schema_option(sub, "released")

    sub = add_command(
        "export", _cmd_export, "write plain Parquet for other tools", "bronze", "output"
    )
    _add_region_options(sub)

    sub = add_command(
        "bill", _cmd_bill, "write the monthly statements", "bronze", "plans", "output"
    )
    _add_schema_option(sub, "billing")

    sub = add_command(
        "refresh-fact", _cmd_refresh_fact, "update the stored fact", "archive", "output"
    )
    sub.add_argument(
        "--since", default="", help="ISO date of the first downloads to apply"
    )

    sub = add_command(
        "upsert",
        _cmd_upsert,
        "merge messages into current intervals",
        "messages",
        "output",
    )
    sub.add_argument(
        "--rebuild-from", metavar="BRONZE", help="first start over from this bronze"
    )

    sub = add_command(
        "publish", _cmd_publish, "reload the serving database", "bronze", "connection"
    )
    sub.add_argument("--connections", type=int, default=Warehouse.connections)

    sub = add_command(
        "dashboard", _cmd_dashboard, "refresh the extracts", "bronze", "plans", "output"
    )
    _add_region_options(sub)
    _add_schema_option(sub, "dashboard")

    sub = add_command("stream", _cmd_stream, "run a streaming job", "output")
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument(
        "--inbox", action="append", required=True, help="where Parquet files arrive"
    )
    sub.add_argument("--every", help="keep running at this pace, such as '1 minute'")
    sub.add_argument(
        "--batch-bytes", type=int, help="most input to take into one batch"
    )
    _add_region_options(sub)

    sub = add_command("query", _cmd_query, "run a ready-made query", "source")
    sub.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    sub.add_argument(
        "--output", help="new Parquet folder; without it, the first rows are shown"
    )
    sub.add_argument(
        "--current", help="table made by `upsert`, to read instead of deduplicating"
    )

    add_command(
        "superseded", _cmd_superseded, "list the versions that can be expired", "table"
    )
    return parser


def _add_feed_options(parser: ArgumentParser, lookback_days: int | None = None) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--responses", help="Parquet download log to take the feed files from"
    )
    source_group.add_argument("--landing", help="folder of feed files")
    if lookback_days is not None:
        parser.add_argument(
            "--base-url", help="portal to download into the landing folder from"
        )
        parser.add_argument("--connections", type=int, help="most downloads at a time")
        parser.add_argument("--lookback-days", type=int, default=lookback_days)
        parser.add_argument(
            "--as-of", type=date.fromisoformat, help="last date of the lookback"
        )


def _add_region_options(parser: ArgumentParser, codes: bool = False) -> None:
    region_group = parser.add_mutually_exclusive_group()
    region_group.add_argument(
        "--catalog", help="Parquet region catalog; default: the five home regions"
    )
    if codes:
        region_group.add_argument(
            "--regions", nargs="+", help="region codes to download and to accept"
        )


def _add_schema_option(parser: ArgumentParser, default: str) -> None:
    parser.add_argument(
        "--schema", default=default, help="where the catalog names the tables"
    )


def _add_schema_prefix_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--schema-prefix", default="", help="put before the catalog's schema names"
    )


def _add_model_options(parser: ArgumentParser) -> None:
    _add_schema_prefix_option(parser)
    parser.add_argument(
        "--strict", action="store_true", help="fail on an invalid stamp"
    )
