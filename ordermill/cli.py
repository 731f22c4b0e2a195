"""The command line: ``python -m ordermill <command>``.

The exit status is 0 on success, 3 if a job refused its input, which a scheduler need not retry, and 1
on any other error.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.incremental.customer_history import IncrementalCustomerHistory
from ordermill.incremental.fact import IncrementalFact
from ordermill.incremental.job import FactJob, IncrementalJob
from ordermill.incremental.monthly_revenue import IncrementalMonthlyRevenue
from ordermill.plans.accounting import build_row_outcomes, stage_with_rejects
from ordermill.plans.bootstrap import ShopSize, bootstrap
from ordermill.plans.deliveries import IncrementalRefresh
from ordermill.plans.gate import require_non_empty_fact
from ordermill.plans.ingest import ingest, read_landed
from ordermill.plans.model import ModelOptions, build_models, rebuild_year
from ordermill.plans.publish import publish_marts, read_release
from ordermill.plans.refresh import FAILED, RefreshError, RefreshOptions, refresh
from ordermill.plans.retention import find_expired_folders
from ordermill.plans.warehouse import Refusal, Warehouse
from ordermill.quality.mart_audit import audit_mart_layer
from ordermill.registry import discover_queries
from ordermill.reports import dashboard
from ordermill.schemas import MART_SCHEMAS
from ordermill.session import build_session
from ordermill.sources.export import export_table
from ordermill.sources.raw import DELIVERY_TABLES, ShopTables, Sources
from ordermill.sources.synthetic import DEFAULT_SEED
from ordermill.sources.tables import Layer
from ordermill.streaming.daily_orders import DailyOrders
from ordermill.streaming.inbox import start_stream
from ordermill.streaming.order_status import OrderSettlement, StatusDistribution
from ordermill.streaming.quality_monitor import QualityMonitor

log = logging.getLogger(__name__)

EXIT_VALIDATION_FAILED = 3

_STREAM_JOBS = {
    "customer_history": IncrementalCustomerHistory,
    "daily_orders": DailyOrders,
    "fact_orders": IncrementalFact,
    "monthly_revenue": IncrementalMonthlyRevenue,
    "order_settlement": OrderSettlement,
    "quality_monitor": QualityMonitor,
    "status_distribution": StatusDistribution,
}


def _build_sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    return Sources(spark, args.sources, args.source_format, dict(args.source_path))


def _get_model_options(args: argparse.Namespace) -> dict:
    return {option.name: getattr(args, option.name) for option in fields(ModelOptions)}


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.save(args.output, args.output_format, header="true")
    else:
        result.show(args.show, truncate=False)


def _bootstrap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Invent the raw tables that do not exist yet."""
    bootstrap(
        _build_sources(spark, args),
        ShopSize(args.orders, args.customers, args.products),
        args.seed,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the three raw sources and land all of them or none."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.lease("ingest"):
        ingest(_build_sources(spark, args), warehouse.landed)


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the staging layer straight from the sources, keep the dropped rows, and list each row's outcome."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.lease("stage"):
        stage_with_rejects(
            _build_sources(spark, args), warehouse.staging, warehouse.quarantine
        )
        _write_or_show(
            build_row_outcomes(warehouse.staging, warehouse.quarantine), args
        )


def _model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the staging and mart layers from the landed tables."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.lease("model"):
        build_models(
            read_landed(warehouse.landed),
            warehouse,
            ModelOptions(**_get_model_options(args)),
        )


def _gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refuse if the stored fact is missing or empty."""
    log.info(
        "gate: the fact has %d rows",
        require_non_empty_fact(Warehouse(spark, args.warehouse).mart).row_count,
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the mart layer and publish its tables as new versions."""
    warehouse = Warehouse(spark, args.warehouse, args.published_format)
    with warehouse.lease("publish"):
        publish_marts(warehouse.mart, warehouse.published, args.strict)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ingest, model, gate and publish; with the id of a run that stopped, finish that run."""
    options = RefreshOptions(
        invent_sources=args.bootstrap,
        strict=args.strict,
        retry_after=args.retry_after,
        **_get_model_options(args),
    )
    refresh(
        _build_sources(spark, args),
        Warehouse(spark, args.warehouse, args.published_format),
        args.run_id,
        options,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild one year of the mart layer's fact from the landed tables, and the aggregate marts with it."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.lease("backfill"):
        rebuild_year(read_landed(warehouse.landed), warehouse.mart, args.year)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry one delivery of orders, customers and products into the mart layer, and publish it."""
    warehouse = Warehouse(spark, args.warehouse, args.published_format)
    with warehouse.lease("update"):
        IncrementalRefresh(warehouse).apply(
            ShopTables(*map(_build_sources(spark, args).read, DELIVERY_TABLES)),
            args.strict,
        )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check that the aggregate marts agree with the stored fact, and that the calendar has all its days."""
    _write_or_show(audit_mart_layer(Warehouse(spark, args.warehouse).mart), args)


def _expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that no kept release, mart table or stream reads any more."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.lease("expired"):
        for folder in find_expired_folders(warehouse, args.keep):
            print(folder)


def _describe(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the newest version of each published table."""
    for name, stats in (
        Warehouse(spark, args.warehouse).published.stats(MART_SCHEMAS).items()
    ):
        size = f"{stats.row_count} rows, {stats.column_count} columns, {stats.file_count} files"
        print(f"{name}: version {stats.version}, {size}")


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a version of a published table into a folder, with its timestamps as text."""
    table = Warehouse(spark, args.warehouse).published.table(args.table)
    export_table(table.read(args.version), Layer(spark, args.to), args.table)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer every widget of the dashboard from the stored marts."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = (
        read_release(warehouse.published)
        if args.published
        else dashboard.load_tables(warehouse.mart)
    )
    selection = dashboard.Slice(args.year, args.region, args.category)
    if args.texts:
        _write_or_show(
            dashboard.texts(tables, selection).orderBy("widget", "position", "field"),
            args,
        )
    else:
        _write_or_show(
            dashboard.page(tables, selection).orderBy("widget", "label"), args
        )


def _build_stream_job(warehouse: Warehouse, name: str) -> IncrementalJob:
    """Jobs start from the published dimensions, because a refresh never changes their files under a stream."""
    kind = _STREAM_JOBS[name]
    folder = warehouse.folder.path_of(f"streams/{name}")
    customers, products = map(
        warehouse.published.table, ("dim_customers", "dim_products")
    )
    if issubclass(kind, FactJob):
        return kind(
            warehouse.spark,
            folder,
            customers.read().filter("is_current"),
            products.read(),
        )
    job = kind(warehouse.spark, folder)
    if isinstance(job, IncrementalCustomerHistory):
        job.start(customers.read())
    return job


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a streamed table up to date with the deliveries in an inbox folder."""
    job = _build_stream_job(Warehouse(spark, args.warehouse), args.table)
    start_stream(job, args.inbox, args.every).awaitTermination()
    _write_or_show(job.read(), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one named query on a folder of Parquet source tables."""
    query = discover_queries()[args.name]
    options = {"work_dir": args.work_dir} if args.work_dir else {}
    if not options.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no --work-dir")
    _write_or_show(query(spark, args.sources, **options), args)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    sources, warehouse, modelling, publishing, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    sources.add_argument("--sources", required=True, help="folder of the source tables")
    sources.add_argument("--source-format", default="parquet")
    sources.add_argument(
        "--source-path",
        type=_assignment,
        action="append",
        default=[],
        metavar="TABLE=PATH",
    )
    warehouse.add_argument("--warehouse", required=True, help="folder of all layers")
    day = {"type": date.fromisoformat, "metavar": "DAY"}
    history = modelling.add_mutually_exclusive_group()
    history.add_argument(
        "--history-as-of",
        **day,
        help="merge the customers into the published history on this day",
    )
    history.add_argument(
        "--reset-history", action="store_true", help="start a new customer history"
    )
    modelling.add_argument(
        "--calendar-start", **day, default=ModelOptions.calendar_start
    )
    modelling.add_argument("--calendar-end", **day, default=ModelOptions.calendar_end)
    publishing.add_argument(
        "--strict", action="store_true", help="publish nothing if a check fails"
    )
    publishing.add_argument("--published-format", default="parquet")
    output.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )
    output.add_argument("--output-format", default="parquet")
    output.add_argument("--show", type=int, default=200, metavar="ROWS")

    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    parser.add_argument(
        "--conf", type=_assignment, action="append", default=[], metavar="SETTING=VALUE"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *parents: argparse.ArgumentParser, **options
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        added = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__, **options
        )
        added.set_defaults(run=run)
        return added

    bootstrapping = command(_bootstrap, sources)
    for table, rows in ShopSize()._asdict().items():
        bootstrapping.add_argument(f"--{table}", type=int, default=rows)
    bootstrapping.add_argument("--seed", type=int, default=DEFAULT_SEED)

    refreshing = command(_refresh, sources, warehouse, modelling, publishing)
    refreshing.add_argument(
        "--bootstrap",
        action="store_true",
        help="first invent the raw tables that are absent",
    )
    refreshing.add_argument("--run-id", help="for example the scheduled day")
    refreshing.add_argument(
        "--retry-after",
        type=float,
        metavar="SECONDS",
        help="try a failed stage up to twice more",
    )

    command(_ingest, sources, warehouse)
    command(_stage, sources, warehouse, output)
    command(_model, warehouse, modelling)
    command(_gate, warehouse)
    command(_publish, warehouse, publishing)
    command(_backfill, warehouse).add_argument("year", type=int)
    command(_update, sources, warehouse, publishing)
    command(_audit, warehouse, output)
    command(_expired, warehouse).add_argument(
        "--keep", type=int, required=True, metavar="RELEASES"
    )
    command(_describe, warehouse)

    exporting = command(_export, warehouse)
    exporting.add_argument("table", choices=MART_SCHEMAS)
    exporting.add_argument("--to", required=True)
    exporting.add_argument("--version", type=int)

    filters = command(_dashboard, warehouse, output)
    filters.add_argument("--year", type=int)
    filters.add_argument("--region")
    filters.add_argument("--category")
    filters.add_argument(
        "--texts",
        action="store_true",
        help="give the choices, cards and top-ten table instead",
    )
    filters.add_argument(
        "--published",
        action="store_true",
        help="read the last publish instead of the mart layer",
    )

    streaming = command(_stream, warehouse, output)
    streaming.add_argument("table", choices=_STREAM_JOBS)
    streaming.add_argument("--inbox", required=True)
    streaming.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, for example every '5 minutes'",
    )

    queries = discover_queries()
    listing = "\n".join(
        f"  {name:30}{query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    querying = command(
        _query,
        output,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    querying.add_argument("name", choices=queries, metavar="name")
    querying.add_argument(
        "--sources", required=True, help="folder of the source tables"
    )
    querying.add_argument(
        "--work-dir",
        help="where a job keeps its tables or model from one run to the next",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    try:
        args.run(build_session(settings=dict(args.conf)), args)
    except (Refusal, RefreshError) as stop:
        if stop.outcome == FAILED:
            raise
        log.error("%s", stop)
        return EXIT_VALIDATION_FAILED
    return 0
