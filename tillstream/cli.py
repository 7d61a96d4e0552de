"""The `tillstream` command-line interface for schedulers and operators.

Each job command processes the available data, prints a report per stream and exits. Rerunning
it with the same workspace resumes from the last checkpoint.
"""

import inspect
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans.customers.spend import CUSTOMER_TOPIC, customer_window_jobs
from tillstream.plans.dimensions.tables import Dimensions
from tillstream.plans.duplicates.trace import trace_orders
from tillstream.plans.ingest.bridge import (
    FLUSH_INTERVAL,
    FLUSH_RECORDS,
    Bridge,
    IdempotentBridge,
)
from tillstream.plans.ingest.bronze import bronze_topic_job, get_bronze_table
from tillstream.plans.ingest.catch_up import build_starting_offsets
from tillstream.plans.ingest.daily_load import OrderHistory
from tillstream.plans.lateness.recovery import DailyRevenue, LateOrderRouter
from tillstream.plans.medallion.chain import MedallionPipeline
from tillstream.plans.medallion.outage import OutageCatchUp
from tillstream.plans.medallion.scheduled import INGEST_LEASE, ScheduledIngest
from tillstream.plans.payments.early_alerts import ALERT_HORIZON, EarlyUnpaidAlerts
from tillstream.plans.payments.failures import FailedPaymentAlerts
from tillstream.plans.revenue.store_windows import SLIDING
from tillstream.queries import QUERIES
from tillstream.schemas import MESSAGE_KINDS, MESSAGE_TOPICS, ORDERS
from tillstream.session import build_session
from tillstream.settings import SCHEDULE_INTERVAL
from tillstream.sources.archive import Archive
from tillstream.sources.broker import Broker
from tillstream.sources.landing import LandingArea
from tillstream.storage.lease import JobAlreadyRunningError, exclusive_run
from tillstream.storage.maintenance import ROWS_PER_FILE, compact_table
from tillstream.storage.tables import open_table
from tillstream.storage.workspace import Workspace
from tillstream.streaming.jobs import read_all_pass_reports
from tillstream.streaming.passes import run_passes, run_jobs_in_parallel, ticks
from tillstream.streaming.reports import PassReport
from tillstream.streaming.tuning import get_live_input_settings

# Credentials are read from the environment, since a command line is visible to other users.
USERNAME_ENV_VAR = "TILLSTREAM_BROKER_USERNAME"
PASSWORD_ENV_VAR = "TILLSTREAM_BROKER_PASSWORD"

# EX_TEMPFAIL, the conventional exit status for "try again later".
EXIT_BUSY = 75


def list_queries(options: Namespace) -> None:
    """List the named queries."""
    width = max(map(len, QUERIES))
    for name, query in sorted(QUERIES.items()):
        print(f"{name:<{width}}  {_docstring_summary(query)}")


def run_query(options: Namespace) -> None:
    """Run a named query over recorded tables, and show or save its result."""
    result_df = QUERIES[options.name](_get_spark_session(options), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def load_dimensions(options: Namespace) -> None:
    """Overwrite the store and menu dimension tables from CSV files."""
    Dimensions(_workspace(options)).load_csv(options.stores, options.menu_items)


def land_topics(options: Namespace) -> None:
    """Copy the order and payment topics into landing files."""
    workspace = _workspace(options)
    records_df = _stream_records(options, "topic_records", MESSAGE_TOPICS)
    landing = LandingArea(workspace.spark, options.landing)
    bridge_cls = IdempotentBridge if options.idempotent else Bridge
    bridge = bridge_cls(workspace, records_df, landing, options.flush_records)
    with exclusive_run(workspace, bridge.name):
        _print_reports(run_passes(ticks(options.passes, options.pause), bridge))


def ingest(options: Namespace) -> None:
    """Ingest new landing files into the bronze tables and silver order lines."""
    workspace = _workspace(options)
    _print_reports(ScheduledIngest(workspace, *_stream_landed_lines(options)).run())


def refine(options: Namespace) -> None:
    """Process new landing files through bronze and silver into the four gold tables."""
    workspace = _workspace(options)
    _print_reports(
        MedallionPipeline(
            workspace, *_stream_landed_lines(options), options.dedup_by_id
        ).run()
    )


def catch_up(options: Namespace) -> None:
    """Process a landing file backlog through to gold, limiting batch size at every stage."""
    workspace = _workspace(options)
    landing = LandingArea(workspace.spark, options.landing)
    dimensions = Dimensions(workspace)
    pipeline = OutageCatchUp(
        workspace, landing.read_lines, options.max_rows, [SLIDING], dimensions
    )
    with exclusive_run(workspace, INGEST_LEASE):
        for stage, batch in pipeline.batches():
            print(f"{stage} batch {batch.batch_id}: {batch.rows_in} rows read")


def ingest_topics(options: Namespace) -> None:
    """Ingest topics directly into the bronze tables, bypassing landing files."""
    workspace = _workspace(options)
    jobs = [
        bronze_topic_job(
            workspace, _stream_records(options, "topic_records", [kind.name]), kind
        )
        for kind in MESSAGE_KINDS
    ]
    with exclusive_run(workspace, INGEST_LEASE):
        _print_reports(run_jobs_in_parallel(*jobs))


def raise_alerts(options: Namespace) -> None:
    """Raise early unpaid-order alerts and repeated payment failure alerts from bronze data."""
    workspace = _workspace(options)
    orders, payments = (get_bronze_table(workspace, kind) for kind in MESSAGE_KINDS)
    with exclusive_run(workspace, "alerts"):
        unpaid_alerts = EarlyUnpaidAlerts(
            workspace, orders.stream(), payments.stream(), options.horizon
        )
        _print_reports(
            run_jobs_in_parallel(
                unpaid_alerts, FailedPaymentAlerts(workspace, payments.stream())
            )
        )


def recover_late_orders(options: Namespace) -> None:
    """Capture late-arriving bronze orders and merge them into daily revenue."""
    workspace = _workspace(options)
    router = LateOrderRouter(workspace, get_bronze_table(workspace, ORDERS).stream())
    with exclusive_run(workspace, router.name):
        _print_reports([router.run_pass()])
        DailyRevenue(router).correct()


def total_customers(options: Namespace) -> None:
    """Aggregate the flat order topic by customer over tumbling and sliding windows."""
    workspace = _workspace(options)
    jobs = customer_window_jobs(
        workspace, _stream_records(options, "customer_records", [options.topic])
    )
    with exclusive_run(workspace, "customers"):
        _print_reports(run_passes(ticks(options.passes, options.pause), *jobs.values()))


def load_day(options: Namespace) -> None:
    """Load the orders that landed on one business day into the order history."""
    workspace = _workspace(options)
    orders_df = Archive(workspace.spark, options.data).read("order_events")
    with exclusive_run(workspace, "order_history"):
        OrderHistory(workspace).load_day(orders_df, options.day)


def trace(options: Namespace) -> None:
    """Show an order's bronze records, their windows and their presence in silver after refine."""
    workspace = _workspace(options)
    bronze, silver = (
        open_table(workspace, f"{layer}_orders") for layer in ("bronze", "silver")
    )
    trace_df = trace_orders(
        bronze.read(), silver.read(), [options.order_id], options.every
    )
    trace_df.orderBy("landed_at", "line_no", "window_start").show(
        options.rows, truncate=False
    )


def compact(options: Namespace) -> None:
    """Compact a table, expire old date partitions and list the files eligible for deletion."""
    workspace = _workspace(options)
    table = open_table(workspace, options.table, options.key)
    with exclusive_run(workspace, f"maintenance/{options.table}"):
        for partition, action in compact_table(
            table, options.rows_per_file, options.keep_days
        ).items():
            print(action, partition)
    for path in table.retired_paths():
        print("RETIRED", path)


def show_reports(options: Namespace) -> None:
    """Show the latest pass reports for a workspace's streams."""
    reports_df = read_all_pass_reports(_workspace(options)).drop("batches", "operators")
    reports_df.orderBy(reports_df["pass_no"].desc(), "job").show(
        options.rows, truncate=False
    )


def seconds(text: str) -> timedelta:
    """Parse a command-line argument as a duration in seconds."""
    return timedelta(seconds=float(text))


def days(text: str) -> timedelta:
    """Parse a command-line argument as a duration in whole days."""
    return timedelta(days=int(text))


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand stores its handler in the `run` option."""
    parser = ArgumentParser(prog="tillstream", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--log-level", default="ERROR", help="level of Spark's own log")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = _docstring_summary(handler)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    workspace_args, data_args, landing_args, topic_args, schedule_args, display_args = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    workspace_args.add_argument(
        "--workspace", required=True, help="folder of tables and progress"
    )
    data_args.add_argument(
        "--data", required=True, help="folder of the recorded tables"
    )
    landing_args.add_argument(
        "--landing", required=True, help="folder with one subfolder per topic"
    )
    source_group = topic_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--servers", help="broker addresses, as host:port,host:port"
    )
    source_group.add_argument(
        "--data", help="folder of recorded tables to read in place of a broker"
    )
    topic_args.add_argument(
        "--start", default="earliest", help="broker position of a first run"
    )
    topic_args.add_argument(
        "--take-over",
        nargs=2,
        metavar=("GROUP", "RECORDING"),
        help="start a first run where this consumer group stopped, by the recorded commits",
    )
    topic_args.add_argument(
        "--max-records", type=int, help="broker records to a micro-batch"
    )
    topic_args.add_argument(
        "--source-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="any further option of Spark's Kafka source",
    )
    schedule_args.add_argument(
        "--passes", type=int, default=1, help="passes to make before exiting"
    )
    schedule_args.add_argument(
        "--pause", type=seconds, default=FLUSH_INTERVAL, help="seconds between them"
    )
    display_args.add_argument("--rows", type=int, default=20, help="rows to show")

    add_command("list", list_queries)
    query_parser = add_command("query", run_query, data_args, display_args)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )

    dimensions_parser = add_command("load-dimensions", load_dimensions, workspace_args)
    dimensions_parser.add_argument(
        "--stores", required=True, help="CSV file of the stores"
    )
    dimensions_parser.add_argument(
        "--menu-items", required=True, help="CSV file of the menu"
    )

    bridge_parser = add_command(
        "bridge", land_topics, workspace_args, topic_args, landing_args, schedule_args
    )
    bridge_parser.add_argument(
        "--flush-records", type=int, default=FLUSH_RECORDS, help="lines to a file"
    )
    bridge_parser.add_argument(
        "--idempotent", action="store_true", help="name files by their offsets"
    )

    for name, handler in (("ingest", ingest), ("refine", refine)):
        ingest_parser = add_command(name, handler, workspace_args, landing_args)
        ingest_parser.add_argument(
            "--max-files", type=int, help="files to a micro-batch of bronze"
        )
        if handler is refine:
            ingest_parser.add_argument(
                "--dedup-by-id", action="store_true", help="one row per order id"
            )
    catch_up_parser = add_command("catch-up", catch_up, workspace_args, landing_args)
    catch_up_parser.add_argument(
        "--max-rows", type=int, required=True, help="rows to a batch of any stage"
    )
    add_command("ingest-topics", ingest_topics, workspace_args, topic_args)

    alerts_parser = add_command("alerts", raise_alerts, workspace_args)
    alerts_parser.add_argument(
        "--horizon", type=seconds, default=ALERT_HORIZON, help="seconds unpaid"
    )
    add_command("recover", recover_late_orders, workspace_args)

    customers_parser = add_command(
        "customers", total_customers, workspace_args, topic_args, schedule_args
    )
    customers_parser.add_argument(
        "--topic", default=CUSTOMER_TOPIC, help="name of the flat order topic"
    )

    load_day_parser = add_command("load-day", load_day, workspace_args, data_args)
    load_day_parser.add_argument(
        "--day", required=True, type=date.fromisoformat, help="as YYYY-MM-DD"
    )

    trace_parser = add_command("trace", trace, workspace_args, display_args)
    trace_parser.add_argument("order_id")
    trace_parser.add_argument(
        "--every", type=seconds, default=SCHEDULE_INTERVAL, help="seconds between runs"
    )

    compact_parser = add_command("compact", compact, workspace_args)
    compact_parser.add_argument("table")
    compact_parser.add_argument(
        "--key", nargs="+", default=[], help="key columns of an upserted table"
    )
    compact_parser.add_argument(
        "--keep-days", type=days, help="days to keep before the newest"
    )
    compact_parser.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)

    add_command("reports", show_reports, workspace_args, display_args)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    try:
        options.run(options)
    except JobAlreadyRunningError as error:
        print(error, file=sys.stderr)
        return EXIT_BUSY
    return 0


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_spark_session(options: Namespace) -> SparkSession:
    spark = SparkSession.getActiveSession() or build_session(options.master)
    spark.sparkContext.setLogLevel(options.log_level)
    return spark


def _workspace(options: Namespace) -> Workspace:
    workspace = Workspace(_get_spark_session(options), options.workspace)
    workspace.stream_settings = get_live_input_settings(workspace.spark, workspace.root)
    return workspace


def _stream_records(
    options: Namespace, archive_table: str, topics: Sequence[str]
) -> DataFrame:
    spark = _get_spark_session(options)
    if options.data:
        return Archive(spark, options.data).stream(archive_table)
    username = os.getenv(USERNAME_ENV_VAR)
    password = os.getenv(PASSWORD_ENV_VAR)
    broker = Broker(options.servers, username, password, dict(options.source_option))
    starting_offsets = options.start
    if options.take_over:
        group_id = options.take_over[0]
        archive = Archive(spark, options.take_over[1])
        archive_dfs = map(archive.read, ("offset_commits", "topic_records"))
        starting_offsets = build_starting_offsets(*archive_dfs, group_id, topics)
    return broker.stream(spark, topics, starting_offsets, options.max_records)


def _stream_landed_lines(options: Namespace) -> list[DataFrame]:
    landing = LandingArea(_get_spark_session(options), options.landing)
    return [landing.stream_lines(topic, options.max_files) for topic in MESSAGE_TOPICS]


def _print_reports(reports: Iterable[PassReport]) -> None:
    for report in reports:
        print(report)
