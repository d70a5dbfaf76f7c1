"""CLI commands, one per job. Docstrings serve as help text; returned DataFrames are previewed."""

import inspect
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from tillroll.catalog import all_queries
from tillroll.cli.options import Run
from tillroll.functions.calendar import Period
from tillroll.plans import (
    analyses,
    backfill,
    customers,
    extracts,
    incremental,
    kpi_scorecard,
    marts,
    official_gmv,
    period_kpis,
    predictions,
    quality_audit,
    reinstatement,
    sales_reports,
    sql_access,
    star_merge,
    star_schema,
    store_monitor,
)
from tillroll.policy import HISTORY_PERIOD
from tillroll.sources.csv_files import parse_header_layouts, read_extract_lines
from tillroll.sources.tables import Sources
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import fact, landing, monitors, totals

Job = Callable[[Run], DataFrame | None]

COMMANDS: dict[str, tuple[Job, tuple[str, ...]]] = {}
_STREAMING_OPTIONS = ("--landing", "--every", "--once", "--files-per-load")


def command(*options: str) -> Callable[[Job], Job]:
    """Register the decorated function as a CLI subcommand with the given options."""

    def register(job: Job) -> Job:
        COMMANDS[job.__name__.strip("_").replace("_", "-")] = job, options
        return job

    return register


@command()
def list_(_: Run) -> None:
    """List the built-in queries with a one-line description of each."""
    for name, function in sorted(all_queries().items()):
        print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")


@command("name", "--data", "--output")
def query(ctx: Run) -> DataFrame:
    """Run a built-in query on a directory of Parquet tables, with the default settings."""
    result_df = all_queries()[ctx.options.name](ctx.spark, ctx.options.data)
    if ctx.options.output is None:
        return result_df
    result_df.write.parquet(ctx.options.output)
    return ctx.spark.read.parquet(ctx.options.output)


@command("--inbox", "--warehouse")
def load_csv(ctx: Run) -> DataFrame:
    """Load new CSV extracts into the six typed tables, and quarantine bad records.

    Columns are matched by each table's header. They may be in any order; extra ones are ignored.
    """
    lines_df = read_extract_lines(ctx.spark, ctx.options.inbox)
    outcomes_df = extracts.load_extracts(
        lines_df, ctx.warehouse, parse_header_layouts(lines_df)
    )
    return (
        outcomes_df.groupBy("outcome", "source_table")
        .count()
        .orderBy("outcome", "source_table")
    )


@command("--data", "--warehouse", "--period")
def audit(ctx: Run) -> DataFrame:
    """Run the data quality checks, and publish the findings and the failing rows.

    Every store is expected to have sales on each day of the period.
    """
    return quality_audit.run_quality_audit(
        ctx.data, ctx.warehouse, ctx.options.period or HISTORY_PERIOD
    )


@command("--data", "--warehouse", "--only", "--settings", "--star")
def reports(ctx: Run) -> DataFrame:
    """Publish all six sales reports, or a selected subset."""
    report_names = ctx.options.only
    settings = ctx.settings.reports
    return sales_reports.run_sales_reports(
        ctx.data, ctx.warehouse, report_names, settings, ctx.fact
    )


@command("--data", "--warehouse", "--settings", "--star")
def scorecard(ctx: Run) -> DataFrame:
    """Publish the eight KPIs with their target status and data quality alerts."""
    scorecard_df = kpi_scorecard.publish_scorecard(
        ctx.data, ctx.warehouse, *ctx.kpi_settings, ctx.fact
    )
    return (
        scorecard_df.groupBy("kpi_no", "data_alert")
        .count()
        .orderBy("kpi_no", "data_alert")
    )


@command("--warehouse", "--period", "--settings")
def score_period(ctx: Run) -> DataFrame:
    """Recompute the scorecard for a period (default: yesterday) from the stored star schema."""
    yesterday = datetime.now(UTC).date() - timedelta(1)
    period = ctx.options.period or Period(yesterday, yesterday)
    return period_kpis.refresh_period_kpis(ctx.warehouse, period, *ctx.kpi_settings)


@command("--data", "--warehouse", "--settings")
def store_kpis(ctx: Run) -> DataFrame:
    """Write each receipt's header total and line sum, and publish KPIs based on official GMV."""
    return official_gmv.publish_store_kpis(ctx.data, ctx.warehouse, *ctx.kpi_settings)


@command("--data", "--warehouse", "--gmv", "--settings")
def switch_gmv(ctx: Run) -> DataFrame | None:
    """Set the official GMV to header totals or line sums, and show how the KPIs are restated."""
    stores_df = ctx.data.stores
    definition = ctx.options.gmv
    return official_gmv.switch_official_gmv(
        stores_df, ctx.warehouse, definition, *ctx.kpi_settings
    )


@command("--data", "--warehouse", "--salt-file")
def build_star(ctx: Run) -> None:
    """Build and validate the fact table and its six dimensions from the full history."""
    star_schema.build_star_schema(ctx.data, ctx.warehouse, ctx.salt)


@command("--data", "--extracts", "--warehouse", "--salt-file")
def backfill_star(ctx: Run) -> None:
    """Backfill the star schema with older sales and new master data from loaded CSV extracts."""
    extract_sources = Sources(Warehouse(ctx.spark, ctx.options.extracts).current().read)
    backfill.backfill_star(ctx.data, extract_sources, ctx.warehouse, salt=ctx.salt)


@command("--data", "--warehouse", "--period", "--salt-file")
def write_fact(ctx: Run) -> None:
    """Write the fact table partitioned by date, or overwrite only a period's partitions."""
    period = ctx.options.period
    fact_df = star_schema.build_history_fact(
        ctx.data, ctx.salt, period, ctx.warehouse.current()
    )
    star_schema.write_fact(fact_df, ctx.warehouse, period)


@command("--data", "--warehouse")
def flag_receipts(ctx: Run) -> None:
    """Write every receipt with the audit's reason, if any, for excluding it from the reports."""
    reinstatement.publish_flagged_receipts(ctx.data, ctx.warehouse)


@command("--data", "--warehouse", "--settings")
def flag_analyses(ctx: Run) -> DataFrame:
    """Write every receipt with its exclusion reason, if any, for each analysis."""
    return analyses.publish_analyses(ctx.data, ctx.warehouse, ctx.settings.analyses)


@command("--warehouse", "--rule")
def reinstate(ctx: Run) -> DataFrame | None:
    """Withdraw an incorrect exclusion rule from the stored flags and from subsequent jobs."""
    reinstated = reinstatement.withdraw_exclusion(ctx.warehouse, ctx.options.rule)
    return next(iter(reinstated.values()), None)


@command("--data", "--warehouse", "--restricted", "--salt-file")
def pseudonymize(ctx: Run) -> None:
    """Publish receipts with hashed customer IDs, keeping the raw IDs in restricted storage."""
    receipts_df = ctx.data.receipts
    customers.publish_pseudonymous_receipts(
        receipts_df, ctx.warehouse, ctx.restricted, ctx.salt
    )


@command("--data", "--warehouse")
def count_customers(ctx: Run) -> DataFrame:
    """Publish a customer sketch per store and month, for approximate distinct counts."""
    return customers.publish_customer_counts(ctx.data.receipts, ctx.warehouse)


@command("--data", "--warehouse", "--start")
def forecast(ctx: Run) -> DataFrame:
    """Publish a four-week GMV forecast for each store, starting on a Monday."""
    return predictions.publish_forecast(
        ctx.data.receipts, ctx.warehouse, ctx.options.start
    )


@command("--data", "--warehouse", "--start", "--salt-file")
def score_customers(ctx: Run) -> DataFrame:
    """Publish each loyalty customer's purchase probability for the month beginning at --start."""
    month_start = ctx.options.start
    return predictions.publish_return_scores(
        ctx.data.receipts, ctx.warehouse, month_start, ctx.salt
    )


@command("--staging", *_STREAMING_OPTIONS)
def ingest(ctx: Run) -> None:
    """Ingest each file in the landing directory into raw staging, exactly once."""
    landing.ingest_landing(
        ctx.landing, ctx.options.staging, ctx.every
    ).awaitTermination()


@command("--data", "--staging", "--warehouse", "--period")
def merge_receipts(ctx: Run) -> None:
    """Merge staged headers into the receipts table, which is seeded from historical data.

    If a period is given, only batches loaded on those days are read.
    """
    incremental.seed_receipts(ctx.data.receipts, ctx.warehouse)
    incremental.merge_receipts(ctx.staged(ctx.options.period), ctx.warehouse)


@command("--data", "--staging", "--warehouse", "--period", "--salt-file")
def merge_lines(ctx: Run) -> None:
    """Merge staged lines into the line-level fact table, which is seeded from historical data.

    If a period is given, only batches loaded on those days are read.
    """
    incremental.seed_line_fact(ctx.data, ctx.warehouse, ctx.salt)
    incremental.merge_lines(ctx.staged(ctx.options.period), ctx.warehouse, ctx.salt)


@command("--staging", "--warehouse", "--period", "--salt-file")
def merge_star(ctx: Run) -> None:
    """Merge staged data into the fact and dimension tables published by build-star.

    If a period is given, only batches loaded on those days are read.
    """
    star_merge.merge_feed(ctx.staged(ctx.options.period), ctx.warehouse, ctx.salt)


@command(
    "--data", "--staging", "--warehouse", "--restricted", "--period", "--salt-file"
)
def merge_customers(ctx: Run) -> None:
    """Merge staged data into a standalone customer dimension and the customer ID mapping.

    If a period is given, only batches loaded on those days are read.
    """
    warehouses = ctx.warehouse, ctx.restricted
    customers.seed_customers(ctx.data.receipts, *warehouses, ctx.salt)
    customers.merge_customers(ctx.staged(ctx.options.period), *warehouses, ctx.salt)


@command("--staging", "--warehouse", "--as-of", "--salt-file")
def refresh(ctx: Run) -> DataFrame:
    """Merge new batches into the historical star schema, and publish the daily store report."""
    as_of = ctx.options.as_of or datetime.now(UTC)
    report_df = star_merge.refresh_star(
        ctx.staged(), ctx.warehouse, as_of, salt=ctx.salt
    )
    return report_df.orderBy("transaction_date", ascending=False)


@command("--data", "--staging", "--warehouse", "--max-quarantined", "--salt-file")
def refresh_marts(ctx: Run) -> DataFrame:
    """Validate staging, then publish a star schema and daily store report of staged sales only."""
    max_quarantined = ctx.options.max_quarantined
    marts.refresh_marts(
        ctx.staged(), ctx.data, ctx.warehouse, max_quarantined, ctx.salt
    )
    return ctx.warehouse.read(marts.TEST_RESULTS_TABLE)


@command("--staging", "--warehouse", "--period")
def today(ctx: Run) -> DataFrame:
    """Publish sales for today or a given period, excluding data loaded in the last three hours."""
    now = datetime.now(UTC)
    period = ctx.options.period or Period(now.date(), now.date())
    return marts.publish_settled_sales(ctx.staged(), ctx.warehouse, period, now)


@command("--data", "--staging", "--warehouse", "--period")
def monitor(ctx: Run) -> DataFrame:
    """Alert on stores that have sent no data for four trading hours.

    Run it hourly. If no period is given, it monitors today and the previous four weeks, with a
    further four weeks of lookback for the baseline volumes.
    """
    now = datetime.now(UTC)
    period = ctx.options.period or Period(now.date() - timedelta(weeks=4), now.date())
    lookback_days = 0 if ctx.options.period else 28
    alerts_df = store_monitor.monitor_stores(
        ctx.staged(),
        ctx.data.stores,
        ctx.warehouse,
        period,
        now,
        lead_in_days=lookback_days,
    )
    return alerts_df.orderBy("run_end", ascending=False)


@command("--warehouse", "--salt-file", *_STREAMING_OPTIONS)
def stream_fact(ctx: Run) -> None:
    """Stream updates from the landing directory into the line-level fact table."""
    fact.maintain_line_fact(
        ctx.landing, ctx.warehouse, ctx.every, ctx.salt
    ).awaitTermination()


@command("--warehouse", "--salt-file", *_STREAMING_OPTIONS)
def stream_star(ctx: Run) -> None:
    """Stream updates from the landing directory into the star schema published by build-star."""
    fact.start_star_schema_merge(
        ctx.landing, ctx.warehouse, ctx.every, ctx.salt
    ).awaitTermination()


@command("--warehouse", *_STREAMING_OPTIONS)
def stream_gmv(ctx: Run) -> None:
    """Continuously update daily sales per store, accounting for returns and corrections."""
    totals.maintain_daily_gmv(ctx.landing, ctx.warehouse, ctx.every).awaitTermination()


@command("--warehouse", *_STREAMING_OPTIONS)
def stream_volume(ctx: Run) -> None:
    """Continuously update hourly counts of on-time and late-arriving receipts per store."""
    totals.maintain_hourly_volume(
        ctx.landing, ctx.warehouse, ctx.every
    ).awaitTermination()


@command("--data", "--warehouse", *_STREAMING_OPTIONS)
def stream_heartbeat(ctx: Run) -> None:
    """Continuously update the heartbeat table with the time of each store's latest sale."""
    stores_df = ctx.data.stores
    monitors.maintain_heartbeat(
        ctx.landing, stores_df, ctx.warehouse, ctx.every
    ).awaitTermination()


@command("--data", "--warehouse", *_STREAMING_OPTIONS)
def stream_alerts(ctx: Run) -> None:
    """Apply the audit's row-level checks to incoming sales."""
    master_dfs = ctx.data.stores, ctx.data.products
    streaming_query = monitors.maintain_audit_alerts(
        ctx.landing, *master_dfs, ctx.warehouse, ctx.every
    )
    streaming_query.awaitTermination()


@command("--warehouse", *_STREAMING_OPTIONS)
def stream_balance(ctx: Run) -> None:
    """Continuously update the list of receipts whose line sum differs from the header total."""
    monitors.maintain_balance_check(
        ctx.landing, ctx.warehouse, ctx.every
    ).awaitTermination()


@command("--warehouse", "--database")
def publish_views(ctx: Run) -> None:
    """Expose a warehouse's latest tables to SQL clients as catalog views."""
    for view_name in sql_access.publish_views(ctx.warehouse, ctx.options.database):
        print(f"{ctx.options.database}.{view_name}")


@command("--warehouse")
def unused(ctx: Run) -> None:
    """List warehouse directories that are no longer referenced, for a retention job."""
    for path in ctx.warehouse.unused_folders():
        print(path)
