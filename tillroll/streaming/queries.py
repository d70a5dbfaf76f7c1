"""One-off runs of the streaming jobs, using a data directory's ``pos_feed`` as the landing zone.

Each run processes all available files, writes to a new temporary location in the cluster's shared
directory, and returns the stored result.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.feed.delays import load_log
from tillroll.plans.incremental import LINE_FACT_TABLE
from tillroll.sources.scratch import create_temp_dir
from tillroll.sources.tables import load_parquet_sources, get_table_path
from tillroll.sources.warehouse import Warehouse, create_temp_warehouse
from tillroll.streaming import fact, landing, monitors, totals


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A streaming source path must be a directory or a glob. A glob can also match a single file.
    return landing.read_landing_stream(spark, get_table_path(data_dir, "{pos_feed}"))


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    *master_dfs: DataFrame
) -> Warehouse:
    warehouse = create_temp_warehouse(spark, job.__name__)
    job(
        _read_feed_stream(spark, data_dir), *master_dfs, warehouse, every=None
    ).awaitTermination()
    return warehouse


def ingest_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files into raw staging and return a summary per load and store."""
    staging_dir = create_temp_dir(spark, "staging")
    landing.ingest_landing(
        _read_feed_stream(spark, data_dir), staging_dir, every=None
    ).awaitTermination()
    return load_log(landing.read_staging(spark, staging_dir))


def stream_upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line-level fact table from the stream alone and return it with the feed's types."""
    lines_df = _run_stream_to_completion(spark, data_dir, fact.maintain_line_fact).read(
        LINE_FACT_TABLE
    )
    return lines_df.withColumn("quantity", F.col("quantity").cast("int")).drop(
        "feed_id"
    )


def stream_daily_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per store after applying all returns and corrections in the stream."""
    return totals.read_daily_gmv(
        _run_stream_to_completion(spark, data_dir, totals.maintain_daily_gmv)
    )


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time and late receipt counts per store and hour."""
    return totals.read_hourly_volume(
        _run_stream_to_completion(spark, data_dir, totals.maintain_hourly_volume)
    )


def stream_store_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's heartbeat status at the end of the stream."""
    stores_df = load_parquet_sources(spark, data_dir).stores
    return monitors.read_heartbeat(
        _run_stream_to_completion(
            spark, data_dir, monitors.maintain_heartbeat, stores_df
        )
    )


def stream_audit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit alerts raised while processing the stream."""
    sources = load_parquet_sources(spark, data_dir)
    job = monitors.maintain_audit_alerts
    return monitors.read_audit_alerts(
        _run_stream_to_completion(
            spark, data_dir, job, sources.stores, sources.products
        )
    )


def stream_header_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipts whose header and line totals still differ at the end of the stream."""
    return monitors.read_unbalanced(
        _run_stream_to_completion(spark, data_dir, monitors.maintain_balance_check)
    )
