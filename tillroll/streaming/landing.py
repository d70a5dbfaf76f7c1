"""Streaming reads from the landing directory and raw ingestion into staging."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from tillroll.functions.calendar import Period, utc_date
from tillroll.policy import LOAD_INTERVAL
from tillroll.sources.schemas import POS_FEED_SCHEMA
from tillroll.sources.warehouse import Release, Warehouse


def read_landing_stream(
    spark: SparkSession, landing_dir: str, files_per_load: int | None = None
) -> DataFrame:
    """Stream the landed Parquet files, reading at most ``files_per_load`` per micro-batch.

    A null ``load_timestamp`` defaults to the file modification time, which is stable on replay.
    """
    reader = spark.readStream.schema(POS_FEED_SCHEMA)
    if files_per_load is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_load)
    # By default, Spark skips files more than a week older than the newest file it has seen.
    feed_df = reader.option("maxFileAge", "36500d").parquet(str(landing_dir))
    load_timestamp = F.coalesce("load_timestamp", "_metadata.file_modification_time")
    return feed_df.withColumn("load_timestamp", load_timestamp)


def _start_query(
    writer: DataStreamWriter, output_dir: str, job_name: str, every: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint inside the output directory, so the two stay in sync."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{output_dir}/_progress/{job_name}"
    )


def ingest_landing(
    feed_df: DataFrame, staging: str, every: str | None = LOAD_INTERVAL
) -> StreamingQuery:
    """Append every raw feed row to staging exactly once, partitioned by load date."""
    writer = (
        feed_df.withColumn("load_date", utc_date("load_timestamp"))
        .writeStream.format("parquet")
        .partitionBy("load_date")
        .option("path", str(staging))
    )
    return _start_query(writer, staging, "ingest", every)


def read_staging(
    spark: SparkSession, staging: str, load_period: Period | None = None
) -> DataFrame:
    """Read the rows committed by :func:`ingest_landing`, optionally filtered by load date."""
    schema = StructType([*POS_FEED_SCHEMA.fields, StructField("load_date", DateType())])
    staged_df = spark.read.schema(schema).parquet(str(staging))
    return (
        staged_df.where(load_period.covers("load_date")) if load_period else staged_df
    ).select(*POS_FEED_SCHEMA.names)


def start_microbatch_publisher(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    apply_batch: Callable[[Release, DataFrame], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``apply_batch`` on each micro-batch and publish its writes as one release.

    If ``job_name`` has run against this warehouse before, the query resumes from its checkpoint.
    """

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with Warehouse(batch_df.sparkSession, warehouse.path).publish() as release:
            apply_batch(release, batch_df)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(publish_batch)
    return _start_query(writer, warehouse.path, job_name, every)
