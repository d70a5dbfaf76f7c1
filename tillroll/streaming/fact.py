"""Streaming upserts into the line-level fact table and the star schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.incremental import LINE_FACT_TABLE, apply_staged_lines
from tillroll.plans.star_merge import apply_feed
from tillroll.plans.star_schema import FACT_TABLE
from tillroll.policy import LOAD_INTERVAL
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.landing import start_microbatch_publisher


def maintain_line_fact(
    feed_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = LOAD_INTERVAL,
    salt: str = "",
) -> StreamingQuery:
    """Upsert each micro-batch into the fact table, which may start empty or be backfilled."""
    apply_batch = partial(apply_staged_lines, salt=salt)
    return start_microbatch_publisher(
        feed_df, warehouse, LINE_FACT_TABLE, apply_batch, every
    )


def start_star_schema_merge(
    feed_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = LOAD_INTERVAL,
    salt: str = "",
) -> StreamingQuery:
    """Merge each micro-batch into the warehouse's existing star schema."""
    return start_microbatch_publisher(
        feed_df, warehouse, FACT_TABLE, partial(apply_feed, salt=salt), every
    )
