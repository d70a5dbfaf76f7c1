"""Merge loads that may be late, duplicated or out of order into stored tables.

Each function compares the load with the stored data and applies only the delta, so replays are
idempotent. New rows are appended as new files; only partitions with outdated rows are rewritten.

Tables looked up by id are bucketed by a hash of their first column. A date-partitioned table has a
narrow index table, ``<table>_dates``, that records the dates on which each id has appeared. A load
therefore reads only its own index buckets, and only the date partitions that contain its ids.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.operators.versions import arrival_order, get_latest_records
from tillroll.sources.partitioning import (
    IN_PLACE,
    REBALANCED,
    ShuffleStrategy,
    hint_sort_merge,
    estimate_num_tasks,
)
from tillroll.sources.scratch import cached
from tillroll.sources.warehouse import PartitionValue, Release

# Tasks split a large bucket into several files, so the bucket count need not grow with the data.
BUCKET, BUCKETS = "id_bucket", 16

# If a load has more dates than this, its id ranges are merged to keep the predicate short.
_NUM_ID_RANGES = 32


def collect_partitions(rows: DataFrame, column: str) -> set[PartitionValue]:
    """Collect the distinct dates or buckets in ``column``. The calendar bounds the result size."""
    return {value for (value,) in rows.select(column).distinct().collect()}


def bucketed(rows: DataFrame) -> DataFrame:
    """Add a bucket column by hashing the id in the first column."""
    return rows.withColumn(
        BUCKET, F.pmod(F.xxhash64(rows.columns[0]), BUCKETS).cast("int")
    )


def id_range_filter(incoming: DataFrame, id_column: str, date_column: str) -> Column:
    """Build a range predicate that covers all incoming ids and lets scans skip most history.

    Ids roughly increase over time, so Parquet statistics prune the files of other days. Each date
    gets its own range; otherwise one correction to an old receipt would scan every day since.
    """
    by_date = incoming.groupBy(date_column).agg(F.min(id_column), F.max(id_column))
    id_ranges = sorted((low, high) for _, low, high in by_date.collect())
    chunk_size = max(1, math.ceil(len(id_ranges) / _NUM_ID_RANGES))
    predicates = []
    for start in range(0, len(id_ranges), chunk_size):
        lows, highs = zip(*id_ranges[start : start + chunk_size], strict=True)
        predicates.append(F.col(id_column).between(min(lows), max(highs)))
    return reduce(operator.or_, predicates, F.lit(False))


def lookup_by_id(
    release: Release, name: str, incoming: DataFrame, date_column: str | None = None
) -> DataFrame:
    """Return the rows of a bucketed table whose id is in the first column of ``incoming``.

    Passing the ``date_column`` of ``incoming`` also prunes the scan with :func:`id_range_filter`.
    """
    ids = incoming.select(incoming.columns[0])
    stored = release.read(name, collect_partitions(bucketed(ids), BUCKET)).drop(BUCKET)
    if date_column:
        stored = stored.where(
            id_range_filter(incoming, incoming.columns[0], date_column)
        )
    return stored.join(ids.distinct(), ids.columns, "left_semi")


def append_by_id(
    release: Release, name: str, rows: DataFrame, route: ShuffleStrategy = REBALANCED
) -> DataFrame:
    """Append rows to a bucketed table, and return them as stored."""
    return release.append(name, bucketed(rows), BUCKET, route).drop(BUCKET)


def insert_missing(release: Release, name: str, rows: DataFrame) -> None:
    """Append rows whose id (the first column) is not yet stored. Ids in ``rows`` must be unique."""
    if release.has(name):
        rows = rows.join(
            hint_sort_merge(lookup_by_id(release, name, rows)),
            rows.columns[0],
            "left_anti",
        )
    append_by_id(release, name, rows)


def swap_rows(
    release: Release,
    name: str,
    removed: DataFrame,
    added: DataFrame,
    keys: Sequence[str],
    by: str,
    route: ShuffleStrategy = REBALANCED,
) -> None:
    """Delete the keys in ``removed`` and insert ``added``. ``by`` is the partition column."""
    if not release.has(name):
        release.replace(name, added, by, route)
        return
    with cached(removed.select(*keys, by)) as delete_keys:
        release.swap(
            name,
            delete_keys.drop(by),
            collect_partitions(delete_keys, by),
            added,
            route,
        )


def seed_table(
    release: Release,
    name: str,
    rows: DataFrame,
    date_index: DataFrame,
    route: ShuffleStrategy = REBALANCED,
) -> None:
    """Write the initial rows and date index of a table maintained by :func:`upsert`."""
    steps = [
        partial(release.replace, name, rows, date_index.columns[1], route),
        partial(release.replace, f"{name}_dates", bucketed(date_index), BUCKET),
    ]
    run_concurrently(release.spark, steps)


def upsert(
    release: Release,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    date_column: str,
    version: Column | None = None,
) -> None:
    """Insert new keys, and update existing ones from rows with a greater ``version``.

    The version defaults to arrival order. A row whose date changed is removed from its old
    partition, and files with no outdated rows are left untouched. Keys must not be null.
    """
    version = arrival_order() if version is None else version
    incoming = get_latest_records(rows, keys, version)
    index_cols = (keys[0], date_column)
    if not release.has(name):
        seed_table(release, name, incoming, rows.select(*index_cols).distinct())
        return
    with cached(incoming):
        date_index = lookup_by_id(
            release, f"{name}_dates", incoming.select(*index_cols), date_column
        )
        stored = release.read(name, collect_partitions(date_index, date_column))
        matched = stored.join(incoming.select(*keys), list(keys), "left_semi").select(
            *keys,
            F.col(date_column).alias("stored_date"),
            version.alias("stored_version"),
        )
        is_new = F.isnull("stored_date")
        joined = incoming.join(hint_sort_merge(matched), list(keys), "left")
        with cached(
            joined.where(is_new | (version > F.col("stored_version")))
        ) as upserts:
            outdated = upserts.where(~is_new).withColumn(
                date_column, F.col("stored_date")
            )
            to_index = upserts.where(
                ~F.col("stored_date").eqNullSafe(F.col(date_column))
            )
            added = upserts.select(*rows.columns)
            steps = [
                partial(swap_rows, release, name, outdated, added, keys, date_column),
                partial(
                    append_by_id,
                    release,
                    f"{name}_dates",
                    to_index.select(*index_cols).distinct(),
                ),
            ]
            run_concurrently(release.spark, steps)


@contextmanager
def logged_versions(
    release: Release,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    date_column: str,
    version: Column | None = None,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Append newer row versions to a version log, and yield the resulting change.

    Yields the current rows before and after the load for each value of ``keys[0]`` that received a
    newer row. The log is append-only and never expires, so corrections apply however late they
    arrive, and a load never writes more rows than it contains.

    The load and its logged versions are shuffled once, by ``keys[0]``. Every step here, and any
    downstream grouping of the yielded rows by that id, reuses that partitioning.
    """
    version = arrival_order() if version is None else version
    incoming = rows.select(*keys, *rows.drop(*keys).columns)
    if not release.has(name):
        added = append_by_id(release, name, get_latest_records(incoming, keys, version))
        yield added.limit(0), added
        return
    history = lookup_by_id(release, name, incoming, date_column).withColumn(
        "is_logged", F.lit(True)
    )
    combined = incoming.withColumn("is_logged", F.lit(False)).unionByName(history)
    repartitioned = combined.repartition(estimate_num_tasks(incoming), keys[0])
    # Break version ties in favour of the logged row, so that a replay is a no-op.
    latest_first = Window.partitionBy(*keys).orderBy(
        version.desc(), F.desc("is_logged")
    )
    is_new_version = F.col("is_current") & ~F.col("is_logged")
    changed = (
        get_latest_records(repartitioned, [*keys, "is_logged"], version)
        .withColumn("is_current", F.row_number().over(latest_first) == 1)
        .withColumn(
            "has_news", F.bool_or(is_new_version).over(Window.partitionBy(keys[0]))
        )
        .where("has_news")
    )
    with cached(changed):
        new_versions, before, after = (
            changed.where(condition).select(*incoming.columns)
            for condition in (is_new_version, "is_logged", "is_current")
        )
        append_by_id(release, name, new_versions, IN_PLACE)
        yield before, after


def apply_total_deltas(
    release: Release,
    name: str,
    removed: DataFrame,
    added: DataFrame,
    measures: Sequence[str],
    date_column: str,
) -> None:
    """Update an aggregate table by subtracting the ``removed`` subtotals and adding ``added``.

    All columns except ``measures`` form the grouping key. Rows with all-zero measures are dropped.
    """
    keys = [column for column in added.columns if column not in measures]

    def compute_net_totals(df: DataFrame) -> DataFrame:
        sums = df.groupBy(*keys).agg(
            *(F.sum(measure).alias(measure) for measure in measures)
        )
        return sums.where(
            F.array_contains(F.array(*(F.col(m) != 0 for m in measures)), True)
        )

    deltas = compute_net_totals(
        added.unionByName(removed.withColumns({m: -F.col(m) for m in measures}))
    )
    if not release.has(name):
        release.replace(name, deltas, date_column)
        return
    with cached(deltas):
        if dates := collect_partitions(deltas, date_column):
            totals = compute_net_totals(release.read(name, dates).unionByName(deltas))
            release.replace_dates(name, totals, date_column, emptied=dates)
