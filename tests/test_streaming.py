"""Tests that streams match their batch definitions across file splits, ordering and restarts."""

import os
import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    arrow_table,
    assert_matches_definition,
    feed_row,
    rows,
    parse_utc,
)
from tillroll.plans.incremental import LINE_FACT_TABLE
from tillroll.sources.tables import load_parquet_sources
from tillroll.streaming import fact, landing, monitors, totals


class LandingFolder:
    """Test helper that writes feed files to a landing zone and runs streaming jobs on them."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0
        folder.mkdir()

    def land(self, feed_rows):
        self.files += 1
        path = self.folder / f"{self.files}.parquet"
        pq.write_table(arrow_table("pos_feed", feed_rows), path)
        return path

    def run(self, job, *args):
        stream = landing.read_landing_stream(self.spark, self.folder, files_per_load=1)
        job(stream, *args, every=None).awaitTermination()


@pytest.fixture
def zone(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "landing")


@pytest.fixture(scope="module")
def scrambled(awkward_dir):
    """Split the feed randomly into three batches, ignoring load times and receipt boundaries."""
    feed = pq.read_table(f"{awkward_dir}/pos_feed.parquet").to_pylist()
    random.Random(3).shuffle(feed)
    return [feed[offset::3] for offset in range(3)]


def read_fact(warehouse):
    lines = warehouse.read(LINE_FACT_TABLE).drop("feed_id")
    return lines.withColumn("quantity", F.col("quantity").cast("int"))


JOBS = {
    "fed_line_fact": (fact.maintain_line_fact, [], read_fact),
    "daily_gmv": (totals.maintain_daily_gmv, [], totals.read_daily_gmv),
    "hourly_volume": (totals.maintain_hourly_volume, [], totals.read_hourly_volume),
    "store_heartbeat": (
        monitors.maintain_heartbeat,
        ["stores"],
        monitors.read_heartbeat,
    ),
    "audit_alerts": (
        monitors.maintain_audit_alerts,
        ["stores", "products"],
        monitors.read_audit_alerts,
    ),
    "unbalanced_receipts": (
        monitors.maintain_balance_check,
        [],
        monitors.read_unbalanced,
    ),
}


@pytest.mark.parametrize("result", JOBS)
def test_stream_matches_batch_after_restart_and_replay(
    spark, awkward_dir, scrambled, zone, warehouse, result
):
    job, master_tables, read_result = JOBS[result]
    data = load_parquet_sources(spark, awkward_dir)
    for batches in (scrambled[:2], [scrambled[2], scrambled[0]]):
        for batch in batches:
            zone.land(batch)
        zone.run(job, *map(data.table, master_tables), warehouse)
    assert_matches_definition(read_result(warehouse), awkward_dir, result)


def test_staging_ingests_rows_exactly_once_including_backdated_files(
    spark, awkward_dir, scrambled, zone, tmp_path
):
    staging = tmp_path / "staging"
    zone.land(scrambled[0])
    zone.run(landing.ingest_landing, staging)
    zone.land(scrambled[1])
    os.utime(zone.land(scrambled[2]), (0, parse_utc("2020-01-01").timestamp()))
    zone.run(landing.ingest_landing, staging)
    zone.run(landing.ingest_landing, staging)
    feed = load_parquet_sources(spark, awkward_dir).feed
    assert rows(landing.read_staging(spark, staging)) == rows(feed)


def test_null_load_timestamp_defaults_to_file_modification_time(spark, zone, tmp_path):
    sold_at = "2025-07-01 10:00"
    mtime = parse_utc("2025-07-01 11:30")
    file = zone.land(
        [
            feed_row("stamped", sold_at),
            feed_row("unstamped", sold_at, load_timestamp=None),
        ]
    )
    os.utime(file, (0, mtime.timestamp()))
    zone.run(landing.ingest_landing, tmp_path / "staging")
    staged = landing.read_staging(spark, tmp_path / "staging")
    assert rows(staged, "load_timestamp") == [(parse_utc(sold_at),), (mtime,)]


def test_running_stream_ingests_new_files_at_trigger_interval(spark, zone, tmp_path):
    staging = tmp_path / "staging"
    query = landing.ingest_landing(
        landing.read_landing_stream(spark, zone.folder), staging, "1 second"
    )
    try:
        for i in range(2):
            zone.land([feed_row(f"T{i}", "2025-07-01 10:00")])
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(landing.read_staging(spark, staging), "transaction_id") == [
        ("T0",),
        ("T1",),
    ]


@pytest.mark.parametrize("published", [False, True], ids=["before", "after"])
def test_microbatch_is_applied_exactly_once_despite_crash_around_publish(
    zone, warehouse, published
):
    def crashing_job(feed, target, every):
        def apply_and_crash(release, batch):
            if published:
                with target.publish() as committed_release:
                    totals.apply_daily_gmv(committed_release, batch)
            else:
                totals.apply_daily_gmv(release, batch)
            raise RuntimeError("stopped on purpose")

        return landing.start_microbatch_publisher(
            feed, target, totals.DAILY_TOTALS_TABLE, apply_and_crash, every
        )

    zone.land([feed_row("first", "2025-07-01 10:00")])
    zone.run(totals.maintain_daily_gmv, warehouse)
    zone.land([feed_row("second", "2025-07-01 10:30")])
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        zone.run(crashing_job, warehouse)
    assert rows(totals.read_daily_gmv(warehouse), "receipts") == [
        (2 if published else 1,)
    ]
    zone.run(totals.maintain_daily_gmv, warehouse)
    assert rows(totals.read_daily_gmv(warehouse), "receipts", "gmv") == [(2, 20)]


def test_daily_totals_reflect_latest_receipt_version(zone, warehouse):
    def ingest_and_read(loaded_at, **overrides):
        zone.land(
            [
                feed_row(
                    "T", loaded_at, **{"transaction_date": "2025-07-02", **overrides}
                )
            ]
        )
        zone.run(totals.maintain_daily_gmv, warehouse)
        return rows(totals.read_daily_gmv(warehouse), "transaction_date", "gmv")

    assert ingest_and_read("2025-07-01 10:00", transaction_date="2025-07-01") == [
        (date(2025, 7, 1), 10)
    ]
    assert ingest_and_read("2025-07-03 10:00", total_amount=12) == [
        (date(2025, 7, 2), 12)
    ]
    assert ingest_and_read("2025-07-02 10:00", total_amount=99) == [
        (date(2025, 7, 2), 12)
    ]
    assert ingest_and_read("2025-09-01 10:00", status="RETURNED") == []


def test_late_arriving_line_updates_receipt_balance(zone, warehouse):
    def ingest_and_read(loaded_at, item_id):
        zone.land([feed_row("T", loaded_at, item_id=item_id, total_amount=20)])
        zone.run(monitors.maintain_balance_check, warehouse)
        return rows(monitors.read_unbalanced(warehouse), "line_count", "difference")

    assert ingest_and_read("2025-07-01 10:00", "I1") == [(1, 10)]
    assert ingest_and_read("2025-07-01 10:30", "I2") == []
    assert ingest_and_read("2025-07-01 11:00", "I3") == [(3, -10)]
