"""Tests for warehouse publishing, source loading and the shared scratch directory."""

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tillroll.plans.merge import id_range_filter
from tillroll.sources.schemas import SchemaError
from tillroll.sources.scratch import materialize, get_shared_dir
from tillroll.sources.tables import load_parquet_sources
from tillroll.sources.warehouse import Warehouse

ONE, TWO, THREE = (date(2025, 1, day) for day in (1, 2, 3))


def create_dated_df(spark, *records):
    return spark.createDataFrame(list(records), "day date, id string")


def test_publish_is_atomic_across_tables(spark, warehouse):
    with warehouse.publish() as release:
        release.replace_all({"a": spark.range(1), "b": spark.range(1)})
        assert release.has("a") and not warehouse.current().has("a")
    with pytest.raises(
        Exception, match="broken on purpose"
    ), warehouse.publish() as release:
        failing_df = spark.range(2).where(F.raise_error("broken on purpose").isNull())
        release.replace_all({"a": spark.range(2), "b": failing_df})
    assert warehouse.read("a").count() == warehouse.read("b").count() == 1


def test_reads_are_snapshot_isolated(spark, warehouse):
    with warehouse.publish() as release:
        release.replace("a", spark.range(1))
    snapshot_df = warehouse.read("a")
    with warehouse.publish() as release:
        release.replace("a", spark.range(5))
    assert (snapshot_df.count(), warehouse.read("a").count()) == (1, 5)


def test_concurrent_publish_rejects_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.publish() as slow_release:
        slow_release.replace("a", spark.range(1))
        with warehouse.publish() as fast_release:
            fast_release.replace("a", spark.range(2))
    assert warehouse.read("a").count() == 2


def test_replace_dates_changes_only_target_partitions_and_keeps_files(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "with space")
    with warehouse.publish() as release:
        release.replace(
            "t", create_dated_df(spark, (ONE, "a"), (TWO, "b"), (THREE, "c")), "day"
        )
    original_files = set(tmp_path.rglob("*.parquet"))
    with warehouse.publish() as release:
        release.replace_dates(
            "t", create_dated_df(spark, (TWO, "new")), "day", emptied=[THREE]
        )
    assert rows(warehouse.read("t")) == [(ONE, "a"), (TWO, "new")]
    assert rows(warehouse.read("t", {THREE})) == []
    assert original_files < set(tmp_path.rglob("*.parquet"))
    unused_partitions = [Path(path).name for path in warehouse.unused_folders()]
    assert unused_partitions == [f"day={TWO}", f"day={THREE}"]


def test_appends_are_compacted_without_losing_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr("tillroll.sources.warehouse.APPENDS_PER_MERGE", 3)
    for i in range(7):
        with warehouse.publish() as release:
            assert rows(release.append("log", spark.range(i, i + 1))) == [(i,)]
    assert rows(warehouse.read("log")) == [(i,) for i in range(7)]
    assert len(warehouse.current().tables["log"].folders) == 3


def test_partitioned_appends_are_compacted_without_rewriting_history(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillroll.sources.warehouse.APPENDS_PER_MERGE", 3)
    with warehouse.publish() as release:
        history_files = release.append(
            "t", create_dated_df(spark, (ONE, "old")), "day"
        ).inputFiles()
        for row_id in "abc":
            release.append(
                "t", create_dated_df(spark, (ONE, row_id), (TWO, row_id)), "day"
            )
    files = warehouse.read("t").inputFiles()
    assert (warehouse.read("t").count(), len(files)) == (7, 3) and set(
        history_files
    ) < set(files)


@pytest.mark.parametrize(
    "days", [(2, 97), range(0, 100, 2)], ids=["few dates", "many dates"]
)
def test_id_range_filter_prunes_days_between_batch_dates(spark, days):
    history = [
        (ONE + timedelta(day), f"T{day:03d}{n}") for day in range(100) for n in range(3)
    ]
    batch = [row for row in history if (row[0] - ONE).days in days]
    candidates = rows(
        create_dated_df(spark, *history).where(
            id_range_filter(create_dated_df(spark, *batch), "id", "day")
        )
    )
    assert set(batch) <= set(candidates) and len(candidates) <= 1.5 * len(batch)


def test_rejects_incompatible_writes_and_missing_table_reads(spark, warehouse):
    with warehouse.publish() as release:
        release.replace("t", create_dated_df(spark, (ONE, "a")), "day")
        with pytest.raises(SchemaError):
            release.replace_dates(
                "t",
                create_dated_df(spark, (ONE, "a")).withColumn("id", F.lit(1)),
                "day",
            )
        with pytest.raises(SchemaError):
            release.append("t", create_dated_df(spark, (ONE, "a")))
        with pytest.raises(ValueError, match="must not be null"):
            release.replace_dates("t", create_dated_df(spark, (None, "a")), "day")
    with pytest.raises(LookupError):
        warehouse.read("missing")


def test_schema_error_names_source_table(spark, tmp_path):
    spark.createDataFrame([(1,)], "store_id int").write.parquet(
        f"{tmp_path}/stores.parquet"
    )
    with pytest.raises(
        SchemaError, match="stores: store_id should be string but is int"
    ):
        load_parquet_sources(spark, tmp_path, inspect=True).table("stores")


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_shared_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def fake_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(
            fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_cluster_session({}))
