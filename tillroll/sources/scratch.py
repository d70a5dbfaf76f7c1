"""Materialization and caching of intermediate results, resilient to executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folders import AppendOnlyFolder


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a subdirectory of the shared directory that is deleted when the application exits."""
    return AppendOnlyFolder(
        spark, f"{get_shared_dir(spark)}/tillroll"
    ).temporary_subfolder(label)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back.

    This truncates the lineage like a checkpoint, and also enables downstream column pruning and
    join planning based on the actual size. The files are kept until the application exits.
    """
    spark = df.sparkSession
    temp_dir = create_temp_dir(spark, label)
    df.write.parquet(f"{temp_dir}/rows")
    return spark.read.schema(df.schema).parquet(f"{temp_dir}/rows")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
