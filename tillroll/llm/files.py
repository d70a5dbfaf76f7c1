"""File I/O from Spark tasks, for formats that Spark has no writer for.

Each task attempt writes uniquely named files and emits their paths as rows. Spark commits the rows
of one attempt per task to the directory's ``index`` table, and only files listed there are valid.
Failed or retried tasks can therefore only leave orphan files, and nothing is renamed or deleted.
"""

import posixpath
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import TypeVar
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")


def commit_index(index_df: DataFrame, directory: str) -> DataFrame:
    """Run the write tasks and commit their rows as the index. Raises if an index already exists."""
    index_df.write.parquet(f"{directory}/index")
    return index_df.sparkSession.read.schema(index_df.schema).parquet(
        f"{directory}/index"
    )


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory's index of committed files."""
    return spark.read.parquet(f"{directory}/index")


def create(directory: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file for the current task and return its path and output stream."""
    path = (
        f"{directory}/data/{TaskContext.get().partitionId():05d}-{uuid4().hex}{suffix}"
    )
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    return path, filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=1 << 20
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def split_by_size(
    sized_items: Iterable[tuple[int, Item]], limit: int
) -> Iterator[Iterator[Item]]:
    """Split items into one chunk per file. A chunk ends once its total size reaches ``limit``."""

    def assign_chunk_ids() -> Iterator[tuple[int, Item]]:
        chunk_id = chunk_size = 0
        for size, item in sized_items:
            yield chunk_id, item
            chunk_size += size
            if chunk_size >= limit:
                chunk_id, chunk_size = chunk_id + 1, 0

    for _, chunk in groupby(assign_chunk_ids(), key=lambda entry: entry[0]):
        yield (item for _, item in chunk)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))
