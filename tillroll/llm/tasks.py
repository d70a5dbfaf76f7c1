"""Run vectorised Python kernels over a column's Arrow batches with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillroll
from tillroll.llm.ragged import batch_spans
from tillroll.sources.folders import AppendOnlyFolder
from tillroll.sources.scratch import create_temp_dir

# A kernel maps a slice of one input column to several output columns of the same length.
Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]

# Spark's default batch size limit of 64 MB is intended for narrow rows.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1_500_000

# Maximum input per kernel call, unless one row is larger. A kernel needs up to 100x this in memory.
SLICE_SIZE = 1 << 19
_ROW_OVERHEAD = 32

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size if not already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    package = Path(tillroll.__file__).parent
    with _prepare_lock:
        # If the package is not a directory, it came from an archive spark-submit already shipped.
        if spark.sparkContext in _prepared_contexts or not package.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        staging_dir = AppendOnlyFolder(spark, create_temp_dir(spark, "code"))
        zip_name = f"tillroll-{uuid4().hex}.zip"
        staging_dir.create(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{staging_dir.path}/{zip_name}")
        _prepared_contexts.add(spark.sparkContext)


def release_memory() -> None:
    """Release unused memory. Workers outlive tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitise_text(column: Column | str = "text") -> Column:
    """Prepare text for kernels: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def iter_slices(column: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive slices of a string or list column, each sized for one kernel call."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    sizes = length_fn(column).fill_null(0).to_numpy() + _ROW_OVERHEAD
    return (slice(start, stop) for start, stop in batch_spans(sizes, max_size))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(
    columns: Sequence[pa.Array | np.ndarray], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a record batch, casting each column to its type in ``schema``."""
    arrays = [
        pa.array(column).cast(field.type) for column, field in zip(columns, schema)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def apply_kernel(
    spark: SparkSession, input_col: Column, kernel: Kernel, output_ddl: str
) -> Column:
    """Apply a kernel to ``input_col`` and return a struct column with the schema ``output_ddl``.

    Only ``input_col`` leaves the JVM, and nothing is shuffled. The kernel is broadcast, so its size
    must be bounded. Each worker reuses its copy, including any cached state, across tasks.
    """
    prepare_workers(spark)
    broadcast_kernel = spark.sparkContext.broadcast(kernel)
    schema = arrow_schema(output_ddl)

    @F.arrow_udf(StructType.fromDDL(output_ddl))
    def kernel_udf(batch: pa.Array) -> pa.Array:
        results = [
            to_record_batch(broadcast_kernel.value(batch[row_slice]), schema)
            for row_slice in iter_slices(batch)
        ]
        release_memory()
        return pa.concat_batches(results).to_struct_array()

    return kernel_udf(input_col)


def with_kernel_columns(
    df: DataFrame, input_col: Column, kernel: Kernel, output_ddl: str
) -> DataFrame:
    """Add the columns a kernel computes from ``input_col``, overwriting any with the same names."""
    temp_col = f"result_{uuid4().hex}"
    df = df.withColumn(
        temp_col, apply_kernel(df.sparkSession, input_col, kernel, output_ddl)
    )
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )
