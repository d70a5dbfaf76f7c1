"""Read the source tables from CSV files. Multiline records are not supported."""

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillroll.sources.csv_records import LOADED, parse_records
from tillroll.sources.folders import AppendOnlyFolder
from tillroll.sources.schemas import SOURCE_TABLE_SCHEMAS, TEXT, SchemaError
from tillroll.sources.scratch import materialize

# Alternative file names for two of the source tables.
TABLE_ALIASES = {"transactions": "pos_transactions", "vendors": "vendor_master"}

# Unicode noncharacters, reserved for internal use. With this delimiter, each record is one field.
_SENTINEL_DELIMITER = "\ufdd0\ufdd1"


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a source table's CSV files into typed columns, dropping invalid records.

    Columns are matched by the header, which must be the same in all files. They may be in any
    order, and undeclared ones are kept as strings. Use the load job to retain invalid records.
    """
    first_line = spark.read.text(path, recursiveFileLookup=True).first()
    header = (
        first_line.value if first_line else ",".join(SOURCE_TABLE_SCHEMAS[table].names)
    )
    records = spark.read.csv(
        path,
        schema=StructType([StructField(header, TEXT)]),
        header=True,
        enforceSchema=False,
        sep=_SENTINEL_DELIMITER,
        quote="",
        recursiveFileLookup=True,
    )
    parsed = parse_records(
        records.toDF("raw_line"), table, layout=next(csv.reader([header]))
    )
    return parsed.where(F.col("outcome") == LOADED).drop("raw_line", "outcome")


def read_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder as ``file_name, source_table, line_no, raw_line`` rows.

    The first segment of a file's relative path identifies its table, as in ``stores.csv`` or
    ``stores/2025-01.csv``. Large files are read in parallel: lines are numbered within each split,
    then offset by the line counts of the file's preceding splits.
    """
    root = AppendOnlyFolder(spark, folder).path
    raw_lines = spark.read.text(root, recursiveFileLookup=True)
    first_segment = F.split_part(
        "_metadata.file_path", F.lit("/"), F.lit(root.count("/") + 2)
    )
    # Materialize once, because the row IDs depend on how the files are split.
    indexed_lines = materialize(
        raw_lines.select(
            F.regexp_extract(first_segment, r"\A(?:\w+=)?([^.]*)", 1).alias(
                "source_table"
            ),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("raw_line"),
        ).replace(TABLE_ALIASES, subset="source_table"),
        "extract_lines",
    )
    decoded_path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    file_name = F.regexp_extract(decoded_path, rf"\A\Q{root}\E/(.*)", 1)
    cumulative_lines = F.sum("lines").over(Window.partitionBy("path").orderBy("split"))
    splits = (
        indexed_lines.groupBy("path", "split")
        .agg(F.count("*").alias("lines"), F.max("row").alias("last_row"))
        .withColumns(
            {"shift": cumulative_lines - F.col("last_row"), "file_name": file_name}
        )
    )
    return indexed_lines.join(
        materialize(splits, "extract_splits"), ["path", "split"]
    ).select(
        "file_name",
        "source_table",
        (F.col("row") + F.col("shift")).alias("line_no"),
        "raw_line",
    )


def parse_header_layouts(lines: DataFrame) -> dict[str, list[str]]:
    """Return each source table's header columns. Raise ``SchemaError`` if its files disagree."""
    headers = lines.where(
        (F.col("line_no") == 1) & F.col("source_table").isin(*SOURCE_TABLE_SCHEMAS)
    )
    header_bounds = headers.groupBy("source_table").agg(
        F.min("raw_line"), F.max("raw_line")
    )
    layouts = {}
    for table, min_header, max_header in header_bounds.collect():
        if min_header != max_header:
            raise SchemaError(
                f"{table}: some files begin {min_header!r} and others {max_header!r}"
            )
        layouts[table] = next(csv.reader([min_header]))
    return layouts
