"""Load CSV extracts into the six typed source tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.logic import is_true
from tillroll.operators import union_all
from tillroll.operators.versions import get_latest_records
from tillroll.sources.csv_records import BAD_SHAPE, LOADED, parse_records
from tillroll.sources.schemas import SOURCE_TABLE_SCHEMAS
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Release, Warehouse

QUARANTINE_TABLE = "csv_quarantine"
FILE_MANIFEST_TABLE = "csv_files"


def read_load_outcomes(release: Release) -> DataFrame:
    """Return each line's lineage and ``outcome`` (LOADED or a rejection reason) for all loads."""
    rejected_df = (
        release.read(QUARANTINE_TABLE)
        .drop("raw_line")
        .withColumnRenamed("reason", "outcome")
    )
    loaded_dfs = [
        release.read(table)
        .withColumns({"source_table": F.lit(table), "outcome": F.lit(LOADED)})
        .select(*rejected_df.columns)
        for table in SOURCE_TABLE_SCHEMAS
    ]
    return union_all([rejected_df, *loaded_dfs])


def _lines_checksum() -> Column:
    """Return an aggregate checksum of numbered lines that needs no sort or single partition."""
    return F.sum(
        F.xxhash64(F.col("line_no").cast("long"), "raw_line").cast("decimal(28,0)")
    )


def _filter_new_records(records: DataFrame, release: Release) -> DataFrame:
    """Skip previously ingested lines in files whose ingested prefix is unchanged."""
    if not release.has(FILE_MANIFEST_TABLE):
        return records
    was_ingested = F.col("line_no") <= F.col("last_line")
    unchanged_files = (
        records.join(release.read(FILE_MANIFEST_TABLE), "file_name")
        .where(was_ingested)
        .groupBy("file_name", "last_line", "digest")
        .agg(_lines_checksum().alias("found"))
        .where(F.col("found") == F.col("digest"))
    )
    joined_df = records.join(
        materialize(unchanged_files, "unchanged_files"), "file_name", "left"
    )
    return joined_df.where(~is_true(was_ingested)).select(*records.columns)


def _update_file_manifest(release: Release, records: DataFrame) -> None:
    """Record each file's last line number and checksum so later runs need not scan loaded rows."""
    manifest = records.groupBy("file_name").agg(
        F.max("line_no").cast("long").alias("last_line"),
        _lines_checksum().alias("digest"),
    )
    if release.has(FILE_MANIFEST_TABLE):
        manifests = [release.read(FILE_MANIFEST_TABLE), manifest]
        versioned_df = union_all(
            df.withColumn("run", F.lit(run_index))
            for run_index, df in enumerate(manifests)
        )
        manifest = get_latest_records(versioned_df, ["file_name"], F.col("run")).drop(
            "run"
        )
    release.replace(FILE_MANIFEST_TABLE, manifest)


def _load_table(
    release: Release, records: DataFrame, table: str, layout: Sequence[str] | None
) -> DataFrame:
    """Append valid records to ``table`` and return the rejected ones with their ``reason``."""
    lineage_cols = [
        name for name in records.columns if name not in ("source_table", "raw_line")
    ]
    parsed_df = parse_records(
        records.where(F.col("source_table") == table), table, layout
    )
    is_valid = F.col("outcome") == LOADED
    parsed_df = materialize(
        parsed_df.withColumn("raw_line", F.when(~is_valid, F.col("raw_line"))), table
    )
    release.append(
        table,
        parsed_df.where(is_valid).select(
            *SOURCE_TABLE_SCHEMAS[table].names, *lineage_cols
        ),
    )
    return parsed_df.where(~is_valid).select(
        *records.columns, F.col("outcome").alias("reason")
    )


def load_extracts(
    lines: DataFrame,
    warehouse: Warehouse,
    layouts: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Append each record to its typed table or to the quarantine, and return all outcomes so far.

    ``lines`` has ``file_name``, ``source_table``, ``line_no`` and ``raw_line``; any other column is
    kept as lineage metadata. Headers and empty lines are skipped. If a file has only been appended
    to, loading resumes after the last ingested line; any other change is treated as a new delivery
    and the file is reloaded in full. Records are not deduplicated.
    ``layouts`` gives the field order for tables whose records do not follow the schema order.
    """
    with warehouse.publish() as release:
        records = lines.where((F.col("line_no") != 1) & (F.col("raw_line") != ""))
        new_records = _filter_new_records(records, release)
        load_steps = [
            partial(
                _load_table, release, new_records, table, (layouts or {}).get(table)
            )
            for table in SOURCE_TABLE_SCHEMAS
        ]
        update_manifest = partial(_update_file_manifest, release, records)
        *rejected_dfs, _ = run_concurrently(
            release.spark, [*load_steps, update_manifest]
        )
        unknown_table_records = new_records.where(
            ~F.col("source_table").isin(*SOURCE_TABLE_SCHEMAS)
        )
        rejected_dfs.append(
            unknown_table_records.withColumn("reason", F.lit(BAD_SHAPE))
        )
        release.append(QUARANTINE_TABLE, union_all(rejected_dfs).hint("rebalance"))
    return read_load_outcomes(release)
