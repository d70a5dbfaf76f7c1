"""Access to the jobs' input tables."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import (
    ALL_TABLE_SCHEMAS,
    SOURCE_TABLE_SCHEMAS,
    validate_schema,
)


class Sources:
    """Lazy, schema-validated access to the six source tables and the auxiliary tables.

    ``read_table`` maps a table name to a DataFrame, so any storage backend works: pass
    ``spark.table`` for a catalog, ``Warehouse.read`` for loaded extracts, or use
    :func:`load_parquet_sources`.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = cache(read_table)

    def stored(self, name: str) -> DataFrame:
        """Validate a table's schema and return all its columns, including undeclared ones."""
        df = self._read(name)
        validate_schema(name, df.schema)
        return df

    def table(self, name: str) -> DataFrame:
        """Return a table with only its declared columns, in schema order."""
        df = self.stored(name)
        declared_columns = ALL_TABLE_SCHEMAS[name].names
        return df if df.columns == declared_columns else df.select(*declared_columns)

    def all_stored(self) -> dict[str, DataFrame]:
        """Return the six source tables, keyed by name."""
        return {name: self.stored(name) for name in SOURCE_TABLE_SCHEMAS}

    def check(self) -> None:
        """Fail fast with ``SchemaError`` if a source table does not match its declared schema."""
        self.all_stored()

    @property
    def receipts(self) -> DataFrame:
        return self.table("pos_transactions")

    @property
    def lines(self) -> DataFrame:
        return self.table("transaction_items")

    @property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def vendors(self) -> DataFrame:
        return self.table("vendor_master")

    @property
    def promotions(self) -> DataFrame:
        return self.table("store_promotions")

    @property
    def feed(self) -> DataFrame:
        return self.table("pos_feed")

    @property
    def resent(self) -> DataFrame:
        return self.table("resent_receipts")

    @property
    def sizes(self) -> DataFrame:
        return self.table("store_size_history")


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_parquet_sources(
    spark: SparkSession, data_dir: str, inspect: bool = False
) -> Sources:
    """Return sources that read ``<data_dir>/<name>.parquet`` with the declared schemas.

    With ``inspect``, schemas are inferred from the files and validated against the declared ones.
    This costs one small Spark job per table, but jobs that publish tables should enable it.
    """

    def read_table(name: str) -> DataFrame:
        reader = spark.read if inspect else spark.read.schema(ALL_TABLE_SCHEMAS[name])
        return reader.parquet(get_table_path(data_dir, name))

    return Sources(read_table)
