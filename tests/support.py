"""Helpers for building test tables and comparing results."""

import hashlib
import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.definitions import render_definition
from tillroll.sources.schemas import ALL_TABLE_SCHEMAS
from tillroll.sources.tables import Sources

_id_counter = count(1)


def receipt(**values) -> dict:
    """Build a completed receipt record, overriding the defaults with ``values``."""
    return {
        "transaction_id": f"T{next(_id_counter):06d}",
        "transaction_date": "2025-04-01",
        "store_id": "S1",
        "loyalty_card": "customer_id" in values,
        "total_amount": 10,
        "status": "COMPLETED",
        **values,
    }


def line(
    transaction_id: str, item_id: str = "I1", quantity=1, unit_price=10, **values
) -> dict:
    """Build a receipt line item record."""
    return {
        "transaction_id": transaction_id,
        "item_id": item_id,
        "quantity": quantity,
        "unit_price": unit_price,
        **values,
    }


def feed_row(transaction_id: str, load_timestamp: str, **values) -> dict:
    """Build a feed record for one unit of one item. The event time defaults to the load time."""
    return {
        **receipt(
            transaction_date=load_timestamp[:10], loyalty_card="customer_id" in values
        ),
        **line(transaction_id),
        "feed_id": next(_id_counter),
        "event_ts": load_timestamp,
        "load_timestamp": load_timestamp,
        **values,
    }


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _coerce_value(value, data_type: pa.DataType):
    if isinstance(value, list):
        return [_coerce_value(element, data_type.value_type) for element in value]
    if isinstance(value, dict):
        return {
            field.name: _coerce_value(value.get(field.name), field.type)
            for field in data_type
        }
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return parse_utc(value)
    return value


def arrow_table(name: str, records: list[dict]) -> pa.Table:
    """Build a source table from dicts.

    Missing columns are null. Dates and timestamps may be given as ISO 8601 strings.
    """
    schema = to_arrow_schema(ALL_TABLE_SCHEMAS[name])
    assert all(set(record) <= set(schema.names) for record in records)
    return pa.table(
        [
            [_coerce_value(record.get(field.name), field.type) for record in records]
            for field in schema
        ],
        schema=schema,
    )


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, records), ALL_TABLE_SCHEMAS[name])


def sources(spark: SparkSession, **tables: list[dict]) -> Sources:
    """Build ``Sources`` from lists of dicts. Omitted tables are empty."""
    return Sources(lambda name: table(spark, name, tables.get(name, [])))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to ``data_dir`` as Parquet. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in ALL_TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in ALL_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def count_releases(warehouse) -> int:
    """Return the number of releases published to the warehouse."""
    return len(
        list(Path(warehouse.path.removeprefix("file:")).glob("_releases/*.json"))
    )


@contextmanager
def damaged(files: list[str]) -> Iterator[None]:
    """Temporarily corrupt files owned by the test to verify that they are not read."""
    original_contents = {
        path: path.read_bytes()
        for path in (Path(urlparse(file).path) for file in files)
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    result_table = _to_arrow(result)
    values = [
        result_table[name].to_pylist() for name in columns or result_table.column_names
    ]
    return sorted(
        zip(*values, strict=True), key=lambda row: [(v is not None, v) for v in row]
    )


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_results_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, comparing floats with a small tolerance."""
    actual = _to_arrow(result)
    assert actual.column_names == expected.column_names
    for field in actual.schema:
        if not pa.types.is_list(field.type):
            assert field.type == expected.schema.field(field.name).type, field.name
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = [field.name for field in fields_floats_last]
    for actual_row, expected_row in zip(
        rows(actual, *columns), rows(expected, *columns), strict=False
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\n{actual_row}\n{expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_definition(
    result: DataFrame | pa.Table, data_dir: str, name: str
) -> None:
    """Assert that the result matches the named SQL definition run on the same tables."""
    assert_results_equal(result, run_sql(data_dir, render_definition(name)))


def prefetch_results(
    request, compute_result: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``compute_result`` for each ``name`` parameter of the module's selected tests.

    Intended for use in a fixture. On small tables Spark spends most of its time on single-threaded
    query planning, so running a few queries concurrently is much faster.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [
        test.callspec.params["name"] for test in tests if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compute_result, name) for name in dict.fromkeys(names)}
    pool.shutdown(cancel_futures=True)
