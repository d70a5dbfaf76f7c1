"""Expose published tables as catalog views for dashboards and other SQL clients."""

from collections import defaultdict

from pyspark.sql.types import StructType

from tillroll.operators.star.views import REPORTING_VIEWS
from tillroll.plans.analyses import ANALYSIS_RECEIPTS_TABLE, build_analysis_view_sql
from tillroll.plans.star_schema import STAR_TABLES
from tillroll.sources.warehouse import Release, Warehouse


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _build_published_select(release: Release, name: str) -> str:
    """Build a SELECT that uses partition pruning to scan only the table's active folders."""
    table = release.tables[name]
    fields = StructType.fromJson(table.schema).fields
    if not table.folders:
        nulls = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote_identifier(f.name)}"
            for f in fields
        ]
        return f"SELECT {', '.join(nulls)} LIMIT 0"
    partitions_by_write = defaultdict(list)
    partition_column = table.partition_column
    for folder in table.folders:
        _, write_id, *partition = (
            part.rpartition("=")[2] for part in folder.split("/")
        )
        partitions_by_write[write_id] += [f"'{value}'" for value in partition]
    predicates = [
        f"write = '{write_id}'"
        + (f" AND {partition_column} IN ({', '.join(values)})" if values else "")
        for write_id, values in partitions_by_write.items()
    ]
    columns = ", ".join(_quote_identifier(field.name) for field in fields)
    table_path = _quote_identifier(f"{release.path}/{name}")
    return f"SELECT {columns} FROM parquet.{table_path} WHERE {' OR '.join(predicates)}"


def publish_views(warehouse: Warehouse, database: str) -> list[str]:
    """Create or replace a view for each table in the latest release and return the view names.

    The database must already exist. Star schema reporting views and analysis views are included
    where applicable. The views stay pinned to this release until they are published again.
    """
    release = warehouse.current()
    queries = {name: _build_published_select(release, name) for name in release.tables}
    if all(map(release.has, STAR_TABLES)):
        star_tables = {
            name: f"{_quote_identifier(database)}.{name}" for name in STAR_TABLES
        }
        queries |= {
            name: view.format(**star_tables) for name, view in REPORTING_VIEWS.items()
        }
    receipts_table = f"{_quote_identifier(database)}.{ANALYSIS_RECEIPTS_TABLE}"
    for name, view in build_analysis_view_sql(release).items():
        queries[name] = view.format(receipts=receipts_table)
    for name, query in queries.items():
        view = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
    return list(queries)
