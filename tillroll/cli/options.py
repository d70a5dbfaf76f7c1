"""Shared CLI options, and the run context that resolves them to tables and settings."""

from argparse import Namespace
from datetime import UTC, date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillroll.catalog import all_queries
from tillroll.functions.calendar import Period
from tillroll.operators.kpis.targets import KpiTargets
from tillroll.operators.sales.official import GMV_DEFINITIONS
from tillroll.operators.star.exclusions import ALL_RULES
from tillroll.plans.sales_reports import CONTROL_COLUMNS
from tillroll.plans.star_schema import FACT_TABLE
from tillroll.policy import LOAD_INTERVAL
from tillroll.session import create_job_session
from tillroll.settings import Settings, load_settings
from tillroll.sources.tables import Sources, load_parquet_sources
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.landing import read_landing_stream, read_staging


def period(text: str) -> Period:
    """Parse a date range such as ``2025-04-01..2025-06-30``, or a single date."""
    first, _, last = text.partition("..")
    return Period(date.fromisoformat(first), date.fromisoformat(last or first))


def moment(text: str) -> datetime:
    """Parse an ISO timestamp such as ``2025-08-31T06:00``, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _required_dir_option(help_text: str) -> dict:
    return {"required": True, "metavar": "DIR", "help": help_text}


OPTIONS = {
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "--data": _required_dir_option(
        "source tables: <table>.parquet, a load-csv warehouse or catalog:<database>"
    ),
    "--star": {
        "metavar": "DIR",
        "help": "a build-star warehouse, whose fact saves a large join",
    },
    "--warehouse": _required_dir_option("where the results are published"),
    "--restricted": _required_dir_option(
        "where real customer ids are kept, outside the warehouse"
    ),
    "--inbox": _required_dir_option("CSV files, as <table>.csv or <table>/<any name>"),
    "--extracts": _required_dir_option(
        "a load-csv warehouse with older sales or new master records"
    ),
    "--landing": _required_dir_option("where the stores' Parquet files land"),
    "--staging": _required_dir_option("the raw copy of all that has landed"),
    "--output": {
        "metavar": "DIR",
        "help": "a new folder for the whole result, as Parquet",
    },
    "--database": {
        "required": True,
        "help": "an existing database of the session's catalog",
    },
    "--settings": {
        "metavar": "FILE",
        "help": "a TOML file of periods, thresholds and targets",
    },
    "--salt-file": {
        "metavar": "FILE",
        "help": "a secret that goes into every customer hash",
    },
    "--period": {
        "type": period,
        "metavar": "FIRST..LAST",
        "help": "ISO dates, both included",
    },
    "--start": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first day predicted",
    },
    "--only": {
        "nargs": "+",
        "choices": list(CONTROL_COLUMNS),
        "default": list(CONTROL_COLUMNS),
    },
    "--rule": {"required": True, "choices": ALL_RULES},
    "--gmv": {
        "required": True,
        "choices": GMV_DEFINITIONS,
        "help": "a receipt's official amount",
    },
    "--as-of": {
        "type": moment,
        "help": "an ISO time, UTC unless it says otherwise (default: now)",
    },
    "--max-quarantined": {
        "type": float,
        "default": 1.0,
        "metavar": "SHARE",
        "help": "publish nothing if a larger share of the lines fails, from 0 to 1",
    },
    "--every": {
        "default": LOAD_INTERVAL,
        "help": "time between loads (default: %(default)s)",
    },
    "--once": {"action": "store_true", "help": "work off what has landed, then stop"},
    "--files-per-load": {
        "type": int,
        "metavar": "N",
        "help": "spread a backlog over loads",
    },
}


class Run:
    """Context for one command invocation. The SparkSession and tables are initialized lazily."""

    def __init__(self, options: Namespace):
        self.options = options

    @cached_property
    def spark(self) -> SparkSession:
        return create_job_session(f"tillroll {self.options.command}")

    @cached_property
    def data(self) -> Sources:
        scheme, _, database = self.options.data.partition(":")
        if scheme == "catalog" and database:
            return Sources(lambda name: self.spark.table(f"{database}.{name}"))
        release = Warehouse(self.spark, self.options.data).current()
        if release.tables:
            return Sources(release.read)
        return load_parquet_sources(self.spark, self.options.data, inspect=True)

    @cached_property
    def fact(self) -> DataFrame | None:
        return (
            Warehouse(self.spark, self.options.star).read(FACT_TABLE)
            if self.options.star
            else None
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @cached_property
    def restricted(self) -> Warehouse:
        return Warehouse(self.spark, self.options.restricted)

    @cached_property
    def settings(self) -> Settings:
        return load_settings(self.options.settings)

    @cached_property
    def salt(self) -> str:
        path = self.options.salt_file
        return Path(path).read_text(encoding="utf-8").strip() if path else ""

    @property
    def kpi_settings(self) -> tuple[KpiTargets, tuple[str, ...]]:
        return self.settings.targets, self.settings.reports.excluded_stores

    @property
    def every(self) -> str | None:
        return None if self.options.once else self.options.every

    @property
    def landing(self) -> DataFrame:
        return read_landing_stream(
            self.spark, self.options.landing, self.options.files_per_load
        )

    def staged(self, load_period: Period | None = None) -> DataFrame:
        return read_staging(self.spark, self.options.staging, load_period)
