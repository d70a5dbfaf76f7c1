"""End-to-end CLI tests, from input files to catalog views."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    arrow_table,
    feed_row,
    line,
    receipt,
    rows,
    prefetch_results,
    write_tables,
)
from tillroll.catalog import all_queries
from tillroll.cli import main
from tillroll.functions.calendar import Period
from tillroll.session import create_job_session
from tillroll.settings import Settings, load_settings
from tillroll.sources.schemas import (
    PRODUCTS_SCHEMA,
    RECEIPTS_SCHEMA,
    STORES_SCHEMA,
    VENDORS_SCHEMA,
)
from tillroll.sources.warehouse import Warehouse

# Synthetic extracts for a single-store chain.
CSV_EXTRACTS = {
    "transactions": [
        ",".join(RECEIPTS_SCHEMA.names),
        "T1,4/1/2025,S1,C1,True,30,CASH,COMPLETED",
        "T2,4/2/2025,S1,,False,0,,",
        "T3",
    ],
    "transaction_items": [
        "position,item_id,transaction_id,quantity,unit_price,was_on_promo",
        "1,I1,T1,1,10,False",
        "2,I2,T1,2,10,True",
        "1,I1,T2,1,0,False",
    ],
    "stores": [
        ",".join(STORES_SCHEMA.names),
        "S1,Centre,North,Town,EXPRESS,10,2020-01-01,East",
    ],
    "products": [",".join(PRODUCTS_SCHEMA.names), "I1,Bread,Own,Alimentos,Food,8,V1"],
    "vendors": [",".join(VENDORS_SCHEMA.names), "V1,Acme,North,A,true"],
}

# Maps each command to (CLI options, a table it publishes, expected row count).
CLI_CASES = {
    "audit": ("{data} --period 2025-04-01", "audit_freshness", 0),
    "scorecard": ("{data}", "kpi_scorecard", 7),
    "write-fact": ("{data} --period 2025-04-01..2025-04-30", "fact_transactions", 1),
    "flag-receipts": ("{data}", "flagged_receipts", 1),
    "pseudonymize": ("{data} {restricted}", "pseudonymous_receipts", 1),
    "count-customers": ("{data}", "customer_sketches", 1),
    "forecast": ("{data} --start 2025-04-07", "weekly_gmv_forecast", 4),
    "score-customers": ("{data} --start 2025-05-01", "return_scores", 1),
    "merge-receipts": ("{data} {staging}", "receipts", 3),
    "merge-lines": ("{data} {staging} --period 2025-07-01", "fact_lines", 2),
    "merge-customers": ("{data} {staging} {restricted}", "dim_customer", 3),
    "store-kpis": ("{data}", "store_kpis", 2),
    "flag-analyses": ("{data}", "analysis_receipts", 1),
    "refresh-marts": ("{data} {staging} --max-quarantined 0", "daily_store_report", 1),
    "today": ("{staging} --period 2025-07-01", "settled_sales", 1),
    "monitor": ("{data} {staging} --period 2025-07-01", "silent_store_alerts", 2),
    "stream-fact": ("{landing} --once", "fact_lines", 2),
    "stream-gmv": ("{landing} --once", "daily_totals", 1),
    "stream-volume": ("{landing} --once", "hourly_volume", 2),
    "stream-heartbeat": ("{data} {landing} --once", "store_heartbeat", 1),
    "stream-alerts": ("{data} {landing} --once", "audit_alerts", 1),
    "stream-balance": ("{landing} --once", "unbalanced_receipts", 1),
}


def run(command: str) -> None:
    main(command.split())


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Create historical, landing and staging data and return the CLI option for each path."""
    base_dir = tmp_path_factory.mktemp("inputs")
    write_tables(
        base_dir / "data",
        pos_transactions=[receipt(transaction_id="old", customer_id="C1")],
        transaction_items=[line("old")],
        stores=[{"store_id": "S1", "size_sqm": 10}],
        products=[{"item_id": "I1"}],
    )
    (base_dir / "landing").mkdir()
    feed_rows = [
        feed_row("new", "2025-07-01 10:00", customer_id="C2"),
        feed_row("free", "2025-07-02 10:00", total_amount=0),
    ]
    pq.write_table(arrow_table("pos_feed", feed_rows), base_dir / "landing/1.parquet")
    options = {
        name: f"--{name} {base_dir / name}" for name in ("data", "landing", "staging")
    }
    run("ingest {landing} {staging} --once".format(**options))
    return options


@pytest.fixture(scope="module")
def warehouses(request, spark, inputs, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("commands")

    def run_case(name):
        options = CLI_CASES[name][0].format(
            **inputs, restricted=f"--restricted {base_dir}/{name}-ids"
        )
        run(f"{name} {options} --warehouse {base_dir / name}")
        return Warehouse(spark, base_dir / name)

    yield from prefetch_results(request, run_case)


@pytest.mark.parametrize("name", CLI_CASES)
def test_each_command_publishes_its_table(warehouses, name):
    _, table, row_count = CLI_CASES[name]
    assert warehouses[name].result().read(table).count() == row_count


def test_builds_reports_and_catalog_views_from_csv_extracts(spark, tmp_path, warehouse):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for table, records in CSV_EXTRACTS.items():
        (inbox / f"{table}.csv").write_text("\n".join(records))
    path_options = f"--data {tmp_path}/sources --warehouse {warehouse.path}"
    publish_command = (
        f"publish-views --warehouse {warehouse.path} --database dashboards"
    )
    spark.sql(f"CREATE DATABASE dashboards LOCATION '{tmp_path}/database'")

    run(f"load-csv --inbox {inbox} --warehouse {tmp_path}/sources")
    run(f"reports {path_options} --only store_productivity")
    run(f"build-star {path_options}")
    run(publish_command)
    assert Warehouse(spark, tmp_path / "sources").read("csv_quarantine").count() == 1
    assert rows(spark.table("dashboards.store_productivity"), "gmv_por_m2") == [(3,)]
    assert rows(spark.table("dashboards.rpt_lines"), "item_id", "vendor_name") == [
        ("I1", "Acme"),
        ("I2", "Vendor Desconocido"),
    ]

    def read_receipts_view():
        return rows(spark.table("dashboards.rpt_receipts"), "transaction_date", "gmv")

    run(f"reinstate --warehouse {warehouse.path} --rule ZERO_AMOUNT")
    assert read_receipts_view() == [(date(2025, 4, 1), 30)]
    run(publish_command)
    assert read_receipts_view() == [(date(2025, 4, 1), 30), (date(2025, 4, 2), 0)]


def test_builds_merges_refreshes_and_scores_same_warehouse(
    spark, inputs, tmp_path, warehouse
):
    spark.sql(f"CREATE DATABASE live LOCATION '{tmp_path}/database'")
    (tmp_path / "inbox").mkdir()
    for table, records in CSV_EXTRACTS.items():
        (tmp_path / f"inbox/{table}.csv").write_text("\n".join(records))
    run(f"load-csv --inbox {tmp_path}/inbox --warehouse {tmp_path}/extracts")
    commands = [
        "build-star {data}",
        "merge-star {staging} --period 2025-07-02",
        "refresh {staging} --as-of 2025-07-03T06:00",
        "stream-star {landing} --once",
        f"backfill-star {{data}} --extracts {tmp_path}/extracts",
        "store-kpis {data}",
        "switch-gmv {data} --gmv line_sum",
        "score-period --period 2025-07-01",
        "flag-analyses {data}",
        "publish-views --database live",
    ]
    for command in commands:
        run(f"{command.format(**inputs)} --warehouse {warehouse.path}")
    assert rows(spark.table("live.rpt_receipts"), "transaction_id") == [
        ("T1",),
        ("new",),
        ("old",),
    ]
    assert rows(spark.table("live.rpt_sales_receipts"), "transaction_id") == [("old",)]
    assert spark.table("live.dim_customer").count() == 3
    assert rows(spark.table("live.kpi_scorecard").where("kpi_no = 3"), "kpi_value") == [
        (10,)
    ]


def test_publishes_view_for_empty_table(spark, empty_dir, tmp_path, warehouse):
    spark.sql(f"CREATE DATABASE unfilled LOCATION '{tmp_path}/database'")
    run(f"flag-receipts --data {empty_dir} --warehouse {warehouse.path}")
    run(f"publish-views --warehouse {warehouse.path} --database unfilled")
    view_df = spark.table("unfilled.flagged_receipts")
    assert (
        view_df.isEmpty()
        and view_df.dtypes == warehouse.read("flagged_receipts").dtypes
    )


def test_query_writes_full_result_and_refuses_to_overwrite(spark, inputs, tmp_path):
    command = f"query store_coverage {inputs['data']} --output {tmp_path}/out"
    run(command)
    with pytest.raises(Exception, match="already exists"):
        run(command)
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [("S1", 1, "MATCHED")]


def test_list_prints_every_query_with_description(capsys):
    run("list")
    descriptions = dict(
        entry.split(maxsplit=1) for entry in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(all_queries())


def test_job_session_adds_defaults_without_overriding_existing_config(spark):
    conf = create_job_session("test").conf
    assert conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert conf.get("spark.sql.session.timeZone") == "America/St_Johns"


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        "[reports]\nexcluded_stores = []\nquarter = [2025-07-01, 2025-09-30]\n"
        "[targets]\ngrowth = 2.5\nticket = { EXPRESS = 30 }\n"
    )
    settings = load_settings(path)
    assert settings.reports.excluded_stores == ()
    assert settings.reports.quarter == Period(date(2025, 7, 1), date(2025, 9, 30))
    assert (settings.targets.growth, settings.targets.ticket) == (2.5, {"EXPRESS": 30})
    assert settings.targets.margin == Settings().targets.margin


@pytest.mark.parametrize(
    "mistake", ["[report]", "targets.grwoth = 1", "targets.growth = '3'"]
)
def test_rejects_invalid_settings(tmp_path, mistake):
    (tmp_path / "settings.toml").write_text(mistake)
    with pytest.raises(ValueError):
        load_settings(tmp_path / "settings.toml")
