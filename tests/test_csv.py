"""Tests for reading and loading CSV extracts. All malformed records here are synthetic."""

import random
from datetime import date
from decimal import Decimal

import pytest

from tests.csv_rules import expected_outcome
from tests.support import rows
from tillroll.plans.extracts import QUARANTINE_TABLE, load_extracts
from tillroll.sources.csv_files import (
    parse_header_layouts,
    read_csv,
    read_extract_lines,
)
from tillroll.sources.csv_records import parse_records
from tillroll.sources.schemas import SOURCE_TABLE_SCHEMAS, SchemaError
from tillroll.sources.tables import Sources

# Maps each data type to (valid field values, potentially invalid field values).
FIELD_SAMPLES = {
    "string": (
        ["A", " pad ", "\t", "é🛒", "#x", "a\\", "null"]
        + ['"a,b"', '"14"""', '""""', '" q "', '"a\\"'],
        [
            "",
            '""',
            'a"b',
            '"open',
            '"a"b',
            ' "a"',
            '"a" ',
            "a\0b",
            '"a\nb"',
            "\ufeffA",
            "a\rb",
        ],
    ),
    "int": (
        ["1", "-7", "007", "2147483647", "-2147483648", '"3"', ""],
        ["2147483648", "+1", "1.0", " 1", "1 ", "1e3", "-", "١", "1\n"],
    ),
    "decimal(18,2)": (
        ["1", "-0.5", "12.34", "9999999999999999.99", "0" * 50 + "1.5", ""],
        [
            "10000000000000000",
            "1.",
            ".5",
            "1.234",
            '"12,50"',
            "$4.00",
            "1e2",
            "NaN",
            "9" * 60,
        ],
    ),
    "boolean": (["true", "FALSE", "tRuE", ""], ["t", "1", "yes", " true", "falſe"]),
    "date": (
        ["2024-02-29", "2/29/2024", "12/03/2023", "0001-01-01", "1582-10-10", ""],
        [
            "2023-02-29",
            "13/1/2024",
            "2024-1-5",
            "1/5/24",
            "0000-01-01",
            "2024-01-05T",
            "1/0/2024",
        ],
    ),
}


@pytest.mark.parametrize("table", SOURCE_TABLE_SCHEMAS)
def test_parse_records_matches_reference_implementation(spark, table):
    rng = random.Random(table)
    schema = SOURCE_TABLE_SCHEMAS[table]

    def generate_record():
        pools = [FIELD_SAMPLES[field.dataType.simpleString()] for field in schema]
        record = ",".join(rng.choice(pool[rng.random() < 0.12]) for pool in pools)
        return rng.choice(
            [record] * 12 + [record + ",", record[: rng.randint(1, len(record))]]
        )

    lines_df = spark.createDataFrame(
        [(generate_record(),) for _ in range(3000)], ["raw_line"]
    )
    seen_outcomes = set()
    for raw_line, *values, outcome in rows(parse_records(lines_df, table)):
        actual = outcome, tuple(values) if outcome == "LOADED" else None
        assert actual == expected_outcome(table, raw_line), repr(raw_line)
        seen_outcomes.add(outcome)
    assert seen_outcomes == {"LOADED", "BAD_SHAPE", "BAD_VALUE", "MISSING_KEY"}


def test_parses_long_fields_without_truncation(spark):
    name = 'a"' * 200_000
    escaped_name = name.replace('"', '""')
    records = [(f'V1,"{escaped_name}",,,',), (f'V2,"{escaped_name},,,',)]
    parsed_df = parse_records(
        spark.createDataFrame(records, ["raw_line"]), "vendor_master"
    )
    assert rows(parsed_df, "outcome", "vendor_name") == [
        ("BAD_SHAPE", None),
        ("LOADED", name),
    ]


def test_read_csv_maps_columns_by_header(spark, tmp_path):
    header = "unit_price,till,item_id,was_on_promo,quantity,transaction_id"
    (tmp_path / "a.csv").write_text(f'{header}\n1.5,7,"I,1",True,2,T1\nbroken\n')
    (tmp_path / "b.csv").write_text(
        f"\ufeff{header}\r\n\r\n,, I2 ,,,T2\r\n", newline=""
    )
    assert rows(read_csv(spark, str(tmp_path), "transaction_items")) == [
        (None, "T2", " I2 ", None, None, None),
        ("7", "T1", "I,1", 2, Decimal("1.50"), True),
    ]
    with pytest.raises(SchemaError, match="lack vendor_id"):
        read_csv(spark, str(tmp_path), "vendor_master")


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "vendor_id,vendor_name,country,tier,is_shared_catalog\nV,,,,\n"
    )
    (tmp_path / "b.csv").write_text(
        "vendor_name,vendor_id,country,tier,is_shared_catalog\n,V,,,\n"
    )
    with pytest.raises(Exception, match=r"[ab]\.csv"):
        read_csv(spark, str(tmp_path), "vendor_master").collect()
    (tmp_path / "inbox/vendors").mkdir(parents=True)
    for name in ("a.csv", "b.csv"):
        (tmp_path / "inbox/vendors" / name).write_text((tmp_path / name).read_text())
    with pytest.raises(SchemaError, match="vendor_master: some files begin"):
        parse_header_layouts(read_extract_lines(spark, str(tmp_path / "inbox")))


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    inbox = tmp_path / "in box+1"
    (inbox / "stores").mkdir(parents=True)
    table_by_file = {"stores/año 1%.csv": "stores", "products.csv": "products"}
    for file_name in table_by_file:
        (inbox / file_name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 2001))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    assert rows(read_extract_lines(session, str(inbox))) == sorted(
        (file_name, table, line_no, str(line_no))
        for file_name, table in table_by_file.items()
        for line_no in range(1, 2001)
    )


def test_each_record_is_loaded_or_quarantined_exactly_once(spark, tmp_path, warehouse):
    inbox = tmp_path / "inbox"
    (inbox / "stores").mkdir(parents=True)
    (inbox / "stores/1.csv").write_text(
        "header\nS1,,,,,5,6/1/2024,\n\nS2,,,,,x,,\n,,,,,,,\nS3\n"
    )
    (inbox / "notes.csv").write_text("header\nhello\n")

    def load_inbox():
        return load_extracts(read_extract_lines(spark, str(inbox)), warehouse)

    assert rows(load_inbox()) == rows(load_inbox())
    (inbox / "stores/2.csv").write_text("header\nS1,,,,,5,2024-06-01,\n")
    assert load_inbox().count() == 6
    stores_df = Sources(warehouse.read).stores
    assert (
        rows(stores_df, "store_id", "size_sqm", "opening_date")
        == [("S1", 5, date(2024, 6, 1))] * 2
    )
    assert rows(
        warehouse.read(QUARANTINE_TABLE), "file_name", "line_no", "raw_line", "reason"
    ) == [
        ("notes.csv", 2, "hello", "BAD_SHAPE"),
        ("stores/1.csv", 4, "S2,,,,,x,,", "BAD_VALUE"),
        ("stores/1.csv", 5, ",,,,,,,", "MISSING_KEY"),
        ("stores/1.csv", 6, "S3", "BAD_SHAPE"),
    ]
    with (inbox / "stores/2.csv").open("a") as csv_file:
        csv_file.write("S4,,,,,,,\n")
    assert load_inbox().count() == 7


def test_overwriting_source_file_loses_no_records(spark, tmp_path, warehouse):
    (tmp_path / "inbox").mkdir()

    def write_and_load(*vendor_ids):
        records = "".join(f"{vendor_id},,,,\n" for vendor_id in vendor_ids)
        (tmp_path / "inbox/vendors.csv").write_text(f"header\n{records}")
        load_extracts(read_extract_lines(spark, f"{tmp_path}/inbox"), warehouse)
        return "".join(
            vendor_id
            for (vendor_id,) in rows(warehouse.read("vendor_master"), "vendor_id")
        )

    assert write_and_load(*"12") == "12"
    assert write_and_load(*"345") == write_and_load(*"345") == "12345"
    assert write_and_load("6") == "123456"
