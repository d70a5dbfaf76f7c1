"""Check that the data quality audit detects each injected defect and passes clean tables."""

from datetime import date
from decimal import Decimal

from tests.support import line, receipt, rows, sources
from tillroll.functions.calendar import Period
from tillroll.operators.audit.amounts import header_line_mismatches, reconcile_gmv
from tillroll.plans.quality_audit import ACTION_BY_CHECK, run_quality_audit

ONE_DAY = Period(date(2025, 4, 1), date(2025, 4, 1))


def test_clean_tables_require_no_action(spark, warehouse):
    data = sources(
        spark,
        pos_transactions=[receipt(transaction_id="T", customer_id="C")],
        transaction_items=[line("T")],
        stores=[{"store_id": "S1", "opening_date": "2025-04-01"}],
        products=[{"item_id": "I1"}],
    )
    findings = run_quality_audit(data, warehouse, ONE_DAY)
    assert rows(findings) == [(check, 0, "NONE") for check in sorted(ACTION_BY_CHECK)]


def test_counts_defects_and_publishes_failing_rows(spark, warehouse):
    def make_customer_receipt(transaction_id, **overrides):
        return receipt(transaction_id=transaction_id, customer_id="C", **overrides)

    data = sources(
        spark,
        pos_transactions=[
            receipt(transaction_id="blank"),
            make_customer_receipt("unequal"),
            *[make_customer_receipt("repeated")] * 3,
            make_customer_receipt("free", total_amount=0),
            make_customer_receipt("stray", store_id="S9"),
            make_customer_receipt("early", transaction_date="2025-03-31"),
        ],
        transaction_items=[line("unequal", unit_price="9.99")],
        stores=[{"store_id": "S1", "opening_date": "2025-04-01"}, {"store_id": "idle"}],
        products=[{"item_id": "I1", "vendor_id": "gone"}],
        store_promotions=[
            {
                "store_id": "S1",
                "promo_name": "P",
                "variant": variant,
                "start_date": "2024-01-01",
            }
            for variant in ("CONTROL", "TREATMENT")
        ],
    )
    findings = run_quality_audit(data, warehouse, ONE_DAY)
    assert rows(findings) == [
        (check, 2 if check == "uniqueness" else 1, action)
        for check, action in sorted(ACTION_BY_CHECK.items())
    ]
    expected_violations = {
        "completeness": ("transaction_id", "blank"),
        "consistency": ("transaction_id", "unequal"),
        "uniqueness": ("transaction_id", "repeated"),
        "validity": ("transaction_id", "free"),
        "store_integrity": ("transaction_id", "stray"),
        "vendor_integrity": ("vendor_id", "gone"),
        "freshness": ("store_id", "idle"),
        "temporal_integrity": ("transaction_id", "early"),
        "ab_test": ("store_id", "S1"),
    }
    for check, (column, value) in expected_violations.items():
        violations_df = warehouse.read(f"audit_{check}")
        assert rows(violations_df, column) == [(value,)]
        assert "customer_id" not in violations_df.columns


def test_ignores_amount_differences_within_tolerance(spark):
    data = sources(
        spark,
        pos_transactions=[
            receipt(transaction_id="near"),
            receipt(transaction_id="far"),
        ],
        transaction_items=[
            line("near", unit_price="10.05"),
            line("far", unit_price="9.94"),
        ],
    )
    mismatches_df = header_line_mismatches(data.receipts, data.lines, Decimal("0.05"))
    assert rows(mismatches_df, "transaction_id", "issue") == [("far", "AMOUNT_DIFFERS")]


def test_reconciliation_reports_header_total_inflated_by_join_fanout(spark):
    data = sources(
        spark,
        pos_transactions=[
            receipt(transaction_id="T", total_amount=28),
            receipt(total_amount=5, status="RETURNED"),
        ],
        transaction_items=[line("T", item) for item in "ABC"],
    )
    report = reconcile_gmv(data.receipts, data.lines, data.stores, data.promotions)
    assert [row[2:] for row in rows(report)] == [(33, 30, 3, 5, 0, 28, 84)]
