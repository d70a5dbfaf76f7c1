"""Tests for matching resent receipts against historical receipts, with hand-computed results."""

from tests.support import line, receipt, rows, sources
from tillroll.operators.audit.resends import match_resent_receipts

RESULT_COLUMNS = (
    "resend_id",
    "verdict",
    "matched_id",
    "differs_in",
    "earlier_resend_id",
)


def basket_rows(items: str, **overrides) -> list[dict]:
    return [
        {"item_id": item, "quantity": 1, "unit_price": 10, **overrides}
        for item in items
    ]


def run_resend_matching(
    spark, history: dict[str, str], resends: list[dict], **options
) -> list[tuple]:
    data = sources(
        spark,
        pos_transactions=[receipt(transaction_id=tx_id) for tx_id in history],
        transaction_items=[
            line(tx_id, item) for tx_id, items in history.items() for item in items
        ],
        resent_receipts=[
            receipt(resend_id=i, **fields) for i, fields in enumerate(resends)
        ],
    )
    result = match_resent_receipts(data.resent, data.receipts, data.lines, **options)
    return [row[1:] for row in rows(result, *RESULT_COLUMNS)]


def test_single_field_difference_matches_as_rekeyed(spark):
    changes = {
        "status": "RETURNED",
        "payment_method": "CASH",
        "loyalty_card": None,
        "customer_id": "C1",
        "transaction_date": "2025-03-31",
        "lines": basket_rows("AAAAB"),
    }
    exact_match = {"lines": basket_rows("ABA"), "loyalty_card": False}
    resends = [
        exact_match,
        *({**exact_match, field: value} for field, value in changes.items()),
    ]
    assert run_resend_matching(spark, {"old": "AAB"}, resends) == [
        ("KNOWN", "old", None, None),
        *(("REKEYED", "old", field, None) for field in changes),
    ]


def test_no_match_when_two_fields_or_store_total_item_or_week_differ(spark):
    changes = [
        {"status": "RETURNED", "payment_method": "CASH"},
        {"transaction_date": "2025-04-02", "lines": basket_rows("AB", quantity=2)},
        {"store_id": "S2"},
        {"total_amount": None},
        {"lines": basket_rows("AC")},
        {"transaction_date": "2025-04-08"},
    ]
    resends = [{"lines": basket_rows("AB"), **change} for change in changes]
    assert (
        run_resend_matching(spark, {"old": "AB"}, resends)
        == [("MISSING", None, None, None)] * 6
    )
    assert run_resend_matching(spark, {"old": "AB"}, resends[-1:], max_days=7) == [
        ("REKEYED", "old", "transaction_date", None)
    ]


def test_match_prefers_same_transaction_id_then_first_candidate(spark):
    resends = [
        {"lines": basket_rows("A")},
        {"lines": basket_rows("A"), "transaction_id": "2"},
        {"lines": basket_rows("A"), "transaction_id": "bare"},
        {"lines": None},
        {"lines": []},
    ]
    result = run_resend_matching(spark, {"1": "A", "2": "A", "bare": ""}, resends)
    assert result == [
        ("KNOWN", tx_id, None, None) for tx_id in ("1", "2", "1", "bare", "bare")
    ]


def test_repeated_resends_are_deduplicated_to_one_missing_sale(spark):
    resends = [{"lines": basket_rows("AB")}] * 5000 + [
        {"lines": basket_rows("BA"), "status": None}
    ]
    assert run_resend_matching(spark, {}, resends) == [
        ("MISSING", None, None, None),
        *[("REPEATED", None, None, 0)] * 5000,
    ]
