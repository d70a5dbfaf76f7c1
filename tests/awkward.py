"""Generators for edge-case source tables that satisfy only the key constraints.

All values are synthetic. They are drawn from small pools so that ties, nulls, duplicates,
threshold values and period boundaries occur frequently.
"""

import random
from datetime import date, timedelta

from tests.support import parse_utc
from tillroll.operators.versions import ARRIVAL_COLUMNS

STORE_IDS = [f"S{number}" for number in range(1, 13)] + ["TIENDA_037", "s1", "S1 "]
ITEM_IDS = [f"I{number}" for number in range(1, 10)] + [
    "i1",
    "Í",
    "\U0001f6d2",
    "\uff5e",
    "",
]
VENDOR_IDS = ["V1", "V2", "V3", "V4"]
CUSTOMER_IDS = [f"C{number}" for number in range(60)] + [
    "c1",
    " ",
    "Ñ",
    "",
    "CUST_00000",
]
AMOUNTS = [
    "0.01",
    "1.00",
    "1.01",
    "2.50",
    "10.00",
    "20.00",
    "25.00",
    "50.00",
    "80.00",
    "5000.00",
]
EDGE_CASE_AMOUNTS = [None, "0.00", "-0.01", "-10.00", "9876543210.99"]
BOUNDARY_DATES = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 6, 30),
    date(2024, 7, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 3, 31),
    date(2025, 4, 1),
    date(2025, 6, 30),
    date(2025, 7, 1),
]


def generate_edge_case_tables(seed: int, receipts: int = 1500) -> dict[str, list[dict]]:
    """Generate the six source tables and the auxiliary tables as lists of dicts."""
    rng = random.Random(seed)

    def pick(common_values, *edge_cases):
        return (
            rng.choice(edge_cases)
            if edge_cases and rng.random() < 0.2
            else rng.choice(common_values)
        )

    def random_date():
        if rng.random() < 0.3:
            return rng.choice(BOUNDARY_DATES)
        return date(
            rng.choice([2024, 2025]), rng.choice([1, 2, 3, 5, 6]), rng.randint(1, 12)
        )

    def make_header(transaction_id, transaction_date):
        return {
            "transaction_id": transaction_id,
            "transaction_date": transaction_date,
            "store_id": pick(STORE_IDS[1:], "S2", "S2", "UNLISTED"),
            "customer_id": pick(CUSTOMER_IDS, None, "C1"),
            "loyalty_card": pick([True], False, None),
            "total_amount": pick(AMOUNTS, *EDGE_CASE_AMOUNTS),
            "payment_method": pick(["CASH", "CARD"], None, ""),
            "status": pick(
                ["COMPLETED"], "RETURNED", "RETURNED", "completed", "COMPLETED ", None
            ),
        }

    def make_line_item():
        return {
            "item_id": pick(ITEM_IDS, "I1", "UNLISTED"),
            "quantity": pick([1, 1, 2, 3], None, 0, -1, 2_147_483_647),
            "unit_price": pick(AMOUNTS, *EDGE_CASE_AMOUNTS),
            "was_on_promo": pick([False, False, True], None),
        }

    headers = [make_header(f"T{number}", random_date()) for number in range(receipts)]
    lines = [
        {
            "transaction_id": pick([f"T{number}"], f"T{number}", "T7", f"X{number}"),
            **make_line_item(),
        }
        for number in range(receipts)
        for _ in range(rng.choice([0, 1, 1, 2, 5]))
    ]
    promotions = [
        {
            "store_id": store,
            "promo_name": rng.choice(["Spring", "Summer"]),
            "variant": pick([variant], variant, variant, None, "CONTROL", "control"),
            "promo_type": pick(["DISPLAY"], None, ""),
            "start_date": (start := random_date()),
            "end_date": pick(
                [start + timedelta(rng.choice([0, 3, 60]))], None, random_date()
            ),
        }
        for store in [*STORE_IDS, "UNLISTED"]
        for variant in [rng.choice(["CONTROL", "TREATMENT"])] * 3
    ]

    feed = []
    for number in range(receipts * 4 // 5, receipts * 6 // 5):
        event_ts = parse_utc(
            rng.choice(["2025-06-22", "2025-06-23", "2025-06-24", "2025-08-31"])
        )
        event_ts += timedelta(
            hours=rng.randint(0, 25), microseconds=pick([0], -1, 1, 123_456_789)
        )
        version = make_header(pick([f"T{number}"], f"T{number}", "T7"), event_ts.date())
        for _ in range(rng.choice([1, 1, 2, 4])):
            load_ts = event_ts.replace(minute=0, second=0, microsecond=0)
            load_ts += timedelta(hours=pick([0.5, 1, 2, 3], -1, 3.5, 24, 200))
            for _ in range(rng.randint(1, 3)):
                row = {
                    **version,
                    **make_line_item(),
                    "event_ts": event_ts,
                    "load_timestamp": load_ts,
                }
                feed.append(
                    {**row, "item_id": pick(ITEM_IDS[:3], None, "UNLISTED", "")}
                )
            updates = make_header(
                version["transaction_id"],
                event_ts.date() + timedelta(rng.randint(-1, 1)),
            )
            version = {
                name: pick([value], updates[name]) for name, value in version.items()
            }
    rng.shuffle(feed)
    feed = [{**row, "feed_id": number} for number, row in enumerate(feed)]

    def make_resent_receipt(original):
        original_lines = [
            line
            for line in lines
            if line["transaction_id"] == original["transaction_id"]
        ]
        shifted_date = original["transaction_date"] + timedelta(rng.randint(-2, 2))
        alt_header = make_header(original["transaction_id"], shifted_date)
        overrides = {
            name: alt_header[name]
            for name in rng.sample(list(alt_header), rng.choice([0, 1, 1, 2]))
        }
        return {
            **original,
            **overrides,
            "transaction_id": pick(
                [f"R{rng.randrange(receipts)}"], alt_header["transaction_id"], "T7"
            ),
            "lines": pick(
                [original_lines[::-1]],
                None,
                [],
                original_lines + original_lines[:1],
                [{**make_line_item(), "item_id": None}],
            ),
        }

    def with_duplicates(records):
        return records + rng.sample(records, len(records) // 8)

    return {
        "pos_transactions": headers,
        "transaction_items": with_duplicates(lines),
        "pos_feed": with_duplicates(feed),
        "store_promotions": with_duplicates(promotions),
        "stores": [
            {
                "store_id": store,
                "store_name": pick(["Centre", "Harbour"], None, " Centre"),
                "country": pick(["North", "South"], None),
                "city": pick(["Town"], None, ""),
                "format": pick(
                    ["EXPRESS", "HIPERMERCADO", "DESCUENTO"], None, "express"
                ),
                "size_sqm": pick([100, 200, 800], None, 0, -100),
                "opening_date": pick(
                    [date(2020, 1, 1), date(2023, 12, 1)], None, random_date()
                ),
                "region": pick(["East"], None),
            }
            for store in STORE_IDS
        ],
        "products": [
            {
                "item_id": item_id,
                "item_name": pick(['Pan 12", large'], None),
                "brand": pick(["Own"], None),
                "category": pick(["Alimentos", "Electrónica", "Ropa"], None, "ropa"),
                "department": pick(["Home"], ""),
                "cost": pick(
                    ["0.50", "8.00", "20.00", "900.00"], None, "0.00", "-1.00"
                ),
                "vendor_id": pick(VENDOR_IDS, None, "UNLISTED"),
            }
            for item_id in [*ITEM_IDS, "UNSOLD"]
        ],
        "vendor_master": [
            {
                "vendor_id": vendor,
                "vendor_name": pick(["Acme", "Bolt"], None),
                "country": pick(["North"], None),
                "tier": pick(["A", "B"], None),
                "is_shared_catalog": pick([True, False], None),
            }
            for vendor in VENDOR_IDS
        ],
        "resent_receipts": [
            {
                "resend_id": number,
                **make_resent_receipt(rng.choice(headers[: receipts // 10])),
            }
            for number in range(receipts // 2)
        ],
        "store_size_history": [
            {
                "size_id": number,
                "store_id": pick(STORE_IDS[:-2], "UNLISTED"),
                "valid_from": pick(BOUNDARY_DATES, random_date()),
                "size_sqm": pick([100, 200, 499, 500], None, 0, -100, 2_147_483_647),
            }
            for number in range(80)
        ],
    }


# Non-nullable columns of each table.
REQUIRED_COLUMNS = {
    "pos_transactions": ["transaction_id", "transaction_date", "store_id"],
    "transaction_items": ["transaction_id", "item_id"],
    "pos_feed": [
        "transaction_id",
        "transaction_date",
        "store_id",
        "event_ts",
        *ARRIVAL_COLUMNS,
    ],
    "store_promotions": ["store_id", "promo_name", "start_date"],
    "stores": ["store_id"],
    "products": ["item_id"],
    "vendor_master": ["vendor_id"],
    "resent_receipts": ["resend_id", "transaction_id", "transaction_date", "store_id"],
    "store_size_history": ["size_id", "store_id", "valid_from"],
}


def generate_null_heavy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables in which every nullable column is null."""
    return {
        name: [
            {column: record[column] for column in REQUIRED_COLUMNS[name]}
            for record in records
        ]
        for name, records in generate_edge_case_tables(seed, receipts=20).items()
    }
