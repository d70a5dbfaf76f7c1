"""Tests for sales density using effective-dated floor areas, with hand-calculated expectations."""

from datetime import date

from tests.support import receipt, rows, sources
from tillroll.operators.kpis.floor_area import (
    build_floor_area_history,
    density_by_dated_area,
)


def april(day: int) -> date:
    return date(2025, 4, day)


def store_size_rows(store_id: str, *areas: tuple[int, int | None]) -> list[dict]:
    return [
        {
            "size_id": size_id,
            "store_id": store_id,
            "valid_from": april(day),
            "size_sqm": size,
        }
        for size_id, (day, size) in enumerate(areas)
    ]


def test_invalid_areas_keep_previous_area_in_effect(spark):
    areas = (
        (20, 150),
        (1, 900),
        (1, 100),
        (5, None),
        (7, 0),
        (9, 1000),
        (12, 100),
        (25, 1500),
    )
    data = sources(spark, store_size_history=store_size_rows("S1", *areas))
    assert rows(build_floor_area_history(data.sizes)) == [
        ("S1", april(1), april(12), 100),
        ("S1", april(12), april(20), 100),
        ("S1", april(20), april(25), 150),
        ("S1", april(25), None, 1500),
    ]


def test_store_expansion_does_not_lower_density_of_earlier_weeks(spark):
    current_sizes = {"extended": 800, "same": 200, "unmeasured": 0}
    data = sources(
        spark,
        stores=[
            {"store_id": store_id, "size_sqm": size}
            for store_id, size in current_sizes.items()
        ],
        store_size_history=store_size_rows("extended", (7, 100), (19, 800)),
        pos_transactions=[
            receipt(store_id=store_id, transaction_date=april(day), total_amount=2400)
            for store_id in current_sizes
            for day in (7, 14)
        ],
    )
    density_df = density_by_dated_area(data.receipts, data.stores, data.sizes)
    assert rows(density_df.drop("gmv", "format_p25")) == [
        ("extended", april(7), 3.0, "MISSED", 7, 100.0, 24.0, "MET"),
        ("extended", april(14), 3.0, "MISSED", 7, 300.0, 8.0, "MISSED"),
        ("same", april(7), 12.0, "MET", 0, 200.0, 12.0, "MISSED"),
        ("same", april(14), 12.0, "MET", 0, 200.0, 12.0, "MET"),
        ("unmeasured", april(7), None, None, 0, None, None, None),
        ("unmeasured", april(14), None, None, 0, None, None, None),
    ]
