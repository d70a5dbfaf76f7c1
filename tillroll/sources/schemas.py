"""Declared schemas for the six source tables, the POS feed and the auxiliary tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
MONEY = DecimalType(18, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RECEIPTS_SCHEMA = _build_schema(
    transaction_id=TEXT,
    transaction_date=DateType(),
    store_id=TEXT,
    customer_id=TEXT,
    loyalty_card=BooleanType(),
    total_amount=MONEY,
    payment_method=TEXT,
    status=TEXT,
)
TRANSACTION_ITEMS_SCHEMA = _build_schema(
    transaction_id=TEXT,
    item_id=TEXT,
    quantity=IntegerType(),
    unit_price=MONEY,
    was_on_promo=BooleanType(),
)
STORES_SCHEMA = _build_schema(
    store_id=TEXT,
    store_name=TEXT,
    country=TEXT,
    city=TEXT,
    format=TEXT,
    size_sqm=IntegerType(),
    opening_date=DateType(),
    region=TEXT,
)
PRODUCTS_SCHEMA = _build_schema(
    item_id=TEXT,
    item_name=TEXT,
    brand=TEXT,
    category=TEXT,
    department=TEXT,
    cost=MONEY,
    vendor_id=TEXT,
)
VENDORS_SCHEMA = _build_schema(
    vendor_id=TEXT,
    vendor_name=TEXT,
    country=TEXT,
    tier=TEXT,
    is_shared_catalog=BooleanType(),
)
PROMOTIONS_SCHEMA = _build_schema(
    store_id=TEXT,
    promo_name=TEXT,
    variant=TEXT,
    promo_type=TEXT,
    start_date=DateType(),
    end_date=DateType(),
)

# One row per product per delivery of a receipt, with the header columns denormalized onto each row.
POS_FEED_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        *RECEIPTS_SCHEMA.fields,
        *TRANSACTION_ITEMS_SCHEMA.fields[1:],
        StructField("event_ts", TimestampType()),
        StructField("load_timestamp", TimestampType()),
    ]
)

# Raw CSV extracts delivered as a table, with one row per line of text.
CSV_LINES_SCHEMA = _build_schema(
    line_id=LongType(),
    file_name=TEXT,
    source_table=TEXT,
    line_no=IntegerType(),
    raw_line=TEXT,
)

# One row per receipt in the re-uploaded POS journals, with its line items as a nested array.
RESENT_RECEIPTS_SCHEMA = StructType(
    [
        StructField("resend_id", LongType()),
        *RECEIPTS_SCHEMA.fields,
        StructField(
            "lines", ArrayType(StructType(TRANSACTION_ITEMS_SCHEMA.fields[1:]))
        ),
    ]
)

# One row per recorded floor area of a store; size_id follows insertion order.
STORE_SIZE_HISTORY_SCHEMA = _build_schema(
    size_id=LongType(), store_id=TEXT, valid_from=DateType(), size_sqm=IntegerType()
)

SOURCE_TABLE_SCHEMAS = {
    "pos_transactions": RECEIPTS_SCHEMA,
    "transaction_items": TRANSACTION_ITEMS_SCHEMA,
    "stores": STORES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "vendor_master": VENDORS_SCHEMA,
    "store_promotions": PROMOTIONS_SCHEMA,
}
ALL_TABLE_SCHEMAS = {
    **SOURCE_TABLE_SCHEMAS,
    "pos_feed": POS_FEED_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "resent_receipts": RESENT_RECEIPTS_SCHEMA,
    "store_size_history": STORE_SIZE_HISTORY_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def validate_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in ALL_TABLE_SCHEMAS[table_name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
