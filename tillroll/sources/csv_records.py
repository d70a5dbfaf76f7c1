"""Strict parsing of CSV records against the declared schemas.

Spark's CSV parser is permissive: it closes open quotes, pads short records and reads "12,50" as
1250. It is therefore used only to split a record into string fields, after a regex has validated
the record's structure. Each field must then match the expected format for its type.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    StructField,
    StructType,
)

from tillroll.sources.schemas import MONEY, SOURCE_TABLE_SCHEMAS, TEXT, SchemaError

LOADED = "LOADED"
BAD_SHAPE = "BAD_SHAPE"
BAD_VALUE = "BAD_VALUE"
MISSING_KEY = "MISSING_KEY"

# Key columns that must be non-null for a record to be loaded.
REQUIRED_COLUMNS = {
    "pos_transactions": ("transaction_id", "transaction_date", "store_id"),
    "transaction_items": ("transaction_id", "item_id"),
    "stores": ("store_id",),
    "products": ("item_id",),
    "vendor_master": ("vendor_id",),
    "store_promotions": ("store_id",),
}

# A field is either double-quoted, with embedded quotes doubled, or contains no commas or quotes.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^,"]*+)'

# Accepted format for each data type. Dates are year-month-day or month/day/year.
_PATTERN_BY_TYPE = {
    IntegerType(): r"-?[0-9]+",
    MONEY: r"-?[0-9]+(?:\.[0-9]{1,2})?",
    BooleanType(): r"(?i:true|false)",
    DateType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}",
}


def _parse_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to its type; return null if empty, malformed, out of range or an invalid date."""
    if data_type == TEXT:
        return text
    matches_format = text.rlike(rf"\A(?:{_PATTERN_BY_TYPE[data_type]})\z")
    if data_type == DateType():
        text = F.regexp_replace(text, r"\A(\d+)/(\d+)/(\d+)\z", "$3-$1-$2")
    return F.when(matches_format, text.try_cast(data_type))


def parse_records(
    lines: DataFrame, table: str, layout: Sequence[str] | None = None
) -> DataFrame:
    """Parse each ``raw_line`` into typed columns and add its validation ``outcome``.

    The outcome is the first of BAD_SHAPE (malformed quoting or a wrong field count), BAD_VALUE
    and MISSING_KEY that applies, or LOADED. Empty fields are null, and nothing is trimmed.
    ``layout`` gives the field order if it differs from the schema; undeclared fields stay strings.
    """
    declared_types = {
        field.name: field.dataType for field in SOURCE_TABLE_SCHEMAS[table]
    }
    layout = list(layout or declared_types)
    if missing := [name for name in declared_types if name not in layout]:
        raise SchemaError(f"{table}: the records lack {', '.join(missing)}")
    column_types = {
        name: TEXT for name in layout if name not in declared_types
    } | declared_types

    is_well_formed = F.col("raw_line").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(layout) - 1}}}\z"
    )
    # Prepend an empty field so the parser does not treat a leading U+FEFF as a byte order mark.
    padded = F.concat(F.lit(","), "raw_line")
    string_schema = StructType(
        [StructField(name, TEXT) for name in ["_padding", *layout]]
    )
    raw_struct = F.when(
        is_well_formed, F.from_csv(padded, string_schema.toDDL(), {"escape": '"'})
    )
    texts, values = F.col("texts"), F.col("values")
    typed_struct = F.struct(
        *(
            _parse_field(texts[name], data_type).alias(name)
            for name, data_type in column_types.items()
        )
    )
    parse_failures = [
        texts[name].isNotNull() & values[name].isNull() for name in declared_types
    ]
    null_key_checks = [values[name].isNull() for name in REQUIRED_COLUMNS[table]]
    outcome = (
        F.when(texts.isNull(), BAD_SHAPE)
        .when(F.array_contains(F.array(*parse_failures), True), BAD_VALUE)
        .when(F.array_contains(F.array(*null_key_checks), True), MISSING_KEY)
        .otherwise(LOADED)
    )
    # Exploding single-element arrays blocks predicate pushdown. Otherwise a filter on the outcome
    # would be pushed through the projection and repeat the parse for every field it references.
    return (
        lines.withColumn("texts", F.explode(F.array(raw_struct)))
        .withColumn("values", F.explode(F.array(typed_struct)))
        .select(*lines.columns, "values.*", outcome.alias("outcome"))
    )
