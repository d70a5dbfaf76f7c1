"""Pure-Python, character-by-character reference implementation for testing the CSV parser."""

from datetime import date
from decimal import Decimal

from tillroll.sources.csv_records import REQUIRED_COLUMNS
from tillroll.sources.schemas import SOURCE_TABLE_SCHEMAS


def split_record(record: str) -> list[str] | None:
    """Split a record into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in record:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def _parse_digits(text: str, *allowed_lengths: int) -> int:
    if not (text.isascii() and text.isdigit()) or (
        allowed_lengths and len(text) not in allowed_lengths
    ):
        raise ValueError(text)
    return int(text)


def _value(text: str, data_type: str):
    if not text or data_type == "string":
        return text or None
    if data_type == "boolean":
        return bool(["false", "true"].index(text.lower()))
    if data_type == "date" and "/" in text:
        month, day, year = text.split("/")
        return date(
            _parse_digits(year, 4), _parse_digits(month, 1, 2), _parse_digits(day, 1, 2)
        )
    if data_type == "date":
        year, month, day = text.split("-")
        return date(
            _parse_digits(year, 4), _parse_digits(month, 2), _parse_digits(day, 2)
        )
    integer_part, point, fractional_part = text.removeprefix("-").partition(".")
    magnitude = _parse_digits(integer_part)
    if data_type == "int":
        if not -(2**31) <= int(text) < 2**31:
            raise ValueError(text)
        return int(text)
    if magnitude >= 10**16 or (point and _parse_digits(fractional_part, 1, 2) < 0):
        raise ValueError(text)
    return Decimal(text)


def expected_outcome(table: str, record: str) -> tuple[str, tuple | None]:
    """Return a record's expected outcome and, if it loads, its typed values."""
    fields = split_record(record)
    schema = SOURCE_TABLE_SCHEMAS.get(table)
    if schema is None or fields is None or len(fields) != len(schema):
        return "BAD_SHAPE", None
    try:
        values = {
            column.name: _value(text, column.dataType.simpleString())
            for column, text in zip(schema, fields, strict=True)
        }
    except ValueError:
        return "BAD_VALUE", None
    if any(values[name] is None for name in REQUIRED_COLUMNS[table]):
        return "MISSING_KEY", None
    return "LOADED", tuple(values.values())
