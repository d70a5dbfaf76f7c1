"""Boolean flag and label expressions for nullable columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, to_column


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_true(flag: ColumnOrName) -> Column:
    """Return whether the flag is true for any row in the group. Never null."""
    return is_true(F.bool_or(flag))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Return whether the group has more than one distinct non-null value.

    Unlike a variance check, this is not affected by floating-point error.
    """
    return is_true(F.min(value) < F.max(value))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether a string is null or empty. Whitespace does not count as blank."""
    return to_column(text).isNull() | (to_column(text) == "")


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(None).cast("string"))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in the order given."""
    empty_array = F.array().cast("array<string>")
    labels = [
        F.when(condition, F.array(F.lit(label))).otherwise(empty_array)
        for label, condition in conditions.items()
    ]
    return F.concat(empty_array, *labels)


def switch_on_value(
    selector: ColumnOrName, cases: Mapping[str | int, Column]
) -> Column:
    """Return the condition keyed by the selector's value, or null if no key matches."""
    branches = [
        F.when(to_column(selector) == value, case) for value, case in cases.items()
    ]
    return F.coalesce(*branches, F.lit(None).cast("boolean"))
