"""Whether receipt totals, their lines and the reports built on them agree."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.functions.exact import (
    amount,
    line_amount,
    percent,
    ratio,
    total,
    sum_or_zero,
)
from tillroll.functions.logic import any_true, first_matching_label, is_true
from tillroll.operators import union_all
from tillroll.operators.star.exclusions import flag_exclusions
from tillroll.operators.star.fact import receipt_items
from tillroll.policy import RETURNED
from tillroll.sources.partitioning import hint_sort_merge
from tillroll.sources.scratch import materialize


def _aggregate_line_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("transaction_id").agg(
        F.count("*").alias("line_count"),
        total(line_amount()).alias("line_total"),
        any_true("was_on_promo").alias("has_promo"),
    )


def _header_line_difference() -> Column:
    return amount(F.col("total_amount") - F.col("line_total"))


def header_line_totals(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """One row with the grand total and number of receipts in each of the two tables."""

    def summary(side: str, table: DataFrame, value: Column) -> DataFrame:
        return table.agg(
            F.lit(side).alias("side"),
            sum_or_zero(value).alias("total"),
            F.count_distinct("transaction_id").alias("receipts"),
        )

    def of(side: str, measure: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(measure)))

    sides = [
        summary("header", receipts, F.col("total_amount")),
        summary("line", lines, line_amount()),
    ]
    return union_all(sides).agg(
        of("header", "total").alias("header_total"),
        of("line", "total").alias("line_total"),
        amount(of("header", "total") - of("line", "total")).alias("difference"),
        of("header", "receipts").alias("header_receipts"),
        of("line", "receipts").alias("line_receipts"),
    )


def header_line_mismatches(
    receipts: DataFrame, lines: DataFrame, tolerance: Decimal = Decimal(0)
) -> DataFrame:
    """Receipts that exist on one side only, cannot be compared, or differ beyond ``tolerance``."""
    headers = receipts.select(
        "transaction_id", "total_amount", F.lit(True).alias("has_header")
    )
    issue = first_matching_label(
        {
            "NO_HEADER": F.isnull("has_header"),
            "NO_LINES": F.isnull("line_count"),
            "NULL_AMOUNT": _header_line_difference().isNull(),
            "AMOUNT_DIFFERS": F.abs(_header_line_difference()) > tolerance,
        }
    )
    return (
        hint_sort_merge(headers)
        .join(_aggregate_line_totals(lines), "transaction_id", "full")
        .select(
            "transaction_id",
            "total_amount",
            F.coalesce("line_count", F.lit(0)).alias("line_count"),
            "line_total",
            _header_line_difference().alias("difference"),
            issue.alias("issue"),
        )
        .where(F.col("issue").isNotNull())
    )


def with_header_line_difference(
    receipts: DataFrame, lines: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Add each receipt's ``line_total``, and the ``difference`` of its own total from that.

    With a number of ``tasks`` the join gets a stage of its own, so that no task holds the sums and
    both sorted sides at once.
    """
    sums = _aggregate_line_totals(lines)
    if tasks is not None:
        receipts, sums = (
            side.repartition(tasks, "transaction_id") for side in (receipts, sums)
        )
    totals = hint_sort_merge(receipts).join(sums, "transaction_id", "left")
    return totals.withColumn("difference", _header_line_difference())


def mismatch_promo_breakdown(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """How totals compare with their lines, in baskets with and without an item on offer.

    If discounts explain the differences, lower totals gather in the baskets with an offer.
    """
    difference = F.col("difference")
    direction = first_matching_label(
        {
            "HEADER_LOWER": difference < 0,
            "EQUAL": difference == 0,
            "HEADER_HIGHER": difference > 0,
        }
    )
    alike = F.sum("receipts").over(Window.partitionBy("has_promo"))
    return (
        with_header_line_difference(receipts, lines)
        .where(difference.isNotNull())
        .groupBy("has_promo", direction.alias("direction"))
        .agg(F.count("*").alias("receipts"), total(difference).alias("difference"))
        .withColumn("share_pct", percent("receipts", alike))
    )


def promo_price_check(sold: DataFrame, products: DataFrame) -> DataFrame:
    """Per category, how far the prices on lines on offer lie below the regular ones.

    If line prices leave out the discount that the total includes, ``discount_pct`` is near 0. An
    item's regular price is its mean off offer in the same month; months without one are left out.
    """

    def summed(measure: str, on_offer: bool) -> Column:
        return F.sum(F.when(F.col("was_on_promo") == on_offer, F.col(measure)))

    regular_price = ratio(summed("gmv", False), summed("units", False))
    return (
        sold.where((F.col("units") > 0) & (F.col("gmv") > 0))
        .groupBy("item_id", month_start("transaction_date"))
        .agg(
            summed("units", True).alias("offer_units"),
            summed("gmv", True).alias("offer_gmv"),
            (summed("units", True) * regular_price).alias("regular_gmv"),
        )
        .where(F.col("regular_gmv").isNotNull())
        .join(products, "item_id")
        .groupBy("category")
        .agg(
            F.sum("offer_units").alias("offer_units"),
            total("offer_gmv").alias("offer_gmv"),
            F.sum("regular_gmv").alias("regular_gmv"),
        )
        .withColumn(
            "discount_pct", 100 * (1 - F.col("offer_gmv") / F.col("regular_gmv"))
        )
    )


def invalid_amounts(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines with a zero or negative price or receipt total, and whether they were on offer.

    The bad headers and the bad lines are picked out first and stored. While they are few enough to
    broadcast, neither large table is shuffled. A receipt without lines appears once. Those are
    added afterwards, because the lines of a huge receipt can be spread over several tasks in an
    inner join, but not in an outer one.
    """

    def issue(name: str) -> Column:
        return first_matching_label(
            {"ZERO": F.col(name) == 0, "NEGATIVE": F.col(name) < 0}
        )

    headers = receipts.select("transaction_id", "total_amount")
    prices = lines.select("transaction_id", "item_id", "unit_price", "was_on_promo")
    bad_total = F.col("total_amount") <= 0
    bad_price = F.col("unit_price") <= 0
    bad_headers = materialize(headers.where(bad_total), "bad_headers")
    bad_lines = materialize(prices.where(bad_price), "bad_lines")
    their_lines = materialize(bad_headers.join(prices, "transaction_id"), "their_lines")
    found = their_lines.union(
        headers.where(~is_true(bad_total)).join(bad_lines, "transaction_id")
    )
    with_lines = their_lines.select("transaction_id").distinct()
    lineless = bad_headers.join(with_lines, "transaction_id", "left_anti")
    return found.unionByName(lineless, allowMissingColumns=True).withColumns(
        {"total_issue": issue("total_amount"), "price_issue": issue("unit_price")}
    )


def reconcile_gmv(
    receipts: DataFrame, lines: DataFrame, stores: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Each store's daily GMV under the definitions that reports use, with the steps between them.

    ``gmv_net`` is the header total less returns and audit exclusions. ``gmv_fanned_out`` is the
    wrong answer that comes from summing ``total_amount`` over the item-level fact.
    """
    contents = (
        receipt_items(lines)
        .groupBy("transaction_id")
        .agg(F.count("*").alias("items"), F.sum("line_amount").alias("line_total"))
    )
    charged = F.col("total_amount")
    returned = F.col("status").eqNullSafe(RETURNED)
    header = sum_or_zero(charged)
    by_lines = sum_or_zero("line_total")
    returns = sum_or_zero(F.when(returned, charged))
    excluded = sum_or_zero(F.when(~returned & F.col("is_excluded"), charged))
    return (
        hint_sort_merge(flag_exclusions(receipts, stores, promotions))
        .join(contents, "transaction_id", "left")
        .groupBy("store_id", "transaction_date")
        .agg(
            header.alias("gmv_header"),
            by_lines.alias("gmv_lines"),
            amount(header - by_lines).alias("header_minus_lines"),
            returns.alias("returned_amount"),
            excluded.alias("excluded_amount"),
            amount(header - returns - excluded).alias("gmv_net"),
            sum_or_zero(charged * F.col("items")).alias("gmv_fanned_out"),
        )
    )
