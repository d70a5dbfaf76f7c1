"""Audit exclusions. Receipts are flagged and never deleted, so a decision can be taken back."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import percent, sum_or_zero
from tillroll.functions.logic import all_matching_labels, first_matching_label
from tillroll.operators.experiments.assignments import (
    find_conflicting_stores,
    with_promotion,
)
from tillroll.sources.scratch import materialize

# The reasons to exclude a receipt, in the order in which they take precedence by default.
EXCLUSION_RULES = ("ZERO_AMOUNT", "PRE_OPENING", "AB_CONFLICT")

# The reasons for an analysis to exclude a whole store.
STORE_RULES = ("PRE_OPENING_STORE", "AB_STORE")
ALL_RULES = EXCLUSION_RULES + STORE_RULES


def validate_rules(rules: Iterable[str], known: Sequence[str] = ALL_RULES) -> None:
    """Raise at the first name that is not one of the ``known`` rules."""
    for rule in rules:
        if rule not in known:
            raise ValueError(f"unknown rule {rule!r}; choose from {', '.join(known)}")


def _with_exclusion_flags(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "is_excluded": F.size("broken_rules") > 0,
            "exclusion_reason": F.get("broken_rules", 0),
        }
    )


def with_exclusions(
    rows: DataFrame, stores: DataFrame, rules: Sequence[str] = EXCLUSION_RULES
) -> DataFrame:
    """Add the flags of :func:`flag_exclusions` to rows that went through ``with_promotion``."""
    validate_rules(rules, EXCLUSION_RULES)
    conditions = {
        "ZERO_AMOUNT": F.col("total_amount") == 0,
        "PRE_OPENING": F.col("transaction_date") < F.col("opening_date"),
        "AB_CONFLICT": F.col("in_conflict"),
    }
    broken_rules = all_matching_labels({rule: conditions[rule] for rule in rules})
    dated = rows.join(stores.select("store_id", "opening_date"), "store_id", "left")
    return _with_exclusion_flags(
        dated.select(*rows.columns, broken_rules.alias("broken_rules"))
    )


def flag_exclusions(
    receipts: DataFrame,
    stores: DataFrame,
    promotions: DataFrame,
    rules: Sequence[str] = EXCLUSION_RULES,
) -> DataFrame:
    """Add ``broken_rules``, ``is_excluded`` and ``exclusion_reason``, the first rule broken.

    By default a receipt is excluded if its total is 0, if it predates its store's opening, or if
    its store is in both arms of the experiments and had an assignment running that day.
    """
    flagged = with_exclusions(with_promotion(receipts, promotions), stores, rules)
    return flagged.select(
        *receipts.columns, "broken_rules", "is_excluded", "exclusion_reason"
    )


def analysis_reasons(
    receipts: DataFrame,
    stores: DataFrame,
    promotions: DataFrame,
    analyses: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add ``<analysis>_reason`` for each analysis: the first of its rules that hits the receipt.

    PRE_OPENING_STORE hits all receipts of a store that has one from before it opened, and
    AB_STORE all those of a store in both arms.
    """
    validate_rules(rule for rules in analyses.values() for rule in rules)
    first_sales = receipts.groupBy("store_id").agg(
        F.min("transaction_date").alias("first_sale")
    )
    both_arms = find_conflicting_stores(promotions).withColumn("AB_STORE", F.lit(True))
    store_hits = (
        first_sales.join(stores, "store_id", "left")
        .withColumn("PRE_OPENING_STORE", F.col("first_sale") < F.col("opening_date"))
        .join(both_arms, "store_id", "left")
    )
    # Once stored, this table is known to be small, which spares the receipts a shuffle.
    store_hits = materialize(store_hits.select("store_id", *STORE_RULES), "store_rules")
    hits = {rule: F.array_contains("broken_rules", rule) for rule in EXCLUSION_RULES}
    hits |= {rule: F.col(rule) for rule in STORE_RULES}
    reasons = [
        first_matching_label({rule: hits[rule] for rule in rules}).alias(
            f"{analysis}_reason"
        )
        for analysis, rules in analyses.items()
    ]
    flagged = flag_exclusions(receipts, stores, promotions).join(
        store_hits, "store_id", "left"
    )
    return flagged.select(*receipts.columns, *reasons)


def remove_exclusion_rule(flagged: DataFrame, rule: str) -> DataFrame:
    """Flag the rows again as if ``rule`` did not exist. Another rule may still exclude them."""
    validate_rules([rule])
    return _with_exclusion_flags(
        flagged.withColumn("broken_rules", F.array_remove("broken_rules", rule))
    )


def exclusion_impact(flagged: DataFrame) -> DataFrame:
    """What each reason keeps out of a store's reports, and which share of its receipts that is."""
    store_receipts = F.sum("receipts").over(Window.partitionBy("store_id"))
    return (
        flagged.groupBy("store_id", "exclusion_reason")
        .agg(
            F.count("*").alias("receipts"),
            sum_or_zero("total_amount").alias("amount"),
            F.min("transaction_date").alias("first_day"),
            F.max("transaction_date").alias("last_day"),
        )
        .withColumn("share_pct", percent("receipts", store_receipts))
        .where(F.col("exclusion_reason").isNotNull())
    )
