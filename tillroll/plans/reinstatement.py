"""Withdraw an audit exclusion rule and reinstate the affected rows in stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.star.exclusions import flag_exclusions, remove_exclusion_rule
from tillroll.plans.decisions import record_rule_withdrawal, get_active_rules
from tillroll.plans.merge import collect_partitions
from tillroll.plans.star_schema import FACT_TABLE
from tillroll.sources.tables import Sources
from tillroll.sources.warehouse import Release, Warehouse

FLAGGED_RECEIPTS_TABLE = "flagged_receipts"


def publish_flagged_receipts(data: Sources, warehouse: Warehouse) -> None:
    """Publish all receipts partitioned by date, with exclusion flags and without customer ids."""
    with warehouse.publish() as release:
        receipts = data.receipts.drop("customer_id")
        rules = get_active_rules(release)
        flagged = flag_exclusions(receipts, data.stores, data.promotions, rules)
        release.replace(FLAGGED_RECEIPTS_TABLE, flagged, "transaction_date")


def withdraw_exclusion(warehouse: Warehouse, rule: str) -> dict[str, DataFrame]:
    """Deactivate a rule and return the rows it had excluded from each flagged table.

    The receipts and fact tables are updated immediately. Only their flags change, and only in date
    partitions with violations of the rule. Rows are returned with their new flags, as a later rule
    may still exclude them. Future merges, rebuilds and analyses in this warehouse skip the rule.
    """
    with warehouse.publish() as release:
        record_rule_withdrawal(release, rule)
        tables = filter(release.has, (FACT_TABLE, FLAGGED_RECEIPTS_TABLE))
        reinstated = {
            table: _recompute_exclusion_flags(release, table, rule) for table in tables
        }
    return reinstated


def _recompute_exclusion_flags(release: Release, table: str, rule: str) -> DataFrame:
    violations = release.read(table).where(F.array_contains("broken_rules", rule))
    dates = collect_partitions(violations, "transaction_date")
    stored = release.read(table, dates)
    if dates:
        release.replace_dates(
            table, remove_exclusion_rule(stored, rule), "transaction_date"
        )
    return remove_exclusion_rule(stored.where(F.col("exclusion_reason") == rule), rule)
