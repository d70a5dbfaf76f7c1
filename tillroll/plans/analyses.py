"""Publish one receipts view per analysis, each with its own exclusion rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillroll.operators.star.exclusions import analysis_reasons
from tillroll.plans.decisions import get_active_rules
from tillroll.policy import ANALYSIS_EXCLUSION_RULES
from tillroll.sources.schemas import RECEIPTS_SCHEMA
from tillroll.sources.tables import Sources
from tillroll.sources.warehouse import Release, Warehouse

ANALYSIS_RECEIPTS_TABLE = "analysis_receipts"

_PUBLISHED_COLUMNS = [name for name in RECEIPTS_SCHEMA.names if name != "customer_id"]


def build_analysis_view_sql(release: Release) -> dict[str, str]:
    """Map the view name of each published analysis to its Spark SQL query over ``{receipts}``."""
    base_query = f"SELECT {', '.join(_PUBLISHED_COLUMNS)} FROM {{receipts}}"
    return {
        f"rpt_{analysis}_receipts": f"{base_query} WHERE {analysis}_reason IS NULL"
        for analysis in release.notes.get("analyses", [])
    }


def publish_analyses(
    data: Sources,
    warehouse: Warehouse,
    analyses: Mapping[str, Sequence[str]] = ANALYSIS_EXCLUSION_RULES,
) -> DataFrame:
    """Publish and return all receipts with their exclusion reason, if any, for each analysis.

    The ``rpt_<analysis>_receipts`` view contains the receipts with no exclusion reason. Rules
    withdrawn in this warehouse are skipped.
    """
    if not all(name.isascii() and name.isidentifier() for name in analyses):
        raise ValueError("an analysis needs a name of letters, digits and underscores")
    with warehouse.publish() as release:
        active_rules = {
            name: get_active_rules(release, rules) for name, rules in analyses.items()
        }
        receipts = data.receipts.select(*_PUBLISHED_COLUMNS)
        flagged_receipts = analysis_reasons(
            receipts, data.stores, data.promotions, active_rules
        )
        release.replace(ANALYSIS_RECEIPTS_TABLE, flagged_receipts)
        release.notes["analyses"] = active_rules
    published_receipts = release.read(ANALYSIS_RECEIPTS_TABLE)
    for name, query in build_analysis_view_sql(release).items():
        warehouse.spark.sql(query, receipts=published_receipts).createOrReplaceTempView(
            name
        )
    return published_receipts
