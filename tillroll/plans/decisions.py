"""Settings persisted in a warehouse's metadata that apply to all subsequent jobs."""

from collections.abc import Sequence

from tillroll.operators.sales.official import HEADER_TOTAL, validate_gmv_definition
from tillroll.operators.star.exclusions import EXCLUSION_RULES, validate_rules
from tillroll.sources.warehouse import Release


def claim_table_ownership(release: Release, job: str) -> None:
    """Make ``job`` the owner of the fact and dimension tables so no other job overwrites them."""
    owner = release.notes.setdefault("star_owner", job)
    if owner != job:
        raise ValueError(
            f"the star in {release.path} belongs to {owner}; give {job} its own"
        )


def record_rule_withdrawal(release: Release, rule: str) -> None:
    """Permanently disable an exclusion rule."""
    validate_rules([rule])
    release.notes["withdrawn_rules"] = sorted(
        {*release.notes.get("withdrawn_rules", []), rule}
    )


def get_active_rules(
    release: Release, rules: Sequence[str] = EXCLUSION_RULES
) -> list[str]:
    """Return the rules that have not been withdrawn."""
    return [
        rule for rule in rules if rule not in release.notes.get("withdrawn_rules", [])
    ]


def set_official_gmv(release: Release, definition: str) -> None:
    """Set the GMV definition, which determines the receipt amount used by store KPIs."""
    validate_gmv_definition(definition)
    release.notes["official_gmv"] = definition


def official_gmv(release: Release) -> str:
    """Return the configured GMV definition, defaulting to the header total."""
    return release.notes.get("official_gmv", HEADER_TOTAL)
