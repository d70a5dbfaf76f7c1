"""Override the default periods, thresholds and targets from a TOML file.

The ``[reports]`` table takes the fields of ``ReportSettings`` and ``[targets]`` takes those of
``KpiTargets``. ``[analyses]`` lists the exclusion rules per analysis. A period is a date pair::

    [reports]
    excluded_stores = []
    quarter = [2025-07-01, 2025-09-30]

    [targets]
    ticket = { HIPERMERCADO = 120, EXPRESS = 30 }

    [analyses]
    sales = ["ZERO_AMOUNT", "PRE_OPENING_STORE"]
"""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, is_dataclass, replace
from pathlib import Path
from typing import Any

from tillroll.functions.calendar import Period
from tillroll.operators.kpis.targets import DEFAULT_TARGETS, KpiTargets
from tillroll.plans.sales_reports import DEFAULT_SETTINGS, ReportSettings
from tillroll.policy import ANALYSIS_EXCLUSION_RULES


@dataclass(frozen=True)
class Settings:
    """Configuration that a settings file can override."""

    reports: ReportSettings = DEFAULT_SETTINGS
    targets: KpiTargets = DEFAULT_TARGETS
    analyses: Mapping[str, Sequence[str]] = field(
        default_factory=ANALYSIS_EXCLUSION_RULES.copy
    )


def _apply_override(default: Any, value: Any) -> Any:
    """Validate a TOML value and convert it to match the default it overrides."""
    if isinstance(default, Period):
        return Period(*value)
    if is_dataclass(default):
        if unknown := set(value) - {f.name for f in fields(default)}:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown))}")
        overrides = {
            name: _apply_override(getattr(default, name), value[name]) for name in value
        }
        return replace(default, **overrides)
    if isinstance(default, tuple) and isinstance(value, list):
        return tuple(value)
    for expected_type in (Mapping, int | float):
        if isinstance(default, expected_type) and isinstance(value, expected_type):
            return value
    raise ValueError(f"{value!r} cannot take the place of {default!r}")


def load_settings(path: str | None) -> Settings:
    """Return the defaults with any overrides from ``path``. Unknown fields raise ``ValueError``."""
    overrides = tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
    return _apply_override(Settings(), overrides)
