"""Value tier thresholds, stored per warehouse so that all of its models use the same values."""

from dataclasses import asdict, replace

from tillworks.sources.warehouse import Warehouse
from tillworks.staging.model import TierThresholds

_JOURNAL_NAME = "tiers"


def load_tiers(warehouse: Warehouse | None) -> TierThresholds:
    """Load the latest thresholds, falling back to the defaults if none are stored or ``warehouse`` is None."""
    return TierThresholds(
        **(warehouse and warehouse.journal(_JOURNAL_NAME).latest() or {})
    )


def update_tiers(
    warehouse: Warehouse, high: float | None = None, medium: float | None = None
) -> TierThresholds:
    """Update the stored thresholds and return the result. Omitted thresholds keep their current values."""
    current = load_tiers(warehouse)
    overrides = {"high": high, "medium": medium}
    updated = replace(
        current,
        **{name: value for name, value in overrides.items() if value is not None}
    )
    if updated != current:
        warehouse.journal(_JOURNAL_NAME).append(asdict(updated))
    return updated
