"""The six inventory risk flags for a product, and their thresholds."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import at_least, at_most


@dataclass(frozen=True)
class RiskThresholds:
    """Inclusive thresholds in units and dollars. ``compute_risk_thresholds`` derives them from a business's stock."""

    # Defaults suit a chain of about 80 stores.
    quantity_decrease: Decimal | None = Decimal(-1174)
    quantity_increase: Decimal | None = Decimal(1876)
    value_decrease: Decimal | None = Decimal("-17226.41")
    value_increase: Decimal | None = Decimal("29500.03")
    high_ending_value: Decimal | None = Decimal("76636.53")


def risk_flags(
    thresholds: RiskThresholds,
    ending_quantity: Column,
    ending_value: Column,
    quantity_change: Column,
    value_change: Column,
) -> dict[str, Column]:
    """Return the risk flags keyed by column name. A flag is false when its metric is null (unknown)."""
    flags = {
        "zero_ending_inventory": ending_quantity == 0,
        "large_quantity_decrease": at_most(
            quantity_change, thresholds.quantity_decrease
        ),
        "large_quantity_increase": at_least(
            quantity_change, thresholds.quantity_increase
        ),
        "high_ending_inventory_value": at_least(
            ending_value, thresholds.high_ending_value
        ),
        "large_value_decrease": at_most(value_change, thresholds.value_decrease),
        "large_value_increase": at_least(value_change, thresholds.value_increase),
    }
    return {name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()}
