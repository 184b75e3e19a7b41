"""Rules that derive signals, an opportunity and a recommendation from each product's sales and inventory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import at_least
from tillwright.functions.columns import label_by_sign, first_match
from tillwright.functions.segments import SPLIT_MEASURES, Medians, segment
from tillwright.operators.quantiles import exact_medians
from tillwright.plans.intelligence import playbook
from tillwright.plans.intelligence.products import MULTIPLE_RISK_THRESHOLD


def with_opportunities(products: DataFrame) -> DataFrame:
    """Add five activity signals and the opportunity columns to stored or checkpointed ``inventory_intelligence`` rows."""
    inventory_value = F.when(
        F.col("end_inventory_present"), F.col("end_inventory_value")
    )
    measures = {
        **SPLIT_MEASURES,
        "sales_quantity": "sales_quantity",
        "end_inventory_value": inventory_value,
    }
    medians = exact_medians(products, measures)
    signals_df = products.withColumns(
        {
            **_activity_signal_columns(medians, inventory_value),
            "opportunity_signal": _opportunity_signal(medians, inventory_value),
        }
    )
    return signals_df.withColumn(
        "opportunity_priority", _lookup_rule_value(lambda rule: rule.review)
    )


def with_recommendations(opportunities: DataFrame) -> DataFrame:
    """Add the recommendation columns from the rule that matches each row's opportunity signal."""
    is_declining = (
        F.col("opportunity_signal") == playbook.ACTIVE_PRODUCT_RULE.signal
    ) & (F.col("inventory_quantity_change") < 0)
    advice = F.when(is_declining, playbook.ACTIVE_DECLINING_ADVICE).otherwise(
        _lookup_rule_value(lambda rule: rule.advice)
    )
    return opportunities.withColumns(
        {
            "recommendation_category": _lookup_rule_value(lambda rule: rule.category),
            "recommendation_priority": _lookup_rule_value(lambda rule: rule.priority),
            "recommendation": advice,
            "recommended_action": _lookup_rule_value(lambda rule: rule.action),
            "recommendation_priority_score": _lookup_rule_value(
                lambda rule: playbook.PRIORITY_SCORES[rule.priority]
            ),
        }
    )


def _activity_signal_columns(
    medians: Medians, inventory_value: Column
) -> dict[str, Column]:
    sales_qty = F.col("sales_quantity")
    purchase_qty = F.col("purchase_quantity")
    velocity_rules = [
        (sales_qty == 0, "No Sales"),
        (at_least(sales_qty, medians["sales_quantity"]), "Higher Sales Quantity"),
    ]
    exposure_rules = [
        (inventory_value.isNull(), "No Ending Inventory Evidence"),
        (inventory_value == 0, "Zero Ending Inventory"),
        (
            at_least(inventory_value, medians["end_inventory_value"]),
            "Higher Inventory Exposure",
        ),
    ]
    no_purchase_label = F.when(sales_qty > 0, "Sales Without Purchase Data").otherwise(
        "No Purchase Activity"
    )
    balance_label = label_by_sign(
        purchase_qty - sales_qty,
        "Purchases Exceed Sales",
        "Sales Exceed Purchases",
        "Balanced Quantity",
    )
    return {
        "business_scale_segment": segment(medians),
        "sales_velocity_signal": first_match(velocity_rules, "Lower Sales Quantity"),
        "inventory_exposure_signal": first_match(
            exposure_rules, "Lower Inventory Exposure"
        ),
        "quantity_balance_signal": F.when(
            purchase_qty == 0, no_purchase_label
        ).otherwise(balance_label),
        "inventory_movement_signal": label_by_sign(
            "inventory_quantity_change",
            positive="Inventory Increased",
            negative="Inventory Decreased",
            zero="Inventory Unchanged",
            missing="Incomplete Inventory History",
        ),
    }


def _opportunity_signal(medians: Medians, inventory_value: Column) -> Column:
    sales_qty = F.col("sales_quantity")
    inventory_change = F.col("inventory_quantity_change")
    risk_count = F.col("risk_signal_count")
    has_high_revenue = at_least("sales_revenue", medians["sales_revenue"])
    conditions = {
        playbook.SOLD_OUT_RULE: (sales_qty > 0) & (inventory_value == 0),
        playbook.DECLINING_STOCK_RULE: has_high_revenue
        & (sales_qty > 0)
        & (inventory_change < 0),
        playbook.OVERSTOCKED_RULE: ~has_high_revenue
        & at_least(inventory_value, medians["end_inventory_value"]),
        playbook.OVERSUPPLIED_RULE: (F.col("purchase_quantity") > sales_qty)
        & (inventory_change > 0),
        playbook.MULTIPLE_RISKS_RULE: risk_count >= MULTIPLE_RISK_THRESHOLD,
        playbook.RISK_SIGNAL_RULE: risk_count > 0,
        playbook.ACTIVE_PRODUCT_RULE: F.col("sales_revenue") > 0,
    }
    return first_match(
        [(condition, rule.signal) for rule, condition in conditions.items()],
        playbook.LOW_ACTIVITY_RULE.signal,
    )


def _lookup_rule_value(
    get_value: Callable[[playbook.RecommendationRule], str | int],
) -> Column:
    signal = F.col("opportunity_signal")
    return first_match(
        (signal == rule.signal, get_value(rule))
        for rule in playbook.RECOMMENDATION_RULES
    )
