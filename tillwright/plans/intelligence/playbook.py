"""Recommendation rules for each opportunity signal, including the labels and text shown to owners and vendors."""

from typing import NamedTuple


class RecommendationRule(NamedTuple):
    """Maps an opportunity signal to its review priority and recommendation."""

    signal: str
    review: str
    category: str
    priority: str
    advice: str
    action: str


# Rules for the eight opportunity signals, in order of precedence.
SOLD_OUT_RULE = RecommendationRule(
    signal="Potential Replenishment Signal",
    review="Review First",
    category="Replenishment",
    priority="High",
    advice="Review replenishment needs and consider restocking based on current sales activity.",
    action="Check current stock and evaluate whether replenishment should be scheduled.",
)
DECLINING_STOCK_RULE = RecommendationRule(
    signal="High Sales With Declining Inventory",
    review="Review First",
    category="Inventory Replenishment",
    priority="High",
    advice=(
        "Prioritize inventory monitoring and review replenishment timing "
        "because sales are strong while inventory is declining."
    ),
    action="Monitor stock closely and evaluate the next purchase order timing.",
)
OVERSTOCKED_RULE = RecommendationRule(
    signal="Lower Sales With Higher Inventory",
    review="Review",
    category="Inventory Optimization",
    priority="Medium",
    advice=(
        "Review inventory levels and consider reducing future purchasing "
        "or using promotions to improve inventory movement."
    ),
    action="Review stock levels, sales velocity and possible promotional or purchasing adjustments.",
)
OVERSUPPLIED_RULE = RecommendationRule(
    signal="Increasing Supply Exposure",
    review="Review",
    category="Purchasing Review",
    priority="Medium",
    advice="Review purchasing levels because supply is increasing faster than sales activity.",
    action="Compare purchasing quantities with sales movement before increasing future orders.",
)
MULTIPLE_RISKS_RULE = RecommendationRule(
    signal="Multiple Inventory Risk Signals",
    review="Review",
    category="Risk Investigation",
    priority="High",
    advice="Conduct a detailed inventory review because multiple inventory risk indicators are present.",
    action="Investigate the underlying inventory risk signals before making purchasing decisions.",
)
RISK_SIGNAL_RULE = RecommendationRule(
    signal="Inventory Risk Signal",
    review="Monitor",
    category="Risk Monitoring",
    priority="Medium",
    advice="Monitor inventory closely and investigate the specific risk signals before making purchasing decisions.",
    action="Monitor the product and investigate the identified inventory risk.",
)
ACTIVE_PRODUCT_RULE = RecommendationRule(
    signal="Active Product",
    review="Normal Monitoring",
    category="Performance Monitoring",
    priority="Normal",
    advice="Continue normal inventory and sales monitoring for this active product.",
    action="Continue monitoring sales and inventory performance.",
)
LOW_ACTIVITY_RULE = RecommendationRule(
    signal="Limited Activity",
    review="Low Activity",
    category="Low Activity Review",
    priority="Low",
    advice="Review product activity before increasing inventory or purchasing levels.",
    action="Review demand before committing additional inventory.",
)
RECOMMENDATION_RULES = (
    SOLD_OUT_RULE,
    DECLINING_STOCK_RULE,
    OVERSTOCKED_RULE,
    OVERSUPPLIED_RULE,
    MULTIPLE_RISKS_RULE,
    RISK_SIGNAL_RULE,
    ACTIVE_PRODUCT_RULE,
    LOW_ACTIVITY_RULE,
)

# Recommendation text for an active product with declining inventory.
ACTIVE_DECLINING_ADVICE = "Continue monitoring inventory because the product has active sales and declining stock."

# The sort weight of each priority.
PRIORITY_SCORES = {"High": 3, "Medium": 2, "Normal": 1, "Low": 0}
