"""Four-way segmentation by a median split of sales revenue and purchase spending."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.functions.arithmetic import at_least

# Segment labels, ordered from strongest to weakest.
SEGMENTS = (
    "High Sales / High Purchase",
    "High Sales / Lower Purchase",
    "Lower Sales / High Purchase",
    "Lower Sales / Lower Purchase",
)
SPLIT_MEASURES = {
    "sales_revenue": "sales_revenue",
    "purchase_spending": "purchase_spending",
}

Medians = Mapping[str, Decimal | None]


def sales_scale(medians: Medians) -> Column:
    return F.when(
        at_least("sales_revenue", medians["sales_revenue"]), "High Sales"
    ).otherwise("Lower Sales")


def purchase_scale(medians: Medians) -> Column:
    is_high = at_least("purchase_spending", medians["purchase_spending"])
    return F.when(is_high, "High Purchase").otherwise("Lower Purchase")


def segment(medians: Medians) -> Column:
    return F.concat_ws(" / ", sales_scale(medians), purchase_scale(medians))
