"""Money calculations on sales records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Online orders get this percentage off the units-times-cost amount.
ONLINE_DISCOUNT_PERCENT = 2


def channel_amount(units: Column, cost: Column, channel: Column,
                   discounted_channel: str = "Online",
                   discount_percent: float = ONLINE_DISCOUNT_PERCENT) -> Column:
    """Units times unit cost, less a percentage on one channel; 0.0 for no units.

    NULL when units or cost is NULL. The channel must match exactly, so
    'online' is not discounted. The discount is computed as
    u*c - (u*c*pct)/100, which rounds differently from u*c*(1 - pct/100).
    """
    gross = units * cost
    return (
        F.when(units.isNull() | cost.isNull(), F.lit(None).cast("double"))
        .when(units <= 0, F.lit(0.0))
        .when(channel == discounted_channel, gross - (gross * discount_percent) / 100)
        .otherwise(gross)
    )
