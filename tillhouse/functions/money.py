"""Exact monetary totals that are independent of summation order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_DECIMAL_TYPE = "decimal(38,8)"


def sales_total(
    quantity: Column | str = "quantity", price: str = "unit_price"
) -> Column:
    """Sum quantity * price as an exact decimal, returning null if no line has both values.

    Each price is split into whole cents and millionths of a cent. Doubles sum integers exactly
    up to 2^53 (90 trillion currency units), so the slow decimal arithmetic runs once per group
    instead of once per line. A non-finite price makes the total null.
    """
    quantity_col = F.col(quantity) if isinstance(quantity, str) else quantity
    price_in_cents = F.col(price) * 100
    whole_cents = F.rint(price_in_cents)
    remainder = F.rint((price_in_cents - whole_cents) * 1e6)

    def sum_component(component: Column, scale_factor: str) -> Column:
        return F.sum(quantity_col * component).try_cast("decimal(28,0)") * F.lit(
            Decimal(scale_factor)
        )

    return (
        sum_component(whole_cents, "0.01") + sum_component(remainder, "0.00000001")
    ).cast(AMOUNT_DECIMAL_TYPE)


def round_to_cents(total: Column | str) -> Column:
    """Round a decimal total to cents, half away from zero. The result stays a decimal, so sums remain exact."""
    return F.round(total, 2)


def round_to_cents_or_zero(total: Column | str) -> Column:
    """Apply ``round_to_cents`` and replace null with 0, for reports that treat missing prices as zero."""
    return F.coalesce(round_to_cents(total), F.lit(0))
