"""Money arithmetic. Amounts stay decimal, so sums do not depend on how rows are partitioned."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough to hold the sum of any amount, cost or count without rounding.
EXACT_SUM_TYPE = "decimal(38,6)"


def floor_at_zero(amount: Column) -> Column:
    """Clamp negative amounts to zero. Unlike ``greatest``, this preserves nulls."""
    return F.when(amount < 0, 0).otherwise(amount)


def revenue(price: Column, quantity: Column, discount: Column) -> Column:
    """Compute net revenue, floored at zero. The discount is an amount per sale, not a rate."""
    return floor_at_zero(price * quantity - discount)


def cost_ratio(category: Column, ratios: Mapping[str, float], default: float) -> Column:
    """Look up a category's assumed cost ratio by exact match, to four decimal places."""
    cases = [
        F.when(category == name, _ratio_literal(ratio))
        for name, ratio in ratios.items()
    ]
    return F.coalesce(*cases, _ratio_literal(default))


def _ratio_literal(ratio: float) -> Column:
    return F.expr(f"{ratio:.4f}BD")


def margin_pct(profit: Column, sale_revenue: Column) -> Column:
    """Return profit as a percentage of revenue, or 0 if revenue is null or not positive."""
    return F.when(sale_revenue > 0, percentage(profit, sale_revenue)).otherwise(0.0)


def discount_rate(discount: Column, gross: Column) -> Column:
    """Return the discount as a fraction of ``gross``, or 0 if ``gross`` is null or not positive."""
    return F.when(gross > 0, safe_divide(discount, gross)).otherwise(0.0)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null on division by zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return F.try_divide(numerator.cast("double") * 100, denominator.cast("double"))


def safe_divide_rounded(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` rounded half-even to 2 places, or null if the count is zero.

    Reducing the amount's precision gives the quotient a scale of 16, enough to detect exact ties.
    """
    return F.bround(F.try_divide(amount.cast("decimal(26,4)"), count), 2)
