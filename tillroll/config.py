"""Business rules that can be configured per deployment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

# Maps upper-case aliases of the main categories to their canonical labels.
CATEGORY_ALIASES = {
    "ELEC": "Electronics",
    "ELECTRONICS": "Electronics",
    "FURN": "Furniture",
    "FURNITURE": "Furniture",
    "CLOTH": "Clothing",
    "CLOTHING": "Clothing",
    "HOME": "Home Appliances",
    "HOME APPLIANCES": "Home Appliances",
}

# Assumed cost of goods as a fraction of the gross amount, by catalogue category.
COST_RATIOS = {
    "Electronics": 0.80,
    "Furniture": 0.60,
    "Clothing": 0.50,
    "Home Appliances": 0.70,
}
DEFAULT_COST_RATIO = 0.60

# Point-of-sale date formats. With a trailing year, slashes are day first and dashes month first.
DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd/MM/yyyy", "MM-dd-yyyy")

# Warn when a feed's percentage of null values exceeds this threshold.
NULL_WARNING_PCT = 25


@dataclass(frozen=True)
class CurationRules:
    """Configuration for transforming raw rows into curated rows.

    ``fill_all_prices`` imputes the overall median for any price that cannot be filled from the
    catalogue or the row's category. When disabled, only rows with no category use this fallback.

    ``id_type`` sets the type of transaction, customer and product ids read from text, workbooks and
    streams: ``bigint``, or ``string`` for codes such as ``TXN-17``, which are compared exactly.
    """

    category_aliases: Mapping[str, str] = field(default_factory=CATEGORY_ALIASES.copy)
    cost_ratios: Mapping[str, float] = field(default_factory=COST_RATIOS.copy)
    default_cost_ratio: float = DEFAULT_COST_RATIO
    date_formats: Sequence[str] = DATE_FORMATS
    fill_all_prices: bool = False
    null_warning_pct: float = NULL_WARNING_PCT
    id_type: Literal["bigint", "string"] = "bigint"


DEFAULT_RULES = CurationRules()
