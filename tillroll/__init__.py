"""Turn raw retail transaction feeds into a curated sales table, KPIs and reports on Spark."""

from tillroll.config import CurationRules

__all__ = ["CurationRules"]
