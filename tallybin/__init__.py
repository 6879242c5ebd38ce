"""Inventory analytics on Spark: audit ERP records, forecast usage and decide what to reorder."""

from tallybin.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
