"""Generate and reconcile fiscal receipts for shop orders with Apache Spark."""

from tillroll.settings import Settings
from tillroll.sources.shop import Shop
from tillroll.sources.store import Store

__all__ = ["Settings", "Shop", "Store"]
