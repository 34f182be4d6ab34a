"""Apply raw printer posts as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.history import with_entry_count
from tillroll.plans.results import RESULT_TARGETS, post_changes
from tillroll.plans.state import open_state
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.schemas import PAYLOADS
from tillroll.sources.shop import stream_shop_table
from tillroll.streaming.publishing import Feed


def results_feed(posts: DataFrame, settings: Settings) -> Feed:
    """Build a feed that applies raw posts. Precedence follows `payload_id`, not arrival order."""
    return Feed("results", posts, partial(post_changes, settings=settings))


def stream_results(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DETERMINISTIC_SETTINGS,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update statuses, history and the register from raw posts; return each order's stored state."""
    store = open_state(spark, data_dir, state_dir, attach=RESULT_TARGETS)
    feed = results_feed(stream_shop_table(spark, data_dir, PAYLOADS), settings)
    shop = feed.run(store, every).shop()
    orders = shop.orders.select("orders_id", "orders_status")
    entries = shop.register.select(
        "orders_id", "receipts_nr", "receipts_date_sell", "receipts_payment_type"
    )
    return with_entry_count(orders, shop.history, "n_history").join(
        entries, "orders_id", "left"
    )
