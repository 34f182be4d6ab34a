"""Maintain daily card and cash takings, attributing each order to the day of its first print."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from tillroll.functions.money import MONEY_SUM_TYPE
from tillroll.operators.pricing import price_orders, tender_type
from tillroll.operators.results import is_printed
from tillroll.operators.selection import OrderFilter
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.schemas import RESULTS
from tillroll.sources.shop import Shop, Source, stream_shop_table
from tillroll.sources.store import Change, Replace, Store, Upsert, Version
from tillroll.sources.workspace import materialize
from tillroll.streaming.publishing import Feed

DAILY_TAKINGS = "daily_takings"
# Each order's contribution to the totals, stored so it can be retracted if an earlier print arrives.
COUNTED_ORDERS = "counted_orders"


def daily_takings_feed(results: DataFrame, source: Source, settings: Settings) -> Feed:
    """Build a feed of daily takings from parsed results, priced from the shop at `source`."""
    first_prints = (
        results.where(is_printed() & col("orders_id").isNotNull())
        .groupBy("orders_id")
        .agg(to_date(F.min("received_at")).alias("print_day"))
    )
    compute_changes = partial(
        _compute_takings_changes, source=source, settings=settings
    )
    return Feed(DAILY_TAKINGS, first_prints, compute_changes)


def stream_daily_takings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DETERMINISTIC_SETTINGS,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return takings by day and tender type, ignoring duplicates and reprints."""
    feed = daily_takings_feed(
        stream_shop_table(spark, data_dir, RESULTS), data_dir, settings
    )
    return feed.run(Store(spark, state_dir), every).read(DAILY_TAKINGS)


def _compute_takings_changes(
    state: Version, rows: DataFrame, source: Source, settings: Settings
) -> dict[str, Change]:
    first_prints = materialize(rows, state.spark)
    batch = OrderFilter.of(first_prints)
    shop = batch.narrow(Shop.open(state.spark, source))
    tender_type_column = tender_type(col("payment_method"), settings).alias(
        "tender_type"
    )
    orders = shop.orders.select("orders_id", tender_type_column).join(
        first_prints, "orders_id"
    )
    contributions = materialize(
        price_orders(orders, shop, settings).select(*orders.columns, "tender")
    )

    deltas = _to_signed_deltas(contributions, sign=1)
    if COUNTED_ORDERS in state:
        previous_contributions = batch.restrict_to_batch(state.read(COUNTED_ORDERS))
        superseded = previous_contributions.join(
            contributions, "orders_id", "left_semi"
        )
        deltas = deltas.unionByName(_to_signed_deltas(superseded, sign=-1))
    takings = (
        state.extended(DAILY_TAKINGS, deltas)
        .groupBy("print_day", "tender_type")
        .agg(
            F.sum("n_receipts").alias("n_receipts"),
            F.sum("amount").cast(MONEY_SUM_TYPE).alias("amount"),
        )
        .where(col("n_receipts") > 0)
    )
    return {COUNTED_ORDERS: Upsert(contributions), DAILY_TAKINGS: Replace(takings)}


def _to_signed_deltas(orders: DataFrame, sign: int) -> DataFrame:
    amount = (col("tender") * sign).alias("amount")
    return orders.select(
        "print_day", "tender_type", lit(sign).alias("n_receipts"), amount
    )
