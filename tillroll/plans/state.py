"""Load the shop's tables into a store and manage their layout and compaction."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    spark_partition_id,
    when,
)

from tillroll.functions.money import AMOUNT_SUM_TYPE, null_to_zero
from tillroll.operators.groups import estimate_hot_key_sizes
from tillroll.operators.selection import OrderFilter
from tillroll.plans.ledger import FEED_POSITIONS, FeedOffsetBounds, reconcile_snapshot
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.schemas import (
    CONTENT_TABLES,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    TOTALS,
)
from tillroll.sources.shop import Shop, Source, table_path
from tillroll.sources.store import (
    Append,
    Change,
    Overwrite,
    Replace,
    ReplaceBucketed,
    Store,
    Version,
)

LOAD = "load"
# Orders whose lines and totals have been loaded into the store, including orders that had none.
COVERED_ORDERS = "covered_orders"
# Spark config key for the bucket count of the lines and totals tables. Defaults to the number of
# shuffle partitions. Set it to 0 to range-partition them by order ID like the other tables.
BUCKETS_SETTING = "spark.tillroll.orderBuckets"

_CONTROL_AMOUNTS = {PRODUCTS: "final_price", TOTALS: "value"}


def load(
    store: Store,
    shop: Shop,
    tables: Sequence[str] = SHOP_TABLES,
    *,
    feed_position: int | None = None,
    settings: Settings = DETERMINISTIC_SETTINGS,
) -> Version:
    """Copy the orders and other tables into the store as one version, using `apply_storage_layout`.

    `feed_position` is the ID of the last change included in the snapshot. The merge and the stream
    resume right after it. Reloading a store that is already in use does not resend any orders.
    """
    batch = store.begin(LOAD)
    changes = _snapshot_changes(batch.base, shop.orders, settings)
    snapshot = shop.with_tables(shop_orders=changes[ORDERS].rows)
    changes |= {
        name: apply_storage_layout(name, snapshot.table(name))
        for name in {ORDERS, *tables}
    }
    offsets = FeedOffsetBounds.of_export(shop, feed_position)
    if FEED_POSITIONS in batch.base:
        offsets = offsets.spanning(FeedOffsetBounds.of_store(batch.base))
    return batch.write(changes).publish(offsets.as_progress())


def open_state(
    spark: SparkSession,
    source: Source,
    state_dir: str | None,
    *,
    copy: Sequence[str] = (),
    attach: Sequence[str] = (),
    settings: Settings = DETERMINISTIC_SETTINGS,
) -> Store:
    """Open a store and initialize any missing `copy` or `attach` tables from the source.

    Attached tables reference the export's files, which the store never modifies, so they add no
    startup cost regardless of size. A source that is not a directory can only be copied.
    """
    store = Store(spark, state_dir)
    shop = Shop.open(spark, source)
    batch = store.begin(LOAD)
    missing = [name for name in (*copy, *attach) if name not in batch.base]
    if not missing:
        return store
    changes: dict[str, Change] = {name: Replace(shop.table(name)) for name in missing}
    to_attach = set() if isinstance(source, Shop) else changes.keys() & attach
    if FEED_POSITIONS in batch.base or COVERED_ORDERS in batch.base:
        to_attach.discard(ORDERS)
    for name in to_attach:
        batch.attach(name, table_path(source, name), changes.pop(name).rows.schema)
    if ORDERS in to_attach:
        batch.attach(
            COVERED_ORDERS,
            table_path(source, ORDERS),
            shop.orders[["orders_id"]].schema,
        )
    elif ORDERS in missing:
        changes |= _snapshot_changes(batch.base, shop.orders, settings)
    # A temporary store (no `state_dir`) never consumes a change feed later, so it needs no offsets.
    progress = (
        FeedOffsetBounds.of_export(shop).as_progress()
        if state_dir and ORDERS in missing
        else {}
    )
    batch.write(changes).publish(progress)
    return store


def compact(store: Store) -> Version:
    """Rewrite tables that have increments or are still attached to an export, preserving all rows.

    The tables are written with `apply_storage_layout` and no longer need a merge on read.
    """
    batch = store.begin("compact")
    to_compact = [
        name
        for name, table in batch.base.tables.items()
        if not all(folder.startswith(table.base) for folder in table.increments)
        or not table.base.startswith(f"{store.root}/tables/")
    ]
    batch.write(
        {name: apply_storage_layout(name, batch.base.read(name)) for name in to_compact}
    )
    return batch.publish()


def uncovered_orders(
    state: Version, orders: DataFrame, order_filter: OrderFilter | None = None
) -> DataFrame:
    """Return the orders not yet covered by a load, refresh or edit.

    An optional `order_filter` for these orders restricts the scan of `COVERED_ORDERS`.
    """
    covered = state.read_or_empty(COVERED_ORDERS, "orders_id bigint")
    return orders.join(
        order_filter.restrict_to_batch(covered) if order_filter else covered,
        "orders_id",
        "anti",
    )


def split_by_layout(state: Version, orders: DataFrame) -> list[tuple[DataFrame, Shop]]:
    """Split orders into subsets, each paired with the cheapest correct view of the store.

    Merging a table with its increments loses its bucketing. Orders unaffected by any increment
    (nearly all) therefore read the bucketed base tables, and only edited and very large orders
    read the merged view.
    """
    content_tables = {
        name: state.tables[name] for name in CONTENT_TABLES if name in state
    }
    changed = [table for table in content_tables.values() if table.increments]
    if not changed or not all(
        table.n_buckets and table.overwrites for table in changed
    ):
        return [(orders, state.shop())]
    overwritten_ids = reduce(
        DataFrame.union, (table.overwritten(state.spark) for table in changed)
    )
    base_tables = {
        name: table.read_base(state.spark) for name, table in content_tables.items()
    }
    return [
        (
            orders.join(overwritten_ids, "orders_id", "left_anti"),
            state.shop().with_tables(**base_tables),
        ),
        (orders.join(overwritten_ids, "orders_id", "left_semi"), state.shop()),
    ]


def control_totals(shop: Shop) -> DataFrame:
    """Compute row counts and amount sums of the five shop tables, for reconciling copies."""
    return reduce(
        DataFrame.unionByName, (_control_row(shop, name) for name in SHOP_TABLES)
    )


def load_shop_snapshot(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    feed_position: int | None = None,
    settings: Settings = DETERMINISTIC_SETTINGS,
) -> DataFrame:
    """Load the five shop tables as one new version and return the stored data's control totals."""
    store = Store(spark, state_dir)
    shop = Shop.open(spark, source)
    return control_totals(
        load(store, shop, feed_position=feed_position, settings=settings).shop()
    )


def apply_storage_layout(table: str, df: DataFrame) -> Change:
    """Build a full table replacement, bucketing lines and totals by order ID.

    Other tables use `cluster_by_order`. Each bucket is processed by a single task, so hot keys
    (orders with a large share of the rows) are stored separately to avoid skew.
    """
    spark = df.sparkSession
    n_buckets = int(
        spark.conf.get(BUCKETS_SETTING, spark.conf.get("spark.sql.shuffle.partitions"))
    )
    if table not in CONTENT_TABLES or not n_buckets:
        return Replace(cluster_by_order(df))
    if not (hot_key_sizes := estimate_hot_key_sizes(df, "orders_id")):
        return ReplaceBucketed(df, n_buckets)
    order_id = col("orders_id")
    is_hot = when(order_id.isNull(), None in hot_key_sizes).otherwise(
        order_id.isin(*hot_key_sizes.keys() - {None})
    )
    hot_ids = spark.range(1, numPartitions=1).select(
        explode(lit([*hot_key_sizes]).cast("array<bigint>"))
    )
    hot_overwrite = Overwrite(cluster_by_order(df.where(is_hot)), hot_ids)
    return ReplaceBucketed(df.where(~is_hot), n_buckets, hot_overwrite)


def cluster_by_order(df: DataFrame) -> DataFrame:
    """Range-partition and sort by order ID so that a batch's ID range filters skip most files."""
    if "orders_id" not in df.columns:
        return df.hint("rebalance")
    # Use the input partition ID as a secondary key so that one order's rows can span several files.
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange("orders_id", "_origin")
        .sortWithinPartitions("orders_id")
        .drop("_origin")
    )


def _snapshot_changes(
    state: Version, orders: DataFrame, settings: Settings
) -> dict[str, Change]:
    """Build the changes that store a snapshot's orders and mark them as covered.

    Stored orders that are missing from the snapshot are also marked as covered.
    """
    order_ids = orders.select("orders_id")
    if ORDERS in state:
        order_ids = order_ids.union(state.read(ORDERS).select("orders_id")).distinct()
    if FEED_POSITIONS in state:
        orders = reconcile_snapshot(state, orders, settings)
    return {
        ORDERS: Replace(orders),
        COVERED_ORDERS: Append(uncovered_orders(state, order_ids)),
    }


def _control_row(shop: Shop, table: str) -> DataFrame:
    amount_col = _CONTROL_AMOUNTS.get(table)
    return shop.table(table).agg(
        lit(table).alias("table_name"),
        count("*").alias("n_rows"),
        count_distinct("orders_id").alias("n_orders"),
        count_if(col("orders_id").isNull()).alias("n_unkeyed"),
        (null_to_zero(F.sum(amount_col)) if amount_col else lit(None))
        .cast(AMOUNT_SUM_TYPE)
        .alias("amount_sum"),
    )
