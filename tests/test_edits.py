"""Tests for updates and deletes of order lines and totals.

Only changed orders are written, and stale rows are never used for pricing.
"""

from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows
from tests.shops import (
    generate_edge_case_shop,
    make_change_feed,
    make_order_line,
    order,
    read_table,
    total,
)
from tests.test_streams import LandingZone
from tillroll.plans.commands import run_command
from tillroll.plans.dispatch import SENT_ITEMS, SENT_RECEIPTS, dispatch
from tillroll.plans.receipts import receipt_headers, receipt_lines
from tillroll.plans.refresh import refresh, apply_edits
from tillroll.plans.state import compact, load
from tillroll.settings import DETERMINISTIC_SETTINGS
from tillroll.sources.schemas import CHANGES, CONTENT_TABLES, ORDERS, PRODUCTS, TOTALS
from tillroll.sources.shop import Shop, stream_shop_table
from tillroll.sources.store import Store
from tillroll.streaming.dispatch import dispatch_feed, stream_dispatch

pytestmark = pytest.mark.usefixtures("few_partitions")


@pytest.fixture
def store(spark, state_dir):
    return Store(spark, state_dir)


@pytest.fixture
def shop_of(spark, make_shop):
    return lambda **tables: Shop.open(spark, make_shop(**tables))


@pytest.mark.parametrize("compacted", [False, True])
def test_stream_does_not_restore_deleted_rows(
    spark, make_shop, shop_of, store, compacted
):
    orders = [order(n, 2) for n in (1, 2, 3)]
    lines = [
        make_order_line(1, 1, "100"),
        make_order_line(2, 2, "100"),
        make_order_line(4, 4, "100"),
    ]
    shipping_totals = [total(1, "ot_shipping", "15")]
    load(
        store,
        shop_of(shop_orders=orders, shop_products=lines, shop_totals=shipping_totals),
    )
    refresh(store, shop_of(shop_orders=orders, shop_products=lines[:1]))
    if compacted:
        compact(store)
    # Order 3 was loaded without lines, order 4 had only lines, and order 5 is not in the store yet.
    stale_export_dir = make_shop(
        shop_products=[
            *lines,
            make_order_line(3, 3, "100"),
            make_order_line(5, 5, "10"),
        ],
        shop_totals=shipping_totals,
        order_changes=make_change_feed(*((n, 17) for n in range(1, 6))),
    )
    sent_df = stream_dispatch(spark, stale_export_dir, state_dir=store.root)
    nonzero_totals = [(1, 123), (5, Decimal("12.30"))]
    assert_same_rows(
        sent_df.select("orders_id", "total"), [*nonzero_totals, (2, 0), (3, 0), (4, 0)]
    )
    assert_same_rows(
        store.latest().read(SENT_ITEMS).select("orders_id", "total"), nonzero_totals
    )


def test_line_update_rewrites_only_affected_order(shop_of, store):
    orders = [order(n) for n in range(50)]
    totals = [total(n, "ot_total", "1") for n in range(50)]
    lines = [make_order_line(n, n // 3, "1") for n in range(150)]
    state_before = load(
        store, shop_of(shop_orders=orders, shop_products=lines, shop_totals=totals)
    )
    lines[22] = make_order_line(22, 7, "2")
    refresh(store, shop_of(shop_orders=orders, shop_products=lines, shop_totals=totals))
    state_after = store.latest()
    assert_same_rows(
        state_after.read_written(PRODUCTS)[["orders_products_id"]],
        [(21,), (22,), (23,)],
    )
    assert state_after.tables[PRODUCTS].base == state_before.tables[PRODUCTS].base
    assert all(
        state_after.tables[table] == state_before.tables[table]
        for table in (ORDERS, TOTALS)
    )


def test_state_matches_latest_export_after_multiple_refreshes(
    spark, make_shop, store, as_if_large
):
    tables = generate_edge_case_shop(seed=1)
    load(store, Shop.open(spark, make_shop(**tables)))
    for seed in (2, 3):
        # Also edit the hot key (order 1) and rows with a null order ID.
        edited_ids, replacement_tables = {
            None,
            1,
            *range(seed, 60, 4),
        }, generate_edge_case_shop(seed)
        for row in replacement_tables[PRODUCTS]:
            row["orders_products_id"] += 10_000 * seed
        for table in CONTENT_TABLES:
            tables[table] = [
                row for row in tables[table] if row["orders_id"] not in edited_ids
            ]
            tables[table] += [
                row
                for row in replacement_tables[table][::2]
                if row["orders_id"] in edited_ids
            ]
        export_dir = make_shop(**tables)
        refresh(store, Shop.open(spark, export_dir))
    for table in CONTENT_TABLES:
        assert_same_rows(store.latest().read(table), read_table(export_dir, table))
    assert_same_rows(
        dispatch(store, DETERMINISTIC_SETTINGS), receipt_headers(spark, export_dir)
    )
    assert_same_rows(
        store.latest().read(SENT_ITEMS).drop("version"),
        receipt_lines(spark, export_dir),
    )


def test_edits_during_streaming_affect_only_later_receipts(
    spark, tmp_path, make_shop, shop_of
):
    export_dir = make_shop(
        shop_products=[
            make_order_line(1, 1, "100"),
            make_order_line(2, 1, "10"),
            make_order_line(3, 2, "100"),
            make_order_line(4, 3, "100"),
        ],
        shop_totals=[total(2, "ot_shipping", "15")],
    )
    landing_zone = LandingZone(
        spark, tmp_path, export_dir, "stream_dispatch", [CHANGES]
    )
    store = landing_zone.store
    changes_df = stream_shop_table(spark, str(tmp_path), CHANGES)
    load(store, Shop.open(spark, export_dir))
    # Order 3 is not among the target IDs, so its edits are ignored.
    target_ids_df = spark.range(1, 3).toDF("orders_id")
    edits = shop_of(
        shop_products=[make_order_line(1, 1, "100", "8"), make_order_line(4, 3, "1")]
    )
    reset_changes = [(n, status) for status in (18, 17) for n in (1, 2, 3)]
    landing_zone.land(order_changes=make_change_feed(*reset_changes))
    query = dispatch_feed(changes_df, DETERMINISTIC_SETTINGS, export_dir).start(
        store, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_same_rows(apply_edits(store, target_ids_df, edits), [(1,), (2,)])
        edited_state = store.latest()
        assert (
            apply_edits(store, target_ids_df, edits).isEmpty()
            and store.latest().number == edited_state.number
        )
        landing_zone.land(order_changes=make_change_feed(*reset_changes, first_id=11))
        while store.latest().number == edited_state.number:
            query.processAllAvailable()
    finally:
        query.stop()
    assert [edited_state.read_written(table).count() for table in CONTENT_TABLES] == [
        1,
        0,
    ]
    receipts_before_edit = [(4, 2, Decimal("135.30")), (5, 2, 138), (6, 1, 123)]
    sent_df = store.latest().read(SENT_RECEIPTS).select("change_id", "n_items", "total")
    assert_same_rows(
        sent_df, [*receipts_before_edit, (14, 1, 108), (15, 0, 0), (16, 1, 123)]
    )


def test_refresh_pending_updates_only_pending_orders(shop_of, store):
    def make_export(net_price: str) -> Shop:
        lines = [make_order_line(n, n, net_price) for n in (1, 2)]
        return shop_of(shop_orders=[order(1), order(2, 2)], shop_products=lines)

    load(store, make_export("1"))
    assert_same_rows(
        run_command(
            "refresh-pending", store, make_export("100"), DETERMINISTIC_SETTINGS
        ),
        [(1,)],
    )
    stored_df = store.latest().read(PRODUCTS).select("orders_id", "final_price")
    assert_same_rows(stored_df, [(1, 100), (2, 1)])
