"""Test state recovery: content refresh, shared feed tracking, retries and payload salvage."""

from decimal import Decimal

import pytest

from tests.by_hand import NOW, ReferenceState, leading_integer, parse_printer_results
from tests.comparing import assert_same_rows
from tests.shops import (
    make_status_entry,
    make_order_line,
    order,
    make_payload,
    read_table,
    result,
    total,
)
from tillroll.plans.changes import merge_order_changes
from tillroll.plans.commands import run_command
from tillroll.plans.dispatch import SENT_ITEMS, SENT_RECEIPTS, dispatch_receipts
from tillroll.plans.resending import retry_unprinted_orders
from tillroll.plans.salvage import SALVAGED_RESULTS, salvage_printer_results
from tillroll.plans.state import load_shop_snapshot
from tillroll.settings import DETERMINISTIC_SETTINGS
from tillroll.sources.schemas import (
    CONTENT_TABLES,
    HISTORY,
    ORDERS,
    PAYLOADS,
    REGISTER,
    REQUESTS,
    RESULTS,
)
from tillroll.sources.shop import Shop
from tillroll.sources.store import Store
from tillroll.streaming.dispatch import stream_dispatch

STEPS = {
    "merge": merge_order_changes,
    "dispatch": dispatch_receipts,
    "stream": stream_dispatch,
}


@pytest.fixture
def store(spark, state_dir):
    return Store(spark, state_dir)


@pytest.fixture
def command(spark, store):
    return lambda name, inbox_dir: run_command(
        name, store, Shop.open(spark, inbox_dir), DETERMINISTIC_SETTINGS
    )


def requests(*raw_ids, first_id=1):
    return [
        {"request_id": n, "order_id": raw_id}
        for n, raw_id in enumerate(raw_ids, first_id)
    ]


@pytest.mark.parametrize("steps", ["merge dispatch stream", "stream merge dispatch"])
def test_change_is_dispatched_once_across_batch_and_stream(
    spark, make_shop, store, steps
):
    shop_dir = make_shop(
        shop_orders=[order(1)],
        shop_products=[make_order_line(1, 1, "100")],
        order_changes=[{"change_id": 1, **order(1, 2)}, {"change_id": 2, **order(1)}],
    )
    for step in steps.split():
        STEPS[step](spark, shop_dir, state_dir=store.root)
    state = store.latest()
    assert_same_rows(state.read(SENT_RECEIPTS).select("orders_id", "total"), [(1, 123)])
    assert "late_changes" not in state


def test_stream_dispatches_order_left_pending_by_merge(spark, make_shop, store):
    ready, still_ready = ({"change_id": n, **order(1)} for n in (1, 2))
    merge_order_changes(spark, make_shop(order_changes=[ready]), store.root)
    new_export_dir = make_shop(order_changes=[ready, still_ready])
    sent_df = stream_dispatch(spark, new_export_dir, state_dir=store.root)
    assert [row.change_id for row in sent_df.collect()] == [2]
    assert dispatch_receipts(spark, new_export_dir, state_dir=store.root).isEmpty()


def test_dispatch_computes_totals_from_latest_rows(spark, make_shop, store, command):
    shipping = total(3, "ot_shipping", "5")
    old_export_dir = make_shop(
        shop_orders=[order(1), order(2, 2), order(3, 2), order(4, 2)],
        shop_products=[make_order_line(1, 1, "100"), make_order_line(2, 2, "1")],
        shop_totals=[shipping, shipping],
    )
    new_export_dir = make_shop(
        shop_orders=[order(1), order(2), order(5)],
        shop_products=[
            make_order_line(1, 1, "100"),
            make_order_line(3, 2, "10"),
            make_order_line(4, 5, "200"),
        ],
        shop_totals=[shipping],
    )
    load_shop_snapshot(spark, old_export_dir, store.root)
    command("dispatch", old_export_dir)
    before = store.latest()
    actions = [
        (1, "unchanged"),
        (2, "updated"),
        (3, "updated"),
        (4, "unchanged"),
        (5, "inserted"),
    ]
    assert_same_rows(command("refresh", new_export_dir), actions)
    assert_same_rows(
        command("refresh", new_export_dir), [(n, "unchanged") for n, _ in actions]
    )
    after = store.latest()
    assert after.number == before.number + 1
    assert all(
        after.tables[t] == before.tables[t] for t in (HISTORY, REGISTER, SENT_RECEIPTS)
    )
    for table in CONTENT_TABLES:
        assert_same_rows(after.read(table), read_table(new_export_dir, table))
    assert_same_rows(
        command("dispatch", new_export_dir).select("orders_id", "total"), [(5, 246)]
    )

    # The stream's export has a stale line for order 2 and an order that is not yet in the store.
    feed_dir = make_shop(
        shop_products=[make_order_line(2, 2, "1"), make_order_line(5, 6, "100")],
        order_changes=[{"change_id": n, **order(n)} for n in (2, 6)],
    )
    sent_df = stream_dispatch(spark, feed_dir, state_dir=store.root)
    items_df = store.latest().read_written(SENT_ITEMS)
    for df in (sent_df, items_df):
        assert_same_rows(
            df.select("orders_id", "total"), [(2, Decimal("12.30")), (6, 123)]
        )


def test_resends_requested_and_failed_orders_once_unless_printed(
    spark, make_shop, store, command
):
    awaiting_print = [order(n, 18) for n in range(8)]
    failure = {"status": 1, "errorcode": 12}
    results = [result(1, 2, **failure), result(2, 3, 2), result(3, 4, **failure)]
    shop_dir = make_shop(
        shop_orders=[*awaiting_print, order(8, 17), order(9, 18, invoice_dokument=1)],
        shop_products=[make_order_line(1, 1, "100")],
        shop_history=[make_status_entry(1, 18, "2024-01-01")],
        shop_receipts=[{"orders_id": 5}],
        printer_payloads=[
            make_payload(1, {"id": 1, **failure}, {"id": 3, **failure}),
            make_payload(2, {"id": 4, "status": 2, "errorcode": 5}),
        ],
        printer_results=results,
        preview_requests=requests("5", " 6abc", "6", "8", "9", "77", "none", None),
    )
    null_fields = [None] * 4
    assert_same_rows(
        retry_unprinted_orders(spark, shop_dir, state_dir=store.root),
        [
            (1, "failure", "retried", 2, 123, None, 123),
            (2, "failure", "retried", 0, 0, None, 0),
            (3, "failure", "printed", *null_fields),
            (4, "failure", "printed", *null_fields),
            (5, "request", "printed", *null_fields),
            (6, "request", "retried", 0, 0, None, 0),
            (8, "request", "not_retryable", *null_fields),
            (9, "request", "not_retryable", *null_fields),
        ],
    )
    state = store.latest()
    history_df = state.read_written(HISTORY).select(
        "orders_id", "orders_status_id", "date_added"
    )
    assert_same_rows(
        history_df, [(n, status, NOW) for n in (1, 2, 6) for status in (17, 18)]
    )
    assert_same_rows(state.read(ORDERS), read_table(shop_dir, ORDERS))
    assert 2 not in {row.orders_id for row in command("retry", shop_dir).collect()}
    assert "retried" not in {
        row.outcome for row in command("resend", shop_dir).collect()
    }

    inbox_dir = make_shop(
        printer_results=[*results, result(4, 7, **failure)],
        preview_requests=requests("1", first_id=20),
    )
    assert_same_rows(
        command("resend-named", inbox_dir),
        [(1, "request", "retried", 3, 123, None, 123)],
    )


def test_salvages_valid_tags_from_payloads_without_results(spark, make_shop, store):
    # These payloads are intentionally malformed.
    bodies = [
        """<r><a><receipt id='1' status="2" errorstr="a > b &amp; c"><x/></receipt></a></r>""",
        '<receipt id="1" errorstr="R&D"/><receipt id="1" <receipt id="2" status="2.0"/><receipt/>'
        '<receipts id="1"/><receipt id="1" id="1"/><receipt <!-- --> id="1"/>'
        '<!-- <receipt id="1"/>',
        '<!-- <receipt id="1"/> -->' + '<receipt id="{}" status="2"/>' * 3,
        '<root><receipt id="3" status="2"/><a><receipt id="1" status="2"/></a></root>',
        None,
    ]
    bodies[2] = bodies[2].format(3, 4, 5)
    shop_dir = make_shop(
        shop_orders=[order(n) for n in (1, 2, 3, 4)],
        shop_receipts=[{"orders_id": 2}],
        printer_results=[result(1, 4, 2), result(2, 1, 1)],
        printer_payloads=[make_payload(n, body=body) for n, body in enumerate(bodies)],
    )
    assert_same_rows(
        salvage_printer_results(spark, shop_dir, store.root),
        [
            (0, 0, "nested", 1, 2, "", "", 0, "a > b & c", True),
            (1, 0, "malformed", 2, 2, "", "", 0, "", False),
            (1, 1, "malformed", 0, 0, "", "", 0, "", False),
            *(
                (2, pos, "malformed", 3 + pos, 2, "", "", 0, "", False)
                for pos in range(3)
            ),
        ],
    )
    assert [*store.latest().tables] == [SALVAGED_RESULTS]


def test_retry_selection_matches_reference(spark, small_dir):
    reference = ReferenceState.open(small_dir)
    payloads = read_table(small_dir, PAYLOADS)
    reference.apply(payloads)
    results = [
        parsed._asdict() for parsed in parse_printer_results(payloads)
    ] + read_table(small_dir, RESULTS)
    requested_ids = {
        leading_integer(row["order_id"]) for row in read_table(small_dir, REQUESTS)
    } - {0}
    failed_ids = {row["orders_id"] for row in results if row["errorcode"]}
    printed_ids = {
        row["orders_id"] for row in results if row["status"] == 2
    } | reference.register.keys()

    def get_expected_outcome(row: dict) -> str:
        if row["orders_id"] in printed_ids:
            return "printed"
        is_awaiting_print = (row["orders_status"], row["invoice_dokument"]) == (18, 0)
        return "retried" if is_awaiting_print else "not_retryable"

    assert_same_rows(
        retry_unprinted_orders(spark, small_dir).select(
            "orders_id", "chosen_by", "outcome"
        ),
        [
            (
                n,
                "request" if n in requested_ids else "failure",
                get_expected_outcome(reference.orders[n]),
            )
            for n in (requested_ids | failed_ids) & reference.orders.keys()
        ],
    )
