"""Test order changes and printer payloads as one event sequence against a row-by-row replay."""

import pytest

from tests.by_hand import get_rejection_reason
from tests.comparing import assert_same_rows
from tests.shops import (
    make_status_entry,
    make_change_feed,
    make_order_line,
    order,
    make_payload,
    read_table,
)
from tests.test_streams import LandingZone
from tillroll.plans.dispatch import SENT_ITEMS
from tillroll.sources.schemas import CHANGES, PAYLOADS
from tillroll.sources.store import Store
from tillroll.streaming.live import run_live_shop

FEEDS = {CHANGES: "change_id", PAYLOADS: "payload_id"}
FAILED = {"status": 1, "errorcode": 12}
PRINTED = {"status": 2}

pytestmark = pytest.mark.usefixtures("few_partitions")


def test_errors_resets_and_confirmations_produce_expected_state(
    spark, make_shop, state_dir
):
    def change(change_id: int, *order_args, method=None) -> dict:
        return {"change_id": change_id, **order(*order_args, payment_method=method)}

    shop = make_shop(
        shop_orders=[order(1, 2), order(2, 18, payment_method="cash"), order(4)],
        shop_products=[make_order_line(1, 1, "100")],
        shop_history=[make_status_entry(1, 18, "2024-01-01")],
        order_changes=[
            change(10, 1, method="blik"),
            change(25, 1, 18),
            change(26, 2, 18, method="card"),
            change(30, 1, method="payu"),
            change(31, 1, method="cash"),
            change(32, 3, 2),
        ],
        printer_payloads=[
            make_payload(
                20,
                {"id": 1, **FAILED},
                *({"id": n, "nodoc": "A/1", **PRINTED} for n in (2, 3))
            ),
            make_payload(
                30,
                {"id": 1, **FAILED},
                *({"id": n, "nodoc": "A/2", **PRINTED} for n in (1, 2))
            ),
        ],
    )
    assert_same_rows(
        run_live_shop(spark, shop, state_dir=state_dir),
        [
            # Step 3 counts the existing history entry, a dispatch and an error. The error with
            # the tied ID (30) is ordered after it.
            (1, 19, 2, 6, 3, 123, "A/2", "payu"),
            (2, 19, 0, 2, None, None, "A/2", "cash"),
            # Printed before the order existed in the shop: logged, but not registered.
            (3, 2, 0, 1, None, None, None, None),
            (4, 17, 0, 0, None, None, None, None),
        ],
    )
    sent_items_df = Store(spark, state_dir).latest().read(SENT_ITEMS)
    assert_same_rows(
        sent_items_df.select("orders_id", "line_no", "total"), [(1, 1, 123)]
    )


@pytest.mark.parametrize("lagging", FEEDS)
def test_lagging_feed_does_not_overwrite_newer_status(
    spark, tmp_path, make_shop, lagging
):
    shop = make_shop(shop_orders=[order(1, 2), order(2, 2)])
    feeds = {
        CHANGES: make_change_feed((1, 17), (2, 17), (1, 17), (2, 5)),
        PAYLOADS: [make_payload(2, {"id": 1, **PRINTED}, {"id": 2, **PRINTED})],
    }
    landing_zone = LandingZone(spark, tmp_path, shop, "run_live_shop", [*FEEDS])
    landing_zone.run(
        **{table: rows for table, rows in feeds.items() if table != lagging}
    )
    result_df = landing_zone.run(**{lagging: feeds[lagging]})
    assert_same_rows(
        result_df.select(result_df.columns[:4]), [(1, 19, 1, 2), (2, 5, 1, 2)]
    )
