"""Approximate aggregates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.shops import read_table
from tillroll.plans.receipts import order_header_totals
from tillroll.reports.estimates import approx_distinct_buyers, approx_receipt_quantiles


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    order_totals = dict(
        row[:2] for row in order_header_totals(spark, data_dir).collect()
    )
    charges = defaultdict(list)
    for row in read_table(data_dir, "shop_orders"):
        if row["invoice_dokument"] == 0 and order_totals[row["orders_id"]] is not None:
            month = (
                f"{row['date_purchased']:%Y-%m}" if row["date_purchased"] else "unknown"
            )
            for period in (month, "all"):
                charges[period].append(order_totals[row["orders_id"]])
    rows = approx_receipt_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (key, len(v)) for key, v in charges.items()
    )
    for row in rows:
        ranked = sorted(charges[row.order_month])
        tolerance = 0.002 * row.n_orders + 1
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(ranked, value) + 1
            max_rank = bisect_right(ranked, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * row.n_orders <= max_rank + tolerance
            )


def test_approx_distinct_buyers_is_within_two_percent(spark, data_dir):
    orders = read_table(data_dir, "shop_orders")
    customer_by_order = {row["orders_id"]: row["customers_id"] for row in orders}
    buyers = defaultdict(list)
    for row in read_table(data_dir, "shop_receipts"):
        sold_at = row["receipts_date_sell"]
        customer_id = customer_by_order.get(row["orders_id"])
        if sold_at and customer_id is not None:
            for period in (f"{sold_at:%Y-%m-%d}", f"{sold_at:%Y-%m}", "all"):
                buyers[period].append(customer_id)
    rows = approx_distinct_buyers(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (key, len(v)) for key, v in buyers.items()
    )
    for row in rows:
        assert row.n_buyers == pytest.approx(len(set(buyers[row.period])), rel=0.02)
