"""Test model accuracy on held-out data and check for data leakage."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise
from statistics import mean, multimode

import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows
from tests.shops import (
    to_decimal,
    make_status_entry,
    make_order_line,
    order,
    read_table,
    result,
    total,
)
from tillroll.models.completion import print_completion_odds
from tillroll.models.outliers import unusual_receipts
from tillroll.models.print_failures import print_failure_model
from tillroll.models.vat_rates import vat_rate_model
from tillroll.models.volume import receipt_volume_forecast
from tillroll.plans.steps import eligible_orders
from tillroll.settings import DETERMINISTIC_SETTINGS
from tillroll.sources.shop import Shop


def compute_auc(predictions):
    """Return ROC AUC: the fraction of (failed, printed) pairs that rank the failed order higher."""
    failed = [row.risk for row in predictions if row.failed]
    printed = sorted(row.risk for row in predictions if row.failed is False)
    concordant = (
        sum(bisect_left(printed, risk) + bisect_right(printed, risk) for risk in failed)
        / 2
    )
    return concordant / (len(failed) * len(printed))


def test_failure_model_exceeds_min_auc_on_holdout(spark, large_dir):
    assert compute_auc(print_failure_model(spark, large_dir).collect()) > 0.75


def test_failure_labels_use_first_print_outcome(spark, awkward_dir):
    labels = {}
    results = read_table(awkward_dir, "printer_results")
    for row in sorted(results, key=lambda row: (row["payload_id"], row["pos"])):
        if row["errorcode"] or row["status"] == 2:
            labels.setdefault(row["orders_id"], bool(row["errorcode"]))
    expected = [
        (row["orders_id"], labels.get(row["orders_id"]))
        for row in read_table(awkward_dir, "shop_orders")
        if row["date_purchased"] and row["date_purchased"].year >= 2024
    ]
    predictions = print_failure_model(spark, awkward_dir).collect()
    assert_same_rows([row[:2] for row in predictions], expected)
    assert all(0 <= row.risk <= 1 for row in predictions)


def test_failure_risk_ignores_statuses_and_holdout_results(spark, small_dir):
    shop = Shop.open(spark, small_dir)
    train_orders_df = shop.orders.where("year(date_purchased) < 2024")
    masked = Shop.of(
        shop_orders=shop.orders.withColumn("orders_status", lit(1)),
        shop_products=shop.products,
        shop_totals=shop.totals,
        printer_results=shop.results.join(train_orders_df, "orders_id", "left_semi"),
    )
    risks = [
        dict(print_failure_model(spark, s).drop("failed").collect())
        for s in (shop, masked)
    ]
    assert risks[1] == pytest.approx(risks[0])


def test_failure_risk_with_no_failures_in_training_data(spark, make_shop):
    orders = [order(n, date_purchased=datetime(2022 + n, 6, 1)) for n in (1, 2)]
    shop_dir = make_shop(shop_orders=orders, printer_results=[result(1, 1, 2)])
    assert_same_rows(print_failure_model(spark, shop_dir), [(2, None, 1 / 3)])


def test_vat_rate_model_beats_majority_class_baseline(spark, medium_dir):
    products = vat_rate_model(spark, medium_dir).collect()
    baseline_errors = len(products) - max(
        Counter(row.usual_rate for row in products).values()
    )
    assert sum(row.suspect for row in products) <= baseline_errors / 4


def test_vat_rate_model_uses_most_frequent_name_and_rate(spark, awkward_dir):
    names = defaultdict(list)
    rates = defaultdict(list)
    for row in read_table(awkward_dir, "shop_products"):
        if row["products_name"] and None not in (
            row["products_id"],
            row["products_tax"],
        ):
            names[row["products_id"]].append(row["products_name"])
            rates[row["products_id"]].append(row["products_tax"])
    expected = [(n, min(multimode(names[n])), max(multimode(rates[n]))) for n in names]
    products = vat_rate_model(spark, awkward_dir).collect()
    assert_same_rows([row[:3] for row in products], expected)
    assert {row.predicted_rate for row in products} <= {
        row.usual_rate for row in products
    }


@pytest.mark.parametrize("own_rate", ["0", "5", "23"])
def test_own_vat_rate_does_not_leak_into_prediction(spark, make_shop, own_rate):
    catalogue = [
        ("MIÓD gryczany", own_rate),
        ("Miód lipowy", "5"),
        ("Mio\u0301d leśny", "5"),
    ]
    catalogue += [(f"Kubek {size}", "23") for size in ("mały", "duży", "XL")]
    lines = [
        make_order_line(n, 1, "1", rate, products_id=n, products_name=name)
        for n, (name, rate) in enumerate(catalogue)
    ]
    product = (
        vat_rate_model(spark, make_shop(shop_products=lines))
        .where("products_id = 0")
        .first()
    )
    assert (product.predicted_rate, product.suspect) == (5, own_rate != "5")


def test_predicted_rate_is_null_only_for_single_product_catalogue(spark, make_shop):
    lines = [
        make_order_line(1, 1, "1", "8", products_id=1),
        make_order_line(2, 1, "1", products_id=2, products_name="7"),
    ]
    predictions = [
        sorted(
            row[2:]
            for row in vat_rate_model(spark, make_shop(shop_products=rows)).collect()
        )
        for rows in (lines[:1], lines)
    ]
    assert predictions == [[(8, None, False)], [(8, 23, True), (23, 8, True)]]


@pytest.mark.parametrize("size, error_ratio", [("medium_dir", 1.0), ("large_dir", 0.5)])
def test_forecast_beats_trailing_mean_baseline(spark, request, size, error_ratio):
    data_dir = request.getfixturevalue(size)
    counts = Counter(
        (
            row["payment_method"] in DETERMINISTIC_SETTINGS.card_methods,
            row["date_purchased"].date(),
        )
        for row in read_table(data_dir, "shop_orders")
        if row["invoice_dokument"] == 0 and row["date_purchased"]
    )
    lookback_days = [date(2024, 1, 18) - timedelta(days=n + 1) for n in range(56)]
    forecast_errors, baseline_errors = [], []
    for row in receipt_volume_forecast(spark, data_dir).collect():
        is_card = row.tender_type == "card"
        assert row.actual == counts[is_card, row.forecast_day]
        forecast_errors.append(abs(row.forecast - row.actual))
        baseline_errors.append(
            abs(mean(counts[is_card, day] for day in lookback_days) - row.actual)
        )
    assert len(forecast_errors) == 28
    assert mean(forecast_errors) < error_ratio * mean(baseline_errors)


def test_forecast_uses_only_historical_data(spark, make_shop):
    past = [order(n, date_purchased=datetime(2024, 1, 17)) for n in range(3)]
    future = [
        order(n, date_purchased=datetime(2024, 1, 18 + n % 3), payment_method=method)
        for n, method in enumerate(["blik", None] * 9, start=3)
    ]
    forecast_df = receipt_volume_forecast(spark, make_shop(shop_orders=past + future))
    assert_same_rows(
        forecast_df,
        [("cash", date(2024, 1, 18 + n), 3 * (n < 3), 3.0) for n in range(14)],
    )


def reference_absorption_probabilities(history):
    logs = defaultdict(list)
    transitions = defaultdict(Counter)
    order_counts = Counter()
    for row in history:
        if None not in (row["orders_id"], row["orders_status_id"], row["date_added"]):
            logs[row["orders_id"]].append((row["date_added"], row["orders_status_id"]))
    for log in logs.values():
        statuses = [
            status for status, _ in groupby(status for _, status in sorted(log))
        ]
        order_counts.update(set(statuses))
        for status, target in set(pairwise([*statuses, "end"])):
            transitions[status][target] += 1
    probs = defaultdict(float, {19: 1.0})
    for _ in range(2000):
        for status in order_counts.keys() - {19}:
            weighted_sum = sum(
                probs[target] * n for target, n in transitions[status].items()
            )
            probs[status] = weighted_sum / transitions[status].total()
    return {
        (status, n_orders): probs[status] for status, n_orders in order_counts.items()
    }


def test_completion_odds_match_iterative_reference(spark, data_dir):
    odds = {
        row[:2]: row.print_chance
        for row in print_completion_odds(spark, data_dir).collect()
    }
    assert odds == pytest.approx(
        reference_absorption_probabilities(read_table(data_dir, "shop_history")),
        abs=1e-12,
    )


@pytest.mark.parametrize("direct_solve_moves", [0, 100])
def test_both_solvers_handle_cycles_and_dead_ends(spark, make_shop, direct_solve_moves):
    paths = [
        [1, 5, 6, 5],
        [1, 17, 18, 17, 18, 19],
        *[[17, 18, 19]] * 20,
        *[[17, 18]] * 30,
    ]
    history = [
        make_status_entry(n, status, f"2024-01-0{day}")
        for n, path in enumerate(paths)
        for day, status in enumerate(path, start=1)
    ]
    shop_dir = make_shop(shop_history=history)
    rows = print_completion_odds(
        spark, shop_dir, direct_solve_moves=direct_solve_moves
    ).collect()
    odds = {row[:2]: row.print_chance for row in rows}
    assert odds == pytest.approx(reference_absorption_probabilities(history), abs=1e-11)
    assert (odds[5, 1], odds[19, 21]) == (0, 1)


def test_injected_outliers_are_flagged_with_reason(spark, make_shop):
    rng = random.Random(5)
    outliers = {1: "price", 2: "quantity", 3: "discount", 4: "shipping"}
    lines, totals = [], []
    for n in range(1, 300):
        scale = defaultdict(lambda: 1, {outliers.get(n): 40})
        price = (10 + 90 * (n % 3) + rng.randrange(3)) * scale["price"]
        quantity = rng.randint(1, 3) * scale["quantity"]
        columns = {
            "products_price": to_decimal(price),
            "products_quantity": to_decimal(quantity),
        }
        lines.append(
            make_order_line(n, n, price * quantity, products_id=n % 3, **columns)
        )
        totals.append(total(n, "ot_shipping", rng.choice([10, 15]) * scale["shipping"]))
        totals.append(
            total(n, "ot_coupon", -(price * quantity // 10 + 1) * scale["discount"])
        )
    orders = [order(n) for n in range(300)]
    shop_dir = make_shop(shop_orders=orders, shop_products=lines, shop_totals=totals)
    scored = unusual_receipts(spark, shop_dir).collect()
    assert {row.orders_id: row.reason for row in scored if row.flagged} == outliers


@pytest.mark.usefixtures("as_if_large")
def test_every_pending_receipt_gets_a_finite_score(spark, awkward_dir):
    scored = unusual_receipts(spark, awkward_dir).collect()
    pending_df = eligible_orders(spark, awkward_dir).select("orders_id")
    assert_same_rows([row[:1] for row in scored], pending_df)
    assert all(0 <= row.score < 1000 and row.score == max(row[4:]) for row in scored)
