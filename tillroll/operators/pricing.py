"""Compute receipt header amounts from order lines and totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillroll.functions.money import gross_amount, gross_sum, null_to_zero, to_money
from tillroll.functions.tax_ids import printed_tax_id
from tillroll.operators.totals import attach_totals
from tillroll.settings import DISCOUNT_BY_AMOUNT, Settings
from tillroll.sources.shop import Shop

HEADER_COLUMNS = (
    "orders_id",
    "step",
    "total",
    "card",
    "cash",
    "nip",
    "discounttype",
    "discountname",
    "discountvalue",
)


def gross_lines(products: DataFrame) -> DataFrame:
    """Add the gross unit `price` and gross `item_total`.

    `final_price` is already the net amount for the whole line, so it is not multiplied by quantity.
    """
    rate = col("products_tax")
    return products.withColumns(
        {
            "price": gross_amount(col("products_price"), rate),
            "item_total": gross_amount(col("final_price"), rate),
        }
    )


def line_sums(products: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate each order's line count, sum of rounded gross line totals and last line ID."""
    return products.groupBy("orders_id", *extra_keys).agg(
        count("*").alias("n_lines"),
        gross_sum(col("final_price"), col("products_tax")).alias("line_sum"),
        F.max("orders_products_id").alias("last_line_id"),
    )


def shipping_item_total() -> Column:
    """Return the shipping item's total if the charge is positive, otherwise null (no item)."""
    return when(col("shipping_total") > 0, to_money(col("shipping_total")))


def order_amounts(orders: DataFrame, shop: Shop, settings: Settings) -> DataFrame:
    """Add each order's totals, line sum, `items_total` and `n_items`, defaulting to 0."""
    return (
        attach_totals(orders, shop.totals, settings)
        .join(line_sums(shop.products), "orders_id", "left")
        .fillna(
            0,
            ["order_total", "shipping_total", "discount_amount", "n_lines", "line_sum"],
        )
        .withColumn("items_total", to_money(col("line_sum") + col("shipping_total")))
        .withColumn(
            "n_items", col("n_lines") + shipping_item_total().isNotNull().cast("long")
        )
    )


def reconcile_totals(amounts: DataFrame, settings: Settings) -> DataFrame:
    """Compute the receipt's `total` and the amount paid (`tender`).

    The shop and the printer round at different stages, so their totals can differ by a few
    cents. A difference within the tolerance becomes an `adjustment` to the last product, provided
    there is a product and no discount. With a discount the buyer pays what the shop charged.
    """
    charged_total = to_money(col("order_total"))
    diff = col("diff")
    is_discounted = col("discounted")
    can_adjust = (
        (col("n_lines") > 0)
        & ~is_discounted
        & (F.abs(diff) <= settings.rounding_tolerance)
    )
    total = when(can_adjust & (diff != 0), charged_total).otherwise(col("items_total"))
    return amounts.withColumns(
        {
            "diff": to_money(col("order_total") - col("items_total")),
            "discounted": col("discount_amount") != 0,
        }
    ).withColumns(
        {
            "adjustment": when(can_adjust, diff).otherwise(0),
            "total": total,
            "tender": when(is_discounted, charged_total).otherwise(total),
        }
    )


def price_orders(orders: DataFrame, shop: Shop, settings: Settings) -> DataFrame:
    """Add all receipt amounts, preserving the input columns. Expects one row per order."""
    return reconcile_totals(order_amounts(orders, shop, settings), settings)


def tender_type(payment_method: Column, settings: Settings) -> Column:
    """Return 'card' for the configured card methods and 'cash' for all others, including null."""
    return when(payment_method.isin(*settings.card_methods), "card").otherwise("cash")


def tender_split(priced_orders: DataFrame, settings: Settings) -> DataFrame:
    """Assign the tender to exactly one of `card` and `cash`."""
    is_card = tender_type(col("payment_method"), settings) == "card"
    tender = col("tender")
    return priced_orders.withColumns(
        {"card": when(is_card, tender), "cash": when(~is_card, tender)}
    )


def receipt_headers(
    priced_orders: DataFrame, settings: Settings, *passthrough_columns: str
) -> DataFrame:
    """Return each order's `passthrough_columns` followed by its header columns. Requires `step`.

    Null fields are omitted from the receipt. A discount row is reported even when it is zero.
    """
    has_discount = col("discount_class").isNotNull()
    return (
        tender_split(priced_orders, settings)
        .withColumns(
            {
                "nip": printed_tax_id(col("customers_nip")),
                "discounttype": when(has_discount, DISCOUNT_BY_AMOUNT),
                "discountname": when(has_discount, col("discountname")),
                "discountvalue": when(has_discount, to_money(col("discount_amount"))),
            }
        )
        .select(*passthrough_columns, *HEADER_COLUMNS)
    )


def printer_checks() -> dict[str, tuple[Column, Column]]:
    """Return the (expected, actual) amount pairs that the printer validates for a priced order.

    The items must sum to the total, and the total minus the discount must equal the amount paid.
    """
    item_sum = to_money(
        col("line_sum") + col("adjustment") + null_to_zero(shipping_item_total())
    )
    after_discount = to_money(col("total") - to_money(col("discount_amount")))
    return {
        "items": (col("total"), item_sum),
        "tender": (after_discount, col("tender")),
    }
