"""Build receipt line items: products in order, followed by shipping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, when

from tillroll.functions.money import (
    AMOUNT_TYPE,
    format_money,
    null_to_zero,
    printed_vat_rate,
    format_quantity,
    to_money,
)
from tillroll.functions.text import truncate_to_bytes, null_to_empty
from tillroll.operators.groups import Groups
from tillroll.operators.pricing import gross_lines, line_sums, shipping_item_total
from tillroll.settings import Settings
from tillroll.sources.workspace import materialize

ITEM_FIELDS = ("name", "price", "quantity", "vatrate", "total")
_CORRECTION_COLUMNS = ("orders_id", "last_line_id", "adjustment")


def product_lines(products: DataFrame) -> DataFrame:
    """Convert order lines to receipt items, filling nulls with '' or 0."""
    return gross_lines(products).select(
        "orders_id",
        "orders_products_id",
        null_to_empty("products_name").alias("name"),
        null_to_zero("price").alias("price"),
        null_to_zero("products_quantity").alias("quantity"),
        printed_vat_rate("products_tax").cast("string").alias("vatrate"),
        null_to_zero("item_total").alias("total"),
    )


def shipping_item(settings: Settings) -> Column:
    """Build a priced order's shipping item, or null if not charged. The charge is already gross."""
    charge = shipping_item_total()
    item = struct(
        (col("n_lines") + 1).cast("int").alias("line_no"),
        lit(True).alias("is_shipping"),
        coalesce("shipping_title", lit(settings.shipping_name)).alias("name"),
        charge.alias("price"),
        lit(1).cast(AMOUNT_TYPE).alias("quantity"),
        lit(settings.shipping_vat).alias("vatrate"),
        charge.alias("total"),
    )
    return when(charge.isNotNull(), item)


def shipping_lines(priced_orders: DataFrame, settings: Settings) -> DataFrame:
    """Return one shipping item for each order with a positive shipping charge."""
    with_shipping = priced_orders.where(shipping_item_total().isNotNull())
    return with_shipping.withColumn("item", shipping_item(settings)).select(
        "orders_id", "item.*"
    )


def sequence_lines(priced_orders: DataFrame, lines: DataFrame) -> Groups:
    """Return the priced orders' product lines with `line_no` and the rounding adjustment."""
    return (
        Groups.of(lines, "orders_id")
        .lookup(priced_orders.select(*_CORRECTION_COLUMNS))
        .ordered_by("orders_products_id")
        .numbered("line_no")
    )


def adjust_last_line(lines: DataFrame) -> DataFrame:
    """Add the order's rounding adjustment to the total, not the price, of its last product."""
    adjustment = when(
        col("orders_products_id") == col("last_line_id"), col("adjustment")
    )
    return lines.withColumn("total", to_money(col("total") + null_to_zero(adjustment)))


def product_items(priced_orders: DataFrame, products: DataFrame) -> Groups:
    """Return the priced orders' items, excluding shipping, grouped by order."""
    line_columns = (
        "orders_id",
        col("line_no").cast("int"),
        lit(False).alias("is_shipping"),
    )
    return sequence_lines(priced_orders, product_lines(products)).transform(
        lambda lines: adjust_last_line(lines).select(*line_columns, *ITEM_FIELDS)
    )


def receipt_lines(
    priced_orders: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Return all items of the priced orders, one per row, so order size is not limited.

    `priced_orders` is read several times and should be materialized.
    """
    return (
        product_items(priced_orders, products)
        .rows()
        .unionByName(shipping_lines(priced_orders, settings))
    )


def rate_subtotals(
    priced_orders: DataFrame,
    products: DataFrame,
    settings: Settings,
    *passthrough_columns: str,
) -> DataFrame:
    """Return `receipt_lines` with products pre-aggregated by order and VAT rate before the shuffle.

    Each row also includes the `passthrough_columns` of its priced order.
    """
    priced_orders = materialize(
        priced_orders.select(
            *_CORRECTION_COLUMNS,
            *passthrough_columns,
            shipping_item_total().alias("shipping"),
        )
    )
    by_rate = line_sums(
        products, printed_vat_rate("products_tax").alias("rate")
    ).select(
        "orders_id",
        col("rate").cast("string").alias("vatrate"),
        col("n_lines").alias("n_items"),
        col("line_sum").alias("total"),
        col("last_line_id").alias("orders_products_id"),
    )
    product_subtotals = adjust_last_line(by_rate.join(priced_orders, "orders_id"))
    shipping = priced_orders.where(col("shipping").isNotNull()).withColumns(
        {
            "vatrate": lit(settings.shipping_vat),
            "n_items": lit(1),
            "total": col("shipping"),
        }
    )
    columns = (*passthrough_columns, "orders_id", "vatrate", "n_items", "total")
    return product_subtotals.select(*columns).unionByName(shipping.select(*columns))


def printable_fields(item: Column, settings: Settings) -> dict[str, Column]:
    """Format an item's fields for the printer: numbers as strings and the name truncated to fit."""
    return {
        "name": truncate_to_bytes(item["name"], settings.name_bytes),
        "price": format_money(item["price"]),
        "quantity": format_quantity(item["quantity"]),
        "vatrate": item["vatrate"],
        "total": format_money(item["total"]),
    }


def printable_lines(lines: DataFrame, settings: Settings) -> DataFrame:
    """Format items with `printable_fields` and flag those whose name was `truncated`."""
    is_truncated = octet_length("name") > settings.name_bytes
    fields = printable_fields(struct(*ITEM_FIELDS), settings)
    return lines.withColumns({"truncated": is_truncated, **fields})
