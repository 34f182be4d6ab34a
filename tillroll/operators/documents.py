"""Build receipt documents as nested records or as XML for the printer.

A document is a single value, which Spark limits to 2 GB. A regular order's items are assembled in
the task that numbered them. A hot order's items are rendered in chunks across the cluster, and only
the rendered chunks are merged in one task. Files are written from the chunks, and dispatch uses
the flat `receipt_lines`, so neither is subject to this limit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    lit,
    sort_array,
    struct,
    when,
)

from tillroll.functions.columns import columns_as_text
from tillroll.functions.markup import element, escape, start_tag
from tillroll.functions.money import format_money, null_to_zero
from tillroll.functions.text import null_to_empty
from tillroll.operators.groups import Groups
from tillroll.operators.items import ITEM_FIELDS, printable_fields
from tillroll.settings import Settings

_CHUNK_ROWS = 1000
# Columns that uniquely identify a receipt. Only sent receipts have the first two.
_RECEIPT_KEY = ("version", "change_id", "orders_id")

# Merges an array of fragments into a single fragment.
MergeFn = Callable[[Column], Column]


@dataclass(frozen=True)
class ReceiptXml:
    """Rendered receipts by key: `short` has the full `xml`, `long` has one `piece` per `chunk`.

    Every fragment ends with a complete tag.
    """

    short: DataFrame
    long: DataFrame | None = None

    def whole(self) -> DataFrame:
        """Return each receipt's key and its complete single-line `xml`."""
        if self.long is None:
            return self.short
        return self.short.union(
            _merge_pieces(self.long, self.short.columns[:-1], "chunk", _concat_texts)
        )


def nest_items(headers: DataFrame, product_items: Groups) -> DataFrame:
    """Replace each header's `shipping` with all its `items` in print order, or an empty array."""
    fields = ("line_no", *ITEM_FIELDS)
    item_arrays = _merge_groups(
        product_items, "line_no", array(struct(*fields)), flatten
    )
    shipping = when(
        col("shipping").isNotNull(), struct(*(f"shipping.{f}" for f in fields))
    )
    items = concat(coalesce("piece", array()), array_compact(array(shipping)))
    nested = headers.join(item_arrays, "orders_id", "left")
    return nested.withColumn("items", items).drop("shipping", "piece")


def receipts_xml(headers: Groups, items: Groups, settings: Settings) -> ReceiptXml:
    """Render receipt XML from headers and items grouped by the same key.

    Headers must include `n_items`, and a `shipping` item unless it is already in `items`.
    """

    def render_item(item: Column) -> Column:
        fields = printable_fields(item, settings)
        return element("item", fields | {"name": escape(fields["name"])})

    key = items.key
    columns = headers.regular.columns
    n_items = col("n_items")
    receipt_key = [name for name in _RECEIPT_KEY if name in columns]
    prefix = start_tag("receipt", _header_attributes(columns), n_items == 0)
    suffix = when(n_items > 0, "</receipt>")
    last_line = n_items
    if "shipping" in columns:
        has_shipping = col("shipping").isNotNull()
        suffix = concat_ws("", when(has_shipping, render_item(col("shipping"))), suffix)
        last_line -= has_shipping.cast("int")

    item_xml = render_item(struct(*ITEM_FIELDS))
    is_hot = col(key).isin(*items.hot_keys)
    bodies = _merge_pieces(
        items.regular.withColumn("piece", item_xml), [key], "line_no", _concat_texts
    )
    regular_receipts = (
        headers.where(~is_hot)
        .lookup(bodies, "left")
        .rows()
        .select(*receipt_key, concat_ws("", prefix, "piece", suffix).alias("xml"))
    )
    if items.hot is None:
        return ReceiptXml(regular_receipts)
    # Add the tags to the first and last chunks so a long receipt is only concatenated once.
    chunk = null_to_zero("chunk")
    prefix = when(chunk == 0, prefix)
    suffix = when(chunk == _chunk_index(last_line), suffix)
    hot_chunks = (
        headers.rows()
        .where(is_hot)
        .join(
            _merge_hot_key_chunks(items, "line_no", item_xml, _concat_texts),
            key,
            "left",
        )
        .withColumn("piece", concat_ws("", prefix, "piece", suffix))
    )
    return ReceiptXml(
        regular_receipts, hot_chunks.select(*receipt_key, "chunk", "piece")
    )


def response_document(receipts: Column) -> Column:
    """Wrap an array of `receipt` elements in the XML response to a printer poll."""
    prefix = lit('<?xml version="1.0" encoding="utf-8"?><root><receipts>')
    return concat_ws("", prefix, receipts, lit("</receipts></root>"))


def debug_xml(orders: DataFrame, totals: Groups) -> DataFrame:
    """Render each order's raw columns and its totals rows, ordered by `pos`, as single-line XML."""
    row_xml = _raw_element("row", totals.regular.select("class", "title", "value"))
    children = concat("order_row", element("orders_total", {}, col("piece")))
    return (
        orders.select(
            "orders_id", _raw_element("orders_row", orders).alias("order_row")
        )
        .join(_merge_groups(totals, "pos", row_xml, _concat_texts), "orders_id", "left")
        .select("orders_id", element("debug", {}, children).alias("debug_xml"))
    )


def collect_ordered(column: str, order_by: str) -> Column:
    """Aggregate a column's values into an array sorted by another column."""
    return sort_array(collect_list(struct(order_by, column)))[column]


def _header_attributes(columns: Sequence[str]) -> dict[str, Column]:
    """Return receipt attributes in the order the printer expects. Previews add the order status."""
    base_attributes = {"id": col("orders_id").cast("string")}
    if "orders_status" in columns:
        base_attributes["orders_status"] = null_to_empty(
            col("orders_status").cast("string")
        )
    return {
        **base_attributes,
        "step": col("step").cast("string"),
        "total": format_money(col("total")),
        "card": format_money(col("card")),
        "cash": format_money(col("cash")),
        "nip": escape(col("nip")),
        "discounttype": col("discounttype").cast("string"),
        "discountname": escape(col("discountname")),
        "discountvalue": format_money(col("discountvalue")),
    }


def _raw_element(name: str, df: DataFrame) -> Column:
    return element(
        name, {key: escape(text) for key, text in columns_as_text(df).items()}
    )


def _merge_groups(
    groups: Groups, order_by: str, fragment: Column, merge: MergeFn
) -> DataFrame:
    """Merge each group's row fragments, in order, into a single `piece`."""
    regular = _merge_pieces(
        groups.regular.withColumn("piece", fragment), [groups.key], order_by, merge
    )
    if groups.hot is None:
        return regular
    chunks = _merge_hot_key_chunks(groups, order_by, fragment, merge)
    return regular.union(_merge_pieces(chunks, [groups.key], "chunk", merge))


def _merge_hot_key_chunks(
    groups: Groups, order_by: str, fragment: Column, merge: MergeFn
) -> DataFrame:
    """Merge the fragments of consecutive rows into one `piece` per hot key and `chunk`."""
    chunk = _chunk_index(col(order_by)).alias("chunk")
    return _merge_pieces(
        groups.hot.withColumn("piece", fragment), [groups.key, chunk], order_by, merge
    )


def _merge_pieces(
    df: DataFrame, keys: Sequence[Column | str], order_by: str, merge: MergeFn
) -> DataFrame:
    return df.groupBy(*keys).agg(
        merge(collect_ordered("piece", order_by)).alias("piece")
    )


def _chunk_index(position: Column) -> Column:
    return floor(position / _CHUNK_ROWS)


def _concat_texts(texts: Column) -> Column:
    return concat_ws("", texts)
