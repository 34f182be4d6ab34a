"""Receipt builder shared by dispatch, retry, preview and the pre-print checks."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tillroll.operators.documents import ReceiptXml, nest_items, receipts_xml
from tillroll.operators.groups import Groups
from tillroll.operators.history import reprint_steps
from tillroll.operators.items import product_items, receipt_lines, shipping_item
from tillroll.operators.pricing import price_orders, receipt_headers
from tillroll.operators.selection import OrderFilter, eligible_orders
from tillroll.settings import Settings
from tillroll.sources.shop import Shop
from tillroll.sources.workspace import materialize

# Order columns required to build a receipt.
ORDER_FIELDS = ("orders_id", "orders_status", "customers_nip", "payment_method")


@dataclass(frozen=True)
class Receipts:
    """Receipt builder for a `batch` of orders. `priced` holds the computed amounts."""

    priced: DataFrame
    batch: OrderFilter
    shop: Shop
    settings: Settings

    @classmethod
    def of(cls, orders: DataFrame, shop: Shop, settings: Settings) -> Receipts:
        """Build receipts for the given orders, regardless of status."""
        batch = OrderFilter.of(orders)
        priced_df = price_orders(
            orders.select(*ORDER_FIELDS), batch.narrow(shop), settings
        )
        return cls(priced_df, batch, shop, settings)

    @classmethod
    def pending(cls, shop: Shop, settings: Settings) -> Receipts:
        """Build receipts for all orders that are ready to print."""
        return cls.of(eligible_orders(shop.orders, settings), shop, settings)

    @property
    def tables(self) -> Shop:
        """The shop tables with the batch filter applied."""
        return self.batch.narrow(self.shop)

    def settled(self) -> Receipts:
        """Return a copy with `priced` materialized, for reuse in outputs besides the headers."""
        priced_df = materialize(self.priced)
        batch = replace(self.batch, ids=priced_df.select("orders_id"))
        return replace(self, priced=priced_df, batch=batch)

    def attempts(self) -> DataFrame:
        """Return `priced` with each order's reprint counter, `step`."""
        return reprint_steps(self.priced, self.tables, self.settings)

    def headers(self, *extra_columns: str) -> DataFrame:
        """Return one header row per receipt, with any `extra_columns` from `priced` first."""
        return receipt_headers(self.attempts(), self.settings, *extra_columns)

    def lines(self) -> DataFrame:
        """Return one row per line item."""
        return receipt_lines(self.priced, self.tables.products, self.settings)

    def nested(self) -> DataFrame:
        """Return one row per receipt, with its line items nested in `items`."""
        return nest_items(
            self._shipped_headers(), product_items(self.priced, self.tables.products)
        )

    def xml(self, *extra_columns: str) -> ReceiptXml:
        """Render the receipts as XML, keyed by `orders_id`."""
        headers = Groups("orders_id", self._shipped_headers("n_items", *extra_columns))
        items_df = product_items(self.priced, self.tables.products)
        return receipts_xml(headers, items_df, self.settings)

    def _shipped_headers(self, *extra_columns: str) -> DataFrame:
        """Return the headers with their `shipping` item, which avoids regrouping the products."""
        priced_df = self.priced.withColumn("shipping", shipping_item(self.settings))
        return replace(self, priced=priced_df).headers("shipping", *extra_columns)
