from collections import defaultdict
from datetime import datetime
from xml.sax.saxutils import escape

from pyspark.sql.functions import lit

from tests import by_hand
from tests.comparing import assert_matches_definition
from tests.shops import order, read_table
from tillroll.plans.commands import run_command
from tillroll.plans.preview import export_preview_xml, order_attributes
from tillroll.plans.receipts import export_receipts_xml
from tillroll.plans.state import open_state
from tillroll.settings import Settings
from tillroll.sources.schemas import SHOP_TABLES
from tillroll.sources.shop import Shop

INVALID_XML_CHARS = dict.fromkeys([*range(9), 11, 12, *range(14, 32), 0xFFFE, 0xFFFF])


def raw_element(tag, row):
    def format_value(value):
        if isinstance(value, datetime):
            value = value.replace(microsecond=0)
        text = "" if value is None else str(value).translate(INVALID_XML_CHARS)
        return escape(text, {'"': "&quot;", "\t": "&#9;", "\n": "&#10;", "\r": "&#13;"})

    return (
        f"<{tag}"
        + "".join(f' {key}="{format_value(value)}"' for key, value in row.items())
        + "/>"
    )


def display_order(row):
    return [
        (row[key] is not None, row[key])
        for key in ("sort_order", "class", "value", "title")
    ]


def test_preview_xml_matches_export_and_includes_raw_rows(spark, data_dir):
    shop = Shop.open(spark, data_dir)
    ready_df = shop.orders.withColumns(
        {"orders_status": lit(17), "invoice_dokument": lit(0)}
    )
    ready_shop = Shop.of(
        shop_orders=ready_df, shop_products=shop.products, shop_totals=shop.totals
    )
    exported_xml = dict(export_receipts_xml(spark, ready_shop).collect())
    totals = defaultdict(str)
    for row in sorted(read_table(data_dir, "shop_totals"), key=display_order):
        attributes = {key: row[key] for key in ("class", "title", "value")}
        totals[row["orders_id"]] += raw_element("row", attributes)
    requests = read_table(data_dir, "preview_requests")
    requested_ids = {
        by_hand.leading_integer(request["order_id"]) for request in requests
    } - {0}

    expected = []
    for row in read_table(data_dir, "shop_orders"):
        if (order_id := row["orders_id"]) in requested_ids:
            status = f' orders_status="{row["orders_status"] or ""}" step='
            totals_xml = (
                f"<orders_total>{totals[order_id]}</orders_total>"
                if totals[order_id]
                else "<orders_total/>"
            )
            debug_xml = f"<debug>{raw_element('orders_row', row)}{totals_xml}</debug>"
            expected.append(
                (
                    order_id,
                    exported_xml[order_id].replace(" step=", status, 1),
                    debug_xml,
                )
            )
    assert sorted(export_preview_xml(spark, data_dir).collect()) == sorted(expected)


def test_preview_ignores_reprints_and_publishes_nothing(spark, awkward_dir, state_dir):
    store = open_state(spark, awkward_dir, state_dir, attach=SHOP_TABLES)
    inbox = Shop.open(spark, awkward_dir)
    result_df = run_command("preview", store, inbox, Settings(allow_reprint=True))
    assert_matches_definition(result_df, "preview_receipts", awkward_dir)
    assert store.latest().number == 1


def test_order_attributes_include_all_input_columns(spark, make_shop):
    requests = [{"request_id": 1, "order_id": "5"}, {"request_id": 2, "order_id": "5x"}]
    shop_dir = make_shop(shop_orders=[order(5), order(6)], preview_requests=requests)
    export = Shop.open(spark, shop_dir)
    orders_df = export.orders.withColumns(
        {"gift.wrap": lit(True), "name": lit(None).cast("int")}
    )
    shop = Shop.of(shop_orders=orders_df, preview_requests=export.requests)
    attributes = order_attributes(spark, shop).select("name", "value").collect()
    assert [name for name, _ in attributes] == orders_df.columns
    assert attributes[-2:] == [("gift.wrap", "true"), ("name", "")]
