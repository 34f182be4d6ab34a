"""Test each report on a small dataset against manually calculated expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal as D
from hashlib import sha256

import pytest

from tests.comparing import assert_matches_definition, assert_same_rows
from tests.shops import (
    make_status_entry,
    make_order_line,
    order,
    make_payload,
    result,
    total,
    write_shop,
)
from tillroll.catalog import JOBS
from tillroll.definitions import has_definition

CASES = {}


def register_case(
    name: str, columns: str, expected: list[tuple], **tables: list[dict]
) -> None:
    CASES[name] = columns.split(), expected, tables


def make_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(f"2024-{text}")


def jan(day: int) -> date:
    return date(2024, 1, day)


def logged(orders_id: int | None, *entries: str) -> list[dict]:
    """Log rows from texts such as '17 01-05 10:00'."""
    return [
        make_status_entry(orders_id, int(entry[:2]), f"2024-{entry[3:]}")
        for entry in entries
    ]


def make_receipt(
    orders_id: int,
    receipt_number: str | None = "A/1",
    sold: str | None = "01-05",
    **overrides,
) -> dict:
    return {
        "orders_id": orders_id,
        "receipts_nr": receipt_number,
        "receipts_date_sell": make_timestamp(sold),
        **overrides,
    }


def make_sale_line(
    line_id: int,
    orders_id: int | None,
    product_id: int | None,
    vat_rate="23",
    **overrides,
) -> dict:
    return make_order_line(
        line_id, orders_id, "10", vat_rate, products_id=product_id, **overrides
    )


def make_change(
    change_id: int, orders_id: int, changed_at: str | None, status=19, **overrides
) -> dict:
    return {
        "change_id": change_id,
        "changed_at": make_timestamp(changed_at),
        **order(orders_id, status, **overrides),
    }


def make_closing(closing_id: int, series: str | None, closed_at: str, *metrics) -> dict:
    metric_names = ("first_counter", "last_counter", "n_receipts", "gross")
    return {
        "closing_id": closing_id,
        "series": series,
        "closed_at": make_timestamp(closed_at),
    } | dict(zip(metric_names, metrics))


register_case(
    "vat_summary",
    "sale_month vatrate n_items gross vat net",
    [
        ("2024-01", "23", 2, D("133.00"), D("24.87"), D("108.13")),
        ("2024-01", "5", 1, D("10.57"), D("0.50"), D("10.07")),
        ("2024-01", "all", 3, D("143.57"), D("25.37"), D("118.20")),
        ("2024-02", "0", 1, 7, 0, 7),
        ("2024-02", "all", 1, 7, 0, 7),
    ],
    shop_orders=[order(1), order(2, 5, invoice_dokument=1), order(3)],
    shop_products=[
        make_order_line(1, 1, "100"),
        make_order_line(2, 1, "10", "5.5"),
        make_order_line(3, 2, "7", "0"),
        make_order_line(4, 3, "50"),
        make_order_line(5, 4, "50"),
    ],
    shop_totals=[total(1, "ot_shipping", "10"), total(1, "ot_total", "143.57")],
    shop_receipts=[
        make_receipt(1),
        make_receipt(2, sold="02-01"),
        make_receipt(3, sold=None),
        make_receipt(4),
    ],
)
register_case(
    "tax_id_turnover",
    "tax_id sale_month n_receipts amount largest",
    [("0123456789", "2024-01", 2, D("30.005"), 20), ("0123456789", "unknown", 1, 0, 0)],
    shop_orders=[
        order(n, customers_nip=tax_id)
        for n, tax_id in enumerate(
            ["PL 012-345-67-89", *["0123456789"] * 3, "123456789"], 1
        )
    ],
    shop_totals=[
        total(1, "ot_total", "10.005"),
        total(1, "ot_total", "11"),
        total(2, "ot_total", "20"),
        total(2, "ot_total", "5", sort_order=2),
        total(4, "ot_total", "99"),
    ],
    shop_receipts=[
        make_receipt(1),
        make_receipt(2),
        make_receipt(3, sold=None),
        make_receipt(5),
    ],
)
register_case(
    "payment_method_mix",
    "payment_method tender_type near_miss n_orders amount order_share",
    [
        ("blik", "card", False, 2, D("12.5"), 0.4),
        (" BLIK ", "cash", True, 1, 3, 0.2),
        ("", "cash", False, 1, 0, 0.2),
        (None, "cash", False, 1, 0, 0.2),
    ],
    shop_orders=[
        *(
            order(n, payment_method=method)
            for n, method in enumerate(["blik", "blik", " BLIK ", "", None])
        ),
        order(5, payment_method="blik", invoice_dokument=None),
    ],
    shop_totals=[
        total(n, "ot_total", value)
        for n, value in [(0, "10"), (1, "2.5"), (2, "3"), (5, "9")]
    ],
)
register_case(
    "discount_usage",
    "discount_class discountname n_rows n_orders granted not_shown",
    [("ot_coupon", "LATO", 3, 2, 12, 7), ("ot_discount", "", 2, 2, 9, 9)],
    shop_orders=[order(1), order(2)],
    shop_totals=[
        *[total(1, "ot_coupon", "-5", 1, "LATO")] * 2,
        total(1, "ot_discount", "-9", 1, None),
        total(2, "ot_discount", None, None, ""),
        total(2, "ot_coupon", "2", 1, "LATO"),
        total(2, "OT_COUPON", "-4", 1, "LATO"),
        total(3, "ot_coupon", "-8", 1, "LATO"),
    ],
)
register_case(
    "printer_check_failures",
    "orders_id check_name expected actual gap",
    [(2, "tender", 113, D("112.99"), D("-0.01")), (3, "items", 120, 123, 3)],
    shop_orders=[order(1), order(2), order(3), order(4, 18)],
    shop_products=[make_order_line(n, n, "100") for n in range(1, 5)],
    shop_totals=[
        *(total(n, "ot_coupon", "-10") for n in (1, 2, 4)),
        total(1, "ot_total", "113"),
        total(2, "ot_total", "112.99"),
        total(3, "ot_shipping", "-3"),
    ],
)
register_case(
    "rounding_gap_report",
    "order_month kind n_orders diff_sum max_abs_diff",
    [
        ("2024-01", "exact", 1, 0, 0),
        ("2024-01", "corrected", 2, D("-0.04"), D("0.05")),
        ("2024-01", "ignored", 1, D("0.06"), D("0.06")),
        ("2024-01", "discounted", 1, -3, 3),
        ("unknown", "no_products", 1, D("0.01"), D("0.01")),
    ],
    shop_orders=[
        *(order(n, date_purchased=make_timestamp("01-31 23:59")) for n in range(5)),
        order(5),
    ],
    shop_products=[make_order_line(n, n, "100") for n in range(5)],
    shop_totals=[
        total(4, "ot_coupon", "-3"),
        *(
            total(n, "ot_total", value)
            for n, value in enumerate(
                ["123", "122.95", "123.01", "123.06", "120", "0.01"]
            )
        ),
    ],
)
register_case(
    "totals_balance",
    "orders_id subtotal shipping fees discounts charged n_unknown gap balanced",
    [
        (1, 100, 20, 2, 8, D("114.05"), 2, D("0.05"), True),
        (2, D("0.0501"), 0, 0, 0, 0, 0, D("-0.0501"), False),
    ],
    shop_totals=[
        total(1, "ot_subtotal", "100"),
        *[total(1, "ot_shipping", "10")] * 2,
        total(1, "ot_payment", "2"),
        total(1, "ot_coupon", "-5"),
        total(1, "ot_discount", "3"),
        total(1, "ot_tax", "19"),
        total(1, "OT_TOTAL", "1"),
        total(1, None, "1"),
        total(1, "ot_total", "114.05"),
        total(2, "ot_subtotal", "0.0501"),
        total(2, "ot_total", None),
        total(None, "ot_total", "1"),
    ],
)
register_case(
    "line_amount_mismatches",
    "orders_products_id item_total expected cause",
    [
        (2, D("0.37"), D("0.36"), "rounding"),
        (3, D("12.30"), D("24.60"), "unit_only"),
        (4, D("12.30"), 0, "missing_value"),
        (5, D("11.07"), D("12.30"), "other"),
    ],
    shop_products=[
        make_order_line(1, 1, "10"),
        make_order_line(2, 1, "0.1", products_quantity=D(3), final_price=D("0.3001")),
        make_order_line(3, None, "10", products_quantity=D(2)),
        make_order_line(4, 1, "10", products_quantity=None),
        make_order_line(5, 1, "10", final_price=D(9)),
        make_order_line(6, 1, "10", None),
    ],
)
register_case(
    "line_sums",
    "orders_id n_lines line_sum last_line_id",
    [(1, 2, D("12.30"), 2)],
    shop_products=[
        make_order_line(1, 1, "10"),
        make_order_line(2, 1, None),
        make_order_line(3, None, "10"),
    ],
)
register_case(
    "repeated_order_lines",
    "first_line_id orders_id products_id n_copies surplus_gross",
    [(2, 1, 7, 2, D("24.60"))],
    shop_products=[
        *(make_sale_line(n, 1, 7) for n in (9, 2, 4)),
        make_sale_line(1, 1, 7, "8"),
        make_sale_line(3, 2, 7),
        *(make_sale_line(n, 1, None) for n in (5, 6)),
        *(make_sale_line(n, None, 7) for n in (7, 8)),
    ],
)
register_case(
    "printed_name_collisions",
    "printed_name n_products first_product n_lines n_rates",
    [("a" * 39, 2, 3, 3, 2), ("", 2, 5, 2, 1)],
    shop_products=[
        make_sale_line(n, 1, product_id, vat_rate, products_name=name)
        for n, (product_id, vat_rate, name) in enumerate(
            [
                (4, "5", "a" * 39 + "ł"),
                (3, "5.5", "a" * 39),
                (3, "23", "a" * 39),
                (5, None, None),
                (6, "0", ""),
                (7, "23", "Kubek"),
                (8, "23", "kubek"),
                (None, "23", "Kubek"),
            ]
        )
    ],
)
register_case(
    "vat_rate_changes",
    "products_id change_day old_rate new_rate n_lines",
    [(7, jan(2), 8, 23, 1), (7, jan(20), 23, D("5.5"), 2)],
    shop_orders=[
        *(order(n, date_purchased=make_timestamp(f"01-{n:02}")) for n in (1, 2, 3, 20)),
        order(9),
    ],
    shop_products=[
        make_sale_line(n, day, 7, vat_rate)
        for n, (day, vat_rate) in enumerate(
            [
                (1, "8"),
                (2, "8"),
                (2, "23"),
                (3, "23"),
                (9, "0"),
                (20, "23"),
                *[(20, "5.5")] * 2,
            ]
        )
    ],
)
register_case(
    "orphan_rows",
    "table_name orders_id n_rows",
    [
        ("shop_products", None, 2),
        ("shop_totals", 2, 2),
        ("shop_receipts", 2, 1),
        ("printer_results", 0, 1),
    ],
    shop_orders=[order(1)],
    shop_products=[
        make_order_line(1, 1, "1"),
        make_order_line(2, None, "1"),
        make_order_line(3, None, "1"),
    ],
    shop_totals=[total(2, "ot_total", "1")] * 2,
    shop_history=logged(1, "17 01-05"),
    shop_receipts=[make_receipt(1), make_receipt(2)],
    printer_results=[result(1, 0, 2)],
)
register_case(
    "status_history_mismatches",
    "orders_id orders_status logged_status logged_at finding",
    [
        (2, 17, 18, make_timestamp("01-05"), "differs"),
        (3, None, 17, make_timestamp("01-06"), "differs"),
        (4, 17, None, None, "no_history"),
    ],
    shop_orders=[order(1), order(2), order(3, None), order(4)],
    shop_history=[
        *logged(1, "19 01-04", "17 01-05"),
        *logged(2, "18 01-05", "17 01-05"),
        *logged(3, "17 01-06"),
        {"orders_id": 4, "orders_status_id": 17},
    ],
)
register_case(
    "register_reconciliation",
    "orders_id orders_status receipts_nr finding",
    [
        (2, None, "", "unknown_order"),
        (3, 19, None, "not_registered"),
        (4, 18, "A/1", "invoice_order"),
        (5, None, None, "not_marked_printed"),
        (6, 19, "", "no_number"),
    ],
    shop_orders=[
        order(1, 19, invoice_dokument=None),
        order(3, 19),
        order(4, 18, invoice_dokument=2),
        order(5, None),
        order(6, 19),
        order(7, 18),
    ],
    shop_receipts=[
        make_receipt(1),
        make_receipt(2, ""),
        make_receipt(4),
        make_receipt(5, None),
        make_receipt(6, ""),
    ],
)
register_case(
    "receipt_number_gaps",
    "series gap_from gap_to n_missing",
    [("A", 5, 9, 5), ("A", 11, 11, 1)],
    shop_receipts=[
        make_receipt(n, receipt_number)
        for n, receipt_number in enumerate(
            "A/3|A/004|A/4|A/10|A/12|a/7|A/7 |A/1/7|/1|/5".split("|")
        )
    ],
)
register_case(
    "double_printed_orders",
    "orders_id n_numbers n_reports first_nr last_nr",
    [(1, 2, 3, "A/2", "A/2")],
    printer_results=[
        result(1, 1, 2, nodoc="A/2"),
        result(2, 1, 2, nodoc="A/2", pos=1),
        result(2, 1, 2, nodoc="A/1", errorcode=12),
        result(3, 1, 1, nodoc="A/3"),
        *(
            result(n, 2, 2, nodoc=receipt_number)
            for n, receipt_number in enumerate(["A/4", "A/4", "", None], 4)
        ),
        *(result(n, None, 2, nodoc=f"A/{n}") for n in (8, 9)),
    ],
)
AUDIT_SAMPLE_IDS = sorted(range(51), key=lambda n: sha256(b"audit:%d" % n).digest())[:2]
register_case(
    "audit_sample",
    "orders_id sale_month tender_type stratum_size",
    [
        *((n, "2024-01", "card", 51) for n in AUDIT_SAMPLE_IDS),
        (51, "2024-01", "cash", 1),
        (-52, "unknown", "cash", 1),
    ],
    shop_receipts=[
        *(make_receipt(n, receipts_payment_type="blik") for n in range(51)),
        make_receipt(51, receipts_payment_type="BLIK"),
        make_receipt(-52, sold=None),
    ],
)
register_case(
    "printer_daily_reports",
    "series sale_day n_receipts first_counter last_counter n_unregistered n_misdated gross taken",
    [
        ("A", jan(5), 3, 1, 6, 2, 2, D("135.30"), D("125.30")),
        ("A", jan(6), 1, 2, 2, 0, 0, 0, 0),
        ("B", jan(5), 1, 4, 4, 0, 0, 0, 0),
    ],
    shop_products=[make_order_line(1, 1, "100"), make_order_line(2, 2, "10")],
    shop_totals=[total(1, "ot_coupon", "-10"), total(1, "ot_total", "113")],
    shop_receipts=[
        make_receipt(1, "A/1"),
        make_receipt(2, "A/6"),
        make_receipt(3, "A/6"),
        make_receipt(4, "A/2", "01-06"),
        make_receipt(5, "A/3", None),
        make_receipt(6, "B/4"),
    ],
)
register_case(
    "closing_reconciliation",
    "series sale_day closing_id finding n_printed n_registered gross_gap",
    [
        ("A", jan(1), 2, "agrees", 1, 1, 0),
        ("A", jan(2), 3, "gross_differs", 1, 1, D("0.01")),
        ("A", jan(3), 4, "counters_differ", 1, 1, 0),
        ("A", jan(4), 5, "count_differs", 2, 1, 7),
        ("A", jan(5), None, "no_closing", None, 1, None),
        ("A", jan(6), 6, "agrees", 0, 0, 0),
    ],
    shop_products=[make_order_line(n, n, "100") for n in range(1, 6)],
    shop_receipts=[make_receipt(n, f"A/{n}", f"01-0{n}") for n in range(1, 6)],
    printer_closings=[
        make_closing(1, "A", "01-01 22:00", 1, 1, 9, D(9)),
        make_closing(2, " a", "01-01 21:00", 1, 1, 1, D(123)),
        make_closing(3, "A", "01-02", 2, 2, 1, D("123.01")),
        make_closing(4, "A", "01-03", 3, None, 1, D(123)),
        make_closing(5, "A", "01-04", 4, 5, 2, D(130)),
        make_closing(6, "A", "01-06", None, None, 0, D(0)),
        make_closing(7, " ", "01-05", 5, 5, 1, D(123)),
    ],
)
register_case(
    "receipt_sequence_breaks",
    "orders_id counter finding previous_orders_id seconds_after",
    [
        (1, 1, "repeated", 2, None),
        (4, 2, "repeated", 3, None),
        (5, 3, "backdated", 2, -3600),
        (6, 3, "repeated", 5, 0),
    ],
    shop_receipts=[
        make_receipt(1, "A/1", None),
        make_receipt(2, "A/1", "01-05 10:00"),
        make_receipt(3, "A/2", None),
        make_receipt(4, "A/02", None),
        *(
            make_receipt(n, f"A/{counter}", "01-05 09:00")
            for n, counter in [(5, 3), (6, 3), (7, 9)]
        ),
        make_receipt(8, "B/10", "01-01"),
    ],
)
register_case(
    "recording_delays",
    "order_month sale_month n_orders amount max_delay_days",
    [
        ("2024-01", "2024-02", 2, 20, 3),
        ("2024-01", "unknown", 1, 10, None),
        ("2024-01", "unrecorded", 1, 10, None),
    ],
    shop_orders=[
        *(
            order(n, status, date_purchased=make_timestamp("01-31 23:00"))
            for n, status in enumerate([19, 5, 18, 19, 2])
        ),
        order(5, 19, invoice_dokument=1),
    ],
    shop_totals=[total(n, "ot_total", "10") for n in range(6)],
    shop_receipts=[
        make_receipt(n, sold=sold)
        for n, sold in [(0, "02-01"), (1, "02-03"), (3, None), (5, "02-09")]
    ],
)
register_case(
    "receipts_to_correct",
    "orders_id reason old_value new_value change_id",
    [
        (1, "cancelled", None, "5", 3),
        (1, "invoice", "0", "2", 3),
        (1, "tax_id", "0", "123", 3),
        (1, "tender", "blik", None, 3),
    ],
    shop_receipts=[
        make_receipt(n, receipts_date_generated=make_timestamp("01-05"))
        for n in (1, 2, 3)
    ],
    order_changes=[
        make_change(1, 1, "01-04", 5),
        make_change(2, 1, "01-05", None, customers_nip="0", payment_method="blik"),
        *[make_change(3, 1, None, 5, invoice_dokument=2, customers_nip="123")] * 2,
        make_change(4, 2, "01-04", payment_method="blik"),
        make_change(5, 2, "01-06", 5),
        make_change(
            6,
            2,
            "01-07",
            invoice_dokument=None,
            customers_nip="",
            payment_method="payu",
        ),
        make_change(7, 3, "01-06", 5),
    ],
)
register_case(
    "resent_payloads",
    "payload_id first_payload_id copy_no delay_seconds",
    [(4, 2, 1, 90), (9, 2, 2, -1)],
    printer_payloads=[
        make_payload(2, body="<a") | {"received_at": make_timestamp("01-05 10:00")},
        make_payload(9, body="<a")
        | {"received_at": make_timestamp("01-05 09:59:58.5")},
        make_payload(4, body="<a")
        | {"received_at": make_timestamp("01-05 10:01:30.9")},
        *(
            make_payload(n, body=body)
            for n, body in enumerate(["<A", "<a ", "0", "0", None, None], 10)
        ),
    ],
)
register_case(
    "print_error_summary",
    "errorcode pattern n_errors n_orders n_recovered first_seen last_seen",
    [
        (12, "Line #", 4, 2, 1, make_timestamp("01-03"), make_timestamp("01-07")),
        (-1, "", 1, 1, 0, make_timestamp("01-05"), make_timestamp("01-05")),
    ],
    printer_results=[
        result(1, 1, 1, "2024-01-07", errorcode=12, errorstr=" Line 7 "),
        result(2, 1, 2),
        result(3, 2, 1, errorcode=12, errorstr="Line 120"),
        result(4, 2, 2, errorcode=0),
        result(5, 2, 1, errorcode=12, errorstr="Line 3"),
        result(6, 2, 2, errorcode=-1),
        result(7, None, 1, "2024-01-03", errorcode=12, errorstr="Line 3"),
    ],
)
register_case(
    "print_latency",
    "sent_day n_sent n_printed p50_seconds p95_seconds max_seconds",
    [(jan(5), 5, 4, 10, 86400, 86400), (jan(6), 1, 0, None, None, None)],
    shop_history=[
        *logged(1, "18 01-05 10:00", "19 01-05 10:00"),
        *logged(2, "18 01-05 10:00", "19 01-05 10:00:10.9", "19 01-05 11:00"),
        *logged(3, "19 01-05 09:00", "18 01-05 10:00", "19 01-05 10:01"),
        *logged(4, "18 01-05 10:00", "18 01-06 09:00", "19 01-06 10:00"),
        *logged(5, "18 01-05 10:00"),
        *logged(6, "19 01-05 10:00", "18 01-06 10:00"),
        *logged(None, "18 01-07"),
    ],
)
register_case(
    "status_intervals",
    "orders_id seq orders_status valid_from valid_to n_entries",
    [
        (1, 1, 17, make_timestamp("01-05"), make_timestamp("01-05"), 1),
        (1, 2, 18, make_timestamp("01-05"), make_timestamp("01-08"), 3),
        (1, 3, 17, make_timestamp("01-08"), None, 1),
        (2, 1, 17, make_timestamp("01-09"), None, 1),
    ],
    shop_history=[
        *logged(1, "17 01-08", "18 01-05", "17 01-05", "18 01-06", "18 01-06"),
        *logged(2, "17 01-09"),
        {"orders_id": 2, "orders_status_id": 19},
    ],
)
register_case(
    "status_transitions",
    "from_status to_status n_moves n_orders mean_seconds max_seconds",
    [(17, 18, 3, 2, 10.0, 20), (18, 18, 1, 1, 60.0, 60), (18, 17, 1, 1, 120.0, 120)],
    shop_history=[
        *logged(
            1, "18 01-05 10:00", "17 01-05 10:00", "18 01-05 10:01", "18 01-05 10:01"
        ),
        *logged(1, "17 01-05 10:03", "18 01-05 10:03:20"),
        *logged(2, "17 01-05 10:00", "18 01-05 10:00:10.9"),
    ],
)
register_case(
    "daily_backlog",
    "backlog_day n_ready n_sent",
    [(jan(1), 0, 0), (jan(2), 1, 1), (jan(3), 1, 1), (jan(4), 1, 0), (jan(5), 1, 0)],
    shop_history=[
        *logged(1, "01 01-01", "17 01-02 23:59:59", "17 01-05"),
        *logged(2, "18 01-02", "17 01-02", "17 01-04 08:00", "19 01-04 09:00"),
        *logged(None, "17 01-09"),
    ],
)
register_case(
    "print_funnel",
    "week_start n_orders n_ready n_sent n_printed n_retried",
    [(jan(1), 4, 3, 2, 1, 1), (jan(8), 1, 0, 0, 0, 0)],
    shop_orders=[
        *(order(n, date_purchased=make_timestamp("01-07 23:59")) for n in (1, 2, 3, 4)),
        order(5, date_purchased=make_timestamp("01-08")),
        order(6, date_purchased=make_timestamp("01-08"), invoice_dokument=1),
        order(7),
    ],
    shop_history=[
        *logged(1, "17 01-09", "17 01-09", "18 01-09", "19 01-09"),
        *logged(2, "19 01-08", "17 01-09", "18 01-10", "17 01-11"),
        *logged(3, "18 01-08", "17 01-09", "19 01-10"),
        *logged(4, "18 01-09", "19 01-10"),
    ],
)
register_case(
    "approx_looping_orders",
    "orders_id n_entries",
    [(1, 1496), (2, 3)],
    shop_history=[
        *logged(1, "18 01-05") * 1496,
        *logged(2, "18 01-05") * 3,
        *logged(3, "18 01-05", *["17 01-05"] * 9),
        *logged(None, "18 01-05") * 9,
    ],
)


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    """Run the selected test cases concurrently and return their futures by job name."""

    def run_case(name: str, shop_dir: str) -> None:
        columns, expected, _ = CASES[name]
        actual_df = JOBS[name](spark, shop_dir)
        assert_same_rows(
            [[row[c] for c in columns] for row in actual_df.collect()], expected
        )
        if has_definition(name):
            assert_matches_definition(actual_df, name, shop_dir)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    shop_dirs = {
        name: write_shop(tmp_path_factory.mktemp(name), **CASES[name][2])
        for name in job_names
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_case, name, shop_dir)
            for name, shop_dir in shop_dirs.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(checks, name):
    checks[name].result()
