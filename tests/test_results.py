"""Test printer payload processing against manual calculations and a row-by-row reference."""

import re
from collections import defaultdict
from datetime import timedelta
from statistics import median_low

from tests import by_hand
from tests.by_hand import NOW, ReferenceState
from tests.comparing import assert_same_rows
from tests.shops import order, read_table
from tillroll.reports.printers import printer_clock_offsets, stranded_orders
from tillroll.reports.register import register_drift


def expected_rejects(data_dir):
    return [
        (row["payload_id"], reason, row["body"], row["received_at"])
        for row in read_table(data_dir, "printer_payloads")
        if (reason := by_hand.get_rejection_reason(row["body"]))
    ]


def test_register_drift_matches_reference(spark, data_dir):
    reference = ReferenceState.open(data_dir)
    results = by_hand.parse_printer_results(read_table(data_dir, "printer_payloads"))
    latest_printed = {
        r.orders_id: r
        for r in results
        if r.status == 2 and r.orders_id in reference.orders
    }
    expected = []
    for orders_id, result in latest_printed.items():
        receipt = reference.register.get(orders_id, {})
        findings = {
            "missing": not receipt,
            "number": receipt.get("receipts_nr") != result.nodoc,
            "sale_date": by_hand.parse_strict_timestamp(result.date)
            not in (None, receipt.get("receipts_date_sell")),
        }
        if finding := next(filter(findings.get, findings), None):
            receipt_numbers = (result.nodoc, receipt.get("receipts_nr"))
            expected.append((orders_id, finding, *receipt_numbers, result.payload_id))
    assert_same_rows(register_drift(spark, data_dir), expected)


def test_stranded_orders_match_reference(spark, data_dir):
    reference = ReferenceState.open(data_dir)
    parsed = by_hand.parse_printer_results(read_table(data_dir, "printer_payloads"))
    causes_by_order = defaultdict(list)
    for row in [
        *read_table(data_dir, "printer_results"),
        *(r._asdict() for r in parsed),
    ]:
        cause = (
            "printed"
            if row["status"] == 2
            else "failed" if row["errorcode"] else "in_progress"
        )
        causes_by_order[row["orders_id"] or 0].append(cause)
    expected = []
    for orders_id in (
        key for key, row in reference.orders.items() if row["orders_status"] == 18
    ):
        cause = min(
            causes_by_order[orders_id],
            key=["printed", "failed", "in_progress"].index,
            default="unanswered",
        )
        last_sent_at = max(
            (
                row[2]
                for row in reference.history
                if row[:2] == (orders_id, 18) and row[2]
            ),
            default=None,
        )
        waiting_hours = last_sent_at and (NOW - last_sent_at) // timedelta(hours=1)
        expected.append(
            (
                orders_id,
                cause,
                len(causes_by_order[orders_id]),
                last_sent_at,
                waiting_hours,
            )
        )
    assert_same_rows(stranded_orders(spark, data_dir), expected)


def test_clock_offsets_match_reference(spark, data_dir):
    payloads = read_table(data_dir, "printer_payloads")
    parsed = [
        row | result._asdict()
        for row in payloads
        for result in by_hand.parse_printer_results([row])
    ]
    offsets_by_series_day = defaultdict(list)
    for row in [*read_table(data_dir, "printer_results"), *parsed]:
        number_match = re.fullmatch("([^/]+)/[0-9]{1,18}", row["nodoc"] or "")
        if row["status"] == 2 and number_match:
            printer_time = by_hand.parse_strict_timestamp(row["date"] or "")
            offset = printer_time and int(
                (printer_time - row["received_at"]).total_seconds()
            )
            offsets_by_series_day[number_match[1], row["received_at"].date()].append(
                offset
            )
    expected = []
    for group_key, offsets in offsets_by_series_day.items():
        valid_offsets = [offset for offset in offsets if offset is not None]
        offset_stats = (
            (median_low(valid_offsets), abs(median_low(valid_offsets)) > 900)
            if valid_offsets
            else (None, None)
        )
        expected.append((*group_key, len(offsets), len(valid_offsets), *offset_stats))
    assert_same_rows(printer_clock_offsets(spark, data_dir), expected)
