"""Row-by-row reference implementations for testing Spark job logic that SQL cannot express."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from datetime import datetime
from fractions import Fraction
from operator import itemgetter
from typing import NamedTuple
from xml.etree import ElementTree

from tests.shops import read_table
from tillroll.sources.schemas import COLUMNS, ORDERS

NOW = datetime(2024, 2, 1)


class PrinterResult(NamedTuple):
    payload_id: int
    pos: int
    orders_id: int
    status: int
    nodoc: str
    date: str
    errorcode: int
    errorstr: str


def leading_integer(text: str | None) -> int:
    match = re.match(
        r"\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)", text or "", re.ASCII
    )
    value = int(Fraction(match[1])) if match else 0
    return value if -(2**63) <= value < 2**63 else 0


def parse_strict_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp if str(timestamp) == text else None


def get_rejection_reason(body: str | None) -> str | None:
    if body in (None, "", "0"):
        return "empty"
    try:
        ElementTree.fromstring(body)
    except ElementTree.ParseError:
        return "malformed"
    return None


def parse_printer_results(payloads: list[dict]) -> list[PrinterResult]:
    """Parse the printer results from all valid payloads, in arrival order."""
    return [
        PrinterResult(
            payload["payload_id"],
            pos,
            orders_id=leading_integer(receipt.get("id")),
            **{
                name: leading_integer(receipt.get(name))
                for name in ("status", "errorcode")
            },
            **{name: receipt.get(name, "") for name in ("nodoc", "date", "errorstr")},
        )
        for payload in sorted(payloads, key=itemgetter("payload_id"))
        if not get_rejection_reason(payload["body"])
        for pos, receipt in enumerate(
            ElementTree.fromstring(payload["body"]).findall("receipt")
        )
    ]


@dataclass
class ReferenceState:
    """In-memory model of the three tables that the print cycle updates."""

    orders: dict[int, dict]
    register: dict[int, dict]
    history: list[tuple]
    logged: Counter = field(default_factory=Counter)
    registered: set[int] = field(default_factory=set)

    @classmethod
    def open(cls, data_dir: str) -> ReferenceState:
        orders, register = (
            {row["orders_id"]: row for row in read_table(data_dir, table)}
            for table in ("shop_orders", "shop_receipts")
        )
        history = [tuple(row.values()) for row in read_table(data_dir, "shop_history")]
        return cls(orders, register, history)

    def dispatch(self) -> set[int]:
        get_state = itemgetter("orders_status", "invoice_dokument")
        dispatched_ids = {
            orders_id
            for orders_id, row in self.orders.items()
            if get_state(row) == (17, 0)
        }
        for orders_id in dispatched_ids:
            self._move(orders_id, 18, "Wysłano do drukarki fiskalnej")
        return dispatched_ids

    def apply(self, payloads: list[dict]) -> None:
        for result in parse_printer_results(payloads):
            if result.status == 2 and result.orders_id in self.orders:
                self._register(result)
            if result.errorcode:
                comment = f"Błąd druku [{result.errorcode}]: {result.errorstr}"
                self._move(result.orders_id, 18, comment)
            elif result.status == 2:
                comment = f"Wydrukowano paragon fiskalny. Numer: {result.nodoc}"
                self._move(result.orders_id, 19, comment)

    def run_live(
        self, changes: list[dict], payloads: list[dict]
    ) -> list[tuple[int, int, int]]:
        """Replay both streams in ID order and return (change ID, order ID, step) per dispatch."""
        events = {(row["change_id"], 0): row for row in changes}
        events |= {(row["payload_id"], 1): row for row in payloads}
        eligible_ids, dispatches = set(), []
        for (_, is_payload), row in sorted(events.items()):
            if is_payload:
                self.apply([row])
                continue
            orders_id = row["orders_id"]
            is_eligible = (row["orders_status"], row["invoice_dokument"]) == (17, 0)
            order = self.orders.setdefault(orders_id, dict.fromkeys(COLUMNS[ORDERS]))
            preserved = {"orders_status": order["orders_status"]} if is_eligible else {}
            order.update(
                {name: row[name] for name in row.keys() & order.keys()}, **preserved
            )
            if is_eligible and orders_id not in eligible_ids:
                step = sum(entry[:2] == (orders_id, 18) for entry in self.history)
                dispatches.append((row["change_id"], orders_id, step))
                self._move(orders_id, 18, "Wysłano do drukarki fiskalnej")
            eligible_ids = (
                eligible_ids | {orders_id}
                if is_eligible
                else eligible_ids - {orders_id}
            )
        return dispatches

    def history_counts(self) -> Counter:
        return Counter(row[0] for row in self.history)

    def _move(self, orders_id: int, status: int, comment: str) -> None:
        self.orders.get(orders_id, {})["orders_status"] = status
        self.history.append((orders_id, status, NOW, 0, comment))
        self.logged[orders_id] += 1

    def _register(self, result: PrinterResult) -> None:
        existing = self.register.get(result.orders_id, {})
        payment_method = self.orders[result.orders_id]["payment_method"]
        self.registered.add(result.orders_id)
        self.register[result.orders_id] = {
            "orders_id": result.orders_id,
            "receipts_language_id": existing.get("receipts_language_id", 1),
            "receipts_nr": result.nodoc,
            "receipts_date_sell": (
                NOW if result.date in ("", "0") else parse_strict_timestamp(result.date)
            ),
            "receipts_date_generated": existing.get("receipts_date_generated", NOW),
            "receipts_date_modified": NOW,
            "receipts_payment_type": existing.get(
                "receipts_payment_type", payment_method
            ),
            "receipts_comments": f"Paragon fiskalny nr {result.nodoc}",
        }
