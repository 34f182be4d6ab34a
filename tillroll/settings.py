"""Shop-specific and per-run configuration."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import datetime
from decimal import Decimal

# The status a printer reports for a finished receipt; 0, 1 and 3 mean it is not printed.
PRINTER_DONE = 2

# The printer's code for a discount given as an amount, as opposed to a percentage.
DISCOUNT_BY_AMOUNT = 1

# Row classes in the totals table, excluding discounts.
SUBTOTAL_CLASS = "ot_subtotal"
SHIPPING_CLASS = "ot_shipping"
FEE_CLASS = "ot_payment"
TAX_CLASS = "ot_tax"
TOTAL_CLASS = "ot_total"


@dataclass(frozen=True)
class Settings:
    """Business parameters passed to every job. Jobs read nothing from the environment."""

    # Order statuses: ready to print, sent to the printer (or failed there), printed.
    ready_status: int = 17
    sent_status: int = 18
    printed_status: int = 19
    cancelled_status: int = 5

    # Payment modules booked as card, matched exactly. Everything else is cash.
    card_methods: tuple[str, ...] = (
        "przelewy24",
        "payu",
        "tpay",
        "stripe",
        "card",
        "blik",
    )
    # Row classes in the totals table that represent discounts.
    discount_classes: tuple[str, ...] = (
        "ot_coupon",
        "ot_discount",
        "ot_discount_coupon",
    )

    # Maximum difference between the computed and charged totals that counts as rounding.
    rounding_tolerance: Decimal = Decimal("0.05")
    # The printer's maximum item name length, in UTF-8 bytes.
    name_bytes: int = 40
    # Whether receipts include their attempt count, which the printer requires for a reprint.
    allow_reprint: bool = False
    # The VAT rate printed for shipping: a percentage, or "zw" for exempt.
    shipping_vat: str = "23"
    # The language of new register entries.
    language_id: int = 1

    # Text templates for receipts and shop tables. Placeholders refer to printer result fields.
    shipping_name: str = "Przesyłka"
    sent_comment: str = "Wysłano do drukarki fiskalnej"
    retry_comment: str = "Ponowiono wydruk paragonu"
    error_comment: str = "Błąd druku [{errorcode}]: {errorstr}"
    printed_comment: str = "Wydrukowano paragon fiskalny. Numer: {nodoc}"
    register_comment: str = "Paragon fiskalny nr {nodoc}"

    # The shop-local timestamp for written rows. If None, the clock is read once per batch.
    run_time: datetime | None = None

    def __post_init__(self) -> None:
        if len({self.ready_status, self.sent_status, self.printed_status}) != 3:
            raise ValueError("the ready, sent and printed statuses must differ")
        if self.rounding_tolerance < 0:
            raise ValueError("rounding_tolerance must not be negative")
        if self.name_bytes < 4:
            raise ValueError("name_bytes must leave room for any one character")
        if not (
            isinstance(self.shipping_vat, str)
            and re.fullmatch(r"[\w.]+", self.shipping_vat)
        ):
            raise ValueError("shipping_vat must be a text such as '23' or 'zw'")
        if self.run_time is not None and self.run_time.tzinfo is not None:
            raise ValueError("run_time is shop-local time and takes no zone")

    def now(self) -> datetime:
        """Return `run_time` if set, otherwise the current time."""
        return self.run_time or datetime.now().replace(microsecond=0)

    def pinned(self) -> Settings:
        """Return a copy with a fixed `run_time`, so all rows in a batch share one timestamp."""
        return replace(self, run_time=self.now())


# Default for jobs that run on an export: a fixed run time makes their output reproducible.
# Commands that run on live state have no default, and the CLI uses the system clock.
DETERMINISTIC_SETTINGS = Settings(run_time=datetime(2024, 2, 1))
