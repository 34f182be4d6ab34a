"""Builders for small shop test datasets. All data, including malformed text, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.sources.schemas import COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,4)": pa.decimal128(15, 4),
    "decimal(7,4)": pa.decimal128(7, 4),
}


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in COLUMNS[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    temp_path.rename(path)


def write_shop(data_dir: Path, **tables: list[dict]) -> str:
    for table in COLUMNS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def to_decimal(value: str | int | None) -> Decimal | None:
    return None if value is None else Decimal(value)


def order(orders_id: int, status: int | None = 17, **columns) -> dict:
    return {
        "orders_id": orders_id,
        "orders_status": status,
        "invoice_dokument": 0,
        **columns,
    }


def make_change_feed(*status_changes: tuple[int, int], first_id: int = 1) -> list[dict]:
    """Build change records with consecutive IDs from (orders_id, status) pairs."""
    return [
        {"change_id": change_id, **order(*change)}
        for change_id, change in enumerate(status_changes, first_id)
    ]


def make_order_line(
    line_id: int,
    orders_id: int,
    net_price: str | None,
    rate: str | None = "23",
    **columns,
) -> dict:
    return {
        "orders_products_id": line_id,
        "orders_id": orders_id,
        "products_name": "Kubek",
        "products_price": to_decimal(net_price),
        "products_quantity": to_decimal(1),
        "products_tax": to_decimal(rate),
        "final_price": to_decimal(net_price),
        **columns,
    }


def total(
    orders_id: int,
    total_class: str,
    value: str | None,
    sort_order: int = 1,
    title="Razem",
) -> dict:
    return {
        "orders_id": orders_id,
        "class": total_class,
        "title": title,
        "value": to_decimal(value),
        "sort_order": sort_order,
    }


def make_status_entry(orders_id: int, status: int, timestamp: str) -> dict:
    return {
        "orders_id": orders_id,
        "orders_status_id": status,
        "date_added": datetime.fromisoformat(timestamp),
    }


def result(
    payload_id: int,
    orders_id: int,
    status: int,
    timestamp: str = "2024-01-05",
    **columns,
) -> dict:
    return {
        "payload_id": payload_id,
        "pos": 0,
        "orders_id": orders_id,
        "status": status,
        "received_at": datetime.fromisoformat(timestamp),
        **columns,
    }


def make_payload(payload_id: int, *results: dict, body: str | None = None) -> dict:
    if results:
        body = f"<root>{''.join(map(_result_element, results))}</root>"
    return {"payload_id": payload_id, "body": body, "received_at": datetime(2024, 1, 5)}


def _result_element(attributes: dict) -> str:
    non_null_attrs = {
        name: value for name, value in attributes.items() if value is not None
    }
    return "<receipt{}/>".format(
        "".join(f" {k}={quoteattr(str(v))}" for k, v in non_null_attrs.items())
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "0",
    "Kubek",
    "kubek ",
    "ż" * 25,
    "a" * 39 + "ł",
    "a" * 38 + "🌿x",
    "a" * 40,
    "a" * 41,
    'A & "B" <C>',
    "tab\tline\nreturn\r",
    "bell\x07 nul\x00 \uffff",
    "～",
    "🌿",
    "e\u0301",
    "it's \\1 $1 %s {x}",
    "next\x85line\u2028",
]
TAX_IDS = [
    None,
    None,
    "",
    "0",
    "00",
    " ",
    "-",
    "brak",
    "0000000017",
    "PL0000000017",
    "pl 000-000-00-17",
    "PLPL0000000017",
    "0000000018",
    "0000000030",
    "0000000023",
    "0000000023\n",
    "０000000017",
    "1 & <2>",
]
PAYMENT_METHODS = [
    None,
    "",
    "blik",
    "BLIK",
    " blik",
    "payu ",
    "card",
    "cash",
    "\tcard",
    "bli\u212a",
]
NUMBER_TEMPLATES = [
    "{}",
    "{}",
    "{}",
    " {}",
    "\t\n{}abc",
    "+{}",
    "{}.9",
    "{}.",
    "{}e0",
    "{}0e-1",
    "00{}",
    "-{}",
    "{},5",
    "{}e",
    "E{}",
    ".{}e1",
    "",
    "0",
    "１２",
    "{}e999",
    "9223372036854775808",
    "- {}",
    None,
]
DATES = [
    None,
    "",
    "0",
    "2023-03-26 02:30:00",
    "2024-01-31 10:00:00",
    "2023-02-30 10:00:00",
    "0000-00-00 00:00:00",
    "2024-01-31T10:00:00",
    "2024-01-31 10:00:00 ",
    "2024-1-3 1:00:00",
    "2024-01-31 24:00:00",
    "2024-01-31 23:59:60",
    "31.01.2024 10:00",
    "2024-01-31 10:00:00\n",
]
EDGE_CASE_RECEIPT_NUMBERS = [
    None,
    "",
    "ręczny 1",
    "/5",
    "A/B/5",
    "A/",
    "A/5\n",
    "A/ 5",
    " A/5",
    "A/５",
    "a/9",
    "A/999999999999999999",
    "A/9999999999999999999",
    "B\nC/3",
    "B\nC/7",
]
# Synthetic POST bodies: malformed payloads, and well-formed ones that are easy to parse incorrectly.
EDGE_CASE_PAYLOAD_BODIES = [
    None,
    "",
    "0",
    "00",
    " \n",
    "timeout",
    "<root>",
    '<root><receipt id="1" status="2"/>',
    '<root><receipt id="1" errorstr="a & b"/></root>',
    '<root><receipt id="1" id="2"/></root>',
    '<root><receipt id="2" status="2"/></root>junk',
    '<root><receipt id="2" status="2"/></root><root/>',
    ' <?xml version="1.0"?><root/>',
    "<root/>",
    "<root>text</root>",
    '<receipt id="3" status="2"/>',
    '<root><receipts><receipt id="3" status="2"/></receipts></root>',
    "<root><receipt/></root>",
    '<root><RECEIPT id="3" status="2"/><receipt ID="4" status="2"/></root>',
    '<root><!-- <receipt id="3" status="2"/> --><![CDATA[<receipt id="3"/>]]></root>',
    "<a><receipt id='5' status='2' nodoc='&#322;&amp;'>x<receipt id='6' status='2'/></receipt></a>",
    '\ufeff<?xml version="1.0" encoding="utf-8"?>\n<r><receipt errorcode="-1"/></r>\n<!-- c -->',
    '<!DOCTYPE r [<!ENTITY n "7">]><r><receipt id="&n;" status="2" errorcode="9e9"/></r>',
]


def generate_edge_case_shop(seed: int, n_orders: int = 60) -> dict[str, list[dict]]:
    """Generate shop tables with nulls, ties, duplicates and boundary values.

    Order 1 is a hot key, accounting for about a third of the rows that reference an order.
    """
    rng = random.Random(seed)
    choice = rng.choice
    order_ids = [-3, 0, *range(1, n_orders), 2**62]

    def random_order_id():
        return 1 if rng.random() < 1 / 3 else choice([*order_ids, None, None, 900, 901])

    def random_timestamp():
        # The dates cover both daylight saving transitions, plus month and year boundaries.
        day = choice(
            ["2023-03-25", "2023-03-26", "2023-10-29", "2023-12-31", "2024-01-01"]
        )
        offset = timedelta(
            minutes=30 * rng.randrange(8), microseconds=choice([0, 0, 0, 1, 600_000])
        )
        return datetime.fromisoformat(choice([day] * 9 + ["2024-02-01"])) + offset

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def random_receipt_number():
        return choice(
            [f"A/{rng.randrange(90):0{choice([1, 4])}d}"] * 4
            + [choice(EDGE_CASE_RECEIPT_NUMBERS)]
        )

    def format_raw_number(number):
        template = choice(NUMBER_TEMPLATES + ["{}"] * 15)
        return None if template is None or number is None else template.format(number)

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 20
        return rng.sample(rows, len(rows))

    def random_feed_fields():
        return {
            "orders_status": maybe_null(choice([17, 17, 17, 18, 18, 19, 5])),
            "invoice_dokument": maybe_null(choice([0] * 7 + [1, 2])),
            "customers_nip": choice(TAX_IDS),
            "payment_method": choice(PAYMENT_METHODS),
        }

    orders = [
        {
            "orders_id": orders_id,
            **random_feed_fields(),
            **(
                {"orders_status": 17, "invoice_dokument": 0}
                if orders_id in (0, 1)
                else {}
            ),
            "customers_id": maybe_null(rng.randrange(-2, 25)),
            "date_purchased": maybe_null(random_timestamp()),
            "customers_note": choice(EDGE_CASE_TEXTS),
        }
        for orders_id in order_ids
    ]

    net_prices = [
        "16.5",
        "1.5",
        "8.13",
        "100",
        "0",
        "-16.5",
        "0.0041",
        "-0.004",
        "99999999.9999",
    ]
    quantities = ["1", "2", "0.5", "2.0004", "-0.0004", "-1.0005"]
    products = [
        make_order_line(
            line_id,
            random_order_id(),
            maybe_null(choice(net_prices)),
            maybe_null(
                choice(["23", "23", "8", "5.5", "5", "0", "-0.5", "-100", "999.9999"])
            ),
            products_name=choice(EDGE_CASE_TEXTS),
            products_price=to_decimal(maybe_null(choice(net_prices))),
            products_quantity=to_decimal(maybe_null(choice(quantities))),
            products_id=maybe_null(choice([1] * 7 + list(range(15)))),
        )
        for line_id in rng.sample(range(-50, 5000), n_orders * 3)
    ]

    totals = []
    for orders_id in [*order_ids, *[1] * 25, None, 900]:
        gross_subtotal = sum(
            row["final_price"] * (100 + row["products_tax"]) / 100
            for row in products
            if row["orders_id"] == orders_id
            if None not in (row["final_price"], row["products_tax"])
        )
        shipping = choice(["14.99", "14.995", "0", "0.004", "-5"])
        discrepancy = choice(
            ["0", "0.01", "-0.05", "0.05", "0.0549", "0.055", "-0.005", "0.0049", "3"]
        )
        values_by_class = {
            "ot_total": str(
                round(
                    gross_subtotal + to_decimal(shipping) + to_decimal(discrepancy), 4
                )
            ),
            "ot_shipping": shipping,
        }
        extra_classes = ["ot_coupon", "ot_discount", "ot_discount_coupon"] * 2 + [
            "ot_total",
            "ot_shipping",
            "ot_subtotal",
            "ot_payment",
            "ot_tax",
            "OT_TOTAL",
            None,
        ]
        rows = [
            (total_class, value)
            for total_class, value in values_by_class.items()
            if maybe_null(total_class)
        ]
        rows += [
            (choice(extra_classes), choice(["-10", "-0.01", "-0.004", "0", "7.505"]))
            for _ in range(2)
        ]
        for total_class, value in rows[: choice([2, 3, 4])]:
            totals.append(
                total(
                    orders_id,
                    total_class,
                    maybe_null(value),
                    choice([None, 1, 1, 2]),
                    choice(EDGE_CASE_TEXTS),
                )
            )

    history = [
        {
            "orders_id": random_order_id(),
            "orders_status_id": maybe_null(choice([1, 5, 17, 17, 18, 18, 18, 19, 19])),
            "date_added": maybe_null(random_timestamp()),
            "customer_notified": maybe_null(0),
            "comments": choice(EDGE_CASE_TEXTS),
        }
        for _ in range(n_orders * 10)
    ]

    receipts = [
        {
            "orders_id": orders_id,
            "receipts_language_id": maybe_null(2),
            "receipts_nr": random_receipt_number(),
            "receipts_date_sell": maybe_null(random_timestamp()),
            "receipts_date_generated": maybe_null(random_timestamp()),
            "receipts_date_modified": maybe_null(random_timestamp()),
            "receipts_payment_type": choice(PAYMENT_METHODS),
            "receipts_comments": choice(EDGE_CASE_TEXTS),
        }
        for orders_id in [*rng.sample(order_ids, n_orders * 2 // 3), 900]
    ]

    def random_result_fields():
        return {
            "status": maybe_null(choice([0, 1, 2, 2, 2, 3])),
            "nodoc": random_receipt_number(),
            "date": choice(DATES),
            "errorcode": choice([None, 0, 0, 0, 21, 21, -1]),
            "errorstr": choice(
                [None, "", " po 12 ms ", "po 3 ms", "Po 3 ms", "\t<a & b>", "３"]
            ),
        }

    result_keys = rng.sample(
        [(n * 1000, pos) for n in range(n_orders * 2) for pos in range(4)], 300
    )
    results = [
        {
            "payload_id": payload_id,
            "pos": pos,
            "orders_id": random_order_id(),
            "received_at": random_timestamp(),
        }
        | random_result_fields()
        for payload_id, pos in result_keys
    ]

    def random_raw_result():
        fields = {"id": random_order_id(), **random_result_fields()}
        return fields | {
            name: format_raw_number(fields[name])
            for name in ("id", "status", "errorcode")
        }

    bodies = [
        make_payload(0, *(random_raw_result() for _ in range(choice([1, 2, 7]))))[
            "body"
        ]
        for _ in range(50)
    ]
    confirmations = [
        {
            "id": row["orders_id"],
            "status": 2,
            "nodoc": row["receipts_nr"],
            "date": choice(DATES[:6]),
        }
        for row in receipts[:12]
    ]
    payloads = [
        {"payload_id": n * 7, "body": body, "received_at": random_timestamp()}
        for n, body in enumerate(
            [
                *with_duplicates(bodies + EDGE_CASE_PAYLOAD_BODIES),
                make_payload(0, *confirmations)["body"],
            ]
        )
    ]

    changes = [
        {
            "change_id": n * 3,
            "orders_id": random_order_id() or 0,
            "changed_at": maybe_null(random_timestamp()),
        }
        | random_feed_fields()
        for n in range(n_orders * 3)
    ]
    requests = [
        {"request_id": n, "order_id": format_raw_number(random_order_id())}
        for n in range(n_orders * 3)
    ]

    return {
        "shop_orders": orders,
        "shop_products": products,
        "shop_totals": with_duplicates(totals),
        "shop_history": with_duplicates(
            [make_status_entry(1, 18, "2023-10-29 02:30"), *history]
        ),
        "shop_receipts": receipts,
        "printer_payloads": rng.sample(payloads, len(payloads)),
        "printer_results": results,
        "order_changes": with_duplicates(changes),
        "preview_requests": requests,
    }
