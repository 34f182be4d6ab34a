"""Tests for the print cycle on persisted state: committed output and crash recovery."""

from dataclasses import replace
from datetime import datetime
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.by_hand import NOW, ReferenceState
from tests.comparing import (
    assert_matches_definition,
    assert_state_matches,
    assert_same_rows,
)
from tests.shops import make_status_entry, make_order_line, order, read_table, result
from tillroll.plans.changes import merge_order_changes
from tillroll.plans.commands import print_cycle, run_command
from tillroll.plans.dispatch import (
    SENT_ITEMS,
    dispatch_history,
    dispatch_receipts,
    mark_dispatched,
    resume_dispatch,
    retry_failed_prints,
)
from tillroll.plans.receipts import export_receipts_xml, receipt_lines
from tillroll.plans.responses import dispatch_responses, printer_responses
from tillroll.plans.state import compact, load_shop_snapshot
from tillroll.settings import DETERMINISTIC_SETTINGS, Settings
from tillroll.sources.schemas import COLUMNS, ORDERS, PRODUCTS, SHOP_TABLES, SchemaError
from tillroll.sources.shop import Shop
from tillroll.sources.store import Store


def load_modified_tables(spark, data_dir, **transforms):
    """Load the export as DataFrames, applying the given per-table transforms."""
    shop = Shop.open(spark, data_dir)
    return Shop.of(
        **{
            name: transforms.get(name, lambda df: df)(shop.table(name))
            for name in COLUMNS
        }
    )


def test_dispatch_commits_all_output_exactly_once(spark, awkward_dir, state_dir):
    reference = ReferenceState.open(awkward_dir)
    sent_df = dispatch_receipts(spark, awkward_dir, state_dir=state_dir)
    assert {row.orders_id for row in sent_df.collect()} == reference.dispatch()
    state = Store(spark, state_dir).latest()
    assert_state_matches(state.shop(fallback=Shop.open(spark, awkward_dir)), reference)
    assert_same_rows(
        state.read(SENT_ITEMS).drop("version"), receipt_lines(spark, awkward_dir)
    )

    rerun_df = dispatch_receipts(spark, awkward_dir, state_dir=state_dir)
    assert (rerun_df.collect(), rerun_df.dtypes) == ([], sent_df.dtypes)
    assert Store(spark, state_dir).latest().number == state.number


def test_responses_paginate_receipts_and_can_be_rebuilt_from_state(
    spark, awkward_dir, state_dir
):
    exported_rows = sorted(export_receipts_xml(spark, awkward_dir).collect())
    envelope = (
        '<?xml version="1.0" encoding="utf-8"?><root><receipts>{}</receipts></root>'
    )

    def iter_expected_pages(ids_per_page):
        for page, rows in groupby(
            exported_rows, lambda row: row.orders_id // ids_per_page * ids_per_page
        ):
            elements = [row.xml for row in rows]
            yield 2, page, len(elements), envelope.format("".join(elements))

    assert_same_rows(
        dispatch_responses(spark, awkward_dir, state_dir=state_dir),
        iter_expected_pages(1000),
    )
    rerun_df = dispatch_responses(spark, awkward_dir, state_dir=state_dir)
    assert_same_rows(rerun_df, [(2, 0, 0, envelope.format(""))])
    state = Store(spark, state_dir).latest()
    assert_same_rows(
        printer_responses(state, DETERMINISTIC_SETTINGS, page_ids=10),
        iter_expected_pages(10),
    )

    small_pages = sorted(
        printer_responses(state, DETERMINISTIC_SETTINGS, page_bytes=2000).collect()
    )
    bodies = [
        row.document.split("<receipts>")[1].split("</receipts>")[0]
        for row in small_pages
    ]
    assert "".join(bodies) == "".join(row.xml for row in exported_rows)
    assert (
        len({row.page for row in small_pages})
        == len(small_pages)
        > len([*iter_expected_pages(1000)])
    )
    for body in bodies:
        body_without_first_receipt = "<receipt ".join(
            ["", *body.split("<receipt ")[2:]]
        )
        assert len(body_without_first_receipt.encode()) < 2000


def test_dispatch_run_time_defaults_to_current_time(spark, make_shop, state_dir):
    start = datetime.now().replace(microsecond=0)
    dispatch_receipts(spark, make_shop(shop_orders=[order(1)]), Settings(), state_dir)
    history_row = Store(spark, state_dir).latest().shop().history.first()
    assert start <= history_row.date_added <= datetime.now()


@pytest.mark.parametrize("writes_before_stop", [1, 3, 5])
def test_resumed_dispatch_matches_uninterrupted_run(
    spark, awkward_dir, state_dir, writes_before_stop
):
    audit_df = resume_dispatch(
        spark, awkward_dir, state_dir=state_dir, writes_before_stop=writes_before_stop
    )
    assert_matches_definition(audit_df, "resume_dispatch", awkward_dir)
    reference = ReferenceState.open(awkward_dir)
    reference.dispatch()
    state = Store(spark, state_dir).latest()
    assert_state_matches(state.shop(fallback=Shop.open(spark, awkward_dir)), reference)
    assert len(list(Path(state_dir).glob("tables/*/*"))) == 5 + writes_before_stop


def test_each_new_print_failure_is_retried_once(spark, make_shop, state_dir):
    orders = [order(1, 18), order(2, 18), order(3, 18), order(4, 17), order(5, 18)]
    results = [
        result(1, 1, 1, errorcode=12),
        result(2, 1, 0),
        result(3, 2, 2, errorcode=12),
        result(4, 3, 1, errorcode=12),
        result(5, 3, 2),
        result(6, 4, 1, errorcode=12),
    ]
    shop_dir = make_shop(
        shop_orders=orders,
        shop_products=[make_order_line(1, 1, "100")],
        shop_history=[make_status_entry(1, 18, "2024-01-01")] * 2,
        printer_results=results,
    )
    retried_df = retry_failed_prints(spark, shop_dir, state_dir=state_dir)
    assert_same_rows(retried_df, [(1, 12, 2, 123, None, 123)])
    assert retry_failed_prints(spark, shop_dir, state_dir=state_dir).isEmpty()
    stored_shop = Store(spark, state_dir).latest().shop()
    assert_same_rows(stored_shop.orders, read_table(shop_dir, ORDERS))
    new_history_rows = [
        row[:2] for row in stored_shop.history.collect() if row.date_added == NOW
    ]
    assert sorted(new_history_rows) == [(1, 17), (1, 18)]

    updated_shop_dir = make_shop(
        printer_results=[*results, result(7, 1, 1, errorcode=11)]
    )
    retried_df = retry_failed_prints(spark, updated_shop_dir, state_dir=state_dir)
    assert_same_rows(retried_df, [(1, 11, 3, 123, None, 123)])


def test_print_cycle_matches_reference_before_and_after_compaction(
    spark, data_dir, state_dir
):
    reference = ReferenceState.open(data_dir)
    initial_statuses = {
        orders_id: row["orders_status"] for orders_id, row in reference.orders.items()
    }
    sent_ids = reference.dispatch()
    reference.apply(read_table(data_dir, "printer_payloads"))
    history_counts = reference.history_counts()
    receipt_numbers = {
        orders_id: row["receipts_nr"] for orders_id, row in reference.register.items()
    }
    expected = [
        (
            orders_id,
            initial_statuses[orders_id],
            row["orders_status"],
            orders_id in sent_ids,
            history_counts[orders_id],
            receipt_numbers.get(orders_id),
        )
        for orders_id, row in reference.orders.items()
    ]
    assert_same_rows(print_cycle(spark, data_dir, state_dir=state_dir), expected)
    assert_state_matches(Store(spark, state_dir).latest().shop(), reference)

    compacted_state = compact(Store(spark, state_dir))
    assert not any(table.increments for table in compacted_state.tables.values())
    assert_state_matches(compacted_state.shop(), reference)


def test_unknown_command_writes_nothing(spark, state_dir):
    with pytest.raises(ValueError, match="unknown command"):
        run_command("print", Store(spark, state_dir), Shop.of(), DETERMINISTIC_SETTINGS)
    assert not Path(state_dir).exists()


def test_mark_dispatched_is_idempotent(spark, awkward_dir, state_dir):
    first_run_df = mark_dispatched(spark, awkward_dir, state_dir=state_dir)
    assert_same_rows(
        mark_dispatched(spark, awkward_dir, state_dir=state_dir), first_run_df
    )
    first_version = Store(spark, state_dir).version(1)
    assert_same_rows(first_version.read(ORDERS), read_table(awkward_dir, ORDERS))


def test_only_new_runs_append_to_history(spark, make_shop, state_dir):
    shop_dir = make_shop(shop_orders=[order(1)])
    next_day_settings = replace(DETERMINISTIC_SETTINGS, run_time=datetime(2024, 2, 2))
    run_settings = (
        DETERMINISTIC_SETTINGS,
        DETERMINISTIC_SETTINGS,
        next_day_settings,
        DETERMINISTIC_SETTINGS,
    )
    assert [
        dispatch_history(spark, shop_dir, settings, state_dir).count()
        for settings in run_settings
    ] == [1, 1, 2, 2]


def test_run_after_clock_rollback_counts_as_new_run(spark, make_shop, state_dir):
    shop_dir = make_shop(shop_orders=[order(1)])
    run_settings = [
        replace(DETERMINISTIC_SETTINGS, run_time=datetime(2023, 10, 29, 2, minute))
        for minute in (50, 10, 10)
    ]
    assert [
        dispatch_history(spark, shop_dir, settings, state_dir).count()
        for settings in run_settings
    ] == [1, 2, 2]


def test_merge_preserves_other_columns_and_is_idempotent(spark, awkward_dir, state_dir):
    shop = load_modified_tables(
        spark, awkward_dir, shop_orders=lambda df: df.withColumn("action", lit("gift"))
    )
    merged_by_id = {
        row.orders_id: row
        for row in merge_order_changes(spark, shop, state_dir).collect()
    }
    original_by_id = {row.orders_id: row for row in shop.orders.collect()}
    expected = [
        (*row[:5], *original_by_id.get(orders_id, [None] * 9)[5:])
        for orders_id, row in merged_by_id.items()
    ]
    rerun_df = merge_order_changes(spark, shop, state_dir)
    assert_same_rows(
        rerun_df, [(*row[:-1], "unchanged") for row in merged_by_id.values()]
    )
    assert_same_rows(Store(spark, state_dir).latest().read(ORDERS), expected)


def test_stale_change_does_not_revert_dispatch(spark, make_shop, state_dir):
    def merge_and_dispatch(change_ids):
        changes = [
            {"change_id": change_id, **order(7, 18 if change_id == 4 else 17)}
            for change_id in change_ids
        ]
        shop_dir = make_shop(order_changes=changes)
        merge_order_changes(spark, shop_dir, state_dir)
        return dispatch_receipts(spark, shop_dir, state_dir=state_dir).count()

    # As in the streaming job, change 3 only repeats the ready status, so it triggers no dispatch.
    # Changes 4 and 5 reset the order by moving it out of that status and back.
    assert [*map(merge_and_dispatch, [[2], [1, 2], [2, 3], [3, 4, 5]])] == [1, 0, 0, 1]


def test_print_cycle_preserves_undeclared_order_columns(spark, awkward_dir, state_dir):
    extra_columns = {name: lit("x") for name in ("total", "new_status", "gift.wrap")}
    shop = load_modified_tables(
        spark, awkward_dir, shop_orders=lambda df: df.withColumns(extra_columns)
    )
    print_cycle(spark, shop, state_dir=state_dir)
    stored_df = Store(spark, state_dir).latest().read(ORDERS)
    assert_same_rows(stored_df.drop("orders_status"), shop.orders.drop("orders_status"))


def test_snapshot_matches_source_tables(spark, awkward_dir, state_dir):
    first_run_df = load_shop_snapshot(spark, awkward_dir, state_dir)
    assert_same_rows(load_shop_snapshot(spark, awkward_dir, state_dir), first_run_df)
    state = Store(spark, state_dir).latest()
    assert state.number == 2
    for table in SHOP_TABLES:
        assert_same_rows(state.read(table), read_table(awkward_dir, table))


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.drop("final_price"),
        lambda df: df.withColumn("final_price", lit(1.5)),
    ],
    ids=["missing", "mistyped"],
)
def test_schema_mismatch_commits_nothing(
    spark, make_shop, awkward_dir, state_dir, damage
):
    shop_dir = make_shop()
    invalid_df = damage(Shop.open(spark, awkward_dir).products)
    invalid_df.write.parquet(f"{shop_dir}/{PRODUCTS}.parquet", mode="overwrite")
    with pytest.raises(SchemaError, match="final_price"):
        load_shop_snapshot(spark, shop_dir, state_dir)
    assert Store(spark, state_dir).latest().number == 0
