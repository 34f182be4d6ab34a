"""Job registry. Each job takes a SparkSession and an export directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.models import completion, outliers, print_failures, vat_rates, volume
from tillroll.plans import (
    changes,
    commands,
    dispatch,
    preview,
    receipts,
    resending,
    responses,
    results,
    salvage,
    state,
    steps,
)
from tillroll.reports import (
    amounts,
    buyers,
    corrections,
    estimates,
    fiscal,
    integrity,
    lifecycle,
    printers,
    products,
    register,
    sales,
)
from tillroll.streaming import bursts, matching, monitors, overdue, takings
from tillroll.streaming.dispatch import stream_dispatch
from tillroll.streaming.live import run_live_shop
from tillroll.streaming.results import stream_results

Job = Callable[..., DataFrame]

SECTIONS: dict[str, list[Job]] = {
    "The print cycle": [
        state.load_shop_snapshot,
        changes.merge_order_changes,
        dispatch.dispatch_receipts,
        responses.dispatch_responses,
        results.apply_results,
        dispatch.retry_failed_prints,
        resending.retry_unprinted_orders,
        commands.print_cycle,
        dispatch.resume_dispatch,
    ],
    "Single writes of the cycle": [
        dispatch.mark_dispatched,
        dispatch.dispatch_history,
        results.rejected_payloads,
        results.apply_result_status,
        results.result_history,
        results.upsert_receipts,
        salvage.salvage_printer_results,
    ],
    "Pending receipts": [
        receipts.receipt_headers,
        receipts.receipt_lines,
        receipts.printable_lines,
        receipts.receipt_documents,
        receipts.reprint_steps,
        receipts.export_receipts_xml,
    ],
    "Preview": [
        preview.preview_receipts,
        preview.export_preview_xml,
        preview.totals_breakdown,
        preview.order_attributes,
    ],
    "Intermediate tables": [
        steps.eligible_orders,
        receipts.gross_lines,
        steps.line_sums,
        receipts.order_header_totals,
        steps.discount_rows,
        receipts.first_discount,
        steps.order_amounts,
        receipts.reconcile_totals,
        steps.tender_split,
        steps.adjust_last_line,
        steps.shipping_lines,
        results.parse_results,
        steps.classify_results,
        steps.latest_result,
        steps.printed_receipts,
        steps.resolve_requests,
    ],
    "Sales": [
        sales.daily_takings,
        sales.vat_summary,
        sales.top_products,
        sales.tax_id_turnover,
        sales.payment_method_mix,
        sales.discount_usage,
        amounts.discount_by_vat_rate,
        buyers.buyer_groups,
        estimates.approx_receipt_quantiles,
        estimates.approx_distinct_buyers,
    ],
    "Checks on orders": [
        amounts.printer_check_failures,
        amounts.rounding_gap_report,
        amounts.totals_balance,
        amounts.line_amount_mismatches,
        products.repeated_order_lines,
        buyers.invalid_tax_ids,
        products.printed_name_collisions,
        products.vat_rate_changes,
        integrity.orphan_rows,
        integrity.status_history_mismatches,
    ],
    "Audits of the register": [
        register.register_reconciliation,
        register.register_drift,
        register.receipt_number_gaps,
        register.double_printed_orders,
        register.receipt_conflict_groups,
        register.audit_sample,
        corrections.receipts_to_correct,
        fiscal.printer_daily_reports,
        fiscal.closing_reconciliation,
        fiscal.receipt_sequence_breaks,
        fiscal.recording_delays,
    ],
    "Printers and order flow": [
        printers.stranded_orders,
        printers.resent_payloads,
        printers.print_error_summary,
        printers.print_latency,
        printers.printer_clock_offsets,
        lifecycle.status_intervals,
        lifecycle.status_transitions,
        lifecycle.daily_backlog,
        lifecycle.print_funnel,
        estimates.approx_looping_orders,
    ],
    "Models": [
        print_failures.print_failure_model,
        vat_rates.vat_rate_model,
        volume.receipt_volume_forecast,
        completion.print_completion_odds,
        outliers.unusual_receipts,
    ],
    "Streams": [
        stream_dispatch,
        stream_results,
        run_live_shop,
        monitors.stream_order_status,
        monitors.stream_payload_health,
        monitors.stream_error_rates,
        bursts.stream_error_bursts,
        matching.stream_result_matching,
        overdue.stream_overdue_prints,
        takings.stream_daily_takings,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in SECTIONS.values() for job in jobs}
