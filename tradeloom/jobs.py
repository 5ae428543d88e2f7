"""Registry of jobs that can be run by name, grouped by business area."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tradeloom.plans import ad_hoc
from tradeloom.plans.claims import audits, settlement
from tradeloom.plans.inbox import (
    invoice_headers,
    invoice_requests,
    scheduler_log,
    schema_events,
)
from tradeloom.plans.inventory import fulfilment, valuation
from tradeloom.plans.ledger import direct, indirect, weekly
from tradeloom.plans.ledger import reports as ledger_reports
from tradeloom.plans.maintenance import (
    archive,
    backup,
    corrections,
    exports,
    load_testing,
    monthly_sales,
    numbering,
)
from tradeloom.plans.quality import counts, keys, lines, staff_rules
from tradeloom.plans.replenishment import (
    allocation,
    forecast,
    headers,
    orders,
    pricing,
    scope,
    stock,
    targets,
    units,
)
from tradeloom.plans.retailers import credit, fields, history, master, search, view
from tradeloom.plans.retailers import reports as retailer_reports
from tradeloom.plans.sales import (
    coverage,
    documents,
    geography,
    invoicing,
    mix,
    promotions,
    rankings,
    revenue,
    salvage,
    subtotals,
)
from tradeloom.plans.staff import access, payroll, people
from tradeloom.streaming import retailers as retailer_streams
from tradeloom.streaming import sales as sales_streams
from tradeloom.streaming import stock as stock_streams

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, list[Job]] = {
    "sales": [
        revenue.net_sales,
        revenue.gross_vs_list,
        revenue.sell_in_vs_sell_out,
        revenue.business_month_sales,
        subtotals.sales_rollup,
        subtotals.sales_cube,
        subtotals.sales_pivot_by_channel,
        geography.geo_hierarchy,
        promotions.scheme_payout,
        promotions.sales_under_schemes,
        promotions.unpivot_discounts,
        salvage.salvage_by_region,
        rankings.top_skus_per_distributor,
        rankings.retailer_rankings,
        rankings.lines_above_average,
        rankings.running_sales_total,
        invoicing.invoice_history_windows,
        invoicing.invoice_listing_page,
        invoicing.approx_invoice_bands,
        coverage.unsold_brands,
        coverage.idle_retailers,
        coverage.assortment_retention,
        coverage.approx_retailer_reach,
        coverage.product_sales_totals,
        mix.sales_mix_angles,
        documents.document_date_fields,
        documents.load_time_fields,
        documents.localized_document_dates,
        documents.billing_arithmetic,
    ],
    "ledger": [
        weekly.weekly_ledger,
        indirect.ledger_indirect_sales,
        indirect.ledger_indirect_returns,
        indirect.accounts_on_both_lists,
        indirect.monthly_returns,
        direct.ledger_direct_billing,
        ledger_reports.ledger_control_totals,
        ledger_reports.rep_sales_details,
        ledger_reports.rep_sales_summary,
    ],
    "replenishment": [
        orders.suggested_orders,
        orders.suggested_orders_from_uploads,
        orders.allocation_adjusted_orders,
        headers.supersede_orders,
        scope.planning_sku_map,
        scope.due_distributors,
        targets.effective_overrides,
        targets.target_stock,
        units.order_units,
        stock.stock_on_hand,
        stock.stock_in_transit,
        allocation.allocation_balance,
        pricing.build_price_list,
        forecast.demand_forecast,
        forecast.distributor_demand,
    ],
    "inventory": [valuation.closing_stock_value, fulfilment.apply_sales_to_stock],
    "claims": [
        audits.claims_missing_tax,
        audits.claim_journal_trace,
        settlement.publish_together,
    ],
    "retailers": [
        master.merge_retailer_master,
        master.append_with_identity,
        master.rebuild_retailer_master,
        master.deduplicate_contacts,
        history.retailer_change_feed,
        history.retailer_column_audit,
        view.align_with_distributors,
        view.delete_through_view,
        credit.load_credit_limits,
        retailer_reports.programme_members,
        retailer_reports.retailer_status_counts,
        retailer_reports.contact_overlap,
        retailer_reports.sound_alike_retailers,
        search.search_retailers,
        fields.retailer_text_fields,
        fields.retailer_label_fields,
        fields.convert_typed_text,
    ],
    "staff": [
        people.staff_ages,
        people.recent_hires,
        people.reporting_chain,
        payroll.tenure_raise,
        payroll.payroll_grouping_sets,
        payroll.nth_highest_salary,
        payroll.salary_comparison,
        access.users_by_role,
        access.user_coverage,
    ],
    "inbox": [
        invoice_requests.load_invoice_requests,
        invoice_headers.apply_invoice_requests,
        schema_events.ddl_audit_log,
        scheduler_log.job_history_report,
        scheduler_log.strict_job_log_load,
    ],
    "quality": [
        keys.check_unique_keys,
        keys.check_foreign_keys,
        staff_rules.check_staff_rules,
        lines.zero_value_audit,
        lines.find_resent_lines,
        counts.profile_tables,
        counts.reconcile_copies,
    ],
    "maintenance": [
        exports.export_new_rows,
        exports.set_export_mark,
        archive.archive_sales_by_year,
        archive.refresh_live_tables,
        monthly_sales.reload_sales_months,
        corrections.reprice_sales,
        corrections.purge_trade_lines,
        numbering.shared_document_sequence,
        numbering.consolidate_with_guids,
        backup.remote_table_copy,
        load_testing.generate_test_sales,
    ],
    "streaming": [
        retailer_streams.record_retailer_history,
        retailer_streams.follow_retailer_master,
        sales_streams.follow_daily_net_sales,
        stock_streams.consume_stock_uploads,
    ],
    "ad hoc": [ad_hoc.run_statement],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs
}
