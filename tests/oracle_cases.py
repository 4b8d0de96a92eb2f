"""Queries that have a DuckDB statement of their result, with that statement."""

from ledgerkit.operators import campaigns, facts, history, kmeans, quality, reports
from ledgerkit.plans import reports as jobs
from ledgerkit.plans import text_jobs
from ledgerkit.sources import landing

CASES = {
    "customer_rfm": (jobs.run_customer_rfm, campaigns.CUSTOMER_RFM_SQL),
    "purchase_facts": (jobs.run_purchase_facts, facts.PURCHASE_FACTS_SQL),
    "customers_in_country_range": (jobs.run_customers_in_country_range, reports.CUSTOMERS_IN_COUNTRY_RANGE_SQL),
    "customer_totals": (jobs.run_customer_totals, reports.CUSTOMER_TOTALS_SQL),
    "customer_summary": (jobs.run_customer_summary, reports.CUSTOMER_SUMMARY_SQL),
    "customer_summary_capped": (jobs.run_customer_summary_capped, reports.CUSTOMER_SUMMARY_CAPPED_SQL),
    "country_summary": (jobs.run_country_summary, reports.COUNTRY_SUMMARY_SQL),
    "country_summary_bounded": (jobs.run_country_summary_bounded, reports.COUNTRY_SUMMARY_BOUNDED_SQL),
    "inactive_customers": (jobs.run_inactive_customers, reports.INACTIVE_CUSTOMERS_SQL),
    "country_activity": (jobs.run_country_activity, reports.COUNTRY_ACTIVITY_SQL),
    "top_customers_per_country": (jobs.run_top_customers_per_country, reports.TOP_CUSTOMERS_PER_COUNTRY_SQL),
    "country_customer_totals": (jobs.run_country_customer_totals, reports.COUNTRY_CUSTOMER_TOTALS_SQL),
    "country_range_totals": (jobs.run_country_range_totals, reports.COUNTRY_RANGE_TOTALS_SQL),
    "customer_latest": (jobs.run_customer_latest, quality.CUSTOMER_LATEST_SQL),
    "customer_earliest": (jobs.run_customer_earliest, quality.CUSTOMER_EARLIEST_SQL),
    "purchase_latest": (jobs.run_purchase_latest, quality.PURCHASE_LATEST_SQL),
    "purchases_with_country": (jobs.run_purchases_with_country, quality.PURCHASES_WITH_COUNTRY_SQL),
    "orphan_purchases": (jobs.run_orphan_purchases, quality.ORPHAN_PURCHASES_SQL),
    "repeated_customer_ids": (jobs.run_repeated_customer_ids, quality.REPEATED_CUSTOMER_IDS_SQL),
    "duplicate_purchases": (jobs.run_duplicate_purchases, quality.DUPLICATE_PURCHASES_SQL),
    "unusable_purchases": (jobs.run_unusable_purchases, quality.UNUSABLE_PURCHASES_SQL),
    "tagged_union": (jobs.run_tagged_union, quality.TAGGED_UNION_SQL),
    "invalid_points": (jobs.run_invalid_points, kmeans.INVALID_POINTS_SQL),
    "kmeans_assign": (jobs.run_kmeans_assign, kmeans.KMEANS_ASSIGN_SQL),
    "kmeans_step": (jobs.run_kmeans_step, kmeans.KMEANS_STEP_SQL),
    "cluster_stats": (jobs.run_cluster_stats, kmeans.CLUSTER_STATS_SQL),
    "kmeans_cost": (jobs.run_kmeans_cost, kmeans.KMEANS_COST_SQL),
    "center_shift": (jobs.run_center_shift, kmeans.CENTER_SHIFT_SQL),
    "customer_merge": (jobs.run_customer_merge, quality.CUSTOMER_LATEST_SQL),
    "purchase_merge": (jobs.run_purchase_merge, quality.PURCHASE_LATEST_SQL),
    "customer_totals_incremental": (jobs.run_customer_totals_incremental, reports.CUSTOMER_TOTALS_SQL),
    "scan_customers": (text_jobs.run_scan_customers, landing.SCAN_CUSTOMERS_SQL),
    "scan_transactions": (text_jobs.run_scan_transactions, landing.SCAN_TRANSACTIONS_SQL),
    "scan_routed": (text_jobs.run_scan_routed, landing.SCAN_ROUTED_SQL),
    "scan_points": (text_jobs.run_scan_points, landing.SCAN_POINTS_SQL),
    "scan_centers": (text_jobs.run_scan_centers, landing.SCAN_CENTERS_SQL),
    "customer_totals_raw_keys": (text_jobs.run_customer_totals_raw_keys, landing.CUSTOMER_TOTALS_RAW_KEYS_SQL),
    "country_range_report": (text_jobs.run_country_range_report, text_jobs.COUNTRY_RANGE_REPORT_SQL),
    "customer_totals_report": (text_jobs.run_customer_totals_report, text_jobs.CUSTOMER_TOTALS_REPORT_SQL),
    "customer_summary_report": (text_jobs.run_customer_summary_report, text_jobs.CUSTOMER_SUMMARY_REPORT_SQL),
    "country_summary_report": (text_jobs.run_country_summary_report, text_jobs.COUNTRY_SUMMARY_REPORT_SQL),
    "purchase_corrections": (jobs.run_purchase_corrections, quality.PURCHASE_CORRECTIONS_SQL),
    "country_monthly_totals": (jobs.run_country_monthly_totals, reports.COUNTRY_MONTHLY_TOTALS_SQL),
    "customer_versions": (jobs.run_customer_versions, history.CUSTOMER_VERSIONS_SQL),
    "customer_retention": (jobs.run_customer_retention, history.CUSTOMER_RETENTION_SQL),
    "purchase_arrival_delay": (jobs.run_purchase_arrival_delay, history.PURCHASE_ARRIVAL_DELAY_SQL),
    "country_summary_history": (jobs.run_country_summary_history, history.COUNTRY_SUMMARY_HISTORY_SQL),
    "landing_load": (text_jobs.run_landing_load, text_jobs.LANDING_LOAD_SQL),
}
