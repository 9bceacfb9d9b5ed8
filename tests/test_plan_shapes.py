"""Plan checks: no Python in the row path, no Cartesian products, nothing funnelled
into a single partition, and filters and column pruning reaching the scans."""

import os

import pytest

from tillroll import jobs

READ_ONLY = [
    "clean_customer_feed", "clean_order_feed", "rejected_customer_rows", "rejected_order_lines",
    "feed_file_counts", "normalize_phones", "title_case_text", "parse_order_timestamps",
    "parse_order_numbers", "merge_customer_master", "merge_order_master",
    "customer_master_changes", "order_master_changes", "phone_to_customer",
    "enrich_lines_with_customers", "order_view", "order_grain_collapse", "shared_phone_customers",
    "upsert_warehouse_customers", "upsert_warehouse_orders", "repeat_customers",
    "monthly_order_trend", "regional_revenue", "regional_revenue_labeled", "top_spenders_30d",
    "regional_monthly_revenue", "customer_spend_summary", "repeat_customers_compact",
    "monthly_trend_by_order_time", "monthly_trend_by_line_time", "approx_monthly_order_trend",
    "regional_revenue_known_regions", "top_spenders_30d_compact", "unmatched_orders",
    "kpi_path_reconciliation", "duplicate_key_audit", "orphan_customer_audit",
    "phone_change_detachments", "order_line_conflicts", "stale_warehouse_links", "late_line_lag",
    "parse_customer_csv_files", "recover_order_xml_files", "validate_landed_files",
    "latest_landed_file", "parameterized_kpi_sql",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "SinglePartition"]


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_cartesian_or_single_partition(spark, data_root, as_of_2026, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans {word}"


def test_report_filter_and_columns_reach_the_scan(spark, data_root, as_of_2026):
    df = jobs.top_spenders_30d(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_date_time" in plan
    assert "ReadSchema: struct<order_id:string,order_date_time:timestamp_ntz,total_amount:float,customer_id:string>" in plan
