"""Each job against its reference SQL, on the small sample and on the odd-rows sample."""

from __future__ import annotations

import pytest

from ordermart import jobs
from ordermart.operators import conform, dashboard, measures, quality, reports, staging, warehouse
from tests.oracle import assert_matches

CASES = {
    "revenue_by_restaurant": (jobs.revenue_by_restaurant, reports.REVENUE_BY_RESTAURANT_SQL, True),
    "revenue_by_category": (jobs.revenue_by_category, reports.REVENUE_BY_CATEGORY_SQL, True),
    "daily_order_trend": (jobs.daily_order_trend, reports.DAILY_ORDER_TREND_SQL, True),
    "payment_breakdown": (jobs.payment_breakdown, reports.PAYMENT_BREAKDOWN_SQL, True),
    "driver_performance": (jobs.driver_performance, reports.DRIVER_PERFORMANCE_SQL, True),
    "top_customers": (jobs.top_customers, reports.TOP_CUSTOMERS_SQL, True),
    "status_breakdown": (jobs.status_breakdown, reports.STATUS_BREAKDOWN_SQL, False),
    "customer_leaderboard": (jobs.customer_leaderboard, reports.CUSTOMER_LEADERBOARD_SQL, True),
    "orders_by_category": (jobs.orders_by_category, reports.ORDERS_BY_CATEGORY_SQL, True),
    "revenue_by_restaurant_sliced": (jobs.revenue_by_restaurant_sliced,
                                     reports.REVENUE_BY_RESTAURANT_SLICED_SQL, True),
    "cancellation_rate_by_restaurant": (jobs.cancellation_rate_by_restaurant,
                                        reports.CANCELLATION_RATE_BY_RESTAURANT_SQL, False),
    "star_view": (jobs.star_view, measures.STAR_VIEW_SQL, False),
    "slice_orders": (jobs.slice_orders, measures.SLICE_ORDERS_SQL, False),
    "avg_order_value": (jobs.avg_order_value, measures.AVG_ORDER_VALUE_SQL, False),
    "avg_order_value_by_month": (jobs.avg_order_value_by_month, measures.AVG_ORDER_VALUE_BY_MONTH_SQL, False),
    "cancellation_rate": (jobs.cancellation_rate, measures.CANCELLATION_RATE_SQL, False),
    "mom_revenue_change": (jobs.mom_revenue_change, measures.MOM_REVENUE_CHANGE_SQL, True),
    "mom_revenue_change_by_city": (jobs.mom_revenue_change_by_city,
                                   measures.MOM_REVENUE_CHANGE_BY_CITY_SQL, True),
    "warehouse_counts": (jobs.warehouse_counts, measures.WAREHOUSE_COUNTS_SQL, False),
    "order_kpis": (jobs.order_kpis, dashboard.ORDER_KPIS_SQL, False),
    "monthly_revenue": (jobs.monthly_revenue, dashboard.MONTHLY_REVENUE_SQL, True),
    "status_counts": (jobs.status_counts, dashboard.STATUS_COUNTS_SQL, False),
    "gross_revenue_by_restaurant": (jobs.gross_revenue_by_restaurant,
                                    dashboard.GROSS_REVENUE_BY_RESTAURANT_SQL, False),
    "gross_revenue_by_category": (jobs.gross_revenue_by_category,
                                  dashboard.GROSS_REVENUE_BY_CATEGORY_SQL, False),
    "restaurant_ratings": (jobs.restaurant_ratings, dashboard.RESTAURANT_RATINGS_SQL, False),
    "orders_by_city": (jobs.orders_by_city, dashboard.ORDERS_BY_CITY_SQL, False),
    "recent_orders": (jobs.recent_orders, dashboard.RECENT_ORDERS_SQL, True),
    "clean_fields": (jobs.clean_fields, conform.CLEAN_FIELDS_SQL, False),
    "normalize_keys": (jobs.normalize_keys, conform.NORMALIZE_KEYS_SQL, False),
    "type_orders": (jobs.type_orders, conform.TYPE_ORDERS_SQL, False),
    "split_rejects": (jobs.split_rejects, conform.SPLIT_REJECTS_SQL, False),
    "reject_counts": (jobs.reject_counts, conform.REJECT_COUNTS_SQL, False),
    "dq_report": (jobs.dq_report, quality.DQ_REPORT_SQL, False),
    "dq_id_unique": (jobs.dq_id_unique, quality.DQ_ID_UNIQUE_SQL, False),
    "dq_row_count": (jobs.dq_row_count, quality.DQ_ROW_COUNT_SQL, False),
    "dq_constraints": (jobs.dq_constraints, quality.DQ_CONSTRAINTS_SQL, False),
    "dq_foreign_keys": (jobs.dq_foreign_keys, quality.DQ_FOREIGN_KEYS_SQL, False),
    "pending_orders": (jobs.pending_orders, staging.PENDING_ORDERS_SQL, False),
    "pending_count": (jobs.pending_count, staging.PENDING_COUNT_SQL, False),
    "mark_processed": (jobs.mark_processed, staging.MARK_PROCESSED_SQL, False),
    "assign_keys": (jobs.assign_keys, warehouse.ASSIGN_KEYS_SQL, False),
    "load_dim_customers": (jobs.load_dim_customers, warehouse.LOAD_DIM_CUSTOMERS_SQL, False),
    "customer_updates": (jobs.customer_updates, warehouse.CUSTOMER_UPDATES_SQL, False),
    "load_dim_restaurants": (jobs.load_dim_restaurants, warehouse.LOAD_DIM_RESTAURANTS_SQL, False),
    "load_dim_food_items": (jobs.load_dim_food_items, warehouse.LOAD_DIM_FOOD_ITEMS_SQL, False),
    "resolve_keys": (jobs.resolve_keys, warehouse.RESOLVE_KEYS_SQL, False),
    "merge_order_updates": (jobs.merge_order_updates, warehouse.MERGE_ORDER_UPDATES_SQL, False),
    "load_fact_orders": (jobs.load_fact_orders, warehouse.LOAD_FACT_ORDERS_SQL, False),
    "warehouse_constraints": (jobs.warehouse_constraints, quality.WAREHOUSE_CONSTRAINTS_SQL, False),
    "restaurant_rating_trend": (jobs.restaurant_rating_trend, reports.RESTAURANT_RATING_TREND_SQL, True),
    "late_arrivals_by_delivery": (jobs.late_arrivals_by_delivery, quality.LATE_ARRIVALS_BY_DELIVERY_SQL, True),
    "delivery_times_by_city": (jobs.delivery_times_by_city, warehouse.DELIVERY_TIMES_BY_CITY_SQL, True),
    "customer_retention_by_cohort": (jobs.customer_retention_by_cohort,
                                     measures.CUSTOMER_RETENTION_BY_COHORT_SQL, True),
    "incremental_load_by_file": (jobs.incremental_load_by_file, warehouse.DELIVERY_REPORT_SQL, True),
    "refresh_warehouse": (jobs.refresh_warehouse, warehouse.REFRESH_WAREHOUSE_SQL, False),
}
CASES.update({f"dq_{rule}": (getattr(jobs, f"dq_{rule}"), sql, False)
              for rule, sql in quality.DQ_RULE_SQL.items()})


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("sample", ["small", "odd"])
def test_job_matches_reference_sql(spark, request, name, sample):
    folder = request.getfixturevalue(sample)
    job, sql, ordered = CASES[name]
    assert_matches(job(spark, folder), folder, sql, ordered=ordered)
