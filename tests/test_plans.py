"""Physical plans: no Python in the hot path, and filters reach the scan."""

from __future__ import annotations

import pytest

from cartwise.plans import jobs
from helpers import data_root

LAZY = ["clean_baskets", "clean_customers", "enrich_transactions", "rfm_base", "customer_demographics",
        "demographics_grouping_sets", "gender_distribution", "age_distribution", "sales_daily", "sales_weekly",
        "sales_monthly", "sales_daily_gap_filled", "new_vs_returning_daily", "profile_coverage_daily",
        "customer_cohort_retention", "repeat_purchase_intervals", "basket_summary", "basket_size_distribution",
        "dataset_overview", "date_spine", "top_products", "product_weekly_sales", "product_affinity",
        "product_affinity_monthly", "product_top_partners", "check_not_null", "check_unique_customers",
        "check_unique_basket_id", "check_accepted_values_sex", "check_accepted_values_gender",
        "check_relationships", "check_positive_age", "check_minimum_count", "check_no_future_dates",
        "approx_distinct_buyers_daily", "approx_top_products", "approx_basket_count_quantiles",
        "approx_rfm_scores", "approx_product_affinity"]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_in_plan(spark, name):
    plan = physical(getattr(jobs, name)(spark, f"{data_root()}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_key_filters_reach_the_scan(spark):
    plan = physical(jobs.clean_baskets(spark, f"{data_root()}/sf0.001"))
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(product_id), IsNotNull(basket_date)]" in plan


def test_columns_are_pruned_at_the_scan(spark):
    plan = physical(jobs.basket_size_distribution(spark, f"{data_root()}/sf0.001"))
    assert "ReadSchema: struct<customer_id:bigint,product_id:bigint,basket_date:date>" in plan
