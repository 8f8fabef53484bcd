"""Small inputs whose results were worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from cartwise import session
from cartwise.functions.columns import CUTOFF_DATE as LAST
from cartwise.operators.customers import demographics_grouping_sets
from cartwise.operators.quality import quality_report
from cartwise.operators.sales import customer_cohort_retention

LATE = LAST + datetime.timedelta(days=1)

# Each table's schema and rows, then the failures of each of its checks.
CHECKED = {
    "basket_lines": (
        "customer_id long, product_id long, basket_date date, basket_count long",
        [(1, 1, LAST, 1), (None, 1, LAST, None), (None, None, LAST, 2), (4, 4, None, 3)],
        {"customer_id.not_null": 2, "product_id.not_null": 1, "basket_date.not_null": 1, "basket_count.not_null": 1}),
    "customer_profiles": (
        "customer_id long, tenure long", [(1, 5), (1, None), (2, None), (None, 3), (None, 3)],
        {"customer_id.not_null": 2, "tenure.not_null": 2, "customer_id.unique": 1}),
    "clean_baskets": (
        "basket_id string, customer_id long, product_id long, basket_date date, basket_count long",
        [("a", 1, 1, LAST, 2), ("a", 1, 1, LAST, 1), ("b", 1, 2, LATE, None), ("c", 2, 2, LATE, 0), ("c", 2, 2, LAST, 5),
         ("c", 2, 2, LAST, 5)],
        {"basket_id.not_null": 0, "customer_id.not_null": 0, "product_id.not_null": 0, "basket_date.not_null": 0,
         "basket_count.not_null": 1, "basket_id.unique": 2, "basket_count.minimum_count": 2,
         "basket_date.no_future_dates": 2}),
    "clean_customers": (
        "customer_id long, gender string, is_gdpr_deleted boolean, tenure_days long",
        [(1, "Male", False, 1), (2, "Robot", None, None), (3, "Robot", True, None), (3, "male", False, 2), (4, None, False, 2)],
        {"customer_id.not_null": 0, "gender.not_null": 1, "is_gdpr_deleted.not_null": 1, "tenure_days.not_null": 2,
         "customer_id.unique": 1, "gender.accepted_values": 2}),
    "enrich_transactions": (
        "basket_id string, customer_id long, basket_date date", [("a", None, LAST), ("b", 1, LAST)],
        {"basket_id.not_null": 0, "customer_id.not_null": 1, "basket_date.not_null": 0}),
    "rfm_base": ("customer_id long", [(1,), (1,), (2,), (2,), (None,)],
                 {"customer_id.not_null": 1, "customer_id.unique": 2}),
    "sales_daily": ("basket_date date, total_transactions long", [(LAST, 1), (LAST, None)],
                    {"basket_date.not_null": 0, "total_transactions.not_null": 1, "basket_date.unique": 1}),
    "sales_weekly": ("purchase_week long", [(None,), (1,), (1,)], {"purchase_week.not_null": 1}),
    "customer_segments": (
        "customer_id long, rfm_segment string", [(1, "Champion"), (1, "Hero"), (None, None)],
        {"customer_id.not_null": 1, "rfm_segment.not_null": 1, "customer_id.unique": 1, "rfm_segment.accepted_values": 1}),
    "product_performance": ("product_id long", [(1,), (2,)], {"product_id.not_null": 0, "product_id.unique": 0}),
}


def test_quality_report_counts_every_failure(spark):
    tables = {name: spark.createDataFrame(rows, schema) for name, (schema, rows, _) in CHECKED.items()}
    report = quality_report(tables).collect()
    wanted = {f"{name}.{check}": n for name, (_, _, checks) in CHECKED.items() for check, n in checks.items()}
    assert len(report) == len(wanted) == 36
    assert {f"{r.table_name}.{r.column_name}.{r.check_name}": r.failures for r in report} == wanted
    assert all(r.passed == (r.failures == 0) for r in report)


def test_demographics_of_all_subsets(spark):
    rows = [("F", "18-24", "New", 1, "a", 2, False), ("F", "18-24", "New", 1, "a", 3, False),  # a repeated line
            ("M", "18-24", "New", 2, "b", 1, False),
            ("M", "18-24", "New", 3, "c", 9, True), (None, None, None, 4, "d", 9, None)]  # erased, and without a profile
    tx = spark.createDataFrame(rows, "gender string, age_band string, tenure_segment string, customer_id long, "
                                     "basket_id string, basket_count long, is_gdpr_deleted boolean")
    both, women, men = (2, 2, 6), (1, 1, 5), (1, 1, 1)
    wanted = {(None, None, None, 0): both, (None, "18-24", None, 1): both, (None, None, "New", 1): both,
              (None, "18-24", "New", 2): both}
    for gender, metrics in (("F", women), ("M", men)):
        wanted |= {(gender, None, None, 1): metrics, (gender, "18-24", None, 2): metrics,
                   (gender, None, "New", 2): metrics, (gender, "18-24", "New", 3): metrics}
    found = demographics_grouping_sets(tx).collect()
    assert len(found) == len(wanted) and {tuple(r[:4]): tuple(r[4:]) for r in found} == wanted


def test_cohorts_start_on_sundays(spark):
    day = datetime.date
    rows = [(1, day(2019, 6, 1)), (1, day(2019, 6, 2)), (1, day(2019, 6, 3)),  # a Saturday, then the next week twice
            (2, day(2019, 5, 26)), (3, day(2019, 6, 2)), (3, day(2019, 6, 16)), (3, LATE)]
    found = customer_cohort_retention(spark.createDataFrame(rows, "customer_id long, basket_date date")).collect()
    assert {tuple(r) for r in found} == {
        (day(2019, 5, 26), 0, 2, 2, 100.0), (day(2019, 5, 26), 1, 2, 1, 50.0),
        (day(2019, 6, 2), 0, 1, 1, 100.0), (day(2019, 6, 2), 2, 1, 1, 100.0)}


class _Cluster:
    """Stands for a session on a cluster that names no shared folder."""

    class conf:
        settings = {"spark.sql.warehouse.dir": "file:/home/me/warehouse"}
        get = staticmethod(lambda name, default=None: _Cluster.conf.settings.get(name, default))

    class sparkContext:
        master = "yarn"


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.work_dir(_Cluster, "marts")
