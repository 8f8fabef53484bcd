"""Data checks. Each check returns its violations; an empty result passes.

``quality_report`` runs a whole suite and reports the violation count of
every check. Checks on one table that only need row predicates are folded
into one aggregation pass over that table.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import CUTOFF_DATE
from cartwise.operators.cleaning import GENDERS
from cartwise.operators.customers import SEGMENTS

# Raw sex codes the export documents.
RAW_SEX_CODES = ("Male", "Female", "UNKNOWN", "kvkktalepsilindi")

MINIMUM_COUNT = 2


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """``(unique_field, n_records)`` for each non-null value on two or more rows."""
    return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("unique_field"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_records"))
            .where(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, col: str, values: tuple[str, ...]) -> DataFrame:
    """``(value_field, n_records)`` for each non-null value outside ``values``."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
            .groupBy(F.col(col).alias("value_field"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_records")))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """``from_field`` for each child row whose non-null key has no parent row."""
    keys = parent.select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    orphans = child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")
    return orphans.select(F.col(col).alias("from_field"))


def check_positive(df: DataFrame, col: str) -> DataFrame:
    """``(failing_value, row_count)`` for each non-null value <= 0."""
    return (df.where(F.col(col) <= 0).groupBy(F.col(col).alias("failing_value"))
            .agg(F.count(F.lit(1)).cast("long").alias("row_count")))


def check_minimum_count(baskets: DataFrame, minimum: int = MINIMUM_COUNT) -> DataFrame:
    return baskets.where(F.col("basket_count") < minimum).select(
        "basket_id", "customer_id", "product_id", "basket_date", "basket_count")


def check_no_future_dates(baskets: DataFrame, cutoff: datetime.date = CUTOFF_DATE) -> DataFrame:
    return baskets.where(F.col("basket_date") > F.lit(cutoff)).select("basket_id", "customer_id", "basket_date")


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    name: str

    @property
    def node(self) -> str:
        return f"{self.table}.{self.column}.{self.name}"


def _suite() -> tuple[Check, ...]:
    not_null = {
        "basket_lines": ("customer_id", "product_id", "basket_date", "basket_count"),
        "customer_profiles": ("customer_id", "tenure"),
        "clean_baskets": ("basket_id", "customer_id", "product_id", "basket_date", "basket_count"),
        "clean_customers": ("customer_id", "gender", "is_gdpr_deleted", "tenure_days"),
        "enrich_transactions": ("basket_id", "customer_id", "basket_date"),
        "rfm_base": ("customer_id",),
        "sales_daily": ("basket_date", "total_transactions"),
        "sales_weekly": ("purchase_week",),
        "customer_segments": ("customer_id", "rfm_segment"),
        "product_performance": ("product_id",),
    }
    unique = (("customer_profiles", "customer_id"), ("clean_customers", "customer_id"),
              ("rfm_base", "customer_id"), ("customer_segments", "customer_id"),
              ("clean_baskets", "basket_id"), ("sales_daily", "basket_date"),
              ("product_performance", "product_id"))
    checks = [Check(t, c, "not_null") for t, cols in not_null.items() for c in cols]
    checks += [Check(t, c, "unique") for t, c in unique]
    checks += [Check("clean_customers", "gender", "accepted_values"),
               Check("customer_segments", "rfm_segment", "accepted_values"),
               Check("clean_baskets", "basket_count", "minimum_count"),
               Check("clean_baskets", "basket_date", "no_future_dates")]
    return tuple(checks)


# The default suite: 25 not-null, 7 unique, 2 accepted-values and 2 basket checks.
DEFAULT_SUITE = _suite()

ACCEPTED_VALUES = {("clean_customers", "gender"): GENDERS,
                   ("customer_segments", "rfm_segment"): SEGMENTS}


def _row_predicate(check: Check):
    c = F.col(check.column)
    if check.name == "not_null":
        return c.isNull()
    if check.name == "minimum_count":
        return c < MINIMUM_COUNT
    if check.name == "no_future_dates":
        return c > F.lit(CUTOFF_DATE)
    return None


def check_failures(tables: dict[str, DataFrame], checks: tuple[Check, ...] = DEFAULT_SUITE) -> DataFrame:
    """``(table_name, column_name, check_name, failures)`` for each check.

    Row-predicate checks of a table share one aggregation; grouped checks
    count their violation rows. The pieces are unioned into one plan.
    """
    pieces = []
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        by_table.setdefault(check.table, []).append(check)
    for table, table_checks in by_table.items():
        df = tables[table]
        simple = [c for c in table_checks if _row_predicate(c) is not None]
        if simple:
            agg = df.agg(*[F.count_if(_row_predicate(c)).cast("long").alias(f"c{i}") for i, c in enumerate(simple)])
            stacked = agg.select(F.explode(F.array(*[
                F.struct(F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                         F.lit(c.name).alias("check_name"), F.col(f"c{i}").alias("failures"))
                for i, c in enumerate(simple)])).alias("r")).select("r.*")
            pieces.append(stacked)
        for c in table_checks:
            if c.name == "unique":
                violations = check_unique(df, c.column)
            elif c.name == "accepted_values":
                violations = check_accepted_values(df, c.column, ACCEPTED_VALUES[(c.table, c.column)])
            else:
                continue
            pieces.append(violations.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
                F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                F.lit(c.name).alias("check_name"), "failures"))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def quality_report(tables: dict[str, DataFrame], checks: tuple[Check, ...] = DEFAULT_SUITE) -> DataFrame:
    """Every check of the suite with its failure count and pass flag."""
    return check_failures(tables, checks).withColumn("passed", F.col("failures") == 0)
