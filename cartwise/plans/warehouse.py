"""From uploaded CSV files to a warehouse of named tables.

Accepted lines become two raw tables, rejected ones go to a quarantine table of
their own. Everything after that reads the raw tables by name: four views, which
last as long as the session, and six stored marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwise.operators.cleaning import clean_baskets, clean_customers
from cartwise.operators.customers import rfm_base
from cartwise.operators.enrich import enrich_transactions
from cartwise.plans.build import mart_builders, publish_views
from cartwise.session import cut_lineage
from cartwise.sources import store, uploads
from cartwise.sources.catalog import read_named, replace_table

RAW = {
    "basket_details": (uploads.parse_basket_upload, ["customer_id", "product_id", "basket_date", "basket_count"]),
    "customer_details": (uploads.parse_customer_upload, ["customer_id", "sex", "customer_age", "tenure"]),
}
VIEWS = {"clean_baskets": "staging", "clean_customers": "staging", "enrich_transactions": "intermediate", "rfm_base": "intermediate"}


def load_raw_tables(lines: DataFrame, database: str, target: str) -> dict[str, int]:
    """Replace both raw tables and their quarantines by what ``lines`` (file_name,
    line_no, line) holds; rows of each raw table."""
    rows = {}
    for name, (parse, columns) in RAW.items():
        parsed = store.write_part(parse(lines), target, f"{name}_lines", store.new_version(), "parsed")
        rows[name] = replace_table(uploads.accepted_rows(parsed).select(columns), database, name, target)
        replace_table(uploads.quarantined_rows(parsed), database, f"{name}_rejected", target)
    return rows


def build_warehouse(lines: DataFrame, database: str, target: str, min_co_purchases: int = 10) -> DataFrame:
    """Load the uploads and build everything from them: one row for each of the twelve
    relations with its layer, kind and number of rows."""
    spark = lines.sparkSession
    result = [(name, "raw", "table", rows) for name, rows in load_raw_tables(lines, database, target).items()]
    baskets = clean_baskets(read_named(spark, database, "basket_details"))
    customers = clean_customers(read_named(spark, database, "customer_details"))
    publish_views(baskets, customers, enrich_transactions(baskets, customers))
    rfm_base(spark.table("enrich_transactions")).createOrReplaceTempView("rfm_base")
    result += [(name, layer, "view", spark.table(name).count()) for name, layer in VIEWS.items()]
    # All marts read the enriched lines, which are joined once.
    for name, build in mart_builders(cut_lineage(spark.table("enrich_transactions")), min_co_purchases).items():
        result.append((name, "mart", "table", replace_table(build(), database, name, target)))
    return spark.createDataFrame(result, "relation string, layer string, kind string, rows bigint")
