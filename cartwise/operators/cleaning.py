"""Staging: typed, keyed purchase lines and normalised customer profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import line_key, utrim

# Raw code a customer's erasure request leaves in ``sex`` (compared exactly).
ERASURE_MARKER = "kvkktalepsilindi"

# Normalised gender values.
GENDERS = ("Male", "Female", "Unknown", "GDPR_Deleted")

# Age bands over the raw age, closed at both ends; 65+ has no upper limit.
AGE_BANDS = (("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44),
             ("45-54", 45, 54), ("55-64", 55, 64))
AGE_BAND_OPEN = ("65+", 65)
UNKNOWN = "Unknown"

# Tenure segments: upper bound in days (inclusive) and label.
TENURE_SEGMENTS = ((30, "New (≤30 days)"), (60, "Growing (31-60 days)"),
                   (90, "Established (61-90 days)"))
TENURE_OPEN = "Loyal (90+ days)"

# Valid customer ages, inclusive.
AGE_MIN, AGE_MAX = 18, 100

BASKET_KEYS = ("customer_id", "product_id", "basket_date")


def clean_baskets(raw: DataFrame) -> DataFrame:
    """Typed purchase lines with the surrogate line key ``basket_id``.

    Rows missing a customer, product or date are dropped. Nothing else is:
    a null or too-small count survives, future dates survive, and repeated
    rows stay repeated (they share a ``basket_id``), so sums count repeats
    while distinct counts of ``basket_id`` do not.
    """
    kept = raw.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                     & F.col("basket_date").isNotNull())
    return kept.select(
        line_key(F.col("customer_id"), F.col("product_id"), F.col("basket_date")).alias("basket_id"),
        F.col("customer_id").cast("long"),
        F.col("product_id").cast("long"),
        F.col("basket_date").cast("date"),
        F.col("basket_count").cast("long"),
        F.current_timestamp().alias("_loaded_at"),
    )


def gender_of(sex: Column) -> Column:
    s = utrim(sex)
    return (F.when(F.upper(s) == "MALE", "Male")
            .when(F.upper(s) == "FEMALE", "Female")
            .when(s == ERASURE_MARKER, "GDPR_Deleted")
            .otherwise(UNKNOWN))


def age_band_of(age: Column) -> Column:
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = age.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(age >= AGE_BAND_OPEN[1], AGE_BAND_OPEN[0]).otherwise(UNKNOWN)


def tenure_segment_of(tenure: Column) -> Column:
    expr = None
    for bound, label in TENURE_SEGMENTS:
        expr = F.when(tenure <= bound, label) if expr is None else expr.when(tenure <= bound, label)
    return expr.otherwise(TENURE_OPEN)


def profile_fields() -> list[Column]:
    """Normalised attributes from the raw columns sex, customer_age and tenure.

    The band is computed from the raw age and the cleaned age separately, so
    2022 gets a null age but band 65+, and 24.5 gets age 25 but band Unknown.
    """
    age = F.col("customer_age").cast("double")
    return [
        gender_of(F.col("sex")).alias("gender"),
        F.coalesce(utrim(F.col("sex")) == ERASURE_MARKER, F.lit(False)).alias("is_gdpr_deleted"),
        F.when(age.between(AGE_MIN, AGE_MAX), F.round(age, 0).cast("long")).alias("customer_age"),
        age_band_of(age).alias("age_band"),
        F.col("tenure").cast("long").alias("tenure_days"),
        tenure_segment_of(F.col("tenure")).alias("tenure_segment"),
    ]


def clean_customers(raw: DataFrame) -> DataFrame:
    """Normalised profiles: gender, erasure flag, valid age, age band, tenure.
    Repeated customer ids are kept; the uniqueness check reports them."""
    return raw.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").cast("long"), *profile_fields(), F.current_timestamp().alias("_loaded_at"))
