"""Uploaded CSV files held as text lines: parse with a fixed schema, accept
well-formed lines and quarantine the rest.

The files arrive as rows of (file_name, line_no, line), so parsing is a
projection over lines, spread over the cluster like any other table; no file
is read by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASKET_HEADER = "customer_id,product_id,basket_date,basket_count"
CUSTOMER_HEADER = "customer_id,sex,customer_age,tenure"

# Commas outside double quotes: followed by an even number of quotes. The
# quantifiers are possessive, so an unbalanced quote cannot cause backtracking.
_FIELD_SPLIT = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"[^/]*$", 0)


def _prepared(lines: DataFrame, header: str) -> DataFrame:
    """Lines with one trailing CR and a leading byte-order mark removed;
    blank lines and header lines skipped; copies of a (file, line) dropped."""
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "\r$", ""), "^\ufeff", "")
    out = lines.dropDuplicates(["file_name", "line_no"]).withColumn("_text", text)
    return out.where((F.regexp_replace("_text", _EDGE_SPACE, "") != "") & (F.col("_text") != header))


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def _strip(field: Column) -> Column:
    return F.regexp_replace(field, _EDGE_SPACE, "")


def _int_field(raw: Column) -> tuple[Column, Column]:
    """(value, ok): empty gives null and is ok; otherwise a signed 64-bit integer."""
    s = _strip(_unquote(raw))
    value = F.when(s.rlike(_INTEGER), s.try_cast("long"))
    ok = (s == "") | value.isNotNull()
    return value, ok


def _decimal_field(raw: Column) -> tuple[Column, Column]:
    s = _strip(_unquote(raw))
    value = F.when(s.rlike(_DECIMAL), s.try_cast("double"))
    ok = (s == "") | value.isNotNull()
    return value, ok


def _date_field(raw: Column) -> tuple[Column, Column]:
    s = _strip(_unquote(raw))
    value = F.when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
    ok = (s == "") | value.isNotNull()
    return value, ok


def parse_basket_upload(lines: DataFrame) -> DataFrame:
    """Basket CSV lines to typed rows with a ``rejected`` flag and the text."""
    files = lines.where(_base_name(F.col("file_name")).startswith("basket_details_"))
    prepared = _prepared(files, BASKET_HEADER).withColumn("_f", F.split("_text", _FIELD_SPLIT, -1))
    f = [F.get(F.col("_f"), i) for i in range(4)]
    cust, ok_c = _int_field(f[0])
    prod, ok_p = _int_field(f[1])
    day, ok_d = _date_field(f[2])
    count, ok_n = _int_field(f[3])
    accepted = (F.size("_f") == 4) & ok_c & ok_p & ok_d & ok_n
    return prepared.select(
        "file_name", F.col("line_no").cast("long"),
        F.when(accepted, cust).alias("customer_id"), F.when(accepted, prod).alias("product_id"),
        F.when(accepted, day).alias("basket_date"), F.when(accepted, count).alias("basket_count"),
        (~accepted).alias("rejected"), F.col("line"))


def parse_customer_upload(lines: DataFrame) -> DataFrame:
    """Customer CSV lines to typed rows; ``sex`` keeps its text exactly, an
    unquoted empty value is null and a quoted empty one the empty string."""
    files = lines.where(_base_name(F.col("file_name")) == "customer_details.csv")
    prepared = _prepared(files, CUSTOMER_HEADER).withColumn("_f", F.split("_text", _FIELD_SPLIT, -1))
    f = [F.get(F.col("_f"), i) for i in range(4)]
    cust, ok_c = _int_field(f[0])
    sex = F.when(f[1] == "", F.lit(None).cast("string")).otherwise(_unquote(f[1]))
    age, ok_a = _decimal_field(f[2])
    tenure, ok_t = _int_field(f[3])
    accepted = (F.size("_f") == 4) & ok_c & ok_a & ok_t
    return prepared.select(
        "file_name", F.col("line_no").cast("long"),
        F.when(accepted, cust).alias("customer_id"), F.when(accepted, sex).alias("sex"),
        F.when(accepted, age).alias("customer_age"), F.when(accepted, tenure).alias("tenure"),
        (~accepted).alias("rejected"), F.col("line"))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("rejected")).drop("rejected", "line")


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("rejected")).select("file_name", "line_no", "line")
