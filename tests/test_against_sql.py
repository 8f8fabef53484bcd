"""Each job against its SQL statement of the result, run by DuckDB over the
same raw tables: the regular data and the copy with nulls and repeats."""

from __future__ import annotations

from pathlib import Path

import pytest

import cartwise
from cartwise.plans import jobs
from helpers import assert_same_rows, data_root, duck

SQL = {p.stem: p.read_text() for p in Path(cartwise.__file__).parent.rglob("*.sql")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, folder):
    data_dir = f"{data_root()}/{folder}"
    con = duck(data_dir)
    df = getattr(jobs, name)(spark, data_dir)
    n = assert_same_rows(df, con, SQL[name])
    if folder == "sf0.01" and not name.startswith("check_accepted_values_") or name == "check_accepted_values_sex":
        assert n > 0, "an empty result would match anything"
