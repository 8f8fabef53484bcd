"""Queries without an exact SQL statement, checked against brute force or the
error bounds they promise, over the sf0.01 tables."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartwise.operators import approx, customers, graph, itemsets
from cartwise.plans import jobs
from cartwise.plans.inputs import Inputs
from helpers import data_root


@pytest.fixture(scope="module")
def data(spark):
    return Inputs(spark, f"{data_root()}/sf0.01")


def test_distinct_buyer_estimates_within_five_percent(spark, data):
    got = {(r.period, r.period_start): r.estimated_buyers
           for r in approx.approx_distinct_buyers(data.baskets).collect()}
    b = data.baskets
    day = b.groupBy(F.lit("day").alias("p"), F.col("basket_date").alias("s")).agg(F.count_distinct("customer_id").alias("n"))
    week = b.groupBy(F.lit("week").alias("p"), F.date_sub("basket_date", F.dayofweek("basket_date") - 1).alias("s")).agg(
        F.count_distinct("customer_id").alias("n"))
    exact = {(r.p, r.s): r.n for r in day.unionByName(week).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_heavy_hitters(data):
    counts = {r.product_id: r.n for r in data.baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.product_id: r.estimated_lines for r in approx.approx_top_products(data.baskets).collect()}
    for p, f in counts.items():
        if f >= 0.001 * total:
            assert p in got
        if f < 0.0009 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.0001 * total


def test_quantiles_within_rank_error(data):
    values = defaultdict(list)
    for r in data.baskets.where(F.col("basket_count").isNotNull()).select("product_id", "basket_count").collect():
        values[r.product_id].append(r.basket_count)
    for r in approx.approx_basket_count_quantiles(data.baskets).collect():
        xs = values[r.product_id]
        assert r.rows == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in xs
            assert sum(x < v for x in xs) <= (q + 0.01) * len(xs)
            assert sum(x <= v for x in xs) >= (q - 0.01) * len(xs)


def test_rfm_cut_points(data):
    rfm = customers.rfm_base(data.tx)
    rows = approx.approx_rfm_scores(rfm).join(rfm, list(customers.RFM_KEY)).collect()
    n = len(rows)
    freq = [r.frequency for r in rows]
    money = [r.monetary_value or 0 for r in rows]
    cuts_f, cuts_m = rows[0].frequency_cuts, rows[0].monetary_cuts
    for values, cuts in ((freq, cuts_f), (money, cuts_m)):
        assert cuts == sorted(cuts)
        for k, c in enumerate(cuts, start=1):
            assert sum(v < c for v in values) <= (k / 5 + 0.01) * n
            assert sum(v <= c for v in values) >= (k / 5 - 0.01) * n
    for r in rows:
        assert r.frequency_score == 1 + sum(c < r.frequency for c in cuts_f)
        assert r.monetary_score == 1 + sum(c < (r.monetary_value or 0) for c in cuts_m)


def brute_force_itemsets(baskets, min_support):
    counts = Counter()
    for items in baskets:
        s = sorted(items)
        for k in range(1, len(s) + 1):
            for combo in itertools.combinations(s, k):
                counts[combo] += 1
    return {c: n for c, n in counts.items() if n >= min_support}


def test_itemsets_and_rules_match_brute_force(spark):
    # Small baskets built for the test, with a repeated line and a four-item basket.
    lines = [(1, "2019-01-01", p) for p in (1, 2, 3, 4)] + [(1, "2019-01-01", 1)]
    lines += [(2, "2019-01-01", p) for p in (1, 2, 3)] + [(3, "2019-01-02", p) for p in (1, 2)]
    lines += [(4, "2019-01-02", p) for p in (2, 3)] + [(5, "2019-01-03", 5)]
    tx = spark.createDataFrame(lines, "customer_id bigint, basket_date string, product_id bigint").withColumn(
        "basket_date", F.to_date("basket_date"))
    found, n = itemsets.frequent_itemsets(tx, min_support=2)
    assert n == 5
    got = {tuple(r["items"]): r.support_count for r in found.collect()}
    baskets = [{1, 2, 3, 4}, {1, 2, 3}, {1, 2}, {2, 3}, {5}]
    assert got == brute_force_itemsets(baskets, 2)
    rules = {(tuple(r.antecedent), r.consequent): (r.support_count, r.confidence, r.lift)
             for r in itemsets.association_rules(found, n, 0.3).collect()}
    for s, sup in got.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(v for v in s if v != y)
            conf = sup / got[x]
            if conf >= 0.3:
                assert rules[(x, y)][0] == sup
                assert math.isclose(rules[(x, y)][1], conf)
                assert math.isclose(rules[(x, y)][2], conf / (got[(y,)] / n))


def test_long_chain_is_followed_to_the_end(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)], "product_a bigint, product_b bigint")
    comps = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert set(comps.values()) == {1} and len(comps) == 60


def test_sampled_affinity_is_reproducible(spark, data):
    a = jobs.approx_product_affinity(spark, f"{data_root()}/sf0.01")
    b = jobs.approx_product_affinity(spark, f"{data_root()}/sf0.01")
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0
