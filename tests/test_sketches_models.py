"""Error bounds of the sketches, quality of the models, and the skew-safe sequence helper."""

import math
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlens.functions import text
from churnlens.operators import sequence, sketches
from churnlens.sources import tables


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_distinct_customer_estimates_within_three_percent(spark, folder):
    fd = tables.subscription_changes(spark, folder)
    got = {(r.change_day, r.source): r for r in sketches.approx_daily_changed_customers(fd).collect()}
    exact = fd.groupBy(F.to_date("changed_at").alias("d"), "source").agg(
        F.countDistinct("customer_id").alias("n"), F.count(F.lit(1)).alias("c")).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[(r.d, r.source)]
        assert abs(g.approx_customers - r.n) <= 0.03 * r.n and g.changes == r.c


def test_distinct_sketches_merge_like_one_pass(spark, folder):
    fd = tables.subscription_changes(spark, folder)
    a, b = fd.where(F.col("change_id") % 2 == 0), fd.where(F.col("change_id") % 2 == 1)
    parts = sketches.daily_changed_customer_sketches(a).unionByName(sketches.daily_changed_customer_sketches(b))
    merged = sketches.merge_daily_sketches(parts).select("change_day", "source",
                                                        F.hll_sketch_estimate("sketch").alias("e"))
    whole = sketches.daily_changed_customer_sketches(fd).select("change_day", "source",
                                                               F.hll_sketch_estimate("sketch").alias("e"))
    assert sorted(merged.collect()) == sorted(whole.collect())


def test_quantiles_within_rank_error(spark, folder):
    subs = tables.subscriptions(spark, folder)
    got = {r.plan: r for r in sketches.approx_revenue_quantiles_by_plan(subs).collect()}
    values = {}
    for r in subs.where((F.col("churned") == "No") & F.col("monthly_revenue").isNotNull()).collect():
        values.setdefault(r.plan, []).append(r.monthly_revenue)
    for plan, vs in values.items():
        vs.sort()
        n = len(vs)
        g = got[plan]
        assert g.customers == n and g.p50 <= g.p90 <= g.p99
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            lo, hi = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and any(lo <= k <= hi for k in ranks), (plan, q, v)


def test_busiest_customers_bounds(spark, folder):
    fd = tables.subscription_changes(spark, folder)
    n = fd.count()
    exact = {r.customer_id: r.c for r in fd.groupBy("customer_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    # A small summary (k = 50) forces counters to be dropped, exercising the bound.
    got = sketches.approx_busiest_customers(fd.repartition(4), k=50).collect()
    bound = n // 51
    listed = {r.customer_id for r in got}
    assert len(listed) == len(got)
    for r in got:
        assert exact[r.customer_id] <= r.est_changes <= exact[r.customer_id] + bound
    for cid, c in exact.items():
        if c >= 0.002 * n + bound:
            assert cid in listed
    assert [r.est_changes for r in got] == sorted((r.est_changes for r in got), reverse=True)


def test_neighbours_match_a_plain_window_with_a_hot_key(spark):
    rnd = random.Random(5)
    rows = [("hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}", i, rnd.randint(0, 10_000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, id long, t long")
    got = sequence.with_neighbours(df, "k", ["t", "id"], [], F.floor(F.col("t") / 500))
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("k", "id", F.lag("id").over(w).alias("p"), F.lead("id").over(w).alias("n"))
    g = sorted((r.k, r.id, r.prev.id if r.prev else None, r.next.id if r.next else None) for r in got.collect())
    assert g == sorted(tuple(r) for r in want.collect())


def test_fold_key_rules():
    # Made-up spellings of one reason: case, blanks and NFC versus NFD forms.
    assert text.fold_key("  Prix   trop élevé ") == text.fold_key("prix trop élevé")
    assert text.fold_key("Price") != text.fold_key("Prix")
