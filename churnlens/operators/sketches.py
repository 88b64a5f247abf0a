"""Approximate summaries that stay small however large the feed grows.

* Distinct customers per day and source use HyperLogLog sketches
  (`hll_sketch_agg`).  A sketch is a few kilobytes whatever the input, and
  sketches of separate parts of the feed merge (`hll_union_agg`) into
  exactly the sketch of the whole.
* Revenue quantiles per plan use `percentile_approx`, a mergeable quantile
  summary with a stated rank error.
* The busiest customers use a frequent-items summary (`approx_top_k`) of
  bounded size, which every task fills and Spark merges, so one pass over the
  feed is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.flags import is_active
from churnlens.functions.utc import utc_day

# lgConfigK of the HyperLogLog sketches: 2^16 buckets, a relative standard
# error near 0.4%, so a 3% bound sits about seven standard errors out.
HLL_LG_K = 16
# Rank accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Precision of the frequent-items summary: error at most N / 10,000.
HEAVY_HITTER_COUNTERS = 9_999


def daily_changed_customer_sketches(feed: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HyperLogLog sketch of customer ids and an exact row count per UTC day and source."""
    return (feed.groupBy(utc_day("changed_at").alias("change_day"), "source")
            .agg(F.hll_sketch_agg("customer_id", lg_k).alias("sketch"), F.count(F.lit(1)).alias("changes")))


def merge_daily_sketches(parts: DataFrame) -> DataFrame:
    """Merge sketch tables of separate parts of the feed into one per day and source."""
    return parts.groupBy("change_day", "source").agg(F.hll_union_agg("sketch").alias("sketch"),
                                                     F.sum("changes").alias("changes"))


def approx_daily_changed_customers(feed: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers and exact row count per UTC day of change and source.

    A sketch built in one go estimates a little differently from one merged of
    parts, so every estimate is taken after the merging step.
    """
    sk = merge_daily_sketches(daily_changed_customer_sketches(feed, lg_k))
    return sk.select("change_day", "source", F.hll_sketch_estimate("sketch").cast("double").alias("approx_customers"),
                     F.col("changes").cast("bigint").alias("changes")).orderBy("change_day", "source")


def approx_revenue_quantiles_by_plan(subs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of active customers' MRR per plan."""
    rows = subs.where(is_active() & F.col("monthly_revenue").isNotNull())
    q = F.percentile_approx("monthly_revenue", [0.5, 0.9, 0.99], accuracy)
    g = rows.groupBy("plan").agg(F.count(F.lit(1)).alias("customers"), q.alias("_q"))
    return g.select("plan", "customers", *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                           for i, n in enumerate(("p50", "p90", "p99"))]).orderBy("plan")


def approx_busiest_customers(feed: DataFrame, k: int = HEAVY_HITTER_COUNTERS, min_share: float = 0.001,
                             limit: int = 100) -> DataFrame:
    """Customers with at least `min_share` of feed rows by estimated count, largest first.

    Each estimate lies between the true count and the true count plus
    N / (k + 1).  One aggregation gives both the estimates and N.
    """
    # The summary's error is 3.5 N / (its size, at least 4/3 of the items that it tracks); rows without a customer are one item.
    top = F.expr(f"approx_top_k(customer_id, {limit + 1}, {max(3 * (k + 1), limit + 1)})")
    summary = feed.agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    est = summary.select(F.inline("top").alias("customer_id", "est_changes"), "n")
    return (est.where(F.col("customer_id").isNotNull() & (F.col("est_changes") >= F.col("n") * F.lit(min_share)))
            .select("customer_id", "est_changes",
                    F.round(F.col("est_changes") * 100.0 / F.col("n"), 2).alias("share_pct"))
            .orderBy(F.col("est_changes").desc(), "customer_id").limit(limit))
