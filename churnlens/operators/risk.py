"""Revenue at risk and the customer risk list.

All three operators read only active rows (churned exactly 'No').  The
top-k list is an ordered limit, which Spark runs as a per-task top-k and one
merge of k rows per task, never a full sort of the customer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import sqltext as _q
from churnlens.functions.exact import count_where, percent
from churnlens.functions.flags import is_active
from churnlens.functions.risk import risk_score, risk_status


def at_risk_summary(subs: DataFrame, threshold=50) -> DataFrame:
    """Active rows, how many use less than `threshold`% of features, their share and their MRR."""
    low = F.col("feature_usage_pct") < threshold
    agg = subs.where(is_active()).agg(
        F.count(F.lit(1)).alias("active_customers"),
        count_where(low).alias("at_risk_customers"),
        F.sum(F.when(low, F.coalesce(F.col("monthly_revenue"), F.lit(0))).otherwise(F.lit(0))).alias("_mrr"))
    return agg.select(
        "active_customers", "at_risk_customers",
        percent(F.col("at_risk_customers"), F.col("active_customers")).alias("at_risk_pct"),
        F.col("_mrr").cast("decimal(38,2)").alias("mrr_at_risk"))


RISK_LIST_COLUMNS = ["customer_id", "plan", "billing_cycle", "company_size", "monthly_revenue",
                     "feature_usage_pct", "nps_score", "support_tickets_12mo"]


def high_risk_customers(subs: DataFrame, k: int = 50) -> DataFrame:
    """The k active rows with the highest risk score; NULL scores last, ties by customer id."""
    scored = subs.where(is_active()).select(
        *RISK_LIST_COLUMNS,
        risk_score().cast("decimal(38,2)").alias("risk_score"),
        risk_status().alias("risk_status"))
    return scored.orderBy(F.col("risk_score").desc_nulls_last(), F.col("customer_id").asc_nulls_last()).limit(k)


SCORED_COLUMNS = ["customer_id", "plan", "monthly_revenue", "feature_usage_pct", "nps_score",
                  "support_tickets_12mo"]


def score_active_customers(subs: DataFrame) -> DataFrame:
    """Every distinct active row with a non-NULL id, scored, labelled and ranked by score.

    The rank is 1 + the number of rows with a strictly higher score.  It is
    computed without a window over all customers: rows are counted per
    distinct score (far fewer values than rows, as scores have two decimals),
    a running total over those values gives each score's rank, and the rank
    table is joined back.  The join is left to the planner; adaptive
    execution broadcasts the rank table when its measured size is small.
    """
    rows = (subs.where(is_active() & F.col("customer_id").isNotNull()).dropDuplicates()
            .select(*SCORED_COLUMNS, risk_score().cast("decimal(9,2)").alias("risk_score"),
                    risk_status().alias("risk_status")))
    per_score = rows.where(F.col("risk_score").isNotNull()).groupBy("risk_score").agg(F.count(F.lit(1)).alias("_k"))
    higher = Window.orderBy(F.col("risk_score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_score.select("risk_score",
                             (F.coalesce(F.sum("_k").over(higher), F.lit(0)) + 1).cast("bigint").alias("risk_rank"))
    return rows.join(ranks, "risk_score", "left").select(
        *SCORED_COLUMNS, "risk_score", "risk_status", "risk_rank")


# Reference SQL (DuckDB) for tests.

AT_RISK_SUMMARY_SQL = f"""
SELECT count(*) AS active_customers,
       sum(CASE WHEN feature_usage_pct < 50 THEN 1 ELSE 0 END) AS at_risk_customers,
       {_q.pct("sum(CASE WHEN feature_usage_pct < 50 THEN 1 ELSE 0 END)", "count(*)")} AS at_risk_pct,
       sum(CASE WHEN feature_usage_pct < 50 THEN coalesce(monthly_revenue, 0) ELSE 0 END) AS mrr_at_risk
FROM subscriptions WHERE {_q.NO}
"""

_RISK_SCORE_SQL = ("round(0.45 * (100 - feature_usage_pct) + 3 * (10 - coalesce(nps_score, 5))"
                   " + 1.5 * least(coalesce(support_tickets_12mo, 0), 15), 2)")
_RISK_STATUS_SQL = ("CASE WHEN feature_usage_pct < 40 AND nps_score <= 5 THEN 'Critical' "
                    "WHEN feature_usage_pct < 60 THEN 'At Risk' ELSE 'Monitor' END")

HIGH_RISK_CUSTOMERS_SQL = f"""
SELECT customer_id, plan, billing_cycle, company_size, monthly_revenue, feature_usage_pct, nps_score,
       support_tickets_12mo, {_RISK_SCORE_SQL} AS risk_score, {_RISK_STATUS_SQL} AS risk_status
FROM subscriptions WHERE {_q.NO}
ORDER BY risk_score DESC NULLS LAST, customer_id COLLATE C ASC NULLS LAST LIMIT 50
"""

SCORE_ACTIVE_CUSTOMERS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM subscriptions WHERE {_q.NO} AND customer_id IS NOT NULL),
     s AS (SELECT customer_id, plan, monthly_revenue, feature_usage_pct, nps_score, support_tickets_12mo,
                  {_RISK_SCORE_SQL} AS risk_score, {_RISK_STATUS_SQL} AS risk_status FROM r)
SELECT *, CASE WHEN risk_score IS NULL THEN NULL
          ELSE rank() OVER (ORDER BY risk_score DESC NULLS LAST) END AS risk_rank FROM s
"""
