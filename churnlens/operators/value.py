"""Customer lifetime value per plan, and against acquisition cost.

Lifetime value follows the stated business rule: mean MRR times a lifespan
of 1 / churned fraction.  The fraction is all-time churned rows over all
rows, yet its inverse is read as months; mean MRR includes churned
customers; a plan with no churn has no lifespan, no value and no ratio (and
so counts as low profitability).  These are kept on purpose.

Every output is one exact fraction of sums and counts, rounded once; the
profitability label compares the unrounded ratio by cross-multiplying.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import sqltext as _q
from churnlens.functions.exact import WHOLE, count_where, percent, ratio_at_least, rounded_ratio, scaled, whole
from churnlens.functions.flags import is_churned


def _plan_totals(subs: DataFrame) -> DataFrame:
    return subs.groupBy("plan").agg(
        F.count(F.lit(1)).alias("_n"),
        count_where(is_churned()).alias("_y"),
        F.sum("monthly_revenue").alias("_s"),
        F.count("monthly_revenue").alias("_c"))


def _clv_parts():
    s100, c100 = scaled(F.col("_s"), 2), whole(F.col("_c")) * F.lit(100).cast(WHOLE)
    n, y = whole(F.col("_n")), whole(F.col("_y"))
    return s100, c100, n, y


def clv_by_plan(subs: DataFrame) -> DataFrame:
    """Mean MRR, churn rate, lifespan in months and CLV per plan; CLV descending."""
    s100, c100, n, y = _clv_parts()
    return (_plan_totals(subs).select(
        "plan",
        rounded_ratio(s100, c100).alias("avg_monthly_revenue"),
        percent(F.col("_y"), F.col("_n")).alias("churn_rate_pct"),
        rounded_ratio(n, y).alias("estimated_customer_lifespan_months"),
        rounded_ratio(s100 * n, c100 * y).alias("estimated_clv"))
        .orderBy(F.col("estimated_clv").desc()))


def clv_vs_cac(subs: DataFrame, monthly: DataFrame, high=3, moderate=1.5) -> DataFrame:
    """CLV per plan over the blended CAC (plain mean of monthly CAC), with a profitability label.

    The CAC average is a one-row aggregate over the monthly table, joined to
    the per-plan rows by broadcast.
    """
    cac = monthly.agg(F.sum("customer_acquisition_cost").alias("_cs"),
                      F.count("customer_acquisition_cost").alias("_cc"))
    s100, c100, n, y = _clv_parts()
    cs100, cc = scaled(F.col("_cs"), 2), whole(F.col("_cc"))
    # ratio = (S/c x n/y) / (CS/CC) = (S100 x n x CC x 100) / (c100 x y x CS100),
    # with amounts in cents so both sides are whole numbers.
    ratio_num = s100 * n * cc * F.lit(100).cast(WHOLE)
    ratio_den = c100 * y * cs100
    return (_plan_totals(subs).crossJoin(F.broadcast(cac)).select(
        "plan",
        rounded_ratio(s100, c100).alias("avg_mrr"),
        rounded_ratio(n, y).alias("est_lifespan_months"),
        rounded_ratio(s100 * n, c100 * y).alias("estimated_clv"),
        rounded_ratio(cs100, cc * F.lit(100).cast(WHOLE)).alias("avg_cac"),
        rounded_ratio(ratio_num, ratio_den).alias("clv_cac_ratio"),
        F.when(ratio_at_least(ratio_num, ratio_den, high), F.lit("Highly Profitable"))
         .when(ratio_at_least(ratio_num, ratio_den, moderate), F.lit("Moderately Profitable"))
         .otherwise(F.lit("Low Profitability")).alias("profitability_status"))
        .orderBy(F.col("clv_cac_ratio").desc()))


# Reference SQL (DuckDB) for tests.

_PLAN_TOTALS = f"""SELECT plan, count(*) AS n, sum(CASE WHEN {_q.YES} THEN 1 ELSE 0 END) AS y,
       CAST(sum(monthly_revenue) * 100 AS HUGEINT) AS s100, count(monthly_revenue) AS c FROM subscriptions GROUP BY plan"""

CLV_BY_PLAN_SQL = f"""
WITH p AS ({_PLAN_TOTALS})
SELECT plan, {_q.ratio("s100", "c * 100")} AS avg_monthly_revenue, {_q.pct("y", "n")} AS churn_rate_pct,
       {_q.ratio("n", "y")} AS estimated_customer_lifespan_months,
       {_q.ratio("s100 * n", "c * 100 * y")} AS estimated_clv
FROM p
"""

CLV_VS_CAC_SQL = f"""
WITH p AS ({_PLAN_TOTALS}),
     k AS (SELECT CAST(sum(customer_acquisition_cost) * 100 AS HUGEINT) AS cs100,
                  count(customer_acquisition_cost) AS cc FROM monthly_revenue),
     r AS (SELECT p.*, k.*, s100 * n * cc * 100 AS rn, c * 100 * y * cs100 AS rd FROM p, k)
SELECT plan, {_q.ratio("s100", "c * 100")} AS avg_mrr, {_q.ratio("n", "y")} AS est_lifespan_months,
       {_q.ratio("s100 * n", "c * 100 * y")} AS estimated_clv, {_q.ratio("cs100", "cc * 100")} AS avg_cac,
       {_q.ratio("rn", "rd")} AS clv_cac_ratio,
       CASE WHEN rd > 0 AND rn >= 3 * rd OR rd < 0 AND rn <= 3 * rd THEN 'Highly Profitable'
            WHEN rd > 0 AND rn * 2 >= 3 * rd OR rd < 0 AND rn * 2 <= 3 * rd THEN 'Moderately Profitable'
            ELSE 'Low Profitability' END AS profitability_status
FROM r
"""
