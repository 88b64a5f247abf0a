"""What cancellations in the change feed say: who comes back, and whether the risk label foresaw them.

Both metrics use the first cancellation of each customer, found by an
aggregation that every scan task starts, so an account with many changes is one
row wherever customers are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import sqltext as _q
from churnlens.functions.exact import percent, rounded_ratio, whole
from churnlens.functions.flags import is_active, is_churned
from churnlens.functions.risk import risk_status
from churnlens.functions.utc import utc_day
from churnlens.operators.changes import BASE_SQL, VALID_SQL, base_rows, valid_changes

_DAY_MICROS = 86_400_000_000
_READ = ["churned", "churn_date", "monthly_revenue", "plan"]


def first_cancellations(changes: DataFrame) -> DataFrame:
    """Per customer, the first change that cancels on its own day: customer_id, at (time and change_id) and plan."""
    cancels = changes.where((F.col("op") == "upsert") & is_churned() & (F.col("churn_date") == utc_day("changed_at")))
    first = F.min(F.struct("changed_at", "change_id", "plan")).alias("c")
    return cancels.groupBy("customer_id").agg(first).select(
        "customer_id", F.struct("c.changed_at", "c.change_id").alias("at"), "c.plan")


def reactivation_rate(feed: DataFrame) -> DataFrame:
    """Customers who cancel and later return to an active paid state, and how long they stay away, per plan.

    A customer counts once, under the plan of the first cancellation; the return may be to any plan.
    """
    changes = valid_changes(feed, _READ)
    cancelled = first_cancellations(changes)
    paid = changes.where((F.col("op") == "upsert") & is_active() & (F.col("monthly_revenue") > 0))
    # Rows of one busy account can fill a join partition, which adaptive execution splits; the minimum is taken in parts.
    back = (paid.select(F.col("customer_id").alias("of"), F.struct("changed_at", "change_id").alias("back"))
            .join(cancelled, F.col("of").eqNullSafe(F.col("customer_id"))).where(F.col("back") > F.col("at"))
            .groupBy("of").agg(F.min("back.changed_at").alias("back_at")))
    away = F.unix_micros("back_at") - F.unix_micros("at.changed_at")
    rows = cancelled.join(back, F.col("of").eqNullSafe(F.col("customer_id")), "left").select("plan", away.alias("away"))
    g = rows.groupBy("plan").agg(F.count(F.lit(1)).alias("cancelled_customers"),
                                 F.count("away").alias("reactivated_customers"), F.avg("away").alias("away"))
    return g.select("plan", "cancelled_customers", "reactivated_customers",
                    percent(F.col("reactivated_customers"), F.col("cancelled_customers")).cast("decimal(9,2)").alias("reactivation_pct"),
                    (F.col("away") / _DAY_MICROS).alias("mean_days_to_return"))


def risk_status_backtest(subs: DataFrame, feed: DataFrame) -> DataFrame:
    """How many active customers of each risk status in the extract cancelled during the feed.

    `lift` compares a status with all customers together: above 1, the label foresaw cancellations.
    """
    cancelled = first_cancellations(valid_changes(feed, _READ)).select("customer_id", F.lit(True).alias("gone"))
    mrr = F.coalesce("monthly_revenue", F.lit(0))
    g = (base_rows(subs).where(is_active()).join(cancelled, "customer_id", "left")
         .groupBy(risk_status().alias("risk_status"))
         .agg(F.count(F.lit(1)).alias("customers"), F.count("gone").alias("cancelled_customers"),
              F.sum(mrr).cast("decimal(38,2)").alias("mrr"),
              F.sum(F.when(F.col("gone"), mrr).otherwise(0)).cast("decimal(38,2)").alias("cancelled_mrr")))
    everyone = Window.partitionBy()  # over one row for each status
    share = [whole(F.col("cancelled_customers")) * F.sum("customers").over(everyone),
             whole(F.col("customers")) * F.sum("cancelled_customers").over(everyone)]
    return g.select("risk_status", "customers", "cancelled_customers",
                    percent(F.col("cancelled_customers"), F.col("customers")).cast("decimal(9,2)").alias("cancelled_pct"),
                    rounded_ratio(*share).cast("decimal(9,2)").alias("lift"), "mrr", "cancelled_mrr")


# Reference SQL (DuckDB) for tests.

_CANCELS_SQL = f"""
SELECT * FROM ({VALID_SQL}) v
WHERE op = 'upsert' AND {_q.YES} AND churn_date = CAST(changed_at AT TIME ZONE 'UTC' AS DATE)"""

REACTIVATION_RATE_SQL = f"""
WITH c AS (SELECT * FROM ({_CANCELS_SQL}) x
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) = 1),
     r AS (SELECT c.plan, c.changed_at AS gone_at,
                  (SELECT min(v.changed_at) FROM ({VALID_SQL}) v
                   WHERE v.customer_id IS NOT DISTINCT FROM c.customer_id AND v.op = 'upsert' AND v.churned = 'No'
                     AND v.monthly_revenue > 0
                     AND (v.changed_at > c.changed_at OR (v.changed_at = c.changed_at AND v.change_id > c.change_id))) AS back_at
           FROM c)
SELECT plan, count(*) AS cancelled_customers, count(back_at) AS reactivated_customers,
       {_q.pct("count(back_at)", "count(*)")} AS reactivation_pct,
       avg(epoch_us(back_at) - epoch_us(gone_at)) / 86400000000 AS mean_days_to_return
FROM r GROUP BY plan
"""

RISK_STATUS_BACKTEST_SQL = f"""
WITH b AS (SELECT *, CASE WHEN feature_usage_pct < 40 AND nps_score <= 5 THEN 'Critical'
                          WHEN feature_usage_pct < 60 THEN 'At Risk' ELSE 'Monitor' END AS risk_status,
                  customer_id IN (SELECT customer_id FROM ({_CANCELS_SQL}) x WHERE customer_id IS NOT NULL) AS gone
           FROM ({BASE_SQL}) t WHERE {_q.NO}),
     g AS (SELECT risk_status, count(*) AS customers, count(*) FILTER (WHERE gone) AS cancelled_customers,
                  sum(coalesce(monthly_revenue, 0)) AS mrr,
                  sum(CASE WHEN gone THEN coalesce(monthly_revenue, 0) ELSE 0 END) AS cancelled_mrr
           FROM b GROUP BY risk_status),
     a AS (SELECT *, sum(customers) OVER () AS n, sum(cancelled_customers) OVER () AS c FROM g)
SELECT risk_status, customers, cancelled_customers, {_q.pct("cancelled_customers", "customers")} AS cancelled_pct,
       {_q.ratio("cancelled_customers * n", "customers * c")} AS lift, mrr, cancelled_mrr
FROM a
"""
