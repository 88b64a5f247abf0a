"""Closing months from the change feed, so that the monthly metrics table goes on past the extract.

A month needs the state of every customer at its start and at its end.  All
those moments come from one aggregation: each customer keeps its latest change
before each of them.  Spark pre-aggregates that in every scan task, so an
account with a third of the feed reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.exact import mean, percent
from churnlens.operators.changes import BASE_SQL, VALID_SQL, at_utc, base_rows, valid_changes
from churnlens.schemas import MONTHLY_REVENUE

CLOSED_MONTHS = ("2026-07", "2026-08", "2026-09", "2026-10", "2026-11", "2026-12")


def _next_month(month: str) -> str:
    year, number = map(int, month.split("-"))
    return f"{year + number // 12}-{number % 12 + 1:02d}"


def close_months(subs: DataFrame, feed: DataFrame, months: tuple[str, ...] = CLOSED_MONTHS) -> DataFrame:
    """One row of monthly metrics for each of `months`, which follow one another (YYYY-MM, in UTC).

    Active customers and their MRR are those at the month's start; churned ones
    are no longer active, or gone, at its end.  New ones have their first upsert
    in the month and no row in the extract.  Months without changes have a row,
    too.  The feed holds no costs, so the acquisition cost is NULL.
    """
    moments = [at_utc(f"{m}-01 00:00:00") for m in (*months, _next_month(months[-1]))]
    state = F.struct("changed_at", "change_id", "op", "churned", "monthly_revenue")
    changed = (valid_changes(feed, ["churned", "monthly_revenue"]).groupBy("customer_id")
               .agg(*[F.max(F.when(F.col("changed_at") < t, state)).alias(f"state_{i}") for i, t in enumerate(moments)],
                    F.min(F.when(F.col("op") == "upsert", F.col("changed_at"))).alias("first_upsert")))
    listed = subs.where(F.col("customer_id").isNotNull()).select("customer_id", F.lit(True).alias("listed")).distinct()
    base = base_rows(subs).select("customer_id", "churned", "monthly_revenue")
    rows = listed.join(base, "customer_id", "left").join(changed, "customer_id", "full_outer")

    def active(i: int):
        now = F.col(f"state_{i}")
        return F.coalesce(F.when(now.isNotNull(), (now["op"] == "upsert") & (now["churned"] == "No")).otherwise(F.col("churned") == "No"), F.lit(False))

    def revenue(i: int):
        now = F.col(f"state_{i}")
        return F.coalesce(F.when(now.isNotNull(), now["monthly_revenue"]).otherwise(F.col("monthly_revenue")), F.lit(0).cast("decimal(18,2)"))

    sums = []
    for i in range(len(months)):
        new = F.col("listed").isNull() & (F.col("first_upsert") >= moments[i]) & (F.col("first_upsert") < moments[i + 1])
        sums += [F.count(F.when(active(i), 1)).alias(f"active_{i}"), F.count(F.when(new, 1)).alias(f"new_{i}"),
                 F.count(F.when(active(i) & ~active(i + 1), 1)).alias(f"churned_{i}"),
                 F.coalesce(F.sum(F.when(active(i), revenue(i))), F.lit(0)).cast("decimal(38,2)").alias(f"mrr_{i}")]
    one = F.explode(F.array(*[
        F.struct(F.lit(m).alias("month"), *[F.col(f"{c}_{i}").alias(c) for c in ("active", "new", "churned", "mrr")]) for i, m in enumerate(months)]))
    found = rows.agg(*sums).select(one.alias("one")).select("one.*").select(
        "month", F.col("active").alias("total_active_customers"), F.col("new").alias("new_customers"), F.col("churned").alias("churned_customers"),
        F.coalesce(percent(F.col("churned"), F.col("active")), F.lit(0)).alias("monthly_churn_rate_pct"), F.col("mrr").alias("total_mrr"),
        F.coalesce(mean(F.col("mrr"), F.col("active"), 2), F.lit(0)).alias("avg_revenue_per_customer"), F.lit(None).alias("customer_acquisition_cost"))
    return found.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MONTHLY_REVENUE.fields])


def with_closed_months(monthly: DataFrame, closed: DataFrame) -> DataFrame:
    """The monthly table with the closed months in place of rows it may have for them."""
    return monthly.join(closed.select("month"), "month", "left_anti").select(*monthly.columns).unionByName(closed)


# Reference SQL (DuckDB) for tests.
EXTEND_MONTHLY_REVENUE_SQL = f"""
WITH base AS ({BASE_SQL}), ch AS ({VALID_SQL}),
     m AS (SELECT i, CAST(DATE '2026-07-01' + to_months(CAST(i AS INT)) AS TIMESTAMP) AT TIME ZONE 'UTC' AS t FROM range(7) r(i)),
     ids AS (SELECT customer_id FROM base UNION SELECT customer_id FROM ch),
     last AS (SELECT i, ch.* FROM m JOIN ch ON changed_at < t
              QUALIFY row_number() OVER (PARTITION BY i, customer_id ORDER BY changed_at DESC, change_id DESC) = 1),
     st AS (SELECT m.i, ids.customer_id,
                   coalesce(CASE WHEN l.change_id IS NULL THEN b.churned = 'No' ELSE l.op = 'upsert' AND l.churned = 'No' END, false) AS active,
                   coalesce(CASE WHEN l.change_id IS NULL THEN b.monthly_revenue ELSE l.monthly_revenue END, 0) AS rev
            FROM m CROSS JOIN ids LEFT JOIN last l ON l.i = m.i AND l.customer_id = ids.customer_id
                 LEFT JOIN base b ON b.customer_id = ids.customer_id),
     new AS (SELECT date_trunc('month', min(changed_at) AT TIME ZONE 'UTC') AS month FROM ch
             WHERE op = 'upsert' AND customer_id NOT IN (SELECT customer_id FROM subscriptions WHERE customer_id IS NOT NULL) GROUP BY customer_id),
     g AS (SELECT m.i, strftime(m.t AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) FILTER (WHERE a.active) AS n,
                  count(*) FILTER (WHERE a.active AND NOT z.active) AS gone, coalesce(sum(a.rev) FILTER (WHERE a.active), 0) AS mrr,
                  (SELECT count(*) FROM new WHERE new.month = m.t AT TIME ZONE 'UTC') AS fresh
           FROM m LEFT JOIN st a ON a.i = m.i LEFT JOIN st z ON z.i = m.i + 1 AND z.customer_id = a.customer_id WHERE m.i < 6 GROUP BY m.i, m.t)
SELECT month, n AS total_active_customers, fresh AS new_customers, gone AS churned_customers,
       CASE WHEN n = 0 THEN 0 ELSE ((20000 * gone + n) // (2 * n)) / 100.0 END AS monthly_churn_rate_pct, mrr AS total_mrr,
       CASE WHEN n = 0 THEN 0 ELSE sign(mrr) * ((CAST(abs(mrr) * 200 AS HUGEINT) + n) // (2 * n)) / 100.0 END AS avg_revenue_per_customer,
       NULL AS customer_acquisition_cost
FROM g
"""
