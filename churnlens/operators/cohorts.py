"""Cohort retention and customer survival.

Neither operator expands customers by months or days.  Each customer row is
reduced to one number (the last month it is retained, or its duration), the
rows are counted per (cohort or plan, that number) in one partial
aggregation, and the per-group curves are built from those counts.  The
windows that accumulate counts are partitioned by cohort or plan and hold
one row per month or distinct duration, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import sqltext as _q
from churnlens.functions.exact import percent
from churnlens.functions.flags import is_active, is_churned
from churnlens.functions.months import month_index, month_label, month_of
from churnlens.operators.changes import BASE_SQL, base_rows

SNAPSHOT = "2026-06-30"
HORIZONS = (30, 90, 180, 365, 730, 1095)


def _usable(subs: DataFrame, as_of: str) -> DataFrame:
    return subs.where(F.col("signup_date").isNotNull() & (F.col("signup_date") <= F.to_date(F.lit(as_of)))
                      & (F.col("churn_date").isNull() | (F.col("churn_date") >= F.col("signup_date"))))


def cohort_retention(subs: DataFrame, as_of: str = SNAPSHOT) -> DataFrame:
    """Retention matrix: customers of each signup-month cohort still active k months after signup.

    A row is retained at k when its churn date is NULL or not before the
    first day of month cohort + k, i.e. while k <= (churn month - cohort).
    Only dates matter, not the churn flag.
    """
    last = month_index(F.lit(as_of[:7]))
    rows = _usable(subs, as_of).select(
        month_of(F.col("signup_date")).alias("c"),
        (month_of(F.col("churn_date")) - month_of(F.col("signup_date"))).alias("last_k"))
    per = rows.groupBy("c", "last_k").agg(F.count(F.lit(1)).alias("n"))
    sizes = per.groupBy("c").agg(F.sum("n").alias("cohort_customers"))
    drops = per.where(F.col("last_k").isNotNull()).select("c", (F.col("last_k") + 1).alias("k"), "n")
    grid = sizes.select("c", "cohort_customers", F.explode(F.sequence(F.lit(0), last - F.col("c"))).alias("k"))
    upto = Window.partitionBy("c").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matrix = (grid.join(drops, ["c", "k"], "left")
              .withColumn("_lost", F.sum(F.coalesce(F.col("n"), F.lit(0))).over(upto)))
    retained = (F.col("cohort_customers") - F.col("_lost")).cast("bigint")
    return matrix.select(
        month_label(F.col("c")).alias("cohort_month"), F.col("k").cast("int").alias("months_since_signup"),
        F.col("cohort_customers").cast("bigint").alias("cohort_customers"), retained.alias("retained_customers"),
        percent(retained, F.col("cohort_customers")).cast("decimal(9,2)").alias("retention_pct"))


def churn_survival_by_plan(subs: DataFrame, as_of: str = SNAPSHOT, horizons=HORIZONS) -> DataFrame:
    """Kaplan-Meier survival per plan at fixed tenure horizons (days).

    Churned rows with a churn date up to the snapshot are events at their
    tenure; every other usable row is censored at its tenure on the
    snapshot date.
    """
    snap = F.to_date(F.lit(as_of))
    event = (F.col("churned") == "Yes") & F.col("churn_date").isNotNull() & (F.col("churn_date") <= snap)
    rows = _usable(subs, as_of).select(
        "plan",
        F.when(event, 1).otherwise(0).alias("e"),
        F.when(event, F.datediff("churn_date", "signup_date")).otherwise(F.datediff(snap, "signup_date")).alias("t"))
    per = rows.groupBy("plan", "t").agg(F.sum("e").alias("d"), F.count(F.lit(1)).alias("c"))
    # n_t: rows with duration >= t, a running sum from the longest duration down.
    down = Window.partitionBy("plan").orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding,
                                                                                Window.currentRow)
    per = per.withColumn("n", F.sum("c").over(down))
    spark = subs.sparkSession
    hs = spark.createDataFrame([(h,) for h in horizons], "horizon_days int")
    plans = per.select("plan").distinct()
    pairs = plans.crossJoin(F.broadcast(hs))
    joined = per.join(F.broadcast(hs), how="cross")
    factor = F.when((F.col("t") <= F.col("horizon_days")) & (F.col("d") > 0),
                    F.lit(1.0) - F.col("d") / F.col("n"))
    curve = joined.groupBy("plan", "horizon_days").agg(
        F.product(F.coalesce(factor, F.lit(1.0))).alias("survival"),
        F.sum(F.when(F.col("t") >= F.col("horizon_days"), F.col("c")).otherwise(0)).alias("at_risk"))
    return (pairs.join(curve, [pairs["plan"].eqNullSafe(curve["plan"]), pairs["horizon_days"] == curve["horizon_days"]],
                       "left")
            .select(pairs["plan"], pairs["horizon_days"],
                    F.coalesce(curve["at_risk"], F.lit(0)).cast("bigint").alias("at_risk"),
                    F.coalesce(curve["survival"], F.lit(1.0)).alias("survival"))
            .orderBy("plan", "horizon_days"))


def customer_value_forecast(subs: DataFrame, as_of: str = SNAPSHOT, months: int = 12) -> DataFrame:
    """Revenue that each active customer is expected to bring over the next `months` months of 30 days.

    Revenue stays as it is while the customer does.  The chance of that comes from
    the survival of customers on the same plan, given that this one has stayed so
    far; past the longest tenure seen, nobody leaves.  Customer ids that repeat
    with different values are left out.

    Survival is computed for each plan and tenure in days, of which there are as
    many as the calendar has, and then joined to the customers.
    """
    snap = F.to_date(F.lit(as_of))
    tenure = F.datediff(snap, "signup_date")
    event = is_churned() & (F.col("churn_date") <= snap)
    per = (_usable(subs, as_of).groupBy("plan", F.when(event, F.datediff("churn_date", "signup_date")).otherwise(tenure).alias("t"))
           .agg(F.count(F.when(event, 1)).alias("d"), F.count(F.lit(1)).alias("c")))
    down = Window.partitionBy("plan").orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = Window.partitionBy("plan").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    steps = per.withColumn("stay", 1 - F.col("d") / F.sum("c").over(down))
    # Tenures that are asked for lie between those of the curve and multiply its product by one.
    asked = per.select("plan", F.col("t").alias("tenure"), F.explode(F.sequence(F.lit(0), F.lit(months))).alias("k"))
    curve = (steps.select("plan", "t", "stay", F.lit(None).cast("int").alias("tenure"), F.lit(None).cast("int").alias("k"))
             .unionByName(asked.select("plan", (F.col("tenure") + 30 * F.col("k")).alias("t"), F.lit(1.0).alias("stay"), "tenure", "k"))
             .withColumn("survival", F.product("stay").over(upto)).where("k is not null"))
    outlook = curve.groupBy(F.col("plan").alias("of_plan"), "tenure").agg(
        F.max(F.when(F.col("k") == 0, F.col("survival"))).alias("now"), F.max(F.when(F.col("k") == months, F.col("survival"))).alias("last"),
        F.sum(F.when(F.col("k") > 0, F.col("survival"))).alias("months"))
    customers = _usable(base_rows(subs), as_of).where(is_active()).withColumn("age", tenure)
    return (customers.join(outlook, F.col("plan").eqNullSafe(F.col("of_plan")) & (F.col("age") == F.col("tenure")))
            .select("customer_id", "plan", "monthly_revenue", (F.col("last") / F.col("now")).alias("stay_probability"),
                    (F.col("monthly_revenue").cast("double") * F.col("months") / F.col("now")).alias("expected_revenue")))


# Reference SQL (DuckDB) for tests: each figure is counted from the customer rows anew.
_USABLE_SQL = f"""
SELECT * FROM subscriptions WHERE signup_date <= DATE '{SNAPSHOT}' AND (churn_date IS NULL OR churn_date >= signup_date)"""

COHORT_RETENTION_SQL = f"""
WITH u AS (SELECT *, date_trunc('month', signup_date) AS c FROM ({_USABLE_SQL}) x),
     g AS (SELECT c, unnest(range(date_diff('month', c, DATE '{SNAPSHOT}') + 1)) AS k FROM (SELECT DISTINCT c FROM u)),
     r AS (SELECT g.c, k, count(*) AS cohort_customers,
                  count(*) FILTER (WHERE churn_date IS NULL OR churn_date >= g.c + to_months(CAST(k AS INTEGER))) AS retained_customers
           FROM g JOIN u ON u.c = g.c GROUP BY g.c, k)
SELECT strftime(c, '%Y-%m') AS cohort_month, k AS months_since_signup, cohort_customers, retained_customers,
       {_q.pct("retained_customers", "cohort_customers")} AS retention_pct
FROM r
"""

_DURATIONS_SQL = f"""
SELECT plan, gone, date_diff('day', signup_date, CASE WHEN gone THEN churn_date ELSE DATE '{SNAPSHOT}' END) AS t
FROM (SELECT *, coalesce({_q.YES} AND churn_date <= DATE '{SNAPSHOT}', false) AS gone FROM ({_USABLE_SQL}) x)"""
_STEPS_SQL = """
SELECT plan, t, 1 - count(*) / (SELECT count(*) FROM d n WHERE n.plan IS NOT DISTINCT FROM d.plan AND n.t >= d.t) AS stay
FROM d WHERE gone GROUP BY plan, t"""

CHURN_SURVIVAL_BY_PLAN_SQL = f"""
WITH d AS ({_DURATIONS_SQL}), s AS ({_STEPS_SQL}),
     h AS (SELECT plan, unnest([30, 90, 180, 365, 730, 1095]) AS horizon_days FROM (SELECT DISTINCT plan FROM d))
SELECT plan, horizon_days, (SELECT count(*) FROM d WHERE d.plan IS NOT DISTINCT FROM h.plan AND t >= horizon_days) AS at_risk,
       coalesce((SELECT product(stay) FROM s WHERE s.plan IS NOT DISTINCT FROM h.plan AND t <= horizon_days), 1) AS survival
FROM h
"""

CUSTOMER_VALUE_FORECAST_SQL = f"""
WITH d AS ({_DURATIONS_SQL}), s AS ({_STEPS_SQL}),
     b AS (SELECT *, date_diff('day', signup_date, DATE '{SNAPSHOT}') AS age FROM ({BASE_SQL}) x
           WHERE {_q.NO} AND signup_date <= DATE '{SNAPSHOT}' AND (churn_date IS NULL OR churn_date >= signup_date)),
     a AS (SELECT plan, age, k, (SELECT coalesce(product(stay), 1) FROM s WHERE s.plan IS NOT DISTINCT FROM q.plan AND t > age AND t <= age + 30 * k) AS p
           FROM (SELECT DISTINCT plan, age, unnest(range(1, 13)) AS k FROM b) q),
     o AS (SELECT plan, age, max(p) FILTER (WHERE k = 12) AS stay_probability, sum(p) AS months FROM a GROUP BY plan, age)
SELECT customer_id, b.plan, monthly_revenue, stay_probability, CAST(monthly_revenue AS DOUBLE) * months AS expected_revenue
FROM b JOIN o ON b.plan IS NOT DISTINCT FROM o.plan AND b.age = o.age
"""
