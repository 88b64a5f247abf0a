"""Retention economics: how long churned customers stayed, how fast acquisition pays back,
how much revenue each signup cohort keeps, whether downgrades foretell churn, and
which acquisition channels grow or shrink after signup, and how soon customers
show activity in the feed.

All six are aggregations keyed by a small domain (tenure band, signup month,
plan, channel), so Spark pre-aggregates them in every scan task and shuffles
only the partial rows.  The four change-feed metrics start from the per-customer
aggregates of `churnlens.operators.changes` (one row per customer, already
hash-partitioned on `customer_id`), so the large account that holds a tenth
of the feed reaches every join as a single row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import sqltext as _q
from churnlens.functions.exact import WHOLE, mean, percent, rounded_ratio, scaled, whole
from churnlens.functions.flags import is_active
from churnlens.functions.months import month_index, month_label, month_of
from churnlens.operators.changes import (BASE_SQL, FEED_START, MRR_FIELDS, ORDERED_SQL, SEQUENCE_SQL, STATE_VALUE_SQL,
                                         VALID_SQL, base_rows, latest_changes, state_value, valid_changes,
                                         with_previous_state)
from churnlens.operators.churn import reason_share


def _zero() -> Column:
    return F.lit(0).cast("decimal(18,2)")


# Tenure bands in full months from signup to churn: (label, first month), in order.
TENURE_BANDS = [("0-2 months", 0), ("3-5 months", 3), ("6-11 months", 6), ("12-23 months", 12), ("24+ months", 24)]


def full_months(start: Column, end: Column) -> Column:
    """Whole calendar months from `start` to `end`: a month counts once its day of month is reached."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
            - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0))


def tenure_band(months: Column) -> Column:
    band = None
    for label, first in reversed(TENURE_BANDS):
        band = (F.when(months >= first, F.lit(label)) if band is None
                else band.when(months >= first, F.lit(label)))
    return band


def churn_reason_by_tenure(subs: DataFrame) -> DataFrame:
    """Churned rows per (tenure band, reason), with shares within the band.

    Tenure is whole months from signup to churn; rows missing either date or
    churning before signup have no tenure and are left out.
    """
    months = full_months(F.col("signup_date"), F.col("churn_date"))
    banded = subs.where(F.col("signup_date").isNotNull() & F.col("churn_date").isNotNull()
                        & (F.col("churn_date") >= F.col("signup_date"))) \
                 .withColumn("tenure_band", tenure_band(months))
    order = F.lit(None).cast("int")
    for i, (label, _) in enumerate(TENURE_BANDS):
        order = F.when(F.col("tenure_band") == label, F.lit(i)).otherwise(order)
    shares = reason_share(banded, "tenure_band", "pct_within_band", min_count=1)
    return (shares.withColumn("_o", order)
            .orderBy("_o", F.col("churned_customers").desc(), "churn_reason").drop("_o"))


def cac_payback_months(subs: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per signup month: new customers, their mean MRR, the month's CAC and the months of MRR that repay it.

    New customers are the customer rows whose signup falls in the month; their
    mean MRR skips NULL revenue.  The month's CAC is the mean over that
    month's rows in the monthly table after exact repeats are dropped
    (`2019-7` and `2019-07` are the same month; unreadable months are left
    out).  Payback is CAC / mean MRR, NULL when the mean MRR is not positive
    or the CAC is negative or missing from the monthly table.
    """
    cohorts = (subs.where(F.col("signup_date").isNotNull())
               .groupBy(month_of(F.col("signup_date")).alias("_m"))
               .agg(F.count(F.lit(1)).alias("new_customers"),
                    F.sum("monthly_revenue").alias("_s"), F.count("monthly_revenue").alias("_c")))
    cac = (monthly.dropDuplicates().withColumn("_m", month_index(F.col("month"))).where(F.col("_m").isNotNull())
           .groupBy("_m").agg(F.sum("customer_acquisition_cost").alias("_cs"),
                              F.count("customer_acquisition_cost").alias("_cc")))
    s100, c, cs100, cc = scaled(F.col("_s"), 2), whole(F.col("_c")), scaled(F.col("_cs"), 2), whole(F.col("_cc"))
    payback = F.when((F.col("_s") > 0) & (F.col("_cs") >= 0), rounded_ratio(cs100 * c, cc * s100))
    return (cohorts.join(cac, "_m", "left").select(
        month_label(F.col("_m")).alias("signup_month"), "new_customers",
        mean(F.col("_s"), F.col("_c"), 2).alias("avg_new_customer_mrr"),
        rounded_ratio(cs100, cc * F.lit(100).cast(WHOLE)).alias("avg_cac"),
        payback.alias("payback_months"))
        .orderBy("signup_month"))


def _starting_customers(subs: DataFrame) -> DataFrame:
    """Paying customers of the extract: active, with positive MRR, from the usable base rows."""
    return base_rows(subs).where(is_active() & (F.col("monthly_revenue") > 0))


def net_revenue_retention_by_cohort(subs: DataFrame, feed: DataFrame) -> DataFrame:
    """Revenue kept by each signup-month cohort from the extract to the state after the change feed.

    The cohort is the paying customers of the extract by signup month.  Each
    customer's ending MRR is that of its latest valid change (0 if the change
    deletes the customer, cancels, or sets no revenue), or its starting MRR
    if the feed never touches it.  Expansion, contraction and churn split the
    difference; net retention is ending over starting MRR, gross retention
    leaves expansion out.
    """
    start = _starting_customers(subs).where(F.col("signup_date").isNotNull()).select(
        "customer_id", month_of(F.col("signup_date")).alias("_m"), F.col("monthly_revenue").alias("_sv"))
    w = latest_changes(feed, attributes=MRR_FIELDS)
    end_rev = F.col("w.monthly_revenue")
    end_value = (F.when(F.col("w.customer_id").isNull(), F.col("_sv"))
                 .when((F.col("w.op") == "upsert") & (F.col("w.churned") == "No") & (end_rev > 0), end_rev)
                 .otherwise(_zero()))
    rows = (start.alias("s").join(w.alias("w"), F.col("s.customer_id") == F.col("w.customer_id"), "left")
            .select("_m", "_sv", end_value.alias("_ev")))
    sv, ev = F.col("_sv"), F.col("_ev")
    g = rows.groupBy("_m").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(ev > 0, 1)).alias("retained_customers"),
        F.sum(sv).cast("decimal(38,2)").alias("starting_mrr"),
        F.sum(F.when(ev > sv, ev - sv).otherwise(_zero())).cast("decimal(38,2)").alias("expansion_mrr"),
        F.sum(F.when((ev < sv) & (ev > 0), sv - ev).otherwise(_zero())).cast("decimal(38,2)").alias("contraction_mrr"),
        F.sum(F.when(ev == 0, sv).otherwise(_zero())).cast("decimal(38,2)").alias("churned_mrr"),
        F.sum(ev).cast("decimal(38,2)").alias("ending_mrr"))
    start100 = scaled(F.col("starting_mrr"), 2)
    kept100 = scaled(F.col("starting_mrr") - F.col("contraction_mrr") - F.col("churned_mrr"), 2)
    return g.select(
        month_label(F.col("_m")).alias("cohort_month"), "customers", "retained_customers", "starting_mrr",
        "expansion_mrr", "contraction_mrr", "churned_mrr", "ending_mrr",
        percent(scaled(F.col("ending_mrr"), 2), start100).alias("net_revenue_retention_pct"),
        percent(kept100, start100).alias("gross_revenue_retention_pct")).orderBy("cohort_month")


def plan_change_churn_lift(subs: DataFrame, feed: DataFrame) -> DataFrame:
    """Churn of paying customers who downgraded during the feed against those who did not, per starting plan.

    A downgrade is a change that lowers a customer's MRR without ending it; a
    churn is a change that takes MRR from positive to 0 (cancellation or
    delete), both judged against the customer's state just before the change.
    For customers who downgraded, only a churn after their first downgrade counts.
    `churn_lift` is the downgraded group's churn rate over the other group's,
    on both rows of the plan; NULL when either group is missing or the other
    group never churns.
    """
    moves = with_previous_state(subs, feed, MRR_FIELDS).withColumn(
        "_cur", F.struct(*[F.col(c) for c in ("kind", "op", "churned", "monthly_revenue")]))
    p, v = state_value("prev"), state_value("_cur")
    place = F.struct("changed_at", "change_id")
    flags = moves.groupBy("customer_id").agg(
        F.min(F.when((p > v) & (v > 0), place)).alias("_first"), F.max(F.when((p > 0) & (v == 0), place)).alias("_last")
    ).select("customer_id", F.col("_first").isNotNull().alias("_dg"),
             (F.col("_last").isNotNull() & F.coalesce(F.col("_last") > F.col("_first"), F.lit(True))).alias("_ch"))
    start = _starting_customers(subs).select("customer_id", F.col("plan").alias("starting_plan"))
    rows = start.join(flags, "customer_id", "left").select(
        "starting_plan",
        F.when(F.coalesce(F.col("_dg"), F.lit(False)), F.lit("Yes")).otherwise(F.lit("No")).alias("downgraded"),
        F.coalesce(F.col("_ch"), F.lit(False)).alias("_ch"))
    g = rows.groupBy("starting_plan", "downgraded").agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("_ch"), 1)).alias("churned_customers"))
    # At most two rows per plan: a window over them reads `g` once.
    plan = Window.partitionBy("starting_plan")

    def side(flag, c):
        return F.max(F.when(F.col("downgraded") == flag, F.col(c))).over(plan)

    lift = rounded_ratio(whole(side("Yes", "churned_customers")) * whole(side("No", "customers")),
                         whole(side("Yes", "customers")) * whole(side("No", "churned_customers")))
    return (g.select("starting_plan", "downgraded", "customers", "churned_customers",
                     percent(F.col("churned_customers"), F.col("customers")).alias("churn_rate_pct"),
                     lift.alias("churn_lift"))
            .orderBy("starting_plan", F.col("downgraded").desc()))


def expansion_by_channel(subs: DataFrame, feed: DataFrame) -> DataFrame:
    """MRR movement during the feed of the extract's paying customers, per acquisition channel.

    Each valid change is compared with the customer's state just before it:
    a rise of positive MRR is expansion, a fall that leaves MRR positive is
    contraction, a fall to 0 is churn and a rise from 0 is reactivation.
    Movements are summed per customer first (the hot account becomes one
    row in every scan task), then joined to the customer's channel.
    """
    moves = with_previous_state(subs, feed, MRR_FIELDS).withColumn(
        "_cur", F.struct(*[F.col(c) for c in ("kind", "op", "churned", "monthly_revenue")]))
    p, v = state_value("prev"), state_value("_cur")
    per_customer = moves.groupBy("customer_id").agg(
        F.sum(F.when((v > p) & (p > 0), v - p).otherwise(_zero())).alias("_exp"),
        F.sum(F.when((p > v) & (v > 0), p - v).otherwise(_zero())).alias("_con"),
        F.sum(F.when((p > 0) & (v == 0), p).otherwise(_zero())).alias("_lost"),
        F.sum(F.when((v > 0) & (p == 0), v).otherwise(_zero())).alias("_react"))
    start = _starting_customers(subs).select("customer_id", "acquisition_channel",
                                             F.col("monthly_revenue").alias("_sv"))
    rows = start.join(per_customer, "customer_id", "left")
    g = rows.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_sv").cast("decimal(38,2)").alias("starting_mrr"),
        *[F.coalesce(F.sum(c), _zero()).cast("decimal(38,2)").alias(name) for c, name in
          (("_exp", "expansion_mrr"), ("_con", "contraction_mrr"), ("_lost", "churned_mrr"),
           ("_react", "reactivated_mrr"))])
    net = (F.col("expansion_mrr") + F.col("reactivated_mrr") - F.col("contraction_mrr")
           - F.col("churned_mrr")).cast("decimal(38,2)")
    start100 = scaled(F.col("starting_mrr"), 2)
    return g.select(
        "acquisition_channel", "customers", "starting_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr",
        "reactivated_mrr", net.alias("net_movement_mrr"),
        percent(scaled(F.col("expansion_mrr"), 2), start100).alias("expansion_rate_pct"),
        percent(scaled(F.col("contraction_mrr") + F.col("churned_mrr"), 2), start100).alias("loss_rate_pct"))\
        .orderBy(F.col("net_movement_mrr").desc(), "acquisition_channel")


def _utc_micros(text: str) -> int:
    t = _dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000


def time_to_first_change(subs: DataFrame, feed: DataFrame, feed_start: str = FEED_START,
                         within_days: int = 7) -> DataFrame:
    """How soon the extract's paying customers show activity in the feed, per plan.

    A customer's first change is its earliest valid change by `changed_at`;
    hours are counted from `feed_start` (UTC).  Reports the paying customers
    of the plan, how many changed at all and their share, the exact mean hours
    to the first change, and how many changed within `within_days` days.
    """
    first = valid_changes(feed, []).groupBy("customer_id").agg(F.min("changed_at").alias("_first"))
    start = _starting_customers(subs).select("customer_id", F.col("plan").alias("starting_plan"))
    micros = F.unix_micros(F.col("_first")) - F.lit(_utc_micros(feed_start))
    rows = start.join(first, "customer_id", "left").select("starting_plan", micros.alias("_us"))
    g = rows.groupBy("starting_plan").agg(
        F.count(F.lit(1)).alias("customers"), F.count("_us").alias("changed_customers"),
        F.sum(whole(F.col("_us"))).alias("_sum_us"),  # microseconds of some million customers exceed a long
        F.count(F.when(F.col("_us") < within_days * 86_400_000_000, 1)).alias("changed_within_days"))
    hour_us = F.lit(3_600_000_000).cast(WHOLE)
    return g.select(
        "starting_plan", "customers", "changed_customers",
        percent(F.col("changed_customers"), F.col("customers")).alias("changed_pct"),
        rounded_ratio(F.col("_sum_us"), whole(F.col("changed_customers")) * hour_us)
        .alias("avg_hours_to_first_change"),
        "changed_within_days").orderBy(F.col("customers").desc(), "starting_plan")


# Reference SQL (DuckDB) for tests.

_FULL_MONTHS_SQL = ("((year(churn_date) - year(signup_date)) * 12 + month(churn_date) - month(signup_date)"
                    " - CASE WHEN day(churn_date) < day(signup_date) THEN 1 ELSE 0 END)")
_BAND_SQL = "CASE " + " ".join(f"WHEN {_FULL_MONTHS_SQL} >= {first} THEN '{label}'"
                               for label, first in reversed(TENURE_BANDS)) + " END"

CHURN_REASON_BY_TENURE_SQL = f"""
WITH p AS (SELECT {_BAND_SQL} AS tenure_band, churn_reason, count(*) AS n FROM subscriptions
           WHERE {_q.YES} AND churn_reason IS NOT NULL AND signup_date IS NOT NULL AND churn_date IS NOT NULL
             AND churn_date >= signup_date
           GROUP BY ALL)
SELECT tenure_band, churn_reason, n AS churned_customers,
       {_q.pct("n", "sum(n) OVER (PARTITION BY tenure_band)")} AS pct_within_band
FROM p
"""

CAC_PAYBACK_MONTHS_SQL = f"""
WITH c AS (SELECT year(signup_date) * 12 + month(signup_date) - 1 AS m, count(*) AS n,
                  CAST(sum(monthly_revenue) * 100 AS HUGEINT) AS s100, count(monthly_revenue) AS c
           FROM subscriptions WHERE signup_date IS NOT NULL GROUP BY 1),
     k AS (SELECT {_q.MONTH_KEY} AS m, CAST(sum(customer_acquisition_cost) * 100 AS HUGEINT) AS cs100,
                  count(customer_acquisition_cost) AS cc
           FROM (SELECT DISTINCT * FROM monthly_revenue) d WHERE {_q.VALID_MONTH} GROUP BY 1)
SELECT printf('%04d-%02d', m // 12, m % 12 + 1) AS signup_month, n AS new_customers,
       {_q.ratio("s100", "c * 100")} AS avg_new_customer_mrr, {_q.ratio("cs100", "cc * 100")} AS avg_cac,
       CASE WHEN s100 > 0 AND cs100 >= 0 THEN {_q.ratio("cs100 * c", "cc * s100")} END AS payback_months
FROM c LEFT JOIN k USING (m)
"""

_START_SQL = f"SELECT * FROM ({BASE_SQL}) b WHERE {_q.NO} AND monthly_revenue > 0"

NET_REVENUE_RETENTION_BY_COHORT_SQL = f"""
WITH s AS (SELECT customer_id, strftime(signup_date, '%Y-%m') AS cohort_month, monthly_revenue AS sv
           FROM ({_START_SQL}) t WHERE signup_date IS NOT NULL),
     w AS (SELECT * FROM ({VALID_SQL}) v
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1),
     e AS (SELECT s.cohort_month, s.sv,
                  CASE WHEN w.customer_id IS NULL THEN s.sv
                       WHEN w.op = 'upsert' AND w.churned = 'No' AND w.monthly_revenue > 0 THEN w.monthly_revenue
                       ELSE 0 END AS ev
           FROM s LEFT JOIN w ON s.customer_id = w.customer_id),
     g AS (SELECT cohort_month, count(*) AS customers, count(*) FILTER (WHERE ev > 0) AS retained_customers,
                  sum(sv) AS starting_mrr, sum(CASE WHEN ev > sv THEN ev - sv ELSE 0 END) AS expansion_mrr,
                  sum(CASE WHEN ev < sv AND ev > 0 THEN sv - ev ELSE 0 END) AS contraction_mrr,
                  sum(CASE WHEN ev = 0 THEN sv ELSE 0 END) AS churned_mrr, sum(ev) AS ending_mrr
           FROM e GROUP BY cohort_month)
SELECT *, {_q.pct("ending_mrr * 100", "starting_mrr * 100")} AS net_revenue_retention_pct,
       {_q.pct("(starting_mrr - contraction_mrr - churned_mrr) * 100", "starting_mrr * 100")}
         AS gross_revenue_retention_pct
FROM g
"""

PLAN_CHANGE_CHURN_LIFT_SQL = f"""
WITH s AS ({SEQUENCE_SQL}),
     l AS (SELECT *, lag(kind) OVER ({ORDERED_SQL}) AS pk, lag(op) OVER ({ORDERED_SQL}) AS po,
                  lag(churned) OVER ({ORDERED_SQL}) AS pc, lag(monthly_revenue) OVER ({ORDERED_SQL}) AS pr FROM s),
     v AS (SELECT customer_id, changed_at, change_id, {STATE_VALUE_SQL.format(k="pk", o="po", c="pc", r="pr")} AS p,
                  {STATE_VALUE_SQL.format(k="kind", o="op", c="churned", r="monthly_revenue")} AS v
           FROM l WHERE kind = 'change'),
     d AS (SELECT *, max(CASE WHEN p > v AND v > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id
                         ORDER BY changed_at, change_id) AS after_downgrade FROM v),
     f AS (SELECT customer_id, max(after_downgrade) = 1 AS dg,
                  coalesce(bool_or(p > 0 AND v = 0) FILTER (WHERE after_downgrade = 1 OR NOT down), false) AS ch
           FROM (SELECT *, max(after_downgrade) OVER (PARTITION BY customer_id) = 1 AS down FROM d)
           GROUP BY customer_id),
     j AS (SELECT b.plan AS starting_plan, CASE WHEN coalesce(f.dg, false) THEN 'Yes' ELSE 'No' END AS downgraded,
                  coalesce(f.ch, false) AS ch
           FROM ({_START_SQL}) b LEFT JOIN f ON b.customer_id = f.customer_id),
     g AS (SELECT starting_plan, downgraded, count(*) AS customers, count(*) FILTER (WHERE ch) AS churned_customers
           FROM j GROUP BY ALL),
     x AS (SELECT *,
                  max(CASE WHEN downgraded = 'Yes' THEN churned_customers END) OVER (PARTITION BY starting_plan) AS cy,
                  max(CASE WHEN downgraded = 'Yes' THEN customers END) OVER (PARTITION BY starting_plan) AS ny,
                  max(CASE WHEN downgraded = 'No' THEN churned_customers END) OVER (PARTITION BY starting_plan) AS cn,
                  max(CASE WHEN downgraded = 'No' THEN customers END) OVER (PARTITION BY starting_plan) AS nn
           FROM g)
SELECT starting_plan, downgraded, customers, churned_customers, {_q.pct("churned_customers", "customers")}
         AS churn_rate_pct, {_q.ratio("cy * nn", "ny * cn")} AS churn_lift
FROM x
"""

EXPANSION_BY_CHANNEL_SQL = f"""
WITH s AS ({SEQUENCE_SQL}),
     l AS (SELECT *, lag(kind) OVER ({ORDERED_SQL}) AS pk, lag(op) OVER ({ORDERED_SQL}) AS po,
                  lag(churned) OVER ({ORDERED_SQL}) AS pc, lag(monthly_revenue) OVER ({ORDERED_SQL}) AS pr FROM s),
     v AS (SELECT customer_id, {STATE_VALUE_SQL.format(k="pk", o="po", c="pc", r="pr")} AS p,
                  {STATE_VALUE_SQL.format(k="kind", o="op", c="churned", r="monthly_revenue")} AS v
           FROM l WHERE kind = 'change'),
     m AS (SELECT b.acquisition_channel, b.customer_id, b.monthly_revenue AS sv,
                  CASE WHEN v.v > v.p AND v.p > 0 THEN v.v - v.p ELSE 0 END AS e,
                  CASE WHEN v.p > v.v AND v.v > 0 THEN v.p - v.v ELSE 0 END AS c,
                  CASE WHEN v.p > 0 AND v.v = 0 THEN v.p ELSE 0 END AS x,
                  CASE WHEN v.v > 0 AND v.p = 0 THEN v.v ELSE 0 END AS r
           FROM ({_START_SQL}) b LEFT JOIN v ON b.customer_id = v.customer_id),
     g AS (SELECT acquisition_channel, count(DISTINCT customer_id) AS customers,
                  (SELECT sum(monthly_revenue) FROM ({_START_SQL}) t
                   WHERE t.acquisition_channel IS NOT DISTINCT FROM m.acquisition_channel) AS starting_mrr,
                  sum(e) AS expansion_mrr, sum(c) AS contraction_mrr, sum(x) AS churned_mrr, sum(r) AS reactivated_mrr
           FROM m GROUP BY acquisition_channel)
SELECT *, expansion_mrr + reactivated_mrr - contraction_mrr - churned_mrr AS net_movement_mrr,
       {_q.pct("expansion_mrr * 100", "starting_mrr * 100")} AS expansion_rate_pct,
       {_q.pct("(contraction_mrr + churned_mrr) * 100", "starting_mrr * 100")} AS loss_rate_pct
FROM g
"""

TIME_TO_FIRST_CHANGE_SQL = f"""
WITH f AS (SELECT customer_id, min(changed_at) AS first_at FROM ({VALID_SQL}) v GROUP BY customer_id),
     j AS (SELECT b.plan AS starting_plan,
                  epoch_us(f.first_at) - epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') AS us
           FROM ({_START_SQL}) b LEFT JOIN f ON b.customer_id = f.customer_id),
     g AS (SELECT starting_plan, count(*) AS customers, count(us) AS changed_customers, sum(us) AS sum_us,
                  count(*) FILTER (WHERE us < 7 * 86400000000) AS changed_within_days
           FROM j GROUP BY starting_plan)
SELECT starting_plan, customers, changed_customers, {_q.pct("changed_customers", "customers")} AS changed_pct,
       {_q.ratio("sum_us", "changed_customers * 3600000000")} AS avg_hours_to_first_change, changed_within_days
FROM g
"""
