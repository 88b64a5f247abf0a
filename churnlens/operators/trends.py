"""Period-over-period trends over the monthly table, and the monthly roll-up.

The monthly table holds one row per month and does not grow with the
customer base, so ordered comparisons over it use an unpartitioned window:
the whole table is a few hundred rows in a single task.  Lags count rows,
not months: a repeated month stays as an extra row and a missing month is
not filled, exactly as the stored series reads.

The roll-up, by contrast, reads the customer table, which does grow.  It
never expands customers by months; it turns each customer into at most two
dated events (signup, churn), sums them per month in one partial
aggregation, and then works on the per-month table only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import sqltext as _q
from churnlens.functions.exact import WHOLE, percent, rounded_ratio, scaled
from churnlens.functions.months import month_index, month_label, month_of


def valid_months(monthly: DataFrame) -> DataFrame:
    """Rows whose month reads as a calendar month, with its index in `_m`."""
    return monthly.withColumn("_m", month_index(F.col("month"))).where(F.col("_m").isNotNull())


def _series_order() -> Window:
    # Calendar order; the remaining columns only make the order of exact
    # repeats deterministic.
    return Window.orderBy(F.col("_m"), F.col("month"), F.col("total_mrr"), F.col("monthly_churn_rate_pct"),
                          F.col("total_active_customers"), F.col("new_customers"), F.col("churned_customers"))


def monthly_churn_trend(monthly: DataFrame, year_lag: int = 12) -> DataFrame:
    """Stored churn rate against the previous row and the row a year earlier, with a trend label."""
    w = _series_order()
    rate = F.col("monthly_churn_rate_pct")
    df = (valid_months(monthly)
          .select("_m", "month", rate.alias("churn_rate_pct"),
                  F.lag(rate, 1).over(w).alias("prev_month_churn"),
                  F.lag(rate, year_lag).over(w).alias("prev_year_churn")))
    return (df.select(
        "_m", "month", "churn_rate_pct", "prev_month_churn",
        (F.col("churn_rate_pct") - F.col("prev_month_churn")).alias("mom_change_pct"),
        "prev_year_churn",
        (F.col("churn_rate_pct") - F.col("prev_year_churn")).alias("yoy_change_pct"),
        F.when(F.col("prev_year_churn").isNull(), F.lit("No prior year data"))
         .when(F.col("churn_rate_pct") < F.col("prev_year_churn"), F.lit("Improving"))
         .when(F.col("churn_rate_pct") > F.col("prev_year_churn"), F.lit("Worsening"))
         .otherwise(F.lit("Stable")).alias("churn_trend"))
        .orderBy("_m").drop("_m"))


def _money(c: Column) -> Column:
    return c.cast("decimal(38,2)")


def growth_pct(change: Column, base: Column) -> Column:
    """100 x change / base for 2-decimal amounts, NULL when base is 0 or NULL."""
    return percent(scaled(change, 2), scaled(base, 2))


def mrr_growth(monthly: DataFrame) -> DataFrame:
    """New, churned and net new MRR from head counts x ARPC, and observed growth against the previous row.

    Net new MRR is an estimate from head counts; growth is the observed
    change of total MRR, so the two need not agree.
    """
    w = _series_order()
    arpc = F.col("avg_revenue_per_customer")
    df = valid_months(monthly).withColumn("_prev", F.lag("total_mrr", 1).over(w))
    growth = F.col("total_mrr") - F.col("_prev")
    return (df.select(
        "_m", "month", _money(F.col("total_mrr")).alias("total_mrr"),
        _money(F.col("new_customers") * arpc).alias("new_mrr"),
        _money(F.col("churned_customers") * arpc).alias("churned_mrr"),
        _money((F.col("new_customers") - F.col("churned_customers")) * arpc).alias("net_new_mrr"),
        _money(growth).alias("mrr_growth"),
        growth_pct(growth, F.col("_prev")).alias("mrr_growth_pct"))
        .orderBy("_m").drop("_m"))


def mrr_yoy_growth(monthly: DataFrame, year_lag: int = 12) -> DataFrame:
    """Total MRR against the row `year_lag` rows earlier."""
    w = _series_order()
    df = valid_months(monthly).withColumn("_prev", F.lag("total_mrr", year_lag).over(w))
    growth = F.col("total_mrr") - F.col("_prev")
    return (df.select(
        "_m", "month", _money(F.col("total_mrr")).alias("total_mrr"),
        _money(F.col("_prev")).alias("prev_year_mrr"),
        _money(growth).alias("yoy_growth"),
        growth_pct(growth, F.col("_prev")).alias("yoy_growth_pct"))
        .orderBy("_m").drop("_m"))


def monthly_rollup(subs: DataFrame, cac: DataFrame, last_month: str = "2026-06") -> DataFrame:
    """Rebuild the monthly metrics table from customer rows, one row per month with no gaps.

    A row counts toward month M's opening active count and MRR when it signed
    up before M starts and had not churned by then; only the dates matter,
    not the churn flag.  Rows without a signup date, or that churn before
    signing up, are left out.  `cac` is a table with `month` and
    `customer_acquisition_cost` (the stored monthly table serves); where
    several rows read as the same month the largest cost is used.

    Plan: each customer becomes a signup event and, if churned, a churn event,
    aggregated per month (partial aggregation absorbs months with many
    events).  The per-month table, a few hundred rows, is then completed into
    a calendar and rolled forward with running sums.
    """
    last = month_index(F.lit(last_month))
    rows = subs.where(F.col("signup_date").isNotNull()
                      & (F.col("churn_date").isNull() | (F.col("churn_date") >= F.col("signup_date"))))
    rev = F.coalesce(F.col("monthly_revenue"), F.lit(0).cast("decimal(18,2)"))
    events = rows.select(F.explode(F.array(
        F.struct(month_of(F.col("signup_date")).alias("m"), F.lit(1).alias("new"), F.lit(0).alias("lost"),
                 rev.alias("mrr_in"), F.lit(0).cast("decimal(18,2)").alias("mrr_out")),
        F.when(F.col("churn_date").isNotNull(),
               F.struct(month_of(F.col("churn_date")).alias("m"), F.lit(0).alias("new"), F.lit(1).alias("lost"),
                        F.lit(0).cast("decimal(18,2)").alias("mrr_in"), rev.alias("mrr_out"))),
    )).alias("e")).where(F.col("e").isNotNull()).select("e.*")
    per_month = events.groupBy("m").agg(
        F.sum("new").alias("new_customers"), F.sum("lost").alias("churned_customers"),
        F.sum("mrr_in").alias("mrr_in"), F.sum("mrr_out").alias("mrr_out"))
    first = per_month.agg(F.min("m").alias("first"))
    calendar = (first.where(F.col("first").isNotNull())
                .select(F.explode(F.sequence(F.col("first"), F.greatest(last, F.col("first")))).alias("m"))
                .where(F.col("m") <= last))
    joined = calendar.join(per_month, "m", "left").na.fill(0, ["new_customers", "churned_customers"])
    zero = F.lit(0).cast("decimal(18,2)")
    joined = joined.select(
        "m", "new_customers", "churned_customers",
        F.coalesce("mrr_in", zero).alias("mrr_in"), F.coalesce("mrr_out", zero).alias("mrr_out"))
    before = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    opened = joined.select(
        "m", "new_customers", "churned_customers",
        F.coalesce(F.sum(F.col("new_customers") - F.col("churned_customers")).over(before), F.lit(0))
         .cast("bigint").alias("total_active_customers"),
        F.coalesce(F.sum(F.col("mrr_in") - F.col("mrr_out")).over(before), zero).alias("_mrr"))
    costs = (valid_months(cac).groupBy(F.col("_m").alias("m"))
             .agg(F.max("customer_acquisition_cost").alias("customer_acquisition_cost")))
    active = F.col("total_active_customers")
    return (opened.join(F.broadcast(costs), "m", "left")
            .select(
                month_label(F.col("m")).alias("month"), active,
                F.col("new_customers").cast("bigint").alias("new_customers"),
                F.col("churned_customers").cast("bigint").alias("churned_customers"),
                F.coalesce(percent(F.col("churned_customers"), active), F.lit(0))
                 .cast("decimal(9,2)").alias("monthly_churn_rate_pct"),
                F.col("_mrr").cast("decimal(18,2)").alias("total_mrr"),
                F.coalesce(rounded_ratio(scaled(F.col("_mrr"), 2), F.col("total_active_customers").cast(WHOLE)
                                         * F.lit(100).cast(WHOLE)), F.lit(0))
                 .cast("decimal(18,2)").alias("avg_revenue_per_customer"),
                F.col("customer_acquisition_cost"))
            .orderBy("month"))




def reconcile_rollup_with_monthly(subs: DataFrame, monthly: DataFrame, last_month: str = "2026-06") -> DataFrame:
    """Stored monthly metrics beside those rebuilt from customer rows, month by month, with differences.

    Stored months are keyed zero-padded; where several stored rows read as
    one month, the one with the largest total MRR (then active count) wins.
    """
    rebuilt = monthly_rollup(subs, monthly, last_month).select(
        "month", F.col("total_active_customers").alias("active_rebuilt"),
        F.col("churned_customers").alias("churned_rebuilt"), F.col("total_mrr").alias("mrr_rebuilt"))
    stored = (valid_months(monthly).groupBy("_m")
              .agg(F.max(F.struct("total_mrr", "total_active_customers", "churned_customers")).alias("_s"))
              .select(month_label(F.col("_m")).alias("month"),
                      F.col("_s.total_active_customers").alias("active_stored"),
                      F.col("_s.churned_customers").alias("churned_stored"),
                      F.col("_s.total_mrr").alias("mrr_stored")))
    ad = F.col("active_rebuilt") - F.col("active_stored")
    cd = F.col("churned_rebuilt") - F.col("churned_stored")
    md = (F.col("mrr_rebuilt") - F.col("mrr_stored")).cast("decimal(19,2)")
    j = (stored.withColumn("_in_stored", F.lit(1))
         .join(rebuilt.withColumn("_in_rebuilt", F.lit(1)), "month", "full_outer"))
    return (j.select("month", "active_stored", "active_rebuilt", ad.alias("active_diff"),
                     "churned_stored", "churned_rebuilt", cd.alias("churned_diff"),
                     F.col("mrr_stored").cast("decimal(18,2)").alias("mrr_stored"),
                     F.col("mrr_rebuilt").cast("decimal(18,2)").alias("mrr_rebuilt"), md.alias("mrr_diff"),
                     F.when(F.col("_in_stored").isNull(), F.lit("missing_stored"))
                     .when(F.col("_in_rebuilt").isNull(), F.lit("missing_rebuilt"))
                     .when((ad == 0) & (cd == 0) & (md == 0), F.lit("match"))
                     .otherwise(F.lit("mismatch")).alias("status"))
            .orderBy("month"))


# Reference SQL (DuckDB) for tests.

_SERIES = f"SELECT *, {_q.MONTH_KEY} AS _m FROM monthly_revenue WHERE {_q.VALID_MONTH}"
_ORDER = "ORDER BY _m, month, total_mrr, monthly_churn_rate_pct"

MONTHLY_CHURN_TREND_SQL = f"""
WITH s AS ({_SERIES}),
     l AS (SELECT month, monthly_churn_rate_pct AS churn_rate_pct,
                  lag(monthly_churn_rate_pct, 1) OVER ({_ORDER}) AS prev_month_churn,
                  lag(monthly_churn_rate_pct, 12) OVER ({_ORDER}) AS prev_year_churn FROM s)
SELECT month, churn_rate_pct, prev_month_churn, churn_rate_pct - prev_month_churn AS mom_change_pct,
       prev_year_churn, churn_rate_pct - prev_year_churn AS yoy_change_pct,
       CASE WHEN prev_year_churn IS NULL THEN 'No prior year data'
            WHEN churn_rate_pct < prev_year_churn THEN 'Improving'
            WHEN churn_rate_pct > prev_year_churn THEN 'Worsening' ELSE 'Stable' END AS churn_trend
FROM l
"""

MRR_GROWTH_SQL = f"""
WITH s AS ({_SERIES}),
     l AS (SELECT *, lag(total_mrr, 1) OVER ({_ORDER}) AS prev FROM s)
SELECT month, total_mrr, new_customers * avg_revenue_per_customer AS new_mrr,
       churned_customers * avg_revenue_per_customer AS churned_mrr,
       (new_customers - churned_customers) * avg_revenue_per_customer AS net_new_mrr,
       total_mrr - prev AS mrr_growth,
       {_q.pct("(total_mrr - prev) * 100", "prev * 100")} AS mrr_growth_pct
FROM l
"""

MRR_YOY_GROWTH_SQL = f"""
WITH s AS ({_SERIES}),
     l AS (SELECT *, lag(total_mrr, 12) OVER ({_ORDER}) AS prev FROM s)
SELECT month, total_mrr, prev AS prev_year_mrr, total_mrr - prev AS yoy_growth,
       {_q.pct("(total_mrr - prev) * 100", "prev * 100")} AS yoy_growth_pct
FROM l
"""
