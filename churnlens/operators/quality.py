"""Data-quality checks for the customer and monthly tables.

Checks report and never repair.  Row checks are plain filters: they run in
the scan with no shuffle, and their predicates reach the Parquet reader.
Duplicate checks are one hash aggregation on the key (partial aggregation
first, so a key repeated a million times crosses the shuffle once per
task).  Profiles are single-pass global aggregates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.exact import count_if_true
from churnlens.functions.flags import is_active, is_churned
from churnlens.functions.months import month_index
from churnlens.schemas import MONTHLY_COLUMNS, SUBSCRIPTION_COLUMNS

# Snapshot date of the customer extract; checks that compare with "today"
# take it as a parameter so results are reproducible.
DEFAULT_AS_OF = "2026-06-30"


def _date(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, (_dt.date, _dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.to_date(F.lit(as_of))


def duplicate_customers(subs: DataFrame) -> DataFrame:
    """Customer ids on more than one row (all NULL ids form one group)."""
    return (subs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("dup_count"))
            .where(F.col("dup_count") > 1))


def duplicate_rows(subs: DataFrame) -> DataFrame:
    """Rows repeated in all 17 columns, with how often each occurs."""
    return (subs.groupBy(*SUBSCRIPTION_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .withColumn("monthly_revenue", F.round("monthly_revenue", 2).cast("decimal(18,2)"))
            .select(*SUBSCRIPTION_COLUMNS, "row_count"))


def _null_name(c: str) -> str:
    short = {"support_tickets_12mo": "null_support_tickets", "feature_usage_pct": "null_feature_usage"}
    return short.get(c, f"null_{c}")


def subscription_null_profile(subs: DataFrame) -> DataFrame:
    """Row count and NULL count of every customer column, in one pass."""
    return subs.agg(F.count(F.lit(1)).alias("total_rows"),
                    *[count_if_true(F.col(c).isNull()).alias(_null_name(c)) for c in SUBSCRIPTION_COLUMNS])


CRITICAL_FIELDS = ["customer_id", "plan", "billing_cycle", "signup_date", "churned", "monthly_revenue"]


def missing_critical_fields(subs: DataFrame) -> DataFrame:
    """Rows missing any of the six critical fields."""
    cond = F.lit(False)
    for c in CRITICAL_FIELDS:
        cond = cond | F.col(c).isNull()
    return subs.where(cond).select(*CRITICAL_FIELDS)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """How often each stored value occurs, NULL included."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("cnt"))


def churned_value_counts(subs: DataFrame) -> DataFrame:
    return value_counts(subs, "churned")


def billing_cycle_value_counts(subs: DataFrame) -> DataFrame:
    return value_counts(subs, "billing_cycle")


def plan_value_counts(subs: DataFrame) -> DataFrame:
    return value_counts(subs, "plan")


def nps_range_profile(subs: DataFrame) -> DataFrame:
    """Minimum, maximum, unrounded mean and count of the non-NULL NPS answers."""
    return subs.where(F.col("nps_score").isNotNull()).agg(
        F.min("nps_score").alias("min_nps"), F.max("nps_score").alias("max_nps"),
        F.avg(F.col("nps_score").cast("double")).alias("avg_nps"), F.count(F.lit(1)).alias("total"))


def out_of_range(df: DataFrame, column: str, lo, hi, keep: list[str]) -> DataFrame:
    """Rows whose `column` lies outside [lo, hi]; the bounds and NULL pass."""
    c = F.col(column)
    return df.where((c < lo) | (c > hi)).select(*keep)


def invalid_nps(subs: DataFrame, lo=0, hi=10) -> DataFrame:
    return out_of_range(subs, "nps_score", lo, hi, ["customer_id", "nps_score"])


def feature_usage_range_profile(subs: DataFrame) -> DataFrame:
    return subs.agg(F.min("feature_usage_pct").alias("min_usage"), F.max("feature_usage_pct").alias("max_usage"))


def invalid_feature_usage(subs: DataFrame, lo=0, hi=100) -> DataFrame:
    return out_of_range(subs, "feature_usage_pct", lo, hi, ["customer_id", "feature_usage_pct"])


def negative_revenue(subs: DataFrame) -> DataFrame:
    return subs.where(F.col("monthly_revenue") < 0).select("customer_id", "monthly_revenue")


def negative_seats(subs: DataFrame) -> DataFrame:
    return subs.where(F.col("seats") < 0).select("customer_id", "seats")


def future_signups(subs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Signups strictly after the snapshot date (today when `as_of` is None)."""
    return subs.where(F.col("signup_date") > _date(as_of)).select("customer_id", "signup_date")


def future_churns(subs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churn dates strictly after the snapshot date, whatever the flag says."""
    return subs.where(F.col("churn_date") > _date(as_of)).select("customer_id", "churn_date")


def churned_without_date(subs: DataFrame) -> DataFrame:
    return subs.where(is_churned() & F.col("churn_date").isNull()).select("customer_id", "churned", "churn_date")


def active_with_churn_date(subs: DataFrame) -> DataFrame:
    return subs.where(is_active() & F.col("churn_date").isNotNull()).select("customer_id", "churned", "churn_date")


def churn_before_signup(subs: DataFrame) -> DataFrame:
    return (subs.where(is_churned() & (F.col("churn_date") < F.col("signup_date")))
            .select("customer_id", "signup_date", "churn_date"))


def revenue_outliers(subs: DataFrame, z=3) -> DataFrame:
    """Rows more than `z` population standard deviations from the mean revenue.

    The mean and deviation are a one-row global aggregate joined by
    broadcast; a zero or undefined deviation yields no rows.
    """
    rev = F.col("monthly_revenue").cast("double")
    stats = subs.agg(
        (F.sum("monthly_revenue") / F.count("monthly_revenue")).cast("double").alias("_mu"),
        F.stddev_pop(rev).alias("_sigma"))
    score = (rev - F.col("_mu")) / F.col("_sigma")
    return (subs.where(F.col("monthly_revenue").isNotNull()).crossJoin(F.broadcast(stats))
            .where((F.col("_sigma") > 0) & (F.abs(score) > z))
            .select("customer_id", "plan", "monthly_revenue", score.alias("z_score")))


def zero_usage_active(subs: DataFrame) -> DataFrame:
    return (subs.where(is_active() & (F.col("feature_usage_pct") == 0))
            .select("customer_id", "plan", "feature_usage_pct", "churned"))


MONTHLY_NULL_PROFILE = [("null_month", "month"), ("null_total_mrr", "total_mrr"),
                        ("null_new_customers", "new_customers"), ("null_churned_customers", "churned_customers"),
                        ("null_churn_rate", "monthly_churn_rate_pct"), ("null_avg_revenue", "avg_revenue_per_customer"),
                        ("null_cac", "customer_acquisition_cost")]


def monthly_null_profile(monthly: DataFrame) -> DataFrame:
    """Row count and NULL counts of seven monthly columns (the active count is not profiled)."""
    return monthly.agg(F.count(F.lit(1)).alias("total_rows"),
                       *[count_if_true(F.col(c).isNull()).alias(n) for n, c in MONTHLY_NULL_PROFILE])


NEGATIVE_CHECKED = ["total_mrr", "new_customers", "churned_customers", "monthly_churn_rate_pct",
                    "avg_revenue_per_customer", "customer_acquisition_cost"]


def monthly_negative_values(monthly: DataFrame) -> DataFrame:
    cond = F.lit(False)
    for c in NEGATIVE_CHECKED:
        cond = cond | (F.col(c) < 0)
    return monthly.where(cond).select(*MONTHLY_COLUMNS)


def duplicate_months(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("month").agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)


def _latest_month_value(monthly: DataFrame, column: str, alias: str) -> DataFrame:
    """One row: `column` of the latest calendar month (largest value on ties); NULL with no valid month."""
    m = month_index(F.col("month"))
    return (monthly.where(m.isNotNull())
            .agg(F.max(F.struct(m.alias("m"), F.col(column).alias("v"))).alias("_latest"))
            .select(F.col("_latest.v").cast("bigint").alias(alias)))


def reconcile_active_customers(subs: DataFrame, monthly: DataFrame) -> DataFrame:
    """Active rows counted from the customer table beside the latest month's active count; no verdict."""
    ours = subs.agg(count_if_true(is_active()).alias("active_from_subscriptions"))
    return ours.crossJoin(_latest_month_value(monthly, "total_active_customers", "active_from_monthly"))


def reconcile_churned_customers(subs: DataFrame, monthly: DataFrame) -> DataFrame:
    """All-time churned rows beside the latest month's churn count; the two measure different things."""
    ours = subs.agg(count_if_true(is_churned()).alias("churned_from_subscriptions"))
    return ours.crossJoin(_latest_month_value(monthly, "churned_customers", "churned_from_monthly"))


def quality_summary(subs: DataFrame, monthly: DataFrame) -> DataFrame:
    """Two rows of counts: NULL key, status and revenue fields of each table under shared headings."""
    a = subs.agg(F.lit("subscriptions").alias("table_name"), F.count(F.lit(1)).alias("total_rows"),
                 count_if_true(F.col("customer_id").isNull()).alias("nulls_customer_id"),
                 count_if_true(F.col("churned").isNull()).alias("nulls_churned"),
                 count_if_true(F.col("monthly_revenue").isNull()).alias("nulls_revenue"))
    b = monthly.agg(F.lit("monthly_revenue").alias("table_name"), F.count(F.lit(1)).alias("total_rows"),
                    count_if_true(F.col("month").isNull()).alias("nulls_customer_id"),
                    count_if_true(F.col("monthly_churn_rate_pct").isNull()).alias("nulls_churned"),
                    count_if_true(F.col("total_mrr").isNull()).alias("nulls_revenue"))
    return a.unionByName(b)


SUBSCRIPTION_CHECKS = [
    "duplicate_customers", "duplicate_rows", "subscription_null_profile", "missing_critical_fields",
    "churned_value_counts", "billing_cycle_value_counts", "plan_value_counts", "nps_range_profile",
    "invalid_nps", "feature_usage_range_profile", "invalid_feature_usage", "negative_revenue",
    "negative_seats", "future_signups", "future_churns", "churned_without_date", "active_with_churn_date",
    "churn_before_signup", "revenue_outliers", "zero_usage_active",
]
MONTHLY_CHECKS = ["monthly_null_profile", "monthly_negative_values", "duplicate_months"]
CROSS_CHECKS = ["reconcile_active_customers", "reconcile_churned_customers", "quality_summary"]
DATED_CHECKS = {"future_signups", "future_churns"}


def subscription_checks(subs: DataFrame, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Every customer-table check by name."""
    g = globals()
    return {name: (g[name](subs, as_of) if name in DATED_CHECKS else g[name](subs))
            for name in SUBSCRIPTION_CHECKS}


def monthly_checks(monthly: DataFrame) -> dict[str, DataFrame]:
    g = globals()
    return {name: g[name](monthly) for name in MONTHLY_CHECKS}


def cross_checks(subs: DataFrame, monthly: DataFrame) -> dict[str, DataFrame]:
    g = globals()
    return {name: g[name](subs, monthly) for name in CROSS_CHECKS}


# Reference SQL (DuckDB) for tests: each check as one statement.
_S = "subscriptions"
_AS_OF_SQL = f"DATE '{DEFAULT_AS_OF}'"
_ALL = ", ".join(SUBSCRIPTION_COLUMNS)
_NULLS = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {_null_name(c)}" for c in SUBSCRIPTION_COLUMNS)

QUALITY_SQL = {
    "duplicate_customers": f"SELECT customer_id, count(*) AS dup_count FROM {_S} GROUP BY customer_id HAVING count(*) > 1",
    "duplicate_rows": f"SELECT {_ALL}, count(*) AS row_count FROM {_S} GROUP BY ALL HAVING count(*) > 1",
    "subscription_null_profile": f"SELECT count(*) AS total_rows, {_NULLS} FROM {_S}",
    "missing_critical_fields": f"SELECT {', '.join(CRITICAL_FIELDS)} FROM {_S} WHERE "
                               + " OR ".join(f"{c} IS NULL" for c in CRITICAL_FIELDS),
    "churned_value_counts": f"SELECT churned, count(*) AS cnt FROM {_S} GROUP BY churned",
    "billing_cycle_value_counts": f"SELECT billing_cycle, count(*) AS cnt FROM {_S} GROUP BY billing_cycle",
    "plan_value_counts": f"SELECT plan, count(*) AS cnt FROM {_S} GROUP BY plan",
    "nps_range_profile": f"SELECT min(nps_score) AS min_nps, max(nps_score) AS max_nps, avg(nps_score) AS avg_nps, "
                         f"count(*) AS total FROM {_S} WHERE nps_score IS NOT NULL",
    "invalid_nps": f"SELECT customer_id, nps_score FROM {_S} WHERE nps_score < 0 OR nps_score > 10",
    "feature_usage_range_profile": f"SELECT min(feature_usage_pct) AS min_usage, max(feature_usage_pct) AS max_usage FROM {_S}",
    "invalid_feature_usage": f"SELECT customer_id, feature_usage_pct FROM {_S} "
                             f"WHERE feature_usage_pct < 0 OR feature_usage_pct > 100",
    "negative_revenue": f"SELECT customer_id, monthly_revenue FROM {_S} WHERE monthly_revenue < 0",
    "negative_seats": f"SELECT customer_id, seats FROM {_S} WHERE seats < 0",
    "future_signups": f"SELECT customer_id, signup_date FROM {_S} WHERE signup_date > {_AS_OF_SQL}",
    "future_churns": f"SELECT customer_id, churn_date FROM {_S} WHERE churn_date > {_AS_OF_SQL}",
    "churned_without_date": f"SELECT customer_id, churned, churn_date FROM {_S} WHERE churned = 'Yes' AND churn_date IS NULL",
    "active_with_churn_date": f"SELECT customer_id, churned, churn_date FROM {_S} "
                              f"WHERE churned = 'No' AND churn_date IS NOT NULL",
    "churn_before_signup": f"SELECT customer_id, signup_date, churn_date FROM {_S} "
                           f"WHERE churned = 'Yes' AND churn_date < signup_date",
    "revenue_outliers": f"""
        WITH st AS (SELECT avg(monthly_revenue) AS mu, stddev_pop(monthly_revenue) AS sigma FROM {_S})
        SELECT customer_id, plan, monthly_revenue, (monthly_revenue - mu) / sigma AS z_score
        FROM {_S}, st WHERE monthly_revenue IS NOT NULL AND sigma > 0 AND abs(monthly_revenue - mu) / sigma > 3""",
    "zero_usage_active": f"SELECT customer_id, plan, feature_usage_pct, churned FROM {_S} "
                         f"WHERE churned = 'No' AND feature_usage_pct = 0",
    "monthly_null_profile": "SELECT count(*) AS total_rows, "
                            + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {n}" for n, c in MONTHLY_NULL_PROFILE)
                            + " FROM monthly_revenue",
    "monthly_negative_values": f"SELECT {', '.join(MONTHLY_COLUMNS)} FROM monthly_revenue WHERE "
                               + " OR ".join(f"{c} < 0" for c in NEGATIVE_CHECKED),
    "duplicate_months": "SELECT month, count(*) AS cnt FROM monthly_revenue GROUP BY month HAVING count(*) > 1",
    "reconcile_active_customers": """
        SELECT (SELECT count(*) FROM subscriptions WHERE churned = 'No') AS active_from_subscriptions,
               (SELECT total_active_customers FROM monthly_revenue
                WHERE regexp_full_match(month, '([0-9]{4})-(0?[1-9]|1[0-2])')
                ORDER BY CAST(split_part(month, '-', 1) AS INT) * 12 + CAST(split_part(month, '-', 2) AS INT) DESC,
                         total_active_customers DESC NULLS LAST LIMIT 1) AS active_from_monthly""",
    "reconcile_churned_customers": """
        SELECT (SELECT count(*) FROM subscriptions WHERE churned = 'Yes') AS churned_from_subscriptions,
               (SELECT churned_customers FROM monthly_revenue
                WHERE regexp_full_match(month, '([0-9]{4})-(0?[1-9]|1[0-2])')
                ORDER BY CAST(split_part(month, '-', 1) AS INT) * 12 + CAST(split_part(month, '-', 2) AS INT) DESC,
                         churned_customers DESC NULLS LAST LIMIT 1) AS churned_from_monthly""",
    "quality_summary": f"""
        SELECT 'subscriptions' AS table_name, count(*) AS total_rows,
               count(*) FILTER (WHERE customer_id IS NULL) AS nulls_customer_id,
               count(*) FILTER (WHERE churned IS NULL) AS nulls_churned,
               count(*) FILTER (WHERE monthly_revenue IS NULL) AS nulls_revenue FROM {_S}
        UNION ALL
        SELECT 'monthly_revenue', count(*), count(*) FILTER (WHERE month IS NULL),
               count(*) FILTER (WHERE monthly_churn_rate_pct IS NULL), count(*) FILTER (WHERE total_mrr IS NULL)
        FROM monthly_revenue""",
}
