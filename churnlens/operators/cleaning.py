"""The cleaned customer table: one spelling per category value, one row per customer, faulty rows set aside.

The spelling map is learned from the table's own counts, so no list of correct
values has to be kept.  One pass then notes every reason for which a row can't
stay, and the same result gives the cleaned table and the rejected rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.flags import is_active, is_churned
from churnlens.functions.text import variant_key
from churnlens.operators.quality import CRITICAL_FIELDS, DEFAULT_AS_OF
from churnlens.operators.text import CATEGORY_COLUMNS
from churnlens.schemas import SUBSCRIPTION_COLUMNS


def spelling_map(subs: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """column_name, raw_value and the most frequent spelling of the same value, where the two differ.

    Ties go to the spelling that comes first in code-point order.
    """
    value = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns]))
    counts = subs.select(value.alias("one")).select("one.*").where("raw_value is not null").groupBy("column_name", "raw_value").agg(F.count("*").alias("n"))
    keyed = counts.withColumn("value_key", variant_key(F.col("raw_value")))
    usual = keyed.groupBy("column_name", "value_key").agg(F.min(F.struct((-F.col("n")).alias("order"), "raw_value")).alias("usual"))
    return (keyed.join(usual, ["column_name", "value_key"]).select("column_name", "raw_value", F.col("usual.raw_value").alias("value"))
            .where("raw_value <> value"))


def unify_spellings(subs: DataFrame, spellings: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """`subs` with each category value in its usual spelling."""
    for c in columns:
        own = spellings.where(F.col("column_name") == c).select(F.col("raw_value").alias("_raw"), F.col("value").alias("_value"))
        subs = subs.join(own, F.col(c) == F.col("_raw"), "left").withColumn(c, F.coalesce("_value", c)).drop("_raw", "_value")
    return subs


def rejection_reasons(as_of: str = DEFAULT_AS_OF) -> dict[str, Column]:
    """Conditions under which a row can't stay, by the reason that is noted."""
    day, one_of = F.to_date(F.lit(as_of)), lambda c, *values: F.coalesce(F.col(c).isin(*values), F.lit(False))
    missing = F.lit(False)
    for c in CRITICAL_FIELDS:
        missing = missing | F.col(c).isNull()
    return {
        "missing_critical_fields": missing,
        "unknown_churn_flag": ~one_of("churned", "Yes", "No"),
        "unknown_billing_cycle": ~one_of("billing_cycle", "Monthly", "Annual"),
        "invalid_nps": (F.col("nps_score") < 0) | (F.col("nps_score") > 10),
        "invalid_feature_usage": (F.col("feature_usage_pct") < 0) | (F.col("feature_usage_pct") > 100),
        "negative_revenue": F.col("monthly_revenue") < 0,
        "negative_seats": F.col("seats") < 0,
        "future_signups": F.col("signup_date") > day,
        "future_churns": F.col("churn_date") > day,
        "churned_without_date": is_churned() & F.col("churn_date").isNull(),
        "active_with_churn_date": is_active() & F.col("churn_date").isNotNull(),
        "churn_before_signup": is_churned() & (F.col("churn_date") < F.col("signup_date")),
    }


def judge_rows(subs: DataFrame, spellings: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct customer rows in their usual spelling, with the list `reasons`; rows without any are clean."""
    rows = unify_spellings(subs.select(*SUBSCRIPTION_COLUMNS), spellings).distinct()
    repeated = rows.groupBy("customer_id").agg(F.count("*").alias("_rows")).where("_rows > 1")
    reasons = {**rejection_reasons(as_of), "repeated_customer": F.col("_rows").isNotNull()}
    noted = F.filter(F.array(*[F.when(condition, F.lit(name)) for name, condition in reasons.items()]), lambda x: x.isNotNull())
    return rows.join(repeated, "customer_id", "left").select(*SUBSCRIPTION_COLUMNS, noted.alias("reasons"))
