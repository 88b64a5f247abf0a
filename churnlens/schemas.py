"""Schemas of the customer table, the monthly table and the change feed.

Every field is nullable: the quality checks exist to find rows that break
the documented rules, so the schema must let such rows through.
"""

from __future__ import annotations

from pyspark.sql import types as T

SUBSCRIPTION_COLUMNS = [
    "customer_id", "plan", "billing_cycle", "industry", "company_size", "seats",
    "monthly_revenue", "acquisition_channel", "region", "signup_date", "churned",
    "churn_date", "churn_reason", "support_tickets_12mo", "nps_score",
    "feature_usage_pct", "upgraded",
]

SUBSCRIPTIONS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("plan", T.StringType()),
    T.StructField("billing_cycle", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("company_size", T.StringType()),
    T.StructField("seats", T.IntegerType()),
    T.StructField("monthly_revenue", T.DecimalType(18, 2)),
    T.StructField("acquisition_channel", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("churned", T.StringType()),
    T.StructField("churn_date", T.DateType()),
    T.StructField("churn_reason", T.StringType()),
    T.StructField("support_tickets_12mo", T.IntegerType()),
    T.StructField("nps_score", T.IntegerType()),
    T.StructField("feature_usage_pct", T.DecimalType(9, 2)),
    T.StructField("upgraded", T.StringType()),
])

# The 16 attribute columns a change carries after its key.
ATTRIBUTE_COLUMNS = SUBSCRIPTION_COLUMNS[1:]

MONTHLY_COLUMNS = [
    "month", "total_active_customers", "new_customers", "churned_customers",
    "monthly_churn_rate_pct", "total_mrr", "avg_revenue_per_customer",
    "customer_acquisition_cost",
]

MONTHLY_REVENUE = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("total_active_customers", T.LongType()),
    T.StructField("new_customers", T.LongType()),
    T.StructField("churned_customers", T.LongType()),
    T.StructField("monthly_churn_rate_pct", T.DecimalType(9, 2)),
    T.StructField("total_mrr", T.DecimalType(18, 2)),
    T.StructField("avg_revenue_per_customer", T.DecimalType(18, 2)),
    T.StructField("customer_acquisition_cost", T.DecimalType(18, 2)),
])

CHANGE_HEADER = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SUBSCRIPTION_CHANGES = T.StructType(CHANGE_HEADER.fields + SUBSCRIPTIONS.fields[1:])
CHANGE_COLUMNS = [f.name for f in SUBSCRIPTION_CHANGES.fields]

EXPORT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS = {
    "subscriptions": SUBSCRIPTIONS,
    "monthly_revenue": MONTHLY_REVENUE,
    "subscription_changes": SUBSCRIPTION_CHANGES,
    "subscription_export_lines": EXPORT_LINES,
}
