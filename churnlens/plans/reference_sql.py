"""Reference SQL by job name: DuckDB statements over views named after the tables.

Each statement states, independently of the Spark plan, what the job of the
same name returns; tests run both and compare.  Jobs with no exact result
(sketches, models, forecasts, topic rules) have no entry.
"""

from __future__ import annotations

from churnlens.operators import (
    alerts, cancellations, changes, churn, closing, cohorts, comparisons, quality, repairs, restatement, retention, risk, trends, value,
)
from churnlens.plans import erasure

ALL: dict[str, str] = {
    "overall_churn": churn.OVERALL_CHURN_SQL,
    "churn_by_plan": churn.CHURN_BY_PLAN_SQL,
    "churn_by_billing_cycle": churn.CHURN_BY_BILLING_CYCLE_SQL,
    "churn_by_industry": churn.CHURN_BY_INDUSTRY_SQL,
    "churn_by_acquisition_channel": churn.CHURN_BY_ACQUISITION_CHANNEL_SQL,
    "high_risk_segments": churn.HIGH_RISK_SEGMENTS_SQL,
    "churn_by_usage_segment": churn.CHURN_BY_USAGE_SEGMENT_SQL,
    "top_churn_reasons": churn.TOP_CHURN_REASONS_SQL,
    "churn_reasons_by_plan": churn.CHURN_REASONS_BY_PLAN_SQL,
    "churn_reasons_by_company_size": churn.CHURN_REASONS_BY_COMPANY_SIZE_SQL,
    "churn_breakdown": churn.CHURN_BREAKDOWN_SQL,
    "clv_by_plan": value.CLV_BY_PLAN_SQL,
    "clv_vs_cac": value.CLV_VS_CAC_SQL,
    "at_risk_summary": risk.AT_RISK_SUMMARY_SQL,
    "high_risk_customers": risk.HIGH_RISK_CUSTOMERS_SQL,
    "score_active_customers": risk.SCORE_ACTIVE_CUSTOMERS_SQL,
    "monthly_churn_trend": trends.MONTHLY_CHURN_TREND_SQL,
    "mrr_growth": trends.MRR_GROWTH_SQL,
    "mrr_yoy_growth": trends.MRR_YOY_GROWTH_SQL,
    **quality.QUALITY_SQL,
    "apply_subscription_changes": changes.APPLY_SUBSCRIPTION_CHANGES_SQL,
    "stream_subscription_state": changes.APPLY_SUBSCRIPTION_CHANGES_SQL,
    "subscription_state_as_of": changes.SUBSCRIPTION_STATE_AS_OF_SQL,
    "dedupe_change_feed": changes.DEDUPE_CHANGE_FEED_SQL,
    "change_feed_quality": changes.CHANGE_FEED_QUALITY_SQL,
    "plan_migration_matrix": changes.PLAN_MIGRATION_MATRIX_SQL,
    "mrr_bridge_from_changes": changes.MRR_BRIDGE_FROM_CHANGES_SQL,
    "customer_history": changes.CUSTOMER_HISTORY_SQL,
    "change_sessions": changes.CHANGE_SESSIONS_SQL,
    "daily_cancellations": changes.DAILY_CANCELLATIONS_SQL,
    "live_mrr_by_plan": changes.LIVE_MRR_BY_PLAN_SQL,
    "live_risk_alerts": alerts.LIVE_RISK_ALERTS_SQL,
    "extend_monthly_revenue": closing.EXTEND_MONTHLY_REVENUE_SQL,
    "hourly_change_counts": changes.HOURLY_CHANGE_COUNTS_SQL,
    "daily_mrr_snapshot": changes.DAILY_MRR_SNAPSHOT_SQL,
    "churn_reason_by_tenure": retention.CHURN_REASON_BY_TENURE_SQL,
    "cac_payback_months": retention.CAC_PAYBACK_MONTHS_SQL,
    "net_revenue_retention_by_cohort": retention.NET_REVENUE_RETENTION_BY_COHORT_SQL,
    "plan_change_churn_lift": retention.PLAN_CHANGE_CHURN_LIFT_SQL,
    "expansion_by_channel": retention.EXPANSION_BY_CHANNEL_SQL,
    "time_to_first_change": retention.TIME_TO_FIRST_CHANGE_SQL,
    "annual_billing_effect": comparisons.ANNUAL_BILLING_EFFECT_SQL,
    "reactivation_rate": cancellations.REACTIVATION_RATE_SQL,
    "risk_status_backtest": cancellations.RISK_STATUS_BACKTEST_SQL,
    "cohort_retention": cohorts.COHORT_RETENTION_SQL,
    "churn_survival_by_plan": cohorts.CHURN_SURVIVAL_BY_PLAN_SQL,
    "customer_value_forecast": cohorts.CUSTOMER_VALUE_FORECAST_SQL,
    "mrr_restatement": restatement.MRR_RESTATEMENT_SQL,
    "seat_movement_by_plan": restatement.SEAT_MOVEMENT_BY_PLAN_SQL,
    "repair_customer_records": repairs.REPAIR_CUSTOMER_RECORDS_SQL,
    "erase_customers": erasure.ERASE_CUSTOMERS_SQL,
}
