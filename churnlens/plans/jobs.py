"""Runnable jobs: each reads the stored tables from a folder and returns its result.

Every function here takes a Spark session and the folder holding the
Parquet tables (`subscriptions.parquet`, `monthly_revenue.parquet`, ...), and
returns a lazy DataFrame.  Jobs whose purpose is to store a table write it
as a new version under the shared output folder (see `churnlens.session`)
and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import churn, quality, risk, trends, value
from churnlens.session import output_root
from churnlens.sources import store, tables

AS_OF = quality.DEFAULT_AS_OF


def _subs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.subscriptions(spark, data_dir)


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.monthly_revenue(spark, data_dir)


# Churn and revenue analyses -------------------------------------------------

def overall_churn(spark, data_dir):
    return churn.overall_churn(_subs(spark, data_dir))


def monthly_churn_trend(spark, data_dir):
    return trends.monthly_churn_trend(_monthly(spark, data_dir))


def churn_by_plan(spark, data_dir):
    return churn.churn_by_plan(_subs(spark, data_dir))


def churn_by_billing_cycle(spark, data_dir):
    return churn.churn_by_billing_cycle(_subs(spark, data_dir))


def top_churn_reasons(spark, data_dir):
    return churn.top_churn_reasons(_subs(spark, data_dir))


def churn_reasons_by_plan(spark, data_dir):
    return churn.churn_reasons_by_plan(_subs(spark, data_dir))


def churn_reasons_by_company_size(spark, data_dir):
    return churn.churn_reasons_by_company_size(_subs(spark, data_dir))


def churn_by_acquisition_channel(spark, data_dir):
    return churn.churn_by_acquisition_channel(_subs(spark, data_dir))


def churn_by_industry(spark, data_dir):
    return churn.churn_by_industry(_subs(spark, data_dir))


def high_risk_segments(spark, data_dir):
    return churn.high_risk_segments(_subs(spark, data_dir))


def mrr_growth(spark, data_dir):
    return trends.mrr_growth(_monthly(spark, data_dir))


def clv_by_plan(spark, data_dir):
    return value.clv_by_plan(_subs(spark, data_dir))


def clv_vs_cac(spark, data_dir):
    return value.clv_vs_cac(_subs(spark, data_dir), _monthly(spark, data_dir))


def churn_by_usage_segment(spark, data_dir):
    return churn.churn_by_usage_segment(_subs(spark, data_dir))


def at_risk_summary(spark, data_dir):
    return risk.at_risk_summary(_subs(spark, data_dir))


def high_risk_customers(spark, data_dir):
    return risk.high_risk_customers(_subs(spark, data_dir))


def churn_breakdown(spark, data_dir):
    return churn.churn_breakdown(_subs(spark, data_dir))


def mrr_yoy_growth(spark, data_dir):
    return trends.mrr_yoy_growth(_monthly(spark, data_dir))


def monthly_rollup(spark, data_dir, output_dir=None):
    """Rebuild the monthly table from customer rows and store it."""
    df = trends.monthly_rollup(_subs(spark, data_dir), _monthly(spark, data_dir))
    return store.publish(df, output_root(spark, output_dir, data_dir), "monthly_rollup")


def score_active_customers(spark, data_dir, output_dir=None):
    """Score every active customer and store the scored list for the risk dashboard."""
    df = risk.score_active_customers(_subs(spark, data_dir))
    return store.publish(df, output_root(spark, output_dir, data_dir), "scored_active_customers")


# Quality checks -------------------------------------------------------------

def _sub_check(name):
    def run(spark, data_dir):
        subs = _subs(spark, data_dir)
        fn = getattr(quality, name)
        return fn(subs, AS_OF) if name in quality.DATED_CHECKS else fn(subs)
    run.__name__ = name
    run.__doc__ = getattr(quality, name).__doc__
    return run


def _monthly_check(name):
    def run(spark, data_dir):
        return getattr(quality, name)(_monthly(spark, data_dir))
    run.__name__ = name
    run.__doc__ = getattr(quality, name).__doc__
    return run


def _cross_check(name):
    def run(spark, data_dir):
        return getattr(quality, name)(_subs(spark, data_dir), _monthly(spark, data_dir))
    run.__name__ = name
    run.__doc__ = getattr(quality, name).__doc__
    return run


duplicate_customers = _sub_check("duplicate_customers")
duplicate_rows = _sub_check("duplicate_rows")
subscription_null_profile = _sub_check("subscription_null_profile")
missing_critical_fields = _sub_check("missing_critical_fields")
churned_value_counts = _sub_check("churned_value_counts")
billing_cycle_value_counts = _sub_check("billing_cycle_value_counts")
plan_value_counts = _sub_check("plan_value_counts")
nps_range_profile = _sub_check("nps_range_profile")
invalid_nps = _sub_check("invalid_nps")
feature_usage_range_profile = _sub_check("feature_usage_range_profile")
invalid_feature_usage = _sub_check("invalid_feature_usage")
negative_revenue = _sub_check("negative_revenue")
negative_seats = _sub_check("negative_seats")
future_signups = _sub_check("future_signups")
future_churns = _sub_check("future_churns")
churned_without_date = _sub_check("churned_without_date")
active_with_churn_date = _sub_check("active_with_churn_date")
churn_before_signup = _sub_check("churn_before_signup")
revenue_outliers = _sub_check("revenue_outliers")
zero_usage_active = _sub_check("zero_usage_active")
monthly_null_profile = _monthly_check("monthly_null_profile")
monthly_negative_values = _monthly_check("monthly_negative_values")
duplicate_months = _monthly_check("duplicate_months")
reconcile_active_customers = _cross_check("reconcile_active_customers")
reconcile_churned_customers = _cross_check("reconcile_churned_customers")
quality_summary = _cross_check("quality_summary")


# Change feed -----------------------------------------------------------------

def _feed(spark, data_dir):
    return tables.subscription_changes(spark, data_dir)


def dedupe_change_feed(spark, data_dir, output_dir=None):
    """Reduce the feed to its first delivery per change and store it, appending only changes not yet stored."""
    from churnlens.operators import changes
    root = output_root(spark, output_dir, data_dir)
    deduped = changes.dedupe_change_feed(_feed(spark, data_dir))
    return store.append_new(deduped, root, "deduped_changes", key="change_id")


def apply_subscription_changes(spark, data_dir, output_dir=None):
    """Merge the feed into the customer extract and store the current state (see `plans.merge`)."""
    from churnlens.plans import merge
    return merge.apply_feed(spark, _subs(spark, data_dir), _feed(spark, data_dir), output_root(spark, output_dir, data_dir))


def subscription_state_as_of(spark, data_dir):
    from churnlens.operators import changes
    return changes.subscription_state_as_of(_subs(spark, data_dir), _feed(spark, data_dir))


def change_feed_quality(spark, data_dir):
    from churnlens.operators import changes
    return changes.change_feed_quality(_feed(spark, data_dir))


def mrr_bridge_from_changes(spark, data_dir, output_dir=None):
    """Monthly MRR bridge from the feed, stored as a table."""
    from churnlens.operators import changes
    df = changes.mrr_bridge_from_changes(_subs(spark, data_dir), _feed(spark, data_dir))
    return store.publish(df, output_root(spark, output_dir, data_dir), "mrr_bridge")


def plan_migration_matrix(spark, data_dir):
    from churnlens.operators import changes
    return changes.plan_migration_matrix(_subs(spark, data_dir), _feed(spark, data_dir))


def customer_history(spark, data_dir, output_dir=None):
    """Full version history of every customer, stored by appending what each load changes (see `plans.history`)."""
    from churnlens.plans import history
    return history.load_history(spark, _subs(spark, data_dir), _feed(spark, data_dir), output_root(spark, output_dir, data_dir))


def change_sessions(spark, data_dir):
    from churnlens.operators import changes
    return changes.change_sessions(_feed(spark, data_dir))


def daily_mrr_snapshot(spark, data_dir):
    from churnlens.operators import changes
    return changes.daily_mrr_snapshot(_subs(spark, data_dir), _feed(spark, data_dir))


def extend_monthly_revenue(spark, data_dir, output_dir=None):
    """Close July to December 2026 from the feed and put those months into the stored monthly table."""
    from churnlens.operators import closing
    root = output_root(spark, output_dir, data_dir)
    closed = store.publish(closing.close_months(_subs(spark, data_dir), _feed(spark, data_dir)), root, "closed_months")
    monthly = store.read_latest(spark, root, "monthly_revenue")
    store.publish(closing.with_closed_months(_monthly(spark, data_dir) if monthly is None else monthly, closed), root, "monthly_revenue")
    return closed


# Export files ----------------------------------------------------------------

def load_subscription_exports(spark, data_dir, output_dir=None):
    """Parse the customer CSV export lines into typed rows, quarantining malformed lines."""
    from churnlens.plans import ingest
    return ingest.load_exports(spark, tables.export_lines(spark, data_dir), output_root(spark, output_dir, data_dir),
                               "subscriptions")


def load_monthly_revenue_export(spark, data_dir, output_dir=None):
    """Parse the monthly revenue CSV export lines into the typed monthly table."""
    from churnlens.plans import ingest
    return ingest.load_exports(spark, tables.export_lines(spark, data_dir), output_root(spark, output_dir, data_dir),
                               "monthly_revenue")


def reconcile_exports_with_history(spark, data_dir, output_dir=None):
    """Compare dated exports with the customer records of their day; store the differences and the unknown customers."""
    from churnlens.operators import export_history
    from churnlens.sources import csv_lines
    root = output_root(spark, output_dir, data_dir)
    records, _ = csv_lines.parse_subscription_exports(tables.export_lines(spark, data_dir))
    records = records.persist()  # their customers and days are looked up before they are compared
    try:
        compared = store.publish(export_history.compare_exports(records, _subs(spark, data_dir), _feed(spark, data_dir)), root, "export_comparison")
    finally:
        records.unpersist()
    store.publish(export_history.differences(compared), root, "export_differences")
    store.publish(compared.where("not known").select("file_name", "line_no", "customer_id"), root, "exports_without_customer")
    return export_history.summarize(compared)


def clean_subscriptions(spark, data_dir, output_dir=None):
    """Store the cleaned customer table, the rows set aside with every reason, and the spelling map that was used."""
    from churnlens.operators import cleaning
    root, subs = output_root(spark, output_dir, data_dir), _subs(spark, data_dir)
    spellings = store.publish(cleaning.spelling_map(subs), root, "spelling_map")
    judged = store.publish(cleaning.judge_rows(subs, spellings), root, "judged_subscriptions")
    store.publish(judged.where("size(reasons) > 0"), root, "rejected_subscriptions")
    return store.publish(judged.where("size(reasons) = 0").drop("reasons"), root, "clean_subscriptions")


# Exports and multi-result jobs ----------------------------------------------

def _export_path(spark, output_dir, data_dir, name):
    import os
    return os.path.join(output_root(spark, output_dir, data_dir), "exports", name, store.new_version())


def export_clean_subscriptions(spark, data_dir, output_dir=None):
    """Write the customer table as clean CSV files; returns the written text."""
    from churnlens.sources import csv_export
    return csv_export.write_clean_csv(_subs(spark, data_dir), _export_path(spark, output_dir, data_dir, "subscriptions"))


def export_clean_monthly_revenue(spark, data_dir, output_dir=None):
    """Write the monthly table as clean CSV files; returns the written text."""
    from churnlens.sources import csv_export
    return csv_export.write_clean_csv(_monthly(spark, data_dir), _export_path(spark, output_dir, data_dir, "monthly_revenue"))


def validate_subscriptions(spark, data_dir, output_dir=None):
    from churnlens.plans import reports
    return reports.validate_subscriptions(spark, _subs(spark, data_dir), output_root(spark, output_dir, data_dir))


def validate_monthly_revenue(spark, data_dir, output_dir=None):
    from churnlens.plans import reports
    return reports.validate_monthly_revenue(spark, _monthly(spark, data_dir), output_root(spark, output_dir, data_dir))


def data_quality_run(spark, data_dir, output_dir=None):
    from churnlens.plans import reports
    return reports.data_quality_run(spark, _subs(spark, data_dir), _monthly(spark, data_dir),
                                    output_root(spark, output_dir, data_dir))


def export_reports(spark, data_dir, output_dir=None):
    from churnlens.plans import reports
    return reports.export_reports(spark, _subs(spark, data_dir), _monthly(spark, data_dir),
                                  output_root(spark, output_dir, data_dir))


# Cohorts, survival, variants ----------------------------------------------------

def cohort_retention(spark, data_dir, output_dir=None):
    """Retention matrix by signup-month cohort, stored as a table."""
    from churnlens.operators import cohorts
    return store.publish(cohorts.cohort_retention(_subs(spark, data_dir)), output_root(spark, output_dir, data_dir),
                         "cohort_retention")


def churn_survival_by_plan(spark, data_dir):
    from churnlens.operators import cohorts
    return cohorts.churn_survival_by_plan(_subs(spark, data_dir))


def normalized_churn_reasons(spark, data_dir):
    from churnlens.operators import text
    return text.normalized_churn_reasons(_subs(spark, data_dir))


def category_variants(spark, data_dir):
    from churnlens.operators import text
    return text.category_variants(_subs(spark, data_dir))


def reconcile_rollup_with_monthly(spark, data_dir):
    return trends.reconcile_rollup_with_monthly(_subs(spark, data_dir), _monthly(spark, data_dir))


# Sketches --------------------------------------------------------------------

def approx_daily_changed_customers(spark, data_dir):
    from churnlens.operators import sketches
    return sketches.approx_daily_changed_customers(_feed(spark, data_dir))


def approx_revenue_quantiles_by_plan(spark, data_dir):
    from churnlens.operators import sketches
    return sketches.approx_revenue_quantiles_by_plan(_subs(spark, data_dir))


def approx_busiest_customers(spark, data_dir):
    from churnlens.operators import sketches
    return sketches.approx_busiest_customers(_feed(spark, data_dir))


# Streams ---------------------------------------------------------------------

def stream_subscription_state(spark, data_dir, output_dir=None):
    """Apply the change feed as a stream, keeping a current-state table; returns the final state."""
    from churnlens.streaming import feed
    return feed.stream_subscription_state(spark, _subs(spark, data_dir),
                                          tables.table_path(data_dir, "subscription_changes"),
                                          output_root(spark, output_dir, data_dir))


def live_mrr_by_plan(spark, data_dir, output_dir=None):
    from churnlens.streaming import feed
    return feed.live_mrr_by_plan(spark, _subs(spark, data_dir), tables.table_path(data_dir, "subscription_changes"),
                                 output_root(spark, output_dir, data_dir))


def hourly_change_counts(spark, data_dir, output_dir=None):
    from churnlens.streaming import current
    return current.hourly_change_counts(spark, tables.table_path(data_dir, "subscription_changes"),
                                     output_root(spark, output_dir, data_dir))


def daily_cancellations(spark, data_dir, output_dir=None):
    from churnlens.streaming import current
    return current.daily_cancellations(spark, tables.table_path(data_dir, "subscription_changes"),
                                    output_root(spark, output_dir, data_dir))


def live_risk_alerts(spark, data_dir, output_dir=None):
    """Alerts for customers whom a change turns critical, kept current while the feed streams in."""
    from churnlens.streaming import current
    return current.live_risk_alerts(spark, _subs(spark, data_dir), tables.table_path(data_dir, "subscription_changes"),
                                    output_root(spark, output_dir, data_dir))


def stream_export_ingest(spark, data_dir, output_dir=None):
    from churnlens.streaming import exports
    return exports.stream_export_ingest(spark, tables.table_path(data_dir, "subscription_export_lines"),
                                        output_root(spark, output_dir, data_dir))


# Models and forecasts -----------------------------------------------------------

def churn_propensity_model(spark, data_dir, output_dir=None):
    """Train the churn model, store its hold-out metrics and the model, and score active customers."""
    import os
    from churnlens.operators import models
    root = output_root(spark, output_dir, data_dir)
    subs = _subs(spark, data_dir)
    model, metrics = models.train_churn_model(subs)
    version = store.new_version()
    model.write().save(os.path.join(root, "models", "churn_propensity", f"v={version}"))
    store.publish(metrics, root, "churn_model_metrics", version)
    return store.publish(models.score_churn_probability(model, subs), root, "churn_probability", version)


def customer_segments(spark, data_dir, output_dir=None):
    """Six behaviour segments of active customers; assignments and centroids stored together."""
    from churnlens.operators import models
    root = output_root(spark, output_dir, data_dir)
    assigned, centroids = models.customer_segments(_subs(spark, data_dir))
    version = store.new_version()
    store.publish(centroids, root, "segment_centroids", version)
    return store.publish(assigned, root, "customer_segments", version)


def mrr_forecast(spark, data_dir):
    from churnlens.operators import forecast
    return forecast.mrr_forecast(_monthly(spark, data_dir))


def churn_reason_topics(spark, data_dir):
    from churnlens.operators import text
    return text.churn_reason_topics(_subs(spark, data_dir))


def churn_driver_importance(spark, data_dir):
    from churnlens.operators import drivers
    return drivers.churn_driver_importance(_subs(spark, data_dir))


# Retention economics -----------------------------------------------------------

def churn_reason_by_tenure(spark, data_dir):
    from churnlens.operators import retention
    return retention.churn_reason_by_tenure(_subs(spark, data_dir))


def cac_payback_months(spark, data_dir):
    from churnlens.operators import retention
    return retention.cac_payback_months(_subs(spark, data_dir), _monthly(spark, data_dir))


def net_revenue_retention_by_cohort(spark, data_dir):
    from churnlens.operators import retention
    return retention.net_revenue_retention_by_cohort(_subs(spark, data_dir), _feed(spark, data_dir))


def plan_change_churn_lift(spark, data_dir):
    from churnlens.operators import retention
    return retention.plan_change_churn_lift(_subs(spark, data_dir), _feed(spark, data_dir))


def expansion_by_channel(spark, data_dir):
    from churnlens.operators import retention
    return retention.expansion_by_channel(_subs(spark, data_dir), _feed(spark, data_dir))


def time_to_first_change(spark, data_dir):
    from churnlens.operators import retention
    return retention.time_to_first_change(_subs(spark, data_dir), _feed(spark, data_dir))


def churn_hotspots(spark, data_dir):
    from churnlens.operators import comparisons
    return comparisons.churn_hotspots(_subs(spark, data_dir))


def annual_billing_effect(spark, data_dir):
    from churnlens.operators import comparisons
    return comparisons.annual_billing_effect(_subs(spark, data_dir))


def reactivation_rate(spark, data_dir):
    from churnlens.operators import cancellations
    return cancellations.reactivation_rate(_feed(spark, data_dir))


def risk_status_backtest(spark, data_dir):
    from churnlens.operators import cancellations
    return cancellations.risk_status_backtest(_subs(spark, data_dir), _feed(spark, data_dir))


def customer_value_forecast(spark, data_dir):
    from churnlens.operators import cohorts
    return cohorts.customer_value_forecast(_subs(spark, data_dir))


def mrr_restatement(spark, data_dir):
    from churnlens.operators import restatement
    return restatement.mrr_restatement(_subs(spark, data_dir), _feed(spark, data_dir))


def seat_movement_by_plan(spark, data_dir):
    from churnlens.operators import restatement
    return restatement.seat_movement_by_plan(_subs(spark, data_dir), _feed(spark, data_dir))


def repair_customer_records(spark, data_dir, output_dir=None):
    """Store current customers with bad values replaced from their earlier records, and a list of every repair."""
    from pyspark.sql import functions as F
    from churnlens.operators import repairs
    root = output_root(spark, output_dir, data_dir)
    repaired = store.publish(repairs.repair_customers(_subs(spark, data_dir), _feed(spark, data_dir)), root, "repaired_customers")
    store.publish(repaired.select("customer_id", F.inline("repairs")), root, "customer_repairs")
    return repaired.withColumn("repaired_columns", F.col("repairs.column_name")).drop("repairs")


def erase_customers(spark, data_dir, output_dir=None):
    """Write all customer tables and export lines without deleted customers; returns the receipt (see `plans.erasure`)."""
    from churnlens.plans import erasure
    return erasure.erase_customers(spark, _subs(spark, data_dir), _feed(spark, data_dir), tables.export_lines(spark, data_dir),
                                   output_root(spark, output_dir, data_dir))
