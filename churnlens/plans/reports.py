"""Multi-result jobs: run many checks or reports over inputs read once, store each result.

Inputs are persisted once and shared by every result, and several results are
computed at a time, since most are too small to fill a cluster.  Each result is
written as a new version of its own table and committed only when complete
(`churnlens.sources.store`), so a refresh that fails midway leaves every
earlier result readable.  The summary returned is one row per result with
its row count, read from the written table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import churn, quality, risk, trends, value
from churnlens.sources import store


#: Results computed at a time.
AT_A_TIME = 4


def run_and_store(spark: SparkSession, results: dict[str, Callable[[], DataFrame]], root: str,
                  name_col: str, count_col: str) -> DataFrame:
    version = store.new_version()

    def run(name: str) -> tuple[str, int]:
        return name, store.publish(results[name](), root, name, version).count()

    with ThreadPoolExecutor(AT_A_TIME) as pool:
        counts = list(pool.map(run, results))
    return spark.createDataFrame(counts, f"{name_col} string, {count_col} bigint")


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def validate_subscriptions(spark, subs: DataFrame, root: str, as_of=quality.DEFAULT_AS_OF) -> DataFrame:
    """All customer-table checks; each check's rows stored as a table named after it."""
    subs = _persisted(subs)
    try:
        checks = quality.subscription_checks(subs, as_of)
        return run_and_store(spark, {k: (lambda v=v: v) for k, v in checks.items()}, root,
                             "check_name", "result_rows")
    finally:
        subs.unpersist()


def validate_monthly_revenue(spark, monthly: DataFrame, root: str) -> DataFrame:
    checks = quality.monthly_checks(monthly)
    return run_and_store(spark, {k: (lambda v=v: v) for k, v in checks.items()}, root, "check_name", "result_rows")


def data_quality_run(spark, subs: DataFrame, monthly: DataFrame, root: str, as_of=quality.DEFAULT_AS_OF) -> DataFrame:
    """The whole quality script over both tables, including reconciliation and the summary."""
    subs, monthly = _persisted(subs), _persisted(monthly)
    try:
        checks = {**quality.subscription_checks(subs, as_of), **quality.monthly_checks(monthly),
                  **quality.cross_checks(subs, monthly)}
        return run_and_store(spark, {k: (lambda v=v: v) for k, v in checks.items()}, root,
                             "check_name", "result_rows")
    finally:
        subs.unpersist()
        monthly.unpersist()


def report_builders(subs: DataFrame, monthly: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The dashboard's reports by name."""
    return {
        "overall_churn": lambda: churn.overall_churn(subs),
        "monthly_churn_trend": lambda: trends.monthly_churn_trend(monthly),
        "churn_by_plan": lambda: churn.churn_by_plan(subs),
        "churn_by_billing_cycle": lambda: churn.churn_by_billing_cycle(subs),
        "top_churn_reasons": lambda: churn.top_churn_reasons(subs),
        "churn_reasons_by_plan": lambda: churn.churn_reasons_by_plan(subs),
        "churn_reasons_by_company_size": lambda: churn.churn_reasons_by_company_size(subs),
        "churn_by_acquisition_channel": lambda: churn.churn_by_acquisition_channel(subs),
        "high_risk_segments": lambda: churn.high_risk_segments(subs),
        "mrr_growth": lambda: trends.mrr_growth(monthly),
        "clv_by_plan": lambda: value.clv_by_plan(subs),
        "clv_vs_cac": lambda: value.clv_vs_cac(subs, monthly),
        "churn_by_usage_segment": lambda: churn.churn_by_usage_segment(subs),
        "at_risk_summary": lambda: risk.at_risk_summary(subs),
        "high_risk_customers": lambda: risk.high_risk_customers(subs),
        "churn_by_industry": lambda: churn.churn_by_industry(subs),
        "churn_breakdown": lambda: churn.churn_breakdown(subs),
        "mrr_yoy_growth": lambda: trends.mrr_yoy_growth(monthly),
    }


def export_reports(spark, subs: DataFrame, monthly: DataFrame, root: str) -> DataFrame:
    """Refresh the dashboard: every report stored as its own table, with row counts returned."""
    subs, monthly = _persisted(subs), _persisted(monthly)
    try:
        return run_and_store(spark, report_builders(subs, monthly), root, "report", "row_count")
    finally:
        subs.unpersist()
        monthly.unpersist()
