"""Hand-worked cases for tenure, payback, cohort revenue retention and downgrade churn lift."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

import builders as B
from churnlens.operators import retention

D = Decimal


def at(day, hour=0):
    return dt.datetime(2026, 7, day, hour)


def test_full_months_counts_a_month_once_its_day_is_reached(spark):
    pairs = [(dt.date(2024, 1, 31), dt.date(2024, 2, 29), 0), (dt.date(2024, 1, 31), dt.date(2024, 3, 31), 2),
             (dt.date(2023, 2, 28), dt.date(2024, 2, 29), 12), (dt.date(2024, 5, 10), dt.date(2024, 5, 10), 0),
             (dt.date(2024, 5, 10), dt.date(2024, 8, 9), 2)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "s date, e date")
    got = [r.m for r in df.select(retention.full_months(F.col("s"), F.col("e")).alias("m")).collect()]
    assert got == [m for _, _, m in pairs]


def test_churn_reason_by_tenure_bands_and_skips_rows_without_tenure(spark):
    churned = dict(churned="Yes", churn_reason="Price", signup_date=dt.date(2024, 1, 15))
    rows = ([{**churned, "churn_date": dt.date(2024, 4, 14)}] * 5          # 2 full months
            + [{**churned, "churn_date": dt.date(2024, 4, 15)}] * 5        # 3 full months
            + [{**churned, "churn_date": dt.date(2023, 12, 1)}] * 5        # churn before signup
            + [{**churned, "churn_date": None}] * 5
            + [{**churned, "churn_date": dt.date(2026, 2, 1), "churn_reason": "Budget cuts"}] * 6
            + [{**churned, "churn_date": dt.date(2026, 2, 1), "churn_reason": "Other"}] * 4)
    got = [tuple(r) for r in retention.churn_reason_by_tenure(B.subs(spark, rows)).collect()]
    assert got == [("0-2 months", "Price", 5, D("100.00")), ("3-5 months", "Price", 5, D("100.00")),
                   ("24+ months", "Budget cuts", 6, D("60.00")), ("24+ months", "Other", 4, D("40.00"))]


def test_cac_payback_months(spark):
    subs = B.subs(spark, [{"signup_date": dt.date(2024, 1, 3), "monthly_revenue": "100"},
                          {"signup_date": dt.date(2024, 1, 20), "monthly_revenue": "300"},
                          {"signup_date": dt.date(2024, 1, 21), "monthly_revenue": None},
                          {"signup_date": dt.date(2024, 2, 1), "monthly_revenue": "50"},
                          {"signup_date": dt.date(2024, 3, 1), "monthly_revenue": "50"}])
    monthly = B.monthly(spark, [{"month": "2024-1", "customer_acquisition_cost": "400"},
                                {"month": "2024-1", "customer_acquisition_cost": "400"},
                                {"month": "2024-02", "customer_acquisition_cost": "-5"},
                                {"month": "2024-13", "customer_acquisition_cost": "1"},
                                {"month": "2024-04", "customer_acquisition_cost": "1"}])
    got = [tuple(r) for r in retention.cac_payback_months(subs, monthly).collect()]
    assert got == [("2024-01", 3, D("200.00"), D("400.00"), D("2.00")),
                   ("2024-02", 1, D("50.00"), D("-5.00"), None), ("2024-03", 1, D("50.00"), None, None)]


def _paying(n, **kw):
    return [{"signup_date": dt.date(2024, 1, 10), "monthly_revenue": "100", **kw} for _ in range(n)]


def test_net_revenue_retention_by_cohort(spark):
    rows = _paying(5)
    rows[1]["monthly_revenue"] = "200"
    rows += [{"signup_date": dt.date(2024, 1, 10), "churned": "Yes"},       # not paying at the start
             {"signup_date": dt.date(2024, 1, 10), "monthly_revenue": "0"}]
    subs = B.subs(spark, rows)
    ids = [f"CUS{i:012d}" for i in range(5)]
    feed = B.changes(spark, [
        {"customer_id": ids[0], "changed_at": at(2), "monthly_revenue": "150"},
        {"customer_id": ids[0], "changed_at": at(3), "monthly_revenue": "999", "op": "UPSERT"},   # invalid op
        {"customer_id": ids[1], "changed_at": at(2), "monthly_revenue": "200", "churned": "Yes"},
        {"customer_id": ids[3], "changed_at": at(2), "monthly_revenue": "40"},
        {"customer_id": ids[3], "changed_at": at(5), "op": "delete"},
        {"customer_id": ids[4], "changed_at": at(2), "monthly_revenue": "60"}])
    got = tuple(retention.net_revenue_retention_by_cohort(subs, feed).collect()[0])
    assert got == ("2024-01", 5, 3, D("600.00"), D("50.00"), D("40.00"), D("300.00"), D("310.00"),
                   D("51.67"), D("43.33"))


def test_plan_change_churn_lift(spark):
    subs = B.subs(spark, _paying(6, plan="Pro") + _paying(1, plan="Solo"))
    ids = [f"CUS{i:012d}" for i in range(6)]
    feed = B.changes(spark, [
        {"customer_id": ids[0], "changed_at": at(2), "plan": "Pro", "monthly_revenue": "50"},
        {"customer_id": ids[0], "changed_at": at(3), "plan": "Pro", "monthly_revenue": "50", "churned": "Yes"},
        {"customer_id": ids[1], "changed_at": at(2), "plan": "Pro", "monthly_revenue": "80"},
        {"customer_id": ids[2], "changed_at": at(2), "op": "delete"},
        {"customer_id": ids[5], "changed_at": at(2), "plan": "Pro", "monthly_revenue": "200"}])
    got = [tuple(r) for r in retention.plan_change_churn_lift(subs, feed).collect()]
    assert got == [("Pro", "Yes", 2, 1, D("50.00"), D("2.00")), ("Pro", "No", 4, 1, D("25.00"), D("2.00")),
                   ("Solo", "No", 1, 0, D("0.00"), None)]


def test_expansion_by_channel(spark):
    rows = _paying(5) + _paying(1, acquisition_channel="Ads")
    rows[1]["monthly_revenue"] = "200"
    subs = B.subs(spark, rows)
    ids = [f"CUS{i:012d}" for i in range(5)]
    feed = B.changes(spark, [
        {"customer_id": ids[0], "changed_at": at(2), "monthly_revenue": "150"},
        {"customer_id": ids[1], "changed_at": at(2), "monthly_revenue": "200", "churned": "Yes"},
        {"customer_id": ids[1], "changed_at": at(9), "monthly_revenue": "120"},
        {"customer_id": ids[3], "changed_at": at(2), "monthly_revenue": "40"},
        {"customer_id": ids[3], "changed_at": at(5), "op": "delete"},
        {"customer_id": ids[4], "changed_at": at(2), "monthly_revenue": "60"}])
    got = [tuple(r) for r in retention.expansion_by_channel(subs, feed).collect()]
    zero = D("0.00")
    assert got == [("Ads", 1, D("100.00"), zero, zero, zero, zero, zero, zero, zero),
                   ("Referral", 5, D("600.00"), D("50.00"), D("100.00"), D("240.00"), D("120.00"), D("-170.00"),
                    D("8.33"), D("56.67"))]


def test_time_to_first_change(spark):
    subs = B.subs(spark, _paying(3, plan="Pro") + [{"plan": "Pro", "churned": "Yes"}])
    ids = [f"CUS{i:012d}" for i in range(4)]
    feed = B.changes(spark, [
        {"customer_id": ids[0], "changed_at": at(20)},
        {"customer_id": ids[0], "changed_at": at(1, 6)},
        {"customer_id": ids[1], "changed_at": at(1, 1), "op": "merge"},     # invalid op: not activity
        {"customer_id": ids[1], "changed_at": at(10)},
        {"customer_id": ids[3], "changed_at": at(1, 2)}])                   # not paying at the start
    got = [tuple(r) for r in retention.time_to_first_change(subs, feed).collect()]
    assert got == [("Pro", 3, 2, D("66.67"), D("111.00"), 1)]


def test_hours_to_first_change_of_many_customers(spark):
    # In microseconds, the waiting times add up to more than a long can hold.
    subs = B.subs(spark, _paying(60, plan="Pro"))
    feed = B.changes(spark, [{"customer_id": f"CUS{i:012d}", "changed_at": dt.datetime(9000, 1, 1)} for i in range(60)])
    got = retention.time_to_first_change(subs, feed).first()
    hours = (dt.datetime(9000, 1, 1) - dt.datetime(2026, 7, 1)).days * 24
    assert (got.customers, got.changed_customers, got.avg_hours_to_first_change) == (60, 60, D(hours))
