"""Hand-worked cases for the business rules, on small tables built here."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import builders as B
from churnlens.functions.exact import mean, percent, rounded_ratio
from churnlens.operators import quality, risk, trends, value

D = Decimal


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_at_risk_summary(spark):
    rows = [{"feature_usage_pct": "49", "monthly_revenue": "10"}, {"feature_usage_pct": "50", "monthly_revenue": "20"},
            {"feature_usage_pct": None, "monthly_revenue": "30"}, {"churned": "Yes", "feature_usage_pct": "1"}]
    assert tuple(one(risk.at_risk_summary(B.subs(spark, rows)))) == (3, 1, D("33.33"), D("10.00"))


def test_risk_scores_and_status(spark):
    rows = [
        {"customer_id": "a", "feature_usage_pct": "0", "nps_score": 0, "support_tickets_12mo": 20},
        {"customer_id": "b", "feature_usage_pct": "30", "nps_score": None, "support_tickets_12mo": None},
        {"customer_id": "c", "feature_usage_pct": "40", "nps_score": 5, "support_tickets_12mo": 2},
        {"customer_id": "d", "feature_usage_pct": "60", "nps_score": 0, "support_tickets_12mo": 15},
        {"customer_id": "e", "feature_usage_pct": None},
    ]
    got = [(r.customer_id, r.risk_score, r.risk_status) for r in risk.high_risk_customers(B.subs(spark, rows)).collect()]
    assert got == [("a", D("97.50"), "Critical"), ("d", D("70.50"), "Monitor"), ("b", D("46.50"), "At Risk"),
                   ("c", D("45.00"), "At Risk"), ("e", None, "Monitor")]


def test_risk_ties_go_to_lower_id(spark):
    rows = [{"customer_id": "z"}, {"customer_id": "m"}]
    assert [r.customer_id for r in risk.high_risk_customers(B.subs(spark, rows), k=1).collect()] == ["m"]


def test_clv_and_profitability_labels(spark):
    rows = [{"plan": "P", "monthly_revenue": "100", "churned": c} for c in ("Yes", "No", "No")]
    rows += [{"plan": "Q", "churned": "No"}]
    got = {r.plan: r for r in value.clv_vs_cac(B.subs(spark, rows), B.monthly(spark, [{"month": "2024-01"}])).collect()}
    assert (got["P"].est_lifespan_months, got["P"].estimated_clv, got["P"].clv_cac_ratio) == (D("3.00"), D("300.00"), D("3.00"))
    assert got["P"].profitability_status == "Highly Profitable"
    assert got["Q"].estimated_clv is None and got["Q"].profitability_status == "Low Profitability"
    slightly_dearer = B.monthly(spark, [{"month": "2024-01", "customer_acquisition_cost": "100.10"}])
    p = [r for r in value.clv_vs_cac(B.subs(spark, rows), slightly_dearer).collect() if r.plan == "P"][0]
    assert p.clv_cac_ratio == D("3.00") and p.profitability_status == "Moderately Profitable"


def test_monthly_trend_labels(spark):
    ms = B.months(2020, 1, 13)
    rates = [4] + [3] * 10 + [5, 3]
    df = B.monthly(spark, [{"month": m, "monthly_churn_rate_pct": r} for m, r in zip(ms, rates)])
    last = trends.monthly_churn_trend(df).collect()[-1]
    assert (last.mom_change_pct, last.yoy_change_pct, last.churn_trend) == (D("-2.00"), D("-1.00"), "Improving")
    null_last = B.monthly(spark, [{"month": m, "monthly_churn_rate_pct": r} for m, r in zip(ms, rates[:-1] + [None])])
    last = trends.monthly_churn_trend(null_last).collect()[-1]
    assert (last.mom_change_pct, last.churn_trend) == (None, "Stable")
    gap = [(m, r) for i, (m, r) in enumerate(zip(ms, rates)) if i != 5]
    last = trends.monthly_churn_trend(B.monthly(spark, [{"month": m, "monthly_churn_rate_pct": r} for m, r in gap])).collect()[-1]
    assert last.churn_trend == "No prior year data"


def test_monthly_trend_skips_malformed_months(spark):
    df = B.monthly(spark, [{"month": "2019-7"}, {"month": "2026-13"}, {"month": None}, {"month": " 2019-08"}])
    assert [r.month for r in trends.monthly_churn_trend(df).collect()] == ["2019-7"]


def test_mrr_growth(spark):
    rows = [{"month": "2020-01", "total_mrr": 0}, {"month": "2020-02", "total_mrr": 200},
            {"month": "2020-03", "total_mrr": 250, "new_customers": 3, "churned_customers": 1,
             "avg_revenue_per_customer": 10}]
    got = trends.mrr_growth(B.monthly(spark, rows)).collect()
    assert [r.mrr_growth for r in got] == [None, D("200.00"), D("50.00")]
    assert [r.mrr_growth_pct for r in got] == [None, None, D("25.00")]
    assert got[-1].net_new_mrr == D("20.00")


def test_revenue_outliers_use_population_deviation(spark):
    rows = [{"monthly_revenue": 0}] * 10 + [{"monthly_revenue": 11}]
    got = quality.revenue_outliers(B.subs(spark, rows)).collect()
    assert len(got) == 1 and abs(got[0].z_score - 10 ** 0.5) < 1e-9
    assert quality.revenue_outliers(B.subs(spark, [{"monthly_revenue": 5}] * 4)).count() == 0


def test_reconciliation_gives_a_row_without_months(spark):
    df = B.subs(spark, [{"churned": "No"}, {"churned": "No"}])
    assert tuple(one(quality.reconcile_active_customers(df, B.monthly(spark, [])))) == (2, None)
    churned = B.subs(spark, [{"churned": "Yes"}] * 5)
    m = B.monthly(spark, [{"month": "2020-01", "churned_customers": 3}, {"month": "2020-02", "churned_customers": 2},
                          {"month": "9999-13", "churned_customers": 99}])
    assert tuple(one(quality.reconcile_churned_customers(churned, m))) == (5, 2)


def test_quality_checks_leave_bounds_and_nulls(spark):
    rows = [{"nps_score": 0}, {"nps_score": 10}, {"nps_score": None}, {"nps_score": 11}, {"nps_score": -1}]
    assert sorted(r.nps_score for r in quality.invalid_nps(B.subs(spark, rows)).collect()) == [-1, 11]


def test_monthly_rollup_rolls_forward(spark):
    import datetime as dt
    rows = [{"signup_date": dt.date(2020, 1, 5), "monthly_revenue": 10},
            {"signup_date": dt.date(2020, 1, 20), "churn_date": dt.date(2020, 2, 10), "monthly_revenue": 5},
            {"signup_date": dt.date(2020, 2, 1), "churn_date": dt.date(2020, 1, 1)},
            {"signup_date": None}]
    got = trends.monthly_rollup(B.subs(spark, rows), B.monthly(spark, []), "2020-03").collect()
    assert [(r.month, r.total_active_customers, r.new_customers, r.churned_customers, r.total_mrr) for r in got] == [
        ("2020-01", 0, 2, 0, D("0.00")), ("2020-02", 2, 0, 1, D("15.00")), ("2020-03", 1, 0, 0, D("10.00"))]
    assert got[1].monthly_churn_rate_pct == D("50.00") and got[1].avg_revenue_per_customer == D("7.50")


def _half_away(n: int, d: int, scale: int) -> Decimal:
    q = (Decimal(n) * Decimal(10) ** scale / Decimal(d))
    return q.quantize(Decimal(1), rounding="ROUND_HALF_UP").scaleb(-scale)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(-10**9, 10**9).filter(lambda x: x != 0)),
                min_size=1, max_size=40))
def test_rounded_ratio_matches_decimal_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.q for r in df.select(rounded_ratio(F.col("n"), F.col("d")).alias("q")).collect()]
    assert got == [_half_away(n, d, 2) for n, d in pairs]


def test_percent_and_mean_helpers(spark):
    df = spark.createDataFrame([(23, 40, D("23.00"), 40)], "y long, n long, s decimal(18,2), c long")
    r = one(df.select(percent(F.col("y"), F.col("n")).alias("p"), mean(F.col("s"), F.col("c"), 2).alias("m")))
    assert (r.p, r.m) == (D("57.50"), D("0.58"))
