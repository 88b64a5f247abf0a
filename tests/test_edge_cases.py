"""Cases at the edges: stopped streams, old months, rare values, other time zones."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import builders
from churnlens.operators import changes, drivers, forecast, retention, sketches, text
from churnlens.sources import store, tables
from churnlens.streaming import feed
from compare import rows_of_spark

T0 = dt.datetime(2026, 7, 2, 12)


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_live_mrr_survives_a_stop_between_writes(spark, monkeypatch, writes):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    subs, rows = tables.subscriptions(spark, small), tables.subscription_changes(spark, small)
    work, root = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="out-")
    cut = dt.datetime(2026, 9, 1)
    write, left = store.write_version, [writes]

    def stopping(*args, **kwargs):
        if not left[0]:
            raise RuntimeError("stopped")
        left[0] -= 1
        return write(*args, **kwargs)

    for part in (rows.where(F.col("loaded_at") < cut), rows.where(F.col("loaded_at") >= cut)):
        part.coalesce(1).write.mode("append").parquet(work)
        left[0] = writes
        monkeypatch.setattr(store, "write_version", stopping)
        if writes < 2:
            with pytest.raises(Exception, match="stopped"):
                feed.live_mrr_by_plan(spark, subs, work, root)
        else:  # both tables are written, the batch is not yet recorded
            with monkeypatch.context() as m, pytest.raises(Exception, match="stopped"):
                m.setattr(store, "commit", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
                feed.live_mrr_by_plan(spark, subs, work, root)
        monkeypatch.setattr(store, "write_version", write)
        got = feed.live_mrr_by_plan(spark, subs, work, root)
    want = changes.live_mrr_by_plan(changes.apply_subscription_changes(subs, rows)).select(*got.columns)
    assert rows_of_spark(got, got.columns) == rows_of_spark(want, got.columns)


def test_forecast_uses_old_months(spark):
    months = builders.months(2020, 1, 48)
    rows = [dict(month=m, total_mrr=1000 + 10 * i) for i, m in enumerate(months)]
    line = forecast.mrr_forecast(builders.monthly(spark, rows)).first()
    assert float(line.total_mrr_forecast) == 1480 and line.months_fitted == 48
    rows[0]["total_mrr"] = 9000
    assert forecast.mrr_forecast(builders.monthly(spark, rows)).first().total_mrr_forecast != line.total_mrr_forecast


def test_signup_month_without_cac_and_reason_seen_once(spark):
    subs = builders.subs(spark, [dict(churned="Yes", churn_date=dt.date(2024, 2, 1), churn_reason="Moved away")])
    row = retention.cac_payback_months(subs, builders.monthly(spark, [dict(month="2023-01")])).first()
    assert (row.signup_month, row.new_customers, row.avg_cac, row.payback_months) == ("2024-01", 1, None, None)
    assert [r.churn_reason for r in retention.churn_reason_by_tenure(subs).collect()] == ["Moved away"]


def test_drivers_when_nobody_churned(spark):
    rows = drivers.churn_driver_importance(builders.subs(spark, [{}, {}])).collect()
    assert rows and all(r.lift is None for r in rows)


def test_only_churn_after_the_downgrade_counts(spark):
    subs = builders.subs(spark, [dict(monthly_revenue=10)] * 2)
    steps = [dict(churned="Yes"), dict(monthly_revenue=10), dict(monthly_revenue=5)]
    rows = [dict(customer_id="CUS000000000000", changed_at=T0 + dt.timedelta(days=i), **s) for i, s in enumerate(steps)]
    rows += [dict(customer_id="CUS000000000001", changed_at=T0 + dt.timedelta(days=i), **s) for i, s in enumerate([steps[2], steps[0]])]
    row = retention.plan_change_churn_lift(subs, builders.changes(spark, rows)).first()
    assert (row.downgraded, row.customers, row.churned_customers) == ("Yes", 2, 1)


def test_topics_match_whole_words(spark):
    reasons = {"cherche un autre outil": text.OTHER_TOPIC, "teacher left": text.OTHER_TOPIC, "abuso del servicio": text.OTHER_TOPIC, "trop cher": "Price",
               "too expensive": "Price", "zu teuer": "Price", "muy caro": "Price", "価格が高い": "Price", "poco uso": "Low adoption", "business closed": "Business closed"}
    rows = spark.createDataFrame(list(reasons.items()), "reason string, want string").withColumn("got", text.topic_of(F.col("reason")))
    assert {r.reason: r.got for r in rows.collect()} == reasons


def test_days_are_utc_in_any_session(spark):
    feed_rows = builders.changes(spark, [dict(customer_id=f"CUS{i:012d}", changed_at=dt.datetime(2026, 8, 1, i), monthly_revenue=20) for i in range(6)])
    subs = builders.subs(spark, [{}] * 6)
    results = lambda: [[str(x) for x in df.collect()] for df in (
        changes.mrr_bridge_from_changes(subs, feed_rows), sketches.approx_daily_changed_customers(feed_rows),
        changes.subscription_state_as_of(subs, feed_rows, "2026-08-01 03:30:00").orderBy("customer_id"))]
    want = results()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert results() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_merged_sketches_estimate_the_same(spark):
    rows = spark.range(300_000).selectExpr("cast(id as string) customer_id", "'crm' source", "timestamp'2026-08-01 10:00:00' changed_at")
    parts = [sketches.daily_changed_customer_sketches(rows.where(f"customer_id % 3 = {k}")) for k in range(3)]
    merged = sketches.merge_daily_sketches(parts[0].union(parts[1]).union(parts[2]))
    estimate = merged.select(F.hll_sketch_estimate("sketch")).first()[0]
    assert sketches.approx_daily_changed_customers(rows).first().approx_customers == estimate
