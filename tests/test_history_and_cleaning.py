"""Alerts that late changes withdraw, exports against past states, and the cleaned customer table."""

import datetime as dt
import os
import shutil
import tempfile
from collections import Counter

import builders
import pytest
from pyspark.sql import functions as F

from churnlens.functions.text import fold_key
from churnlens.operators import changes, cleaning, closing, export_history
from churnlens.operators.text import CATEGORY_COLUMNS
from churnlens.plans import history, jobs, reference_sql
from churnlens.schemas import SUBSCRIPTION_COLUMNS
from churnlens.sources import store, tables
from churnlens.streaming import current
from compare import assert_same, duck


def at(day, hour=0):
    return dt.datetime(2026, 7, day, hour, tzinfo=dt.timezone.utc)


def test_a_late_change_withdraws_an_alert(spark, tmp_path):
    subs = builders.subs(spark, [dict(customer_id="A"), dict(customer_id="B")])
    critical = dict(feature_usage_pct=20, nps_score=3)
    feed, staged, root = (str(tmp_path / x) for x in ("feed", "staged", "out"))
    os.makedirs(feed)

    def arrive(name, rows):
        builders.changes(spark, rows).coalesce(1).write.parquet(f"{staged}/{name}")
        (part,) = [f for f in os.listdir(f"{staged}/{name}") if f.startswith("part-")]
        shutil.copy(f"{staged}/{name}/{part}", f"{feed}/{name}.parquet")
        return sorted((r.change_id, r.previous_nps) for r in current.live_risk_alerts(spark, subs, feed, root).collect())

    assert arrive("1", [dict(customer_id="A", changed_at=at(5), change_id=10, **critical), dict(customer_id="B", changed_at=at(5), change_id=11)]) == [(10, 8)]
    first = store.read_versions(spark, root, "live_risk_alerts", store.committed_versions(spark, root, "live_risk_alerts_batches"))
    assert [r.customer_id for r in first.collect()] == ["A"]  # B has no older alert to withdraw
    # An earlier change arrives late: the customer was critical before change 10.
    assert arrive("2", [dict(customer_id="A", changed_at=at(4), change_id=12, **critical)]) == [(12, 8)]
    assert arrive("3", [dict(customer_id="A", changed_at=at(3), change_id=13, op="delete"), dict(customer_id="B", changed_at=at(6), change_id=14, **critical)]) == [(12, None), (14, 8)]
    assert len(store.committed_versions(spark, root, "live_risk_alerts_batches")) == 3


def test_export_days(spark):
    names = {"exports/2026-08-17/a.csv": dt.date(2026, 8, 17), "2026-02-30/a.csv": None, "a/b.csv": None, "2026-08-17/2026-08-18/a": None, "x/2026-08-17": None}
    got = spark.createDataFrame([(n,) for n in names], "file_name string").select("file_name", export_history.export_day().alias("day")).collect()
    assert {r.file_name: r.day for r in got} == names


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_cleaned_table(spark, name):
    folder, root = os.path.join(os.environ["TEST_DATA_DIR"], name), tempfile.mkdtemp(prefix="out-")
    subs = tables.subscriptions(spark, folder)
    rows = [r.asDict() for r in subs.collect()]
    for c in CATEGORY_COLUMNS:
        counts, usual = Counter(r[c] for r in rows if r[c] is not None), {}
        for value in sorted(counts, key=lambda v: (-counts[v], v)):
            usual.setdefault(fold_key(value), value)
        for r in rows:
            r[c] = r[c] if r[c] is None else usual[fold_key(r[c])]
    distinct = {tuple(r.values()) for r in rows}
    ids, today = Counter(r[0] for r in distinct), dt.date(2026, 6, 30)

    def clean(r):
        whole = all(r[c] is not None for c in ("customer_id", "plan", "billing_cycle", "signup_date", "churned", "monthly_revenue"))
        return (whole and ids[r["customer_id"]] == 1 and r["churned"] in ("Yes", "No") and r["billing_cycle"] in ("Monthly", "Annual")
                and r["monthly_revenue"] >= 0 and not (r["seats"] or 0) < 0 and 0 <= (r["nps_score"] or 0) <= 10 and 0 <= (r["feature_usage_pct"] or 0) <= 100
                and r["signup_date"] <= today and (r["churn_date"] or today) <= today and (r["churned"] == "Yes") == (r["churn_date"] is not None)
                and not (r["churned"] == "Yes" and r["churn_date"] < r["signup_date"]))

    want = {r for r in distinct if clean(dict(zip(SUBSCRIPTION_COLUMNS, r, strict=True)))}
    got = jobs.clean_subscriptions(spark, folder, root)
    assert Counter(map(tuple, got.collect())) == Counter(want) and want
    assert store.read_latest(spark, root, "rejected_subscriptions").count() == len(distinct) - len(want)
    again = cleaning.judge_rows(got, cleaning.spelling_map(got))
    assert again.where("size(reasons) > 0").count() == 0 and {tuple(r)[:-1] for r in again.collect()} == want


def test_closed_months_replace_their_rows(spark):
    folder, root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), tempfile.mkdtemp(prefix="out-")
    jobs.extend_monthly_revenue(spark, folder, root)
    jobs.extend_monthly_revenue(spark, folder, root)
    months = [r.month for r in store.read_latest(spark, root, "monthly_revenue").collect()]
    assert [months.count(m) for m in closing.CLOSED_MONTHS] == [1] * 6 and len(months) == tables.monthly_revenue(spark, folder).count() + 6


def test_change_analyses_read_only_their_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for job in (jobs.plan_migration_matrix, jobs.change_sessions, jobs.daily_mrr_snapshot, jobs.time_to_first_change, jobs.expansion_by_channel):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        scans = [x for x in plan.split("ReadSchema: ")[1:] if x.startswith("struct<change_id")]
        assert scans and all("churn_reason" not in x.split("\n")[0] for x in scans), job


def test_history_loads_append_and_rewrite_nothing(spark):
    folder, root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), tempfile.mkdtemp(prefix="out-")
    subs, feed = tables.subscriptions(spark, folder), tables.subscription_changes(spark, folder)
    early = feed.where(F.crc32(F.col("change_id").cast("string")) % 10 > 0)  # the rest arrives late, between known changes
    history.load_history(spark, subs, early, root)
    first = store.read_all(spark, root, history.STEPS).count()
    got = history.load_history(spark, subs, feed, root)
    assert_same(got, duck(folder), reference_sql.ALL["customer_history"])
    assert 0 < store.read_all(spark, root, history.STEPS).count() - first < first / 3
    history.load_history(spark, subs, feed, root)
    assert len(store.committed_versions(spark, root, history.STEPS)) == 2


def test_first_load_moves_each_record_once(spark):
    subs, feed = builders.subs(spark, [{"customer_id": "a"}]), builders.changes(spark, [{"customer_id": "a", "changed_at": dt.datetime(2026, 7, 2)}])
    steps = history._first_steps(subs, feed)
    assert steps.count() == 2
    plan = steps._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if " Window [" in line or line.startswith("Window [")]
    assert windows and not any("feature_usage_pct" in line for line in windows)
