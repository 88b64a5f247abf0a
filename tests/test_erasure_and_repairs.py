"""Erased customers stay away, and repairs take the right earlier value.  All rows are made up for the tests."""

import datetime as dt
import os

import builders
import pytest
from pyspark.sql import functions as F

from churnlens.operators import repairs, trends
from churnlens.plans import erasure, jobs
from churnlens.sources import store, tables


def at(day):
    return dt.datetime(2026, 7, day, tzinfo=dt.timezone.utc)


def lines(spark, texts):
    return spark.createDataFrame([(i, "a.csv", i, t) for i, t in enumerate(texts)], "line_id long, file_name string, line_no int, line string")


def test_an_older_change_does_not_bring_an_erased_customer_back(spark, tmp_path):
    root = str(tmp_path)
    subs = builders.subs(spark, [dict(customer_id=x) for x in ("A", "A", "B", "")])
    exported = lines(spark, ['A,x', '"A",B', 'AB,"x', 'x,A\r', "", None, "A,A"])
    feed = builders.changes(spark, [dict(customer_id="A", changed_at=at(5), op="delete"), dict(customer_id="", changed_at=at(5), op="delete"),
                                    dict(customer_id="B", changed_at=at(5)), dict(customer_id="C", changed_at=at(6), op="delete")])
    got = erasure.erase_customers(spark, subs, feed, exported, root)
    assert {tuple(r) for r in got.collect()} == {("A", 2, 1, 4), ("", 1, 1, 0), ("C", 0, 1, 0)}
    kept = {k: store.read_latest(spark, root, name) for k, name in erasure.KEPT.items()}
    assert [r.customer_id for r in kept["subscriptions"].collect()] == ["B"] and [r.customer_id for r in kept["changes"].collect()] == ["B"]
    assert sorted(r.line_id for r in kept["lines"].collect()) == [2, 4, 5]

    later = builders.changes(spark, [dict(customer_id="A", changed_at=at(4), change_id=8), dict(customer_id="C", changed_at=at(7), change_id=9)])
    got = erasure.erase_customers(spark, kept["subscriptions"], later, kept["lines"], root)
    assert {r.customer_id: r.change_rows for r in got.collect()} == {"A": 1, "": 0}
    assert [r.customer_id for r in store.read_latest(spark, root, erasure.KEPT["changes"]).collect()] == ["C"]


def test_repairs_take_the_latest_usable_value(spark):
    subs = builders.subs(spark, [dict(customer_id="A", seats=3, nps_score=4), dict(customer_id="B", seats=-1), dict(customer_id="C")])
    feed = builders.changes(spark, [
        dict(customer_id="A", changed_at=at(2), seats=7, nps_score=11, monthly_revenue=-1), dict(customer_id="A", changed_at=at(3), op="delete"),
        dict(customer_id="A", changed_at=at(4), seats=None, nps_score=12, monthly_revenue=None, plan=None),
        dict(customer_id="C", changed_at=at(4), op="delete"), dict(customer_id="D", changed_at=at(4), plan=None)])
    got = {r.customer_id: r for r in repairs.repair_customers(subs, feed).collect()}
    assert sorted(got) == ["A", "B", "D"]
    assert (got["A"].seats, got["A"].nps_score, float(got["A"].monthly_revenue), got["A"].plan) == (7, 4, 10.0, "Starter")
    assert [tuple(r) for r in got["A"].repairs] == [("plan", None, "Starter", 1), ("seats", None, "7", 1), ("monthly_revenue", None, "10.00", None), ("nps_score", "12", "4", None)]
    assert (got["B"].seats, got["B"].repairs, got["D"].plan, got["D"].repairs) == (-1, [], None, [])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_seats_and_prices_explain_all_expansion(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    split = jobs.seat_movement_by_plan(spark, folder).agg(F.sum(F.col("seat_expansion_mrr") + F.col("price_expansion_mrr"))).first()[0]
    assert split == jobs.mrr_bridge_from_changes(spark, folder).agg(F.sum("expansion_mrr")).first()[0]


def test_rollup_against_stored_months(spark):
    subs = builders.subs(spark, [dict(signup_date=dt.date(2026, 5, 3)), dict(signup_date=dt.date(2026, 6, 1), monthly_revenue=5)])
    rebuilt = {r.month: r for r in trends.monthly_rollup(subs, builders.monthly(spark, [])).collect()}
    may = rebuilt["2026-05"]
    same = dict(total_active_customers=may.total_active_customers, churned_customers=may.churned_customers, total_mrr=may.total_mrr)
    stored = builders.monthly(spark, [dict(month="2026-5", **same), dict(month="2026-05", total_mrr=-1), dict(month="2026-06", total_mrr=99), dict(month="2020-01"), dict(month="June")])
    got = {r.month: r for r in trends.reconcile_rollup_with_monthly(subs, stored).collect()}
    assert {m: r.status for m, r in got.items()} == {"2020-01": "missing_rebuilt", "2026-05": "match", "2026-06": "mismatch"}
    june = got["2026-06"]
    assert june.mrr_diff == rebuilt["2026-06"].total_mrr - 99 and june.active_diff == june.active_rebuilt and got["2020-01"].mrr_rebuilt is None
