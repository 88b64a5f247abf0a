"""Hotspots against a plain loop over all groups, and hand-worked returns."""

import datetime as dt
import math
import os

import builders as B
import pytest

from churnlens.operators import cancellations


def test_return_after_the_first_cancellation(spark):
    at = lambda day, hour=0: dt.datetime(2026, 7, day, hour)
    gone = lambda day: dict(churned="Yes", churn_date=dt.date(2026, 7, day), changed_at=at(day))
    rows = [dict(customer_id="a", plan="Pro", **gone(2)), dict(customer_id="a", plan="Starter", changed_at=at(3, 12)),
            dict(customer_id="b", plan="Pro", changed_at=at(1)), dict(customer_id="b", plan="Pro", **gone(4)),
            dict(customer_id="b", plan="Pro", monthly_revenue=0, changed_at=at(5)),
            dict(customer_id="c", plan="Starter", churned="Yes", churn_date=dt.date(2026, 7, 1), changed_at=at(6))]
    got = [tuple(r) for r in cancellations.reactivation_rate(B.changes(spark, rows)).collect()]
    assert [(p, n, k, float(pct), days) for p, n, k, pct, days in got] == [("Pro", 2, 1, 50.0, 1.5)]
