"""Small customer and monthly tables built inside tests (all values made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from churnlens.schemas import (CHANGE_COLUMNS, MONTHLY_COLUMNS, MONTHLY_REVENUE, SUBSCRIPTION_CHANGES,
                               SUBSCRIPTION_COLUMNS, SUBSCRIPTIONS)

DEFAULTS = dict(customer_id=None, plan="Starter", billing_cycle="Monthly", industry="Software", company_size="SMB",
                seats=1, monthly_revenue=Decimal("10.00"), acquisition_channel="Referral", region="EMEA",
                signup_date=dt.date(2024, 1, 1), churned="No", churn_date=None, churn_reason=None,
                support_tickets_12mo=0, nps_score=8, feature_usage_pct=Decimal("70.00"), upgraded="No")


def subs(spark, rows: list[dict]):
    data = []
    for i, r in enumerate(rows):
        row = {**DEFAULTS, "customer_id": f"CUS{i:012d}", **r}
        for k in ("monthly_revenue", "feature_usage_pct"):
            if row[k] is not None and not isinstance(row[k], Decimal):
                row[k] = Decimal(str(row[k]))
        data.append(tuple(row[c] for c in SUBSCRIPTION_COLUMNS))
    return spark.createDataFrame(data, SUBSCRIPTIONS)


def monthly(spark, rows: list[dict]):
    base = dict(month=None, total_active_customers=0, new_customers=0, churned_customers=0,
                monthly_churn_rate_pct=Decimal("0.00"), total_mrr=Decimal("0.00"),
                avg_revenue_per_customer=Decimal("0.00"), customer_acquisition_cost=Decimal("100.00"))
    data = []
    for r in rows:
        row = {**base, **r}
        for k in ("monthly_churn_rate_pct", "total_mrr", "avg_revenue_per_customer", "customer_acquisition_cost"):
            if row[k] is not None and not isinstance(row[k], Decimal):
                row[k] = Decimal(str(row[k]))
        data.append(tuple(row[c] for c in MONTHLY_COLUMNS))
    return spark.createDataFrame(data, MONTHLY_REVENUE)


def months(start_year: int, start_month: int, n: int) -> list[str]:
    out = []
    y, m = start_year, start_month
    for _ in range(n):
        out.append(f"{y:04d}-{m:02d}")
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def changes(spark, rows: list[dict]):
    """Change-feed rows; each dict names customer_id and changed_at, the rest defaults to an upsert."""
    data = []
    for i, r in enumerate(rows):
        row = {**DEFAULTS, "change_id": i + 1, "op": "upsert", "source": "billing", **r}
        row.setdefault("loaded_at", row["changed_at"])
        if row["op"] == "delete":
            row.update({c: None for c in SUBSCRIPTION_COLUMNS[1:]})
        for k in ("monthly_revenue", "feature_usage_pct"):
            if row[k] is not None and not isinstance(row[k], Decimal):
                row[k] = Decimal(str(row[k]))
        data.append(tuple(row[c] for c in CHANGE_COLUMNS))
    return spark.createDataFrame(data, SUBSCRIPTION_CHANGES)
