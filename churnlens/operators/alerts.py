"""Alerts for customers whom a change turns critical: low feature usage and a poor NPS answer while still active."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.risk import CRITICAL_NPS, CRITICAL_USAGE
from churnlens.operators.changes import ORDERED_SQL, SEQUENCE_SQL, with_previous_state

FIELDS = ["plan", "monthly_revenue", "churned", "feature_usage_pct", "nps_score"]
COLUMNS = ["change_id", "customer_id", "changed_at", "plan", "monthly_revenue", "feature_usage_pct", "nps_score", "previous_usage_pct", "previous_nps"]


def _critical(value) -> Column:
    """Whether a state is critical; a missing value never is."""
    present = (value("kind") == "base") | (value("op") == "upsert")
    return F.coalesce(present & (value("churned") == "No") & (value("feature_usage_pct") < CRITICAL_USAGE) & (value("nps_score") <= CRITICAL_NPS), F.lit(False))


def risk_alerts(subs: DataFrame, feed: DataFrame) -> DataFrame:
    """Valid changes that are critical while the customer's state before them was not, or didn't exist."""
    moves = with_previous_state(subs, feed, FIELDS)
    turned = moves.where(_critical(F.col) & ~_critical(lambda c: F.col(f"prev.{c}")))
    return turned.select(*COLUMNS[:7], F.col("prev.feature_usage_pct").alias("previous_usage_pct"), F.col("prev.nps_score").alias("previous_nps"))


# Reference SQL (DuckDB) for tests.
_CRITICAL_SQL = "coalesce(({0}kind = 'base' OR {0}op = 'upsert') AND {0}churned = 'No' AND {0}feature_usage_pct < 40 AND {0}nps_score <= 5, false)"
LIVE_RISK_ALERTS_SQL = f"""
WITH s AS ({SEQUENCE_SQL}),
     l AS (SELECT *, {", ".join(f"lag({c}) OVER ({ORDERED_SQL}) AS p_{c}" for c in ("kind", "op", "churned", "feature_usage_pct", "nps_score"))} FROM s)
SELECT change_id, customer_id, changed_at, plan, monthly_revenue, feature_usage_pct, nps_score,
       p_feature_usage_pct AS previous_usage_pct, p_nps_score AS previous_nps
FROM l WHERE kind = 'change' AND {_CRITICAL_SQL.format("")} AND NOT {_CRITICAL_SQL.format("p_")}
"""
