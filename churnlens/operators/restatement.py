"""How far late changes restate a month's closing figures, and how seats and prices move revenue.

Closing figures are wanted for several month ends, each as known on several
days after it.  One aggregation finds, for every customer, the latest change of
each such view, so the feed is read and shuffled once and an account with many
changes is one row for each scan task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import sqltext as _q
from churnlens.functions.exact import rounded_ratio, scaled, whole
from churnlens.functions.flags import is_active
from churnlens.operators.changes import (
    BASE_SQL, MRR_FIELDS, ORDERED_SQL, SEQUENCE_SQL, STATE_VALUE_SQL, VALID_SQL, at_utc, base_rows, state_value, valid_changes, with_previous_state,
)

MONTHS = ("2026-07", "2026-08", "2026-09", "2026-10", "2026-11", "2026-12")
DAYS_AFTER_CLOSE = (0, 1, 3, 7, 14, 30)


def month_end(month: str) -> dt.datetime:
    """Midnight after the last day of a month."""
    return (dt.datetime.strptime(month, "%Y-%m") + dt.timedelta(days=32)).replace(day=1)


def mrr_restatement(subs: DataFrame, feed: DataFrame, months=MONTHS, days=DAYS_AFTER_CLOSE) -> DataFrame:
    """Active customers and MRR at each month's end, as known so many days later, and what that changes.

    `days` starts with 0, which the other views are compared with.
    """
    views = [(m, d) for m in months for d in days]
    zero = F.lit(0).cast("decimal(18,2)")
    active = (F.col("op") == "upsert") & is_active()
    changes = valid_changes(feed, [*MRR_FIELDS, "loaded_at"]).withColumn("state", F.struct(
        "changed_at", "change_id", F.when(active, 1).otherwise(0).alias("n"), F.when(active, F.coalesce("monthly_revenue", zero)).otherwise(zero).alias("mrr")))

    def known(month: str, day: int) -> Column:
        end = month_end(month)
        return (F.col("changed_at") < at_utc(end)) & (F.col("loaded_at") < at_utc(end + dt.timedelta(days=day)))

    latest = changes.groupBy("customer_id").agg(*[F.max(F.when(known(*v), F.col("state"))).alias(f"v{i}") for i, v in enumerate(views)])
    base = base_rows(subs).select("customer_id", F.when(is_active(), 1).otherwise(0).alias("n"),
                                  F.when(is_active(), F.coalesce("monthly_revenue", zero)).otherwise(zero).alias("mrr"))
    rows = base.join(latest, "customer_id", "full_outer")
    totals = rows.agg(*[F.sum(F.coalesce(f"v{i}.{c}", c)).alias(f"{c}{i}") for i in range(len(views)) for c in ("n", "mrr")])
    total = lambda c, i: F.coalesce(F.col(f"{c}{i}"), F.lit(0))
    at_close = [i - i % len(days) for i in range(len(views))]
    result = F.array(*[F.struct(
        F.lit(m).alias("month"), F.lit(d).alias("days_after_close"), total("n", i).cast("bigint").alias("active_customers"),
        total("mrr", i).cast("decimal(38,2)").alias("total_mrr"), (total("mrr", i) - total("mrr", at_close[i])).cast("decimal(38,2)").alias("restated_mrr"),
    ) for i, (m, d) in enumerate(views)])
    return totals.select(F.inline(result))


def _seats(state: str) -> Column:
    """Seats of an active customer's state; none if it is missing, deleted or not active."""
    present = (F.col(f"{state}.kind") == "base") | (F.col(f"{state}.op") == "upsert")
    return F.when(present & (F.col(f"{state}.churned") == "No") & (F.col(f"{state}.seats") > 0), whole(F.col(f"{state}.seats"))).otherwise(whole(F.lit(0)))


def seat_movement_by_plan(subs: DataFrame, feed: DataFrame) -> DataFrame:
    """Seats added and removed per plan, and expansion MRR split into growth in seats and changes of price.

    A change counts under the plan it sets, a delete under the plan before it.
    The part of an expansion that the old price explains belongs to the seats.
    """
    fields = [*MRR_FIELDS, "seats", "plan"]
    rows = with_previous_state(subs, feed, fields).withColumn("cur", F.struct("kind", "op", *fields)).select(
        F.when(F.col("op") == "delete", F.col("prev.plan")).otherwise(F.col("plan")).alias("plan"),
        state_value("prev").alias("p"), state_value("cur").alias("v"), _seats("prev").alias("ps"), _seats("cur").alias("s"))
    zero = F.lit(0).cast("decimal(38,2)")
    grown = (F.col("v") > F.col("p")) & (F.col("p") > 0)
    by_seats = F.when(grown & (F.col("ps") > 0), rounded_ratio(scaled(F.col("p"), 2) * (F.col("s") - F.col("ps")), F.col("ps") * 100)).otherwise(zero)
    expansion = F.when(grown, F.col("v") - F.col("p")).otherwise(zero)
    total = rows.select("plan", "s", "ps", by_seats.alias("by_seats"), expansion.alias("expansion")).groupBy("plan").agg(
        F.sum(F.greatest(F.col("s") - F.col("ps"), F.lit(0))).cast("bigint").alias("seats_added"),
        F.sum(F.greatest(F.col("ps") - F.col("s"), F.lit(0))).cast("bigint").alias("seats_removed"),
        F.sum("by_seats").cast("decimal(38,2)").alias("seat_expansion_mrr"),
        (F.sum("expansion") - F.sum("by_seats")).cast("decimal(38,2)").alias("price_expansion_mrr"))
    return total.where("seats_added <> 0 or seats_removed <> 0 or seat_expansion_mrr <> 0 or price_expansion_mrr <> 0")


# Reference SQL (DuckDB) for tests.

MRR_RESTATEMENT_SQL = f"""
WITH base AS ({BASE_SQL}), ch AS ({VALID_SQL}),
     views AS (SELECT strftime(m, '%Y-%m') AS month, d AS days_after_close, m + INTERVAL 1 MONTH AS ends
               FROM range(TIMESTAMP '2026-07-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) t(m), (SELECT unnest([0, 1, 3, 7, 14, 30]) AS d)),
     w AS (SELECT month, days_after_close, ch.* FROM views, ch
           WHERE changed_at AT TIME ZONE 'UTC' < ends AND loaded_at AT TIME ZONE 'UTC' < ends + to_days(CAST(days_after_close AS INTEGER))
           QUALIFY row_number() OVER (PARTITION BY month, days_after_close, customer_id ORDER BY changed_at DESC, change_id DESC) = 1),
     s AS (SELECT month, days_after_close, op, churned, monthly_revenue FROM w
           UNION ALL
           SELECT v.month, v.days_after_close, 'upsert', b.churned, b.monthly_revenue FROM views v, base b
           WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.month = v.month AND w.days_after_close = v.days_after_close AND w.customer_id = b.customer_id)),
     t AS (SELECT v.month, v.days_after_close, count(s.op) AS active_customers, coalesce(sum(coalesce(s.monthly_revenue, 0)), 0) AS total_mrr
           FROM views v LEFT JOIN s ON s.month = v.month AND s.days_after_close = v.days_after_close AND s.op = 'upsert' AND s.churned = 'No'
           GROUP BY ALL)
SELECT *, total_mrr - first_value(total_mrr) OVER (PARTITION BY month ORDER BY days_after_close) AS restated_mrr FROM t
"""

_SEATS_SQL = "CASE WHEN ({k} = 'base' OR {o} = 'upsert') AND {c} = 'No' THEN greatest(coalesce({s}, 0), 0) ELSE 0 END"

SEAT_MOVEMENT_BY_PLAN_SQL = f"""
WITH s AS ({SEQUENCE_SQL}),
     l AS (SELECT *, lag(struct_pack(kind, op, churned, monthly_revenue, seats, plan)) OVER ({ORDERED_SQL}) AS b FROM s),
     v AS (SELECT CASE WHEN op = 'delete' THEN b.plan ELSE plan END AS plan,
                  {STATE_VALUE_SQL.format(k="b.kind", o="b.op", c="b.churned", r="b.monthly_revenue")} AS p,
                  {STATE_VALUE_SQL.format(k="kind", o="op", c="churned", r="monthly_revenue")} AS v,
                  {_SEATS_SQL.format(k="b.kind", o="b.op", c="b.churned", s="b.seats")} AS ps,
                  {_SEATS_SQL.format(k="kind", o="op", c="churned", s="seats")} AS s
           FROM l WHERE kind = 'change'),
     e AS (SELECT *, CASE WHEN v > p AND p > 0 THEN v - p ELSE 0 END AS expansion,
                  CASE WHEN v > p AND p > 0 AND ps > 0 THEN {_q.ratio("p * 100 * (s - ps)", "ps * 100")} ELSE 0 END AS by_seats FROM v),
     g AS (SELECT plan, sum(greatest(s - ps, 0)) AS seats_added, sum(greatest(ps - s, 0)) AS seats_removed,
                  sum(by_seats) AS seat_expansion_mrr, sum(expansion) - sum(by_seats) AS price_expansion_mrr FROM e GROUP BY plan)
SELECT * FROM g WHERE seats_added <> 0 OR seats_removed <> 0 OR abs(seat_expansion_mrr) > 0.001 OR abs(price_expansion_mrr) > 0.001
"""
