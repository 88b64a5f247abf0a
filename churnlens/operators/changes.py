"""The customer change feed: deduplication, merging into current state, history and movement.

The feed is delivered at least once: a change (one `change_id`) may arrive
several times, late, or out of order.  Only ops spelled exactly `upsert` or
`delete` are valid.  For every customer the change with the latest
`changed_at` wins (ties to the higher `change_id`), whatever order the rows
arrived in, so every operator here is independent of arrival order.

Scale notes.  Per-customer "latest" and per-change "first delivery" are
computed with `max`/`min` of a struct inside an aggregation, which Spark
pre-aggregates in each scan task: one account holding a tenth of the feed
reaches the shuffle as one row per task.  Ordered per-customer sequences use
the bucketed neighbour helpers in `churnlens.operators.sequence` instead of
one window per customer.  The merge of state and winners is a join on
`customer_id` between two tables that are both already hash-partitioned on
it, so no further exchange is needed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.flags import is_active
from churnlens.functions.utc import utc_day
from churnlens.operators.sequence import carry_forward_last, hour_bucket, with_neighbours
from churnlens.schemas import ATTRIBUTE_COLUMNS, CHANGE_COLUMNS, SUBSCRIPTION_COLUMNS

VALID_OPS = ("upsert", "delete")
FEED_START = "2026-07-01 00:00:00"


def at_utc(value) -> Column:
    """A moment given in UTC as a timestamp."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(f"{value} UTC"))


def dedupe_change_feed(feed: DataFrame) -> DataFrame:
    """One row per change_id: its earliest delivery, all columns copied."""
    rest = [c for c in CHANGE_COLUMNS if c not in ("change_id", "loaded_at")]
    first = feed.groupBy("change_id").agg(F.min(F.struct("loaded_at", *rest)).alias("_d"))
    return first.select("change_id", *[F.col(f"_d.{c}").alias(c) for c in ("customer_id", "op", "source",
                                                                          "changed_at", "loaded_at")],
                        *[F.col(f"_d.{c}").alias(c) for c in ATTRIBUTE_COLUMNS])


def valid_changes(feed: DataFrame, attributes: list[str] = ATTRIBUTE_COLUMNS) -> DataFrame:
    """Changes with a valid op, one row per change_id: the earliest delivery, with the given attributes.

    Only those columns are read from the feed.
    """
    cols = ["customer_id", "op", "source", "changed_at", *attributes]
    return (feed.where(F.col("op").isin(*VALID_OPS))
            .groupBy("change_id").agg(F.min(F.struct(*dict.fromkeys(["loaded_at", *cols]))).alias("_d"))
            .select("change_id", *[F.col(f"_d.{c}").alias(c) for c in cols]))


def invalid_op_rows(feed: DataFrame) -> DataFrame:
    """Feed rows whose op is NULL or not exactly upsert/delete, for quarantine."""
    return feed.where(~F.coalesce(F.col("op").isin(*VALID_OPS), F.lit(False)))


def base_rows(subs: DataFrame) -> DataFrame:
    """Customer rows usable as a starting state: non-NULL id, exact repeats once,
    and ids that still repeat with different values left out.

    One aggregation: an id whose smallest and largest full row are equal has
    only exact copies.
    """
    row = F.struct(*[F.col(c) for c in ATTRIBUTE_COLUMNS])
    g = (subs.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
         .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi")))
    return g.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        "customer_id", *[F.col(f"_lo.{c}").alias(c) for c in ATTRIBUTE_COLUMNS])


def conflicting_base_ids(subs: DataFrame) -> DataFrame:
    """Customer rows whose id repeats with different values, for quarantine."""
    row = F.struct(*[F.col(c) for c in ATTRIBUTE_COLUMNS])
    bad = (subs.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
           .where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select("customer_id"))
    return subs.join(bad, "customer_id", "left_semi")


def latest_changes(changes: DataFrame, before=None, attributes: list[str] = ATTRIBUTE_COLUMNS) -> DataFrame:
    """Per customer, the winning valid change (latest changed_at, then highest change_id).

    `changes` is the raw feed; each change is taken as its earliest valid
    delivery (redeliveries may differ), and `before` keeps only changes with
    changed_at strictly before it.
    """
    rows = valid_changes(changes, attributes)
    if before is not None:
        rows = rows.where(F.col("changed_at") < at_utc(before))
    win = (rows.groupBy("customer_id")
           .agg(F.max(F.struct("changed_at", "change_id", "op", *attributes)).alias("_w")))
    return win.select("customer_id", *[F.col(f"_w.{c}").alias(c) for c in
                                       ("changed_at", "change_id", "op", *attributes)])


def merge_state(state: DataFrame, winners: DataFrame, keep_meta: bool = False) -> DataFrame:
    """Apply winning changes to a state table keyed by customer_id.

    `state` may carry `_changed_at` and `_change_id` of the change that set
    each row (NULL for rows from the extract) and `_deleted`; a winner
    replaces a row only if it is newer.  An upsert winner gives its values, a
    delete removes the customer.  With `keep_meta`, deleted customers stay as
    tombstones (`_deleted` true) so that an older change arriving later
    cannot bring them back; without it they are left out.
    """
    if "_changed_at" not in state.columns:
        state = state.withColumn("_changed_at", F.lit(None).cast("timestamp")) \
                     .withColumn("_change_id", F.lit(None).cast("bigint"))
    if "_deleted" not in state.columns:
        state = state.withColumn("_deleted", F.lit(False))
    s, w = state.alias("s"), winners.alias("w")
    joined = s.join(w, F.col("s.customer_id") == F.col("w.customer_id"), "full_outer")
    newer = F.col("w.customer_id").isNotNull() & (
        F.col("s.customer_id").isNull()
        | F.col("s._changed_at").isNull()
        | (F.struct(F.col("w.changed_at"), F.col("w.change_id"))
           > F.struct(F.col("s._changed_at"), F.col("s._change_id"))))
    take = F.col("_newer")
    cols = [F.coalesce(F.col("w.customer_id"), F.col("s.customer_id")).alias("customer_id")]
    cols += [F.when(take, F.col(f"w.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in ATTRIBUTE_COLUMNS]
    meta = [F.when(take, F.col("w.changed_at")).otherwise(F.col("s._changed_at")).alias("_changed_at"),
            F.when(take, F.col("w.change_id")).otherwise(F.col("s._change_id")).alias("_change_id"),
            F.when(take, F.col("w.op") == "delete").otherwise(F.col("s._deleted")).alias("_deleted")]
    merged = joined.withColumn("_newer", newer).select(*cols, *meta)
    return merged if keep_meta else current_rows(merged)


def current_rows(state: DataFrame) -> DataFrame:
    """The customers present in a state table (tombstones left out), 17 columns."""
    if "_deleted" in state.columns:
        state = state.where(~F.col("_deleted"))
    return state.select(*SUBSCRIPTION_COLUMNS)


def apply_subscription_changes(subs: DataFrame, feed: DataFrame, before=None) -> DataFrame:
    """Current state of every customer after all valid changes (optionally only those before `before`)."""
    return merge_state(base_rows(subs), latest_changes(feed, before))


def subscription_state_as_of(subs: DataFrame, feed: DataFrame, as_of="2026-10-01 00:00:00") -> DataFrame:
    """Every customer's record as it stood at `as_of`: changes with changed_at before it count."""
    return apply_subscription_changes(subs, feed, before=as_of)


def change_feed_quality(feed: DataFrame) -> DataFrame:
    """Per emitting system: rows, distinct changes, redeliveries, invalid ops, late and early arrivals."""
    delay_us = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("changed_at"))
    valid = F.coalesce(F.col("op").isin(*VALID_OPS), F.lit(False))
    g = feed.groupBy("source").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("change_id").alias("distinct_changes"),
        F.count(F.when(~valid, 1)).alias("invalid_op_rows"),
        F.count(F.when(delay_us > 3_600_000_000, 1)).alias("late_rows"),
        F.count(F.when(delay_us < 0, 1)).alias("early_rows"),
        F.max(delay_us).alias("max_delay_us"))
    return g.select("source", "total_rows", "distinct_changes",
                    (F.col("total_rows") - F.col("distinct_changes")).alias("redelivered_rows"),
                    "invalid_op_rows", "late_rows", "early_rows", "max_delay_us")


# Ordered sequences per customer ----------------------------------------------

MRR_FIELDS = ["churned", "monthly_revenue"]
BASE_ORDER_TS = "1900-01-01 00:00:00"


def state_sequence(subs: DataFrame, feed: DataFrame, attributes: list[str] = ATTRIBUTE_COLUMNS) -> DataFrame:
    """Base rows and valid changes of each customer as one ordered sequence.

    Base rows come first (ordered at a fixed early time with change_id NULL
    sorted first); `kind` tells base rows from changes.
    """
    ch = valid_changes(feed, attributes).select("customer_id", "changed_at", "change_id", F.lit("change").alias("kind"),
                                    "op", *attributes)
    base = base_rows(subs).select("customer_id", at_utc(BASE_ORDER_TS).alias("changed_at"),
                                  F.lit(None).cast("bigint").alias("change_id"), F.lit("base").alias("kind"),
                                  F.lit(None).cast("string").alias("op"), *attributes)
    return ch.unionByName(base)


def state_value(s: str) -> Column:
    """MRR a state contributes: its revenue (NULL or negative as 0) if active and present, else 0."""
    present = (F.col(f"{s}.kind") == "base") | (F.col(f"{s}.op") == "upsert")
    rev = F.col(f"{s}.monthly_revenue")
    amount = F.when(rev.isNull() | (rev < 0), F.lit(0).cast("decimal(18,2)")).otherwise(rev)
    return F.when(F.col(s).isNotNull() & present & (F.col(f"{s}.churned") == "No"), amount) \
        .otherwise(F.lit(0).cast("decimal(18,2)"))


def with_previous_state(subs: DataFrame, feed: DataFrame, attributes: list[str] = ATTRIBUTE_COLUMNS) -> DataFrame:
    """Every valid change with `prev`, the customer's state just before it (base row or earlier change).

    Both have `kind`, `op` and the given attributes.
    """
    seq = state_sequence(subs, feed, attributes)
    linked = with_neighbours(seq, "customer_id", ["changed_at", "change_id"], ["kind", "op", *attributes],
                             hour_bucket("changed_at"), next_name="_unused")
    return linked.drop("_unused").where(F.col("kind") == "change")


def mrr_bridge_from_changes(subs: DataFrame, feed: DataFrame) -> DataFrame:
    """Monthly new, expansion, contraction and churned MRR from each customer's successive states."""
    rows = with_previous_state(subs, feed, MRR_FIELDS).withColumn("_cur", F.struct("kind", "op", *MRR_FIELDS))
    p, v = state_value("prev"), state_value("_cur")
    zero = F.lit(0).cast("decimal(18,2)")
    moves = rows.select(
        F.date_format(utc_day("changed_at"), "yyyy-MM").alias("month"),
        F.when((v > 0) & (p == 0), v).otherwise(zero).alias("new"),
        F.when((v > p) & (p > 0), v - p).otherwise(zero).alias("exp"),
        F.when((p > v) & (v > 0), p - v).otherwise(zero).alias("con"),
        F.when((p > 0) & (v == 0), p).otherwise(zero).alias("lost"))
    g = moves.groupBy("month").agg(*[F.sum(c).cast("decimal(38,2)").alias(c) for c in ("new", "exp", "con", "lost")])
    return g.select("month", F.col("new").alias("new_mrr"), F.col("exp").alias("expansion_mrr"),
                    F.col("con").alias("contraction_mrr"), F.col("lost").alias("churned_mrr"),
                    (F.col("new") + F.col("exp") - F.col("con") - F.col("lost")).cast("decimal(38,2)")
                    .alias("net_new_mrr")).orderBy("month")


def plan_migration_matrix(subs: DataFrame, feed: DataFrame) -> DataFrame:
    """Count moves from a customer's previous plan to the plan an upsert sets, where the two differ."""
    rows = with_previous_state(subs, feed, ["plan"])
    prev_present = F.col("prev").isNotNull() & ((F.col("prev.kind") == "base") | (F.col("prev.op") == "upsert"))
    moves = rows.where((F.col("op") == "upsert") & prev_present
                       & ~F.col("prev.plan").eqNullSafe(F.col("plan")))
    return (moves.groupBy(F.col("prev.plan").alias("from_plan"), F.col("plan").alias("to_plan"))
            .agg(F.count(F.lit(1)).alias("moves")).orderBy(F.col("moves").desc(), "from_plan", "to_plan"))


def with_end(steps: DataFrame) -> DataFrame:
    """A customer's steps (`state_sequence`) with `ends_at`, the time of the next one."""
    linked = with_neighbours(steps, "customer_id", ["changed_at", "change_id"], [], hour_bucket("changed_at"), prev_name="_unused")
    return linked.withColumn("ends_at", F.col("next.changed_at")).drop("_unused", "next")


def versions(steps: DataFrame, base_from: str = FEED_START) -> DataFrame:
    """Every version of each customer record with its validity interval, from steps with their ends.

    The extract row is a version from `base_from`; each upsert starts a
    version at its changed_at; a delete starts none.  A version ends where
    the next change begins; empty intervals are left out.
    """
    rows = steps.where((F.col("kind") == "base") | (F.col("op") == "upsert")).select(
        "customer_id", *ATTRIBUTE_COLUMNS,
        F.when(F.col("kind") == "base", at_utc(base_from)).otherwise(F.col("changed_at")).alias("valid_from"),
        F.col("ends_at").alias("valid_to"), "change_id")
    return rows.where(F.col("valid_to").isNull() | (F.col("valid_from") != F.col("valid_to")))


def change_sessions(feed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each customer's changes into sessions split by gaps of at least `gap_minutes`."""
    ch = valid_changes(feed, []).select("customer_id", "change_id", "changed_at", "source")
    linked = with_neighbours(ch, "customer_id", ["changed_at", "change_id"], [], hour_bucket("changed_at"),
                             next_name="_unused").drop("_unused")
    gap_us = gap_minutes * 60 * 1_000_000
    starts = F.col("prev").isNull() | (
        F.unix_micros(F.col("changed_at")) - F.unix_micros(F.col("prev.changed_at")) >= gap_us)
    flagged = linked.withColumn("_start", F.when(starts, F.col("changed_at")))
    tagged = carry_forward_last(flagged, "customer_id", ["changed_at", "change_id"], F.col("_start"),
                                hour_bucket("changed_at"), "session_start")
    return (tagged.groupBy("customer_id", "session_start")
            .agg(F.max("changed_at").alias("session_end"), F.count(F.lit(1)).alias("changes"),
                 F.countDistinct("source").alias("sources")))


# Daily series ------------------------------------------------------------------

def daily_mrr_snapshot(subs: DataFrame, feed: DataFrame, first_day: str = "2026-07-01",
                       last_day: str = "2026-12-31") -> DataFrame:
    """Customers, active customers and active MRR at the end of each day.

    Instead of rebuilding the state once per day, each customer's state is
    taken at the end of every day on which it changed (one aggregation), and
    only the change in its contribution is kept.  A window per customer over
    those per-day rows (at most one per day, so bounded by the length of the
    period even for the busiest account) gives the previous state; daily
    deltas are summed and rolled forward from the extract's totals.
    """
    start = F.to_date(F.lit(first_day))
    day = F.greatest(utc_day("changed_at"), start)
    per_day = (valid_changes(feed, MRR_FIELDS)
               .groupBy("customer_id", day.alias("day"))
               .agg(F.max(F.struct("changed_at", "change_id", "op", "churned", "monthly_revenue")).alias("_s")))

    def contribution(present: Column, churned: Column, rev: Column):
        active = present & (churned == "No")
        return (F.when(present, 1).otherwise(0), F.when(active, 1).otherwise(0),
                F.when(active, F.coalesce(rev, F.lit(0).cast("decimal(18,2)")))
                .otherwise(F.lit(0).cast("decimal(18,2)")))

    base = base_rows(subs).select("customer_id", "churned", "monthly_revenue")
    b_n, b_a, b_m = contribution(F.lit(True), F.col("churned"), F.col("monthly_revenue"))
    base_c = base.select("customer_id", b_n.alias("_bn"), b_a.alias("_ba"), b_m.alias("_bm"))
    n, a, m = contribution(F.col("_s.op") == "upsert", F.col("_s.churned"), F.col("_s.monthly_revenue"))
    states = per_day.select("customer_id", "day", n.alias("_n"), a.alias("_a"), m.alias("_m"))
    w = Window.partitionBy("customer_id").orderBy("day")
    zero = F.lit(0).cast("decimal(18,2)")
    with_base = states.join(base_c, "customer_id", "left")
    deltas = with_base.select(
        "day",
        (F.col("_n") - F.coalesce(F.lag("_n").over(w), F.col("_bn"), F.lit(0))).alias("dn"),
        (F.col("_a") - F.coalesce(F.lag("_a").over(w), F.col("_ba"), F.lit(0))).alias("da"),
        (F.col("_m") - F.coalesce(F.lag("_m").over(w), F.col("_bm"), zero)).alias("dm"))
    per_day_delta = deltas.groupBy("day").agg(F.sum("dn").alias("dn"), F.sum("da").alias("da"),
                                              F.sum("dm").alias("dm"))
    totals = base_c.agg(F.count(F.lit(1)).alias("bn"), F.sum("_ba").alias("ba"), F.sum("_bm").alias("bm"))
    spark = subs.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(start, F.to_date(F.lit(last_day)))).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = calendar.join(per_day_delta, "day", "left").crossJoin(F.broadcast(totals))
    return series.select(
        "day",
        (F.coalesce(F.col("bn"), F.lit(0)) + F.coalesce(F.sum("dn").over(running), F.lit(0))).cast("bigint")
        .alias("customers"),
        (F.coalesce(F.col("ba"), F.lit(0)) + F.coalesce(F.sum("da").over(running), F.lit(0))).cast("bigint")
        .alias("active_customers"),
        (F.coalesce(F.col("bm"), zero) + F.coalesce(F.sum("dm").over(running), zero)).cast("decimal(38,2)")
        .alias("total_mrr")).orderBy("day")


def live_mrr_by_plan(state: DataFrame) -> DataFrame:
    """Active customers and their total MRR per plan, from a current-state table."""
    return (state.where(is_active()).groupBy("plan")
            .agg(F.count(F.lit(1)).alias("active_customers"),
                 F.sum(F.coalesce(F.col("monthly_revenue"), F.lit(0))).cast("decimal(38,2)").alias("total_mrr")))


def daily_cancellations(feed: DataFrame) -> DataFrame:
    """Cancellations per UTC day of the change: upserts flagged Yes with the churn date on that day."""
    ch = valid_changes(feed)
    day = utc_day("changed_at")
    canc = ch.where((F.col("op") == "upsert") & (F.col("churned") == "Yes") & (F.col("churn_date") == day))
    return (canc.groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("cancellations"), F.countDistinct("customer_id").alias("cancelled_customers"),
                 F.sum(F.coalesce(F.col("monthly_revenue"), F.lit(0))).cast("decimal(38,2)").alias("cancelled_mrr"))
            .orderBy("day"))


# Reference SQL (DuckDB) for tests.  Plain per-customer windows state the
# same results the bucketed Spark plans compute.
_ATTRS = ", ".join(ATTRIBUTE_COLUMNS)
BASE_SQL = f"""
    SELECT customer_id, {_ATTRS} FROM (SELECT DISTINCT * FROM subscriptions WHERE customer_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1"""
VALID_SQL = f"""
    SELECT * FROM subscription_changes WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY loaded_at) = 1"""


def _state_sql(before: str | None) -> str:
    cut = f"WHERE changed_at < TIMESTAMPTZ '{before}+00'" if before else ""
    return f"""
WITH base AS ({BASE_SQL}),
     ch AS (SELECT * FROM ({VALID_SQL}) v {cut}
            QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT coalesce(ch.customer_id, base.customer_id) AS customer_id,
       {", ".join(f"CASE WHEN ch.customer_id IS NOT NULL THEN ch.{c} ELSE base.{c} END AS {c}" for c in ATTRIBUTE_COLUMNS)}
FROM base FULL OUTER JOIN ch ON base.customer_id = ch.customer_id
WHERE ch.op IS NULL OR ch.op = 'upsert'
"""


APPLY_SUBSCRIPTION_CHANGES_SQL = _state_sql(None)
SUBSCRIPTION_STATE_AS_OF_SQL = _state_sql("2026-10-01 00:00:00")

DEDUPE_CHANGE_FEED_SQL = """
SELECT * FROM subscription_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY loaded_at) = 1
"""

CHANGE_FEED_QUALITY_SQL = """
WITH d AS (SELECT *, epoch_us(loaded_at) - epoch_us(changed_at) AS delay FROM subscription_changes)
SELECT source, count(*) AS total_rows, count(DISTINCT change_id) AS distinct_changes,
       count(*) - count(DISTINCT change_id) AS redelivered_rows,
       count(*) FILTER (WHERE op IS NULL OR op NOT IN ('upsert', 'delete')) AS invalid_op_rows,
       count(*) FILTER (WHERE delay > 3600000000) AS late_rows, count(*) FILTER (WHERE delay < 0) AS early_rows,
       max(delay) AS max_delay_us
FROM d GROUP BY source
"""

SEQUENCE_SQL = f"""
    SELECT customer_id, TIMESTAMPTZ '1900-01-01 00:00:00+00' AS changed_at, NULL::BIGINT AS change_id,
           'base' AS kind, NULL AS op, {_ATTRS} FROM ({BASE_SQL}) b
    UNION ALL
    SELECT customer_id, changed_at, change_id, 'change', op, {_ATTRS} FROM ({VALID_SQL}) v"""
ORDERED_SQL = "PARTITION BY customer_id ORDER BY changed_at, change_id NULLS FIRST"

PLAN_MIGRATION_MATRIX_SQL = f"""
WITH s AS ({SEQUENCE_SQL}),
     l AS (SELECT *, lag(plan) OVER ({ORDERED_SQL}) AS prev_plan, lag(kind) OVER ({ORDERED_SQL}) AS prev_kind,
                  lag(op) OVER ({ORDERED_SQL}) AS prev_op FROM s)
SELECT prev_plan AS from_plan, plan AS to_plan, count(*) AS moves FROM l
WHERE kind = 'change' AND op = 'upsert' AND (prev_kind = 'base' OR prev_op = 'upsert')
  AND prev_plan IS DISTINCT FROM plan
GROUP BY ALL
"""

STATE_VALUE_SQL = ("CASE WHEN {k} IS NOT NULL AND ({k} = 'base' OR {o} = 'upsert') AND {c} = 'No' "
              "THEN greatest(coalesce({r}, 0), 0) ELSE 0 END")

MRR_BRIDGE_FROM_CHANGES_SQL = f"""
WITH s AS ({SEQUENCE_SQL}),
     l AS (SELECT *, lag(kind) OVER ({ORDERED_SQL}) AS pk, lag(op) OVER ({ORDERED_SQL}) AS po,
                  lag(churned) OVER ({ORDERED_SQL}) AS pc, lag(monthly_revenue) OVER ({ORDERED_SQL}) AS pr FROM s),
     v AS (SELECT strftime(changed_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
                  {STATE_VALUE_SQL.format(k="pk", o="po", c="pc", r="pr")} AS p,
                  {STATE_VALUE_SQL.format(k="kind", o="op", c="churned", r="monthly_revenue")} AS v
           FROM l WHERE kind = 'change')
SELECT month, sum(CASE WHEN v > 0 AND p = 0 THEN v ELSE 0 END) AS new_mrr,
       sum(CASE WHEN v > p AND p > 0 THEN v - p ELSE 0 END) AS expansion_mrr,
       sum(CASE WHEN p > v AND v > 0 THEN p - v ELSE 0 END) AS contraction_mrr,
       sum(CASE WHEN p > 0 AND v = 0 THEN p ELSE 0 END) AS churned_mrr,
       sum(CASE WHEN v > 0 AND p = 0 THEN v ELSE 0 END) + sum(CASE WHEN v > p AND p > 0 THEN v - p ELSE 0 END)
       - sum(CASE WHEN p > v AND v > 0 THEN p - v ELSE 0 END) - sum(CASE WHEN p > 0 AND v = 0 THEN p ELSE 0 END)
       AS net_new_mrr
FROM v GROUP BY month
"""

CUSTOMER_HISTORY_SQL = f"""
WITH s AS ({SEQUENCE_SQL}),
     l AS (SELECT *, lead(changed_at) OVER ({ORDERED_SQL}) AS nxt FROM s)
SELECT customer_id, {_ATTRS},
       CASE WHEN kind = 'base' THEN TIMESTAMPTZ '2026-07-01 00:00:00+00' ELSE changed_at END AS valid_from,
       nxt AS valid_to, change_id
FROM l WHERE (kind = 'base' OR op = 'upsert')
  AND (nxt IS NULL OR nxt <> CASE WHEN kind = 'base' THEN TIMESTAMPTZ '2026-07-01 00:00:00+00' ELSE changed_at END)
"""

CHANGE_SESSIONS_SQL = f"""
WITH v AS ({VALID_SQL}),
     l AS (SELECT *, lag(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS prev FROM v),
     f AS (SELECT *, CASE WHEN prev IS NULL OR changed_at - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st FROM l),
     g AS (SELECT *, sum(st) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS sid FROM f)
SELECT customer_id, min(changed_at) AS session_start, max(changed_at) AS session_end, count(*) AS changes,
       count(DISTINCT source) AS sources
FROM g GROUP BY customer_id, sid
"""

DAILY_CANCELLATIONS_SQL = f"""
WITH v AS ({VALID_SQL}),
     c AS (SELECT *, CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day FROM v)
SELECT day, count(*) AS cancellations, count(DISTINCT customer_id) AS cancelled_customers,
       sum(coalesce(monthly_revenue, 0)) AS cancelled_mrr
FROM c WHERE op = 'upsert' AND churned = 'Yes' AND churn_date = day GROUP BY day
"""

LIVE_MRR_BY_PLAN_SQL = f"""
WITH s AS ({_state_sql(None)})
SELECT plan, count(*) AS active_customers, sum(coalesce(monthly_revenue, 0)) AS total_mrr
FROM s WHERE churned = 'No' GROUP BY plan
"""

HOURLY_CHANGE_COUNTS_SQL = """
WITH v AS (SELECT change_id, min(source) AS source,
                  min(date_trunc('hour', changed_at AT TIME ZONE 'UTC')) AS window_start,
                  bool_or(loaded_at AT TIME ZONE 'UTC'
                          < date_trunc('hour', changed_at AT TIME ZONE 'UTC') + INTERVAL 25 HOUR) AS on_time
           FROM subscription_changes WHERE op IN ('upsert', 'delete') GROUP BY change_id)
SELECT window_start, source, count(*) FILTER (WHERE on_time) AS changes,
       count(*) FILTER (WHERE NOT on_time) AS late_changes
FROM v GROUP BY window_start, source
"""

DAILY_MRR_SNAPSHOT_SQL = f"""
WITH base AS ({BASE_SQL}),
     days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-07-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
     ch AS ({VALID_SQL}),
     keys AS (SELECT customer_id FROM base UNION SELECT customer_id FROM ch),
     st AS (SELECT d.day, k.customer_id,
                   (SELECT struct_pack(op := c.op, churned := c.churned, rev := c.monthly_revenue) FROM ch c
                    WHERE c.customer_id = k.customer_id
                      AND c.changed_at < CAST(d.day + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
                    ORDER BY c.changed_at DESC, c.change_id DESC LIMIT 1) AS w
            FROM days d, keys k),
     cur AS (SELECT st.day, CASE WHEN w IS NULL THEN b.customer_id IS NOT NULL ELSE w.op = 'upsert' END AS present,
                    CASE WHEN w IS NULL THEN b.churned ELSE w.churned END AS churned,
                    CASE WHEN w IS NULL THEN b.monthly_revenue ELSE w.rev END AS rev
             FROM st LEFT JOIN base b ON b.customer_id = st.customer_id)
SELECT day, count(*) FILTER (WHERE present) AS customers,
       count(*) FILTER (WHERE present AND churned = 'No') AS active_customers,
       coalesce(sum(coalesce(rev, 0)) FILTER (WHERE present AND churned = 'No'), 0) AS total_mrr
FROM cur GROUP BY day
"""
