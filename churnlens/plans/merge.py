"""Incremental merge of the change feed into a stored current-state table.

Each run:

1. takes the latest committed state (or, on the first run, the usable
   extract rows; extract rows whose id repeats with different values go to
   a quarantine table instead);
2. drops feed rows whose change_id is already recorded as applied, and
   quarantines rows with an invalid op;
3. picks each customer's winning change among the rest and applies it only
   if it is newer than the change that set the stored row, so late rows
   still win by changed_at and re-applying a change is harmless; deleted
   customers stay in the stored table as tombstones, so an older change
   that arrives after a delete cannot bring the customer back;
4. writes the new state, then records the applied change_ids.

The stored state is split into parts by a hash of customer_id.  A run reads and
rewrites only the parts that hold customers with new changes.

A run that finds nothing new writes nothing.  Because winners are decided
by (changed_at, change_id) and never by arrival, applying the feed in two
batches gives the same state as applying it at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import changes
from churnlens.sources import store

STATE = "subscription_state"
APPLIED = "applied_change_ids"
#: Parts of the stored state.  A stored table keeps the number it was written with.
PARTS = 64
BAD_OPS = "quarantine_change_ops"
BAD_BASE = "quarantine_conflicting_customers"


def part_of_customer() -> Column:
    return F.pmod(F.hash("customer_id"), F.lit(PARTS))


def starting_state(subs: DataFrame) -> DataFrame:
    """The usable extract rows as a state that no change has touched."""
    return (changes.base_rows(subs).withColumn("_changed_at", F.lit(None).cast("timestamp"))
            .withColumn("_change_id", F.lit(None).cast("bigint")).withColumn("_deleted", F.lit(False)))


def merge_into_parts(spark: SparkSession, subs: DataFrame, feed: DataFrame, root: str, name: str) -> list[int]:
    """Apply `feed` to the stored state `name`, rewriting only parts that its customers are in; return those parts.

    The first call starts from the extract and writes all parts.  Applying the
    same rows again changes nothing.
    """
    first = starting_state(subs)
    is_new = store.read_parts(spark, root, name, first.schema, []) is None
    valid = feed.where(F.col("op").isin(*changes.VALID_OPS))
    touched = [r["part"] for r in valid.select(part_of_customer().alias("part")).distinct().collect()]  # at most PARTS rows
    if is_new or touched:
        state = first if is_new else store.read_parts(spark, root, name, first.schema, touched)
        merged = changes.merge_state(state, changes.latest_changes(feed), keep_meta=True)
        store.publish_parts(merged.withColumn("part", part_of_customer()), root, name)
    return list(range(PARTS)) if is_new else touched


def stored_state(spark: SparkSession, subs: DataFrame, root: str, name: str, parts: list[int] | None = None) -> DataFrame:
    """The stored state, or some of its parts, tombstones included; the extract's state if nothing was stored yet."""
    first = starting_state(subs)
    state = store.read_parts(spark, root, name, first.schema, parts)
    return first if state is None else state


def apply_feed(spark: SparkSession, subs: DataFrame, feed: DataFrame, root: str) -> DataFrame:
    applied = store.read_all(spark, root, APPLIED)
    if applied is None:
        store.publish(changes.conflicting_base_ids(subs), root, BAD_BASE)
    pending = feed if applied is None else feed.join(applied, "change_id", "left_anti")
    pending = pending.persist()
    try:
        store.append_new(changes.invalid_op_rows(pending), root, BAD_OPS, key="change_id")
        if merge_into_parts(spark, subs, pending, root, STATE):
            store.append_new(pending.where(F.col("op").isin(*changes.VALID_OPS)).select("change_id").distinct(), root, APPLIED, key="change_id")
    finally:
        pending.unpersist()
    return changes.current_rows(stored_state(spark, subs, root, STATE))
