"""Streaming jobs over the change feed.

The feed is read as a stream in file order (files land in load order).
Every job keeps its results in versioned tables under the shared folder and
commits each micro-batch once (`BatchLog`), so stopping and restarting a
stream gives the same final rows as an uninterrupted run.

* `stream_subscription_state` upserts each batch's winning changes into
  the current-state table, of which it rewrites only the parts that hold
  their customers; a late change still wins if its changed_at is
  newer than the change that set the stored row, and deletes leave
  tombstones so an older change arriving later cannot revive a customer.
* `live_mrr_by_plan` does the same and then sums up the rewritten parts anew.
  A batch that was cut off is simply applied again: neither step adds to
  what an earlier attempt left.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.flags import is_active
from churnlens.operators import changes
from churnlens.plans import merge
from churnlens.schemas import SUBSCRIPTION_CHANGES
from churnlens.sources import store
from churnlens.streaming.runner import BatchLog, read_stream, run_until_done

STATE = "stream_subscription_state"


def _checkpoint(root: str, name: str) -> str:
    return os.path.join(root, "_checkpoints", name)


def _feed_stream(spark: SparkSession, feed_path: str) -> DataFrame:
    return read_stream(spark, feed_path, SUBSCRIPTION_CHANGES)


def stream_subscription_state(spark: SparkSession, subs: DataFrame, feed_path: str, root: str,
                              name: str = STATE) -> DataFrame:
    """Keep a current-state table of customers while the feed streams in; return the final state."""
    log = BatchLog(spark, root, name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.done(batch_id):
            return
        v = log.version(batch_id)
        store.write_version(changes.invalid_op_rows(batch), root, f"{name}_quarantine", v)
        merge.merge_into_parts(spark, subs, batch, root, name)
        log.commit(v)

    run_until_done(_feed_stream(spark, feed_path), handle, _checkpoint(root, name), name)
    return changes.current_rows(merge.stored_state(spark, subs, root, name))


def _plan_totals(state: DataFrame) -> DataFrame:
    """Active customers and MRR for each part of the state and plan.

    Plans without active customers are kept, so that every part has rows that replace its older ones.
    """
    active = is_active() & ~F.col("_deleted")
    return state.groupBy(merge.part_of_customer().alias("part"), "plan").agg(
        F.count(F.when(active, 1)).alias("active_customers"),
        F.sum(F.when(active, F.coalesce("monthly_revenue", F.lit(0))).otherwise(0)).cast("decimal(38,2)").alias("total_mrr"))


def live_mrr_by_plan(spark: SparkSession, subs: DataFrame, feed_path: str, root: str,
                     name: str = "live_mrr_by_plan") -> DataFrame:
    """Active customers and MRR per plan, kept current as the feed streams in."""
    log = BatchLog(spark, root, name)
    state_name = f"{name}_state"
    start = _plan_totals(merge.starting_state(subs))

    def stored(parts: list[int] | None = None) -> DataFrame | None:
        return store.read_parts(spark, root, name, start.drop("part").schema, parts)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.done(batch_id):
            return
        touched = merge.merge_into_parts(spark, subs, batch, root, state_name)
        if stored([]) is None:  # a first batch that was cut off may have left a state without totals
            touched = None
        if touched != []:
            store.publish_parts(_plan_totals(merge.stored_state(spark, subs, root, state_name, touched)), root, name)
        log.commit(log.version(batch_id))

    run_until_done(_feed_stream(spark, feed_path), handle, _checkpoint(root, name), name)
    totals = stored()
    return (start if totals is None else totals).groupBy("plan").agg(
        F.sum("active_customers").alias("active_customers"), F.sum("total_mrr").cast("decimal(38,2)").alias("total_mrr")).where("active_customers > 0")
