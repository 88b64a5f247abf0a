"""Version history of customer records, kept by appending only.

The stored table holds steps: one for each usable row of the extract and for
each valid change, deletes included, with the time at which the next step ends
it.  A load appends its own changes and, once more, those older steps that they
now end.  Nothing stored is rewritten, and customers without new changes aren't
read beyond their ids.

A further change can only end a step sooner.  So of several rows for one step
the earliest end is the valid one, in whatever order changes arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import changes
from churnlens.sources import store

STEPS = "customer_history"


def _current(steps: DataFrame) -> DataFrame:
    """One row for each step, with its valid end."""
    rest = [c for c in steps.columns if c not in ("customer_id", "change_id", "ends_at")]
    g = steps.groupBy("customer_id", "change_id").agg(F.min("ends_at").alias("ends_at"), F.min(F.struct(*rest)).alias("s"))
    return g.select("customer_id", "change_id", "ends_at", "s.*")


def load_history(spark: SparkSession, subs: DataFrame, feed: DataFrame, root: str) -> DataFrame:
    """Add the changes of `feed` that are not stored yet; return every version with its validity interval.

    The extract is only read by the first load.  A change that is delivered
    again later is ignored.
    """
    stored = store.read_all(spark, root, STEPS)
    if stored is None:
        first = store.publish(_first_steps(subs, feed), root, STEPS)
        return changes.versions(first)  # one load has one row for each step
    else:
        late = feed.join(stored.select("change_id"), "change_id", "left_anti")
        fresh = changes.valid_changes(late).drop("source").withColumn("kind", F.lit("change")).persist()
        try:
            if not fresh.isEmpty():
                known = _current(stored.join(fresh.select("customer_id").distinct(), "customer_id", "left_semi"))
                steps = fresh.select("*", F.lit(None).cast("timestamp").alias("ends_at"), F.lit(True).alias("new")).unionByName(known.withColumn("new", F.lit(False)))
                store.publish(_ended(steps), root, STEPS)
        finally:
            fresh.unpersist()
    return changes.versions(_current(store.read_all(spark, root, STEPS)))


def _first_steps(subs: DataFrame, feed: DataFrame) -> DataFrame:
    """All steps with their ends.

    Ends are found from ids and times alone.  Then they are joined to the records
    where those are already, by change and by customer, so records move only once.
    """
    ends = changes.with_end(changes.state_sequence(subs, feed, []))
    changed = changes.valid_changes(feed).drop("source").withColumn("kind", F.lit("change"))
    base = (changes.base_rows(subs).withColumn("changed_at", changes.at_utc(changes.BASE_ORDER_TS)).withColumn("change_id", F.lit(None).cast("bigint"))
            .withColumn("op", F.lit(None).cast("string")).withColumn("kind", F.lit("base")))
    return (changed.join(ends.where("kind = 'change'").select("change_id", "ends_at"), "change_id")
            .unionByName(base.join(ends.where("kind = 'base'").select("customer_id", "ends_at"), "customer_id")))


def _ended(steps: DataFrame) -> DataFrame:
    """The steps that are new or end sooner than before."""
    linked = changes.with_end(steps.withColumnRenamed("ends_at", "ended_at"))
    return linked.where(F.col("new") | ~F.col("ends_at").eqNullSafe(F.col("ended_at"))).drop("new", "ended_at")
