"""Results of a stream that can be read, and corrected, while it runs.

Each micro-batch names the keys that it touches and writes their whole current
rows; a key that has none left is written with an empty list.  Readers take each
key from the last finished batch that touched it.  So a late change can correct
a row or withdraw it, other keys are never written again, and a batch that is
repeated after a failure changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.utc import utc_day, utc_hour
from churnlens.operators import alerts, changes
from churnlens.schemas import SUBSCRIPTION_CHANGES
from churnlens.sources import store
from churnlens.streaming.runner import BatchLog, read_stream, run_until_done


class CurrentRows:
    """The current rows of each key, as finished batches of stream `name` left them."""

    def __init__(self, spark: SparkSession, root: str, name: str, key: str):
        self.spark, self.root, self.name, self.key = spark, root, name, key
        self.log = BatchLog(spark, root, name)

    def write(self, version: str, batch_id: int, touched: DataFrame, rows: DataFrame) -> None:
        """Store what the keys in `touched` have now; it is visible once the batch is logged."""
        columns = [c for c in rows.columns if c != self.key]
        now = rows.groupBy(self.key).agg(F.collect_list(F.struct(*columns)).alias("rows"))
        if self.log.versions():  # else there are no older rows that an empty list would have to replace
            now = touched.select(self.key).distinct().join(now, self.key, "left")
        store.write_version(now.withColumn("batch", F.lit(batch_id)), self.root, self.name, version)

    def read(self) -> DataFrame | None:
        versions = self.log.versions()
        stored = store.read_versions(self.spark, self.root, self.name, versions)
        if stored is None:
            return None
        if len(versions) > 1:
            stored = stored.join(stored.groupBy(self.key).agg(F.max("batch").alias("batch")), [self.key, "batch"])
        return stored.select(self.key, F.explode("rows").alias("one")).select(self.key, "one.*")


def _run(spark: SparkSession, feed_path: str, root: str, current: CurrentRows, keep: Callable[[DataFrame], DataFrame],
         result: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame | None:
    """Stream the feed: `keep` gives the facts of a batch, `result` the rows of touched keys from all their facts."""
    log, facts_name = current.log, f"{current.name}_facts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.done(batch_id):
            return
        version = log.version(batch_id)
        new = spark.read.parquet(store.write_version(keep(batch), root, facts_name, version))
        before = store.read_versions(spark, root, facts_name, log.versions())
        touched = new.select(current.key).distinct()
        facts = new.where(F.col(current.key).isNotNull())
        if before is not None:
            facts = facts.unionByName(before.join(touched, current.key, "left_semi"))
        current.write(version, batch_id, touched, result(facts, touched))
        log.commit(version)

    run_until_done(read_stream(spark, feed_path, SUBSCRIPTION_CHANGES), handle, os.path.join(root, "_checkpoints", current.name), current.name)
    return current.read()


def live_risk_alerts(spark: SparkSession, subs: DataFrame, feed_path: str, root: str, name: str = "live_risk_alerts") -> DataFrame:
    """Changes that turn a customer critical, current after every batch; see `operators.alerts`."""
    fields = ["change_id", "customer_id", "op", "source", "changed_at", "loaded_at", *alerts.FIELDS]

    def keep(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("op").isin(*changes.VALID_OPS)).select(*fields)

    def result(facts: DataFrame, touched: DataFrame) -> DataFrame:
        return alerts.risk_alerts(subs.join(touched, "customer_id", "left_semi"), facts)

    found = _run(spark, feed_path, root, CurrentRows(spark, root, name, "customer_id"), keep, result)
    if found is None:
        found = alerts.risk_alerts(subs, spark.createDataFrame([], SUBSCRIPTION_CHANGES))
    return found.select(*alerts.COLUMNS)


def daily_cancellations(spark: SparkSession, feed_path: str, root: str, name: str = "daily_cancellations") -> DataFrame:
    """Cancellations per UTC day of change, corrected for the days that each batch touches."""
    def keep(batch: DataFrame) -> DataFrame:
        day = utc_day("changed_at")
        cancelled = batch.where((F.col("op") == "upsert") & (F.col("churned") == "Yes") & (F.col("churn_date") == day))
        return cancelled.select("change_id", "loaded_at", day.alias("day"), "customer_id", "monthly_revenue")

    def result(facts: DataFrame, touched: DataFrame) -> DataFrame:
        once = facts.groupBy("day", "change_id").agg(F.min(F.struct("loaded_at", "customer_id", "monthly_revenue")).alias("one")).select("day", "one.*")
        return once.groupBy("day").agg(
            F.count("*").alias("cancellations"), F.countDistinct("customer_id").alias("cancelled_customers"),
            F.sum(F.coalesce("monthly_revenue", F.lit(0))).cast("decimal(38,2)").alias("cancelled_mrr"))

    found = _run(spark, feed_path, root, CurrentRows(spark, root, name, "day"), keep, result)
    if found is None:
        return spark.createDataFrame([], "day date, cancellations bigint, cancelled_customers bigint, cancelled_mrr decimal(38,2)")
    return found.orderBy("day")


def hourly_change_counts(spark: SparkSession, feed_path: str, root: str, lateness_hours: int = 24, name: str = "hourly_change_counts") -> DataFrame:
    """Changes per event hour and source, on time or late, current after every batch.

    A delivery is on time until `lateness_hours` after its hour's end, so the
    on-time count of an hour is final once the feed has passed that.
    """
    def keep(batch: DataFrame) -> DataFrame:
        start = utc_hour("changed_at")
        on_time = F.col("loaded_at") < start + F.expr(f"INTERVAL {1 + lateness_hours} HOURS")
        valid = batch.where(F.col("op").isin(*changes.VALID_OPS))
        return valid.groupBy(start.alias("window_start"), "source", "change_id").agg(F.max(on_time).alias("on_time"))

    def result(facts: DataFrame, touched: DataFrame) -> DataFrame:
        each = facts.groupBy("window_start", "source", "change_id").agg(F.max("on_time").alias("on_time"))
        return each.groupBy("window_start", "source").agg(F.count(F.when(F.col("on_time"), 1)).alias("changes"), F.count(F.when(~F.col("on_time"), 1)).alias("late_changes"))

    found = _run(spark, feed_path, root, CurrentRows(spark, root, name, "window_start"), keep, result)
    if found is None:
        return spark.createDataFrame([], "window_start timestamp, source string, changes bigint, late_changes bigint")
    return found.orderBy("window_start", "source")
