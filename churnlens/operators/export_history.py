"""Dated customer exports against the customer records as they stood that day.

Every export record needs the customer's state at the end of its own day.
Instead of rebuilding the state once per day, each customer keeps its last
change of every day, and one window carries those states forward to the days
of its exports.  That window sees at most one row per customer, day and kind,
so an account with a large share of the feed stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.exact import percent
from churnlens.functions.utc import utc_day
from churnlens.operators.changes import base_rows, valid_changes
from churnlens.schemas import ATTRIBUTE_COLUMNS


def export_day(file_name: str = "file_name"):
    """The date that names exactly one folder of the path; NULL if there is none, or more."""
    parts = F.split(F.col(file_name), "/")
    folders = F.slice(parts, 1, F.size(parts) - 1)
    days = F.filter(F.transform(folders, lambda x: F.when(x.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(x, "yyyy-MM-dd"))), lambda d: d.isNotNull())
    return F.when(F.size(days) == 1, F.try_element_at(days, F.lit(1)))


def states_on_days(subs: DataFrame, feed: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each distinct customer_id and day of `wanted`, the customer's 16 values at the end of that day (UTC), as `state`.

    Customers who are unknown or deleted by then have no row.
    """
    values, customers = F.struct(*ATTRIBUTE_COLUMNS), wanted.select("customer_id").distinct()
    daily = (valid_changes(feed).join(customers, "customer_id", "left_semi").groupBy("customer_id", utc_day("changed_at").alias("day"))
             .agg(F.max(F.struct("changed_at", "change_id", "op", values.alias("state"))).alias("last"))
             .select("customer_id", "day", F.struct("last.op", "last.state").alias("last"), F.lit(False).alias("asked")))
    asked = wanted.select("customer_id", "day").distinct().withColumn("asked", F.lit(True))
    carried = F.last("last", ignorenulls=True).over(Window.partitionBy("customer_id").orderBy("day", "asked"))
    found = daily.unionByName(asked, allowMissingColumns=True).withColumn("last", carried).where("asked")
    base = base_rows(subs.join(customers, "customer_id", "left_semi")).select("customer_id", values.alias("base"))
    state = F.when(F.col("last").isNull(), F.col("base")).when(F.col("last.op") == "upsert", F.col("last.state"))
    return found.join(base, "customer_id", "left").select("customer_id", "day", state.alias("state")).where("state is not null")


def compare_exports(records: DataFrame, subs: DataFrame, feed: DataFrame) -> DataFrame:
    """Parsed export records of dated files with the columns in which they differ from the customer's state that day.

    Returns file_name, line_no, customer_id, known (whether the state has the
    customer) and differences: column_name, export_value and history_value as
    text.  NULL equals NULL, and text is compared exactly.
    """
    dated = records.where(F.col("customer_id").isNotNull()).withColumn("day", export_day()).where("day is not null")
    state = states_on_days(subs, feed, dated)
    differs = F.filter(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"state.{c}")),
               F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("export_value"), F.col(f"state.{c}").cast("string").alias("history_value")))
        for c in ATTRIBUTE_COLUMNS]), lambda x: x.isNotNull())
    known = F.col("state").isNotNull()
    return dated.join(state, ["customer_id", "day"], "left").select("file_name", "line_no", "customer_id", known.alias("known"), F.when(known, differs).alias("differences"))


def differences(compared: DataFrame) -> DataFrame:
    """One row for each value that differs."""
    return compared.select("file_name", "line_no", F.explode("differences").alias("one")).select("file_name", "line_no", "one.*")


def summarize(compared: DataFrame) -> DataFrame:
    """How many of the compared records differ in each column."""
    known = compared.where("known")
    names = F.array(*map(F.lit, ATTRIBUTE_COLUMNS))
    counted = known.agg(F.count("*").alias("compared_records"), *[
        F.count(F.when(F.array_contains("differences.column_name", c), 1)).alias(c) for c in ATTRIBUTE_COLUMNS])
    each = F.explode(F.arrays_zip(names.alias("column_name"), F.array(*ATTRIBUTE_COLUMNS).alias("differing_records")))
    return counted.select("compared_records", each.alias("one")).select(
        "one.column_name", "compared_records", "one.differing_records",
        percent(F.col("one.differing_records"), F.col("compared_records")).cast("decimal(9,2)").alias("differing_pct"))
