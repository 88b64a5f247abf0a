"""Erasure of deleted customers from every table and raw export, with a receipt for each.

A customer whose latest change is a delete is erased.  The time of that delete is
kept, so an older change that arrives or is delivered again afterwards doesn't
bring the customer back; a newer one does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.changes import VALID_SQL, latest_changes
from churnlens.sources import store

DELETED = "deleted_customers"
RECEIPT = "erasure_receipt"
KEPT = {"subscriptions": "subscriptions_after_erasure", "changes": "changes_after_erasure", "lines": "export_lines_after_erasure"}


def named_ids(lines: DataFrame) -> DataFrame:
    """line_id and each different piece of a line that could be a customer id: what lies between commas, quotes and carriage returns."""
    pieces = F.array_distinct(F.split("line", r'[,"\r]', -1))
    return lines.select("line_id", F.explode(pieces).alias("customer_id")).where("customer_id <> ''")


def erase_customers(spark: SparkSession, subs: DataFrame, feed: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Write the three tables without the erased customers' rows; return the stored receipt.

    `line_id` must be unique.  The receipt counts the rows erased from each table.
    """
    last = latest_changes(feed, attributes=[]).select("customer_id", F.struct("changed_at", "change_id", "op").alias("last"))
    before = store.read_latest(spark, root, DELETED)
    if before is not None:
        last = last.unionByName(before).groupBy("customer_id").agg(F.max("last").alias("last"))
    erased = store.publish(last.where("last.op = 'delete'"), root, DELETED).select("customer_id")

    named = store.publish(named_ids(lines).join(erased, "customer_id", "left_semi"), root, "erased_export_lines").select("line_id", "customer_id")
    store.publish(subs.join(erased, "customer_id", "left_anti").select(subs.columns), root, KEPT["subscriptions"])
    store.publish(feed.join(erased, "customer_id", "left_anti").select(feed.columns), root, KEPT["changes"])
    store.publish(lines.join(named, "line_id", "left_anti"), root, KEPT["lines"])

    # Rows are counted before the join, so an account with many changes is one row there.
    receipt = erased
    for rows, name in ((subs, "subscription_rows"), (feed, "change_rows"), (named, "export_lines")):
        receipt = receipt.join(rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias(name)), "customer_id", "left")
    return store.publish(receipt.fillna(0), root, RECEIPT)


# Reference SQL (DuckDB) for tests.
ERASE_CUSTOMERS_SQL = f"""
WITH e AS (SELECT customer_id FROM (SELECT * FROM ({VALID_SQL}) v
                                    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1)
           WHERE op = 'delete'),
     p AS (SELECT DISTINCT line_id, unnest(string_split_regex(line, '[,"\\r]')) AS piece FROM subscription_export_lines)
SELECT customer_id, (SELECT count(*) FROM subscriptions s WHERE s.customer_id = e.customer_id) AS subscription_rows,
       (SELECT count(*) FROM subscription_changes c WHERE c.customer_id = e.customer_id) AS change_rows,
       (SELECT count(*) FROM p WHERE piece = e.customer_id AND piece <> '') AS export_lines
FROM e
"""
