"""Ordered neighbours within a key, without putting a hot key in one task.

A window partitioned by customer sends every change of a customer to one
task.  In the change feed one account holds about a tenth of all rows, so
such a window would make one task do a tenth of the job.  These helpers
split each key's sequence into time buckets (for example hours):

1. a window partitioned by (key, bucket) finds neighbours inside a bucket;
2. a per-(key, bucket) aggregate keeps only each bucket's first and last
   element, and a window over those small rows, partitioned by key, links
   each bucket to the buckets before and after it;
3. the bucket links are joined back to fill in neighbours at bucket edges.

Step 2 holds one row per key and bucket, so even the hot account
contributes only as many rows as it has busy buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def hour_bucket(ts: str) -> Column:
    return F.date_trunc("hour", F.col(ts))


def with_neighbours(df: DataFrame, key: str, order: list[str], payload: list[str], bucket: Column,
                    prev_name: str = "prev", next_name: str = "next") -> DataFrame:
    """Add struct columns `prev_name` and `next_name` holding the `order` + `payload`
    columns of the previous and next row of the same key, in `order` order.

    `order` must be unique within a key, and `bucket` must not decrease along
    that order (a truncated timestamp of the first order column does).
    """
    fields = list(dict.fromkeys(order + payload))
    pay = F.struct(*[F.col(c) for c in fields])
    staged = df.withColumn(BUCKET, bucket).withColumn("_pay", pay)
    inside = Window.partitionBy(key, BUCKET).orderBy(*[F.col(c) for c in order])
    staged = (staged.withColumn("_prev_in", F.lag("_pay").over(inside))
              .withColumn("_next_in", F.lead("_pay").over(inside)))
    edges = staged.groupBy(key, BUCKET).agg(F.min("_pay").alias("_first"), F.max("_pay").alias("_last"))
    across = Window.partitionBy(key).orderBy(BUCKET)
    links = edges.select(key, BUCKET, F.lag("_last").over(across).alias("_prev_edge"),
                         F.lead("_first").over(across).alias("_next_edge"))
    return (staged.join(links, [key, BUCKET])
            .withColumn(prev_name, F.coalesce("_prev_in", "_prev_edge"))
            .withColumn(next_name, F.coalesce("_next_in", "_next_edge"))
            .drop("_pay", "_prev_in", "_next_in", "_prev_edge", "_next_edge", BUCKET))


def carry_forward_last(df: DataFrame, key: str, order: list[str], value: Column, bucket: Column,
                       name: str) -> DataFrame:
    """Add column `name`: the last non-NULL `value` at or before each row of the same key.

    `value` must not decrease along `order` (e.g. the start time of the row's
    session), so "last" equals "greatest so far".
    """
    staged = df.withColumn(BUCKET, bucket).withColumn("_v", value)
    inside = (Window.partitionBy(key, BUCKET).orderBy(*[F.col(c) for c in order])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = staged.withColumn("_v_in", F.max("_v").over(inside))
    per_bucket = staged.groupBy(key, BUCKET).agg(F.max("_v").alias("_v_b"))
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(key, BUCKET, F.max("_v_b").over(earlier).alias("_v_before"))
    return (staged.join(carried, [key, BUCKET])
            .withColumn(name, F.coalesce("_v_in", "_v_before"))
            .drop("_v", "_v_in", "_v_before", BUCKET))
