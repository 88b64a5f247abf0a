"""Missing and impossible values of current customers, replaced from the customer's own earlier records.

One aggregation per customer finds the latest change and, for each repaired
column, the latest upsert with a usable value, so no history is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.changes import BASE_SQL, VALID_SQL, base_rows, valid_changes
from churnlens.schemas import ATTRIBUTE_COLUMNS, SUBSCRIPTION_COLUMNS

#: Repaired columns, each with the condition that a value other than NULL must meet.
USABLE = {
    "plan": "true", "billing_cycle": "true", "seats": "{} >= 0", "monthly_revenue": "{} >= 0", "signup_date": "true",
    "nps_score": "{} between 0 and 10", "feature_usage_pct": "{} between 0 and 100",
}


def _usable(column: str, of: str = "") -> Column:
    name = of + column
    return F.expr(f"{name} is not null and {USABLE[column].format(name)}")


def repair_customers(subs: DataFrame, feed: DataFrame) -> DataFrame:
    """Current customers with `repairs`: column, old value, new value and the change that the new one comes from.

    A bad value is replaced by the column's most recent usable one among the
    customer's earlier states, from the extract row on; deletes in between don't
    matter.  Values in `repairs` are text, and a value from the extract has no
    change_id.
    """
    upsert = F.col("op") == "upsert"
    changed = valid_changes(feed).groupBy("customer_id").agg(
        F.max(F.struct("changed_at", "change_id", "op", *ATTRIBUTE_COLUMNS)).alias("last"),
        *[F.max(F.when(upsert & _usable(c), F.struct("changed_at", "change_id", F.col(c).alias("value")))).alias(f"good_{c}") for c in USABLE])
    base = base_rows(subs).select("customer_id", F.struct(*ATTRIBUTE_COLUMNS).alias("base"))
    rows = base.join(changed, "customer_id", "full_outer").where("last is null or last.op = 'upsert'")
    now = rows.select("customer_id", "base", *[f"good_{c}" for c in USABLE],
                      *[F.when(F.col("last").isNotNull(), F.col(f"last.{c}")).otherwise(F.col(f"base.{c}")).alias(c) for c in ATTRIBUTE_COLUMNS])

    def found(c: str) -> Column:
        return F.coalesce(F.col(f"good_{c}.value"), F.when(_usable(c, "base."), F.col(f"base.{c}")))

    repairs = F.array(*[F.when(~_usable(c) & found(c).isNotNull(), F.struct(
        F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"), found(c).cast("string").alias("new_value"),
        F.col(f"good_{c}.change_id").alias("change_id"))) for c in USABLE])
    return now.select("customer_id", *[F.when(_usable(c), F.col(c)).otherwise(F.coalesce(found(c), F.col(c))).alias(c) if c in USABLE else F.col(c)
                                       for c in ATTRIBUTE_COLUMNS], F.filter(repairs, lambda x: x.isNotNull()).alias("repairs"))


# Reference SQL (DuckDB) for tests: every state in order, searched column by column.
_LAST_GOOD = {c: f"arg_max({c}, (changed_at, change_id)) FILTER (WHERE op = 'upsert' AND {c} IS NOT NULL AND {rule.format(c)})" for c, rule in USABLE.items()}
_GOOD_NOW = {c: f"(n.{c} IS NOT NULL AND {rule.format('n.' + c)})" for c, rule in USABLE.items()}

REPAIR_CUSTOMER_RECORDS_SQL = f"""
WITH steps AS (SELECT customer_id, TIMESTAMPTZ '1900-01-01 00:00:00+00' AS changed_at, -1 AS change_id, 'upsert' AS op, {", ".join(ATTRIBUTE_COLUMNS)} FROM ({BASE_SQL}) b
               UNION ALL SELECT customer_id, changed_at, change_id, op, {", ".join(ATTRIBUTE_COLUMNS)} FROM ({VALID_SQL}) v),
     n AS (SELECT * FROM steps QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1),
     g AS (SELECT customer_id, {", ".join(f"{x} AS {c}" for c, x in _LAST_GOOD.items())} FROM steps GROUP BY customer_id)
SELECT n.customer_id, {", ".join(f"CASE WHEN {_GOOD_NOW[c]} THEN n.{c} ELSE coalesce(g.{c}, n.{c}) END AS {c}" if c in USABLE else f"n.{c}" for c in SUBSCRIPTION_COLUMNS[1:])},
       list_filter([{", ".join(f"CASE WHEN NOT {_GOOD_NOW[c]} AND g.{c} IS NOT NULL THEN '{c}' END" for c in USABLE)}], lambda x: x IS NOT NULL) AS repaired_columns
FROM n JOIN g USING (customer_id) WHERE n.op = 'upsert'
"""
