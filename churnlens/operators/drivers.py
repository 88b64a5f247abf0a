"""Which customer attributes move the chance of churn, beyond single-dimension rates.

Each labelled customer row (distinct, id present, flag exactly Yes or No)
is expanded into one (attribute, level) pair per attribute; numeric
attributes are put into fixed bands first.  One aggregation counts rows
and churned rows per pair.  From those counts, per attribute:

* the mutual information between the attribute's level and churn, in bits,
  which ranks attributes by how much they tell about churn;
* the level with the highest and the lowest churn rate among levels with
  at least `min_rows` rows, and each level's lift over the overall rate.

The result has one row per attribute and level, ranked by attribute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.exact import percent
from churnlens.operators.models import labelled_rows


def _band(c: str, edges: list[float]) -> Column:
    """Text label of the band [edge_i, edge_i+1) holding the value; NULL stays 'missing'."""
    col = F.col(c)
    expr = F.when(col.isNull(), F.lit("missing"))
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when((col >= lo) & (col < hi), F.lit(f"[{lo}, {hi})"))
    expr = expr.when(col < edges[0], F.lit(f"< {edges[0]}")).otherwise(F.lit(f">= {edges[-1]}"))
    return expr


# Band edges of the numeric attributes.
NUMERIC_BANDS = {
    "feature_usage_pct": [0, 20, 40, 60, 80, 100],
    "nps_score": [0, 4, 7, 9, 11],
    "support_tickets_12mo": [0, 2, 5, 10, 20],
    "seats": [0, 5, 25, 100, 500],
    "monthly_revenue": [0, 100, 500, 2000, 10000],
    "tenure_years": [0, 1, 2, 3, 5],
}
CATEGORICAL = ["plan", "billing_cycle", "industry", "company_size", "acquisition_channel", "region", "upgraded"]


def churn_driver_importance(subs: DataFrame, min_rows: int = 30) -> DataFrame:
    rows = labelled_rows(subs).withColumn(
        "tenure_years", F.datediff(F.to_date(F.lit("2026-06-30")), F.col("signup_date")) / 365.25)
    pairs = [F.struct(F.lit(c).alias("attribute"), F.coalesce(F.col(c), F.lit("missing")).alias("level"))
             for c in CATEGORICAL]
    pairs += [F.struct(F.lit(c).alias("attribute"), _band(c, e).alias("level")) for c, e in NUMERIC_BANDS.items()]
    expanded = rows.select(F.explode(F.array(*pairs)).alias("_p"), "label").select("_p.*", "label")
    counts = expanded.groupBy("attribute", "level").agg(F.count(F.lit(1)).alias("rows"),
                                                        F.sum("label").cast("bigint").alias("churned"))
    totals = rows.agg(F.count(F.lit(1)).alias("N"), F.sum("label").alias("Y"))
    c = counts.crossJoin(F.broadcast(totals))
    n, y, N, Y = F.col("rows"), F.col("churned"), F.col("N"), F.col("Y")

    def term(joint, marg_level, marg_label):
        return F.when(joint > 0, (joint / N) * F.log2(joint * N / (marg_level * marg_label))).otherwise(F.lit(0.0))

    mi_part = term(y, n, Y) + term(n - y, n, N - Y)
    per_attr = Window.partitionBy("attribute")
    scored = c.select(
        "attribute", "level", "rows", "churned",
        percent(y, n).alias("churn_rate_pct"),
        F.round(F.try_divide(y / n, Y / N), 3).alias("lift"),
        F.sum(mi_part).over(per_attr).alias("mutual_info_bits"))
    ranks = (scored.select("attribute", "mutual_info_bits").distinct()
             .select("attribute", F.dense_rank().over(Window.orderBy(F.col("mutual_info_bits").desc()))
                     .alias("attribute_rank")))
    return (scored.join(ranks, "attribute")
            .withColumn("reliable", F.col("rows") >= min_rows)
            .select("attribute_rank", "attribute", F.round("mutual_info_bits", 6).alias("mutual_info_bits"),
                    "level", F.col("rows").cast("bigint").alias("rows"), "churned", "churn_rate_pct", "lift",
                    "reliable")
            .orderBy("attribute_rank", F.col("lift").desc()))
