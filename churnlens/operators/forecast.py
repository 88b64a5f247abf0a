"""Short-term forecast of total MRR and churned customers from the monthly history.

A linear trend is fitted to all stored months by weighted least squares; a
month's weight halves with every `half_life` months before the last one, so the
trend follows recent months and older ones still steady it.  It is projected
`horizon` months past the last stored month.  The band is the fit plus or minus
1.96 weighted residual standard deviations.  Repeated months are reduced to one
row (largest total MRR) and malformed months are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.months import month_label
from churnlens.operators.trends import valid_months


def _trend(y: str) -> list:
    """Level at the last month and slope of the weighted trend of `y` over `x`, months from the last one."""
    w, v, x = F.when(F.col(y).isNotNull(), F.col("w")), F.col(y), F.col("x")
    n, sx, sy, sxx, sxy = (F.sum(w * c) for c in (F.lit(1.0), x, v, x * x, x * v))
    slope = F.try_divide(n * sxy - sx * sy, n * sxx - sx * sx)
    return [F.try_divide(sy - slope * sx, n).alias(f"b_{y}"), slope.alias(f"a_{y}")]


def mrr_forecast(monthly: DataFrame, horizon: int = 6, half_life: float = 12.0) -> DataFrame:
    months = (valid_months(monthly).groupBy("_m")
              .agg(F.max(F.struct("total_mrr", "churned_customers")).alias("_r"))
              .select(F.col("_m").alias("m"), F.col("_r.total_mrr").cast("double").alias("mrr"),
                      F.col("_r.churned_customers").cast("double").alias("lost")))
    last = months.agg(F.max("m").alias("last"))
    known = months.crossJoin(F.broadcast(last)).withColumn("x", (F.col("m") - F.col("last")).cast("double")) \
                  .withColumn("w", F.pow(F.lit(2.0), F.col("x") / half_life))
    fit = known.groupBy("last").agg(*_trend("mrr"), *_trend("lost"), F.count("mrr").alias("points"))

    def deviation(y: str):
        error = F.col(y) - F.col(f"b_{y}") - F.col(f"a_{y}") * F.col("x")
        return F.sqrt(F.sum(F.col("w") * error * error) / F.sum(F.when(F.col(y).isNotNull(), F.col("w")))).alias(f"s_{y}")

    model = fit.join(known.join(fit, "last").groupBy("last").agg(deviation("mrr"), deviation("lost")), "last")
    future = model.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    m = F.col("last") + F.col("step")
    mrr = F.col("a_mrr") * F.col("step") + F.col("b_mrr")
    lost = F.col("a_lost") * F.col("step") + F.col("b_lost")
    return future.select(
        month_label(m).alias("month"), F.col("step").cast("int").alias("months_ahead"),
        F.round(mrr, 2).cast("decimal(18,2)").alias("total_mrr_forecast"),
        F.round(mrr - 1.96 * F.col("s_mrr"), 2).cast("decimal(18,2)").alias("total_mrr_low"),
        F.round(mrr + 1.96 * F.col("s_mrr"), 2).cast("decimal(18,2)").alias("total_mrr_high"),
        F.greatest(F.round(lost), F.lit(0.0)).cast("bigint").alias("churned_customers_forecast"),
        F.col("points").cast("int").alias("months_fitted")).orderBy("month")
