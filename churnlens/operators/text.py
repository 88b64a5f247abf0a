"""Spelling variants of categories and churn reasons.

Both operators first reduce the table to distinct stored values with their
row counts (a partial aggregation), and only then compute the folded key,
so the Python key function sees each distinct spelling once, not each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.exact import percent
from churnlens.functions.flags import is_churned
from churnlens.functions.text import variant_key

CATEGORY_COLUMNS = ("plan", "billing_cycle", "industry", "company_size", "acquisition_channel", "region",
                    "churned", "upgraded")


def normalized_churn_reasons(subs: DataFrame) -> DataFrame:
    """Churned rows per folded reason key, with the number of raw spellings and the share of all counted rows.

    No translation or synonym merging: only case, blanks and Unicode form are folded.
    """
    raw = (subs.where(is_churned() & F.col("churn_reason").isNotNull())
           .groupBy("churn_reason").agg(F.count(F.lit(1)).alias("n")))
    keyed = raw.withColumn("reason_key", variant_key(F.col("churn_reason"))).where(F.col("reason_key") != "")
    per_key = keyed.groupBy("reason_key").agg(F.sum("n").alias("churned_customers"),
                                             F.count(F.lit(1)).alias("raw_variants"))
    total = per_key.agg(F.sum("churned_customers").alias("_t"))
    return (per_key.crossJoin(F.broadcast(total))
            .select("reason_key", F.col("churned_customers").cast("bigint").alias("churned_customers"),
                    F.col("raw_variants").cast("bigint").alias("raw_variants"),
                    percent(F.col("churned_customers"), F.col("_t")).cast("decimal(9,2)").alias("share_pct"))
            .orderBy(F.col("churned_customers").desc(), "reason_key"))


def category_variants(subs: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Stored values of each category column that fold to the same key as another stored value."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
                                for c in columns])).alias("_p")
    counts = (subs.select(pairs).select("_p.*").where(F.col("raw_value").isNotNull())
              .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows")))
    keyed = counts.withColumn("value_key", variant_key(F.col("raw_value")))
    groups = (keyed.groupBy("column_name", "value_key").agg(F.count(F.lit(1)).alias("_variants"))
              .where(F.col("_variants") >= 2))
    return (keyed.join(groups, ["column_name", "value_key"])
            .select("column_name", "value_key", "raw_value", F.col("rows").cast("bigint").alias("rows"))
            .orderBy("column_name", "value_key", "raw_value"))


# Topic rules for churn reasons, applied in order to the folded reason key
# (first match wins).  Keywords cover the spellings seen in English, French,
# German, Spanish, Portuguese and Japanese reasons.  They are words or stems at
# the start of a word; Japanese, which has no spaces, matches anywhere.
REASON_TOPICS = [
    ("Price", r"\b(?:pric|costs?\b|costly|expens|ch[eè]re?s?\b|prix\b|preis|teuer|precio|car[oa]s?\b|preço)|価格|高い"),
    ("Budget", r"\b(?:budget|presupuesto|orçamento)|予算"),
    ("Competitor", r"\b(?:compet|concurren|wettbewerb|konkurren)|競合"),
    ("Missing features", r"\b(?:features?\b|fonctionnalit|funktion|funcional)|機能"),
    ("Support", r"\b(?:support|soporte|suporte)|サポート"),
    ("Business closed", r"\b(?:clos(?:e|ed|ing|ure)\b|bankrupt|fermeture|faillite|geschlossen|insolvenz|cierre|quiebra)|閉鎖|倒産"),
    ("Low adoption", r"\b(?:adoption|usage|low use\b|utilisation|nutzung|uso\b)|利用"),
    ("Cancelled, no reason", r"\b(?:résiliation|resiliation|cancel|kündigung)|解約"),
]
OTHER_TOPIC = "Other or unknown"


def topic_of(key: Column) -> Column:
    """The first topic whose keywords occur in `key`, else the catch-all topic."""
    t = F.lit(OTHER_TOPIC)
    for topic, pattern in reversed(REASON_TOPICS):
        t = F.when(key.rlike(f"(?U){pattern}"), F.lit(topic)).otherwise(t)
    return t


def churn_reason_topics(subs: DataFrame) -> DataFrame:
    """Churned rows and their MRR per reason topic, from keyword rules on the folded reason text.

    Free text that opens with "other" stays in the catch-all topic, so a long
    note that happens to mention a keyword is not mistaken for that reason.
    Distinct reasons are folded once; the topic is a Spark expression.
    """
    churned = subs.where(is_churned() & F.col("churn_reason").isNotNull())
    per_reason = churned.groupBy("churn_reason").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.col("monthly_revenue"), F.lit(0))).alias("mrr"))
    key = variant_key(F.col("churn_reason"))
    keyed = per_reason.withColumn("_key", key)
    topic = F.when(F.col("_key").startswith("other"), F.lit(OTHER_TOPIC)).otherwise(topic_of(F.col("_key")))
    topics = keyed.withColumn("topic", topic).groupBy("topic").agg(
        F.sum("n").alias("churned_customers"), F.sum("mrr").cast("decimal(38,2)").alias("churned_mrr"),
        F.count(F.lit(1)).alias("distinct_reasons"))
    total = topics.agg(F.sum("churned_customers").alias("_t"))
    return (topics.crossJoin(F.broadcast(total))
            .select("topic", F.col("churned_customers").cast("bigint").alias("churned_customers"), "churned_mrr",
                    F.col("distinct_reasons").cast("bigint").alias("distinct_reasons"),
                    percent(F.col("churned_customers"), F.col("_t")).cast("decimal(9,2)").alias("share_pct"))
            .orderBy(F.col("churned_customers").desc(), "topic"))
