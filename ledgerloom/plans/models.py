"""Learned and forecast reports: refund likelihood, customer segments, monthly sales forecast.

All three run on Spark: features are built with DataFrame expressions, the refund model is
Spark ML's distributed logistic regression, segment boundaries come from approximate
quantiles, and the forecast is an ordinary least-squares trend fitted from group sums.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import CENTS, wall_clock
from .marts import STOREFRONT

REFUND_FEATURES = [
    "log_subtotal",
    "lines",
    "units",
    "has_discount_code",
    "log_discount",
    "log_shipping",
    "is_guest",
    "is_subscription",
    "is_enrollment",
    "is_party",
    "is_pop_up",
    "buyer_consumer",
    "buyer_affiliate",
    "buyer_distributor",
    "has_line_discount",
    "month_of_year",
]


def refund_features(orders: DataFrame, totals: DataFrame, store_lines: DataFrame) -> DataFrame:
    """Features of each storefront order known when it is placed, and its refund label.

    Only values fixed at creation are used: line counts, units and line discounts (from the
    raw lines), amounts, discount codes, shipping charged, buyer type, order tags and the
    calendar month. The label is whether the order has
    a successful refund transaction.
    """
    s = orders.where(F.col("order_source") == STOREFRONT).select(
        "order_id", "customer_id", "created_at", "buyer_status", "order_tag_type", "party_id",
        "redeemed_pop_up_reward",
    )
    t = totals.select(
        "order_id", "subtotal_amount_cents", "total_discount_amount_cents", "shipping_amount_cents", "has_refund"
    )
    ln = store_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.max(
            F.when(F.coalesce(F.size("discount_allocations"), F.lit(0)) > 0, 1).otherwise(0)
        ).alias("has_line_discount"),
    )
    j = s.join(t, "order_id", "inner").join(ln, "order_id", "left")

    def flag(c):
        return F.coalesce(c, F.lit(False)).cast("double")

    def log1p_dollars(c):
        return F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)).cast("double") / 100.0, F.lit(0.0)))

    tags = F.coalesce(F.col("order_tag_type"), F.array().cast("array<string>"))
    return j.select(
        "order_id",
        F.col("has_refund").cast("double").alias("label"),
        log1p_dollars("subtotal_amount_cents").alias("log_subtotal"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("double").alias("units"),
        flag(F.col("total_discount_amount_cents") > 0).alias("has_discount_code"),
        log1p_dollars("total_discount_amount_cents").alias("log_discount"),
        log1p_dollars("shipping_amount_cents").alias("log_shipping"),
        flag(F.col("customer_id").isNull()).alias("is_guest"),
        flag(F.array_contains(tags, "Subscription_First_Order") | F.array_contains(tags, "Subscription_Recurring_Order")).alias("is_subscription"),
        flag(F.array_contains(tags, "Enrollment_Order")).alias("is_enrollment"),
        flag(F.coalesce(F.col("party_id"), F.lit("NONE")) != "NONE").alias("is_party"),
        flag(F.col("redeemed_pop_up_reward")).alias("is_pop_up"),
        flag(F.col("buyer_status") == "C").alias("buyer_consumer"),
        flag(F.col("buyer_status") == "A").alias("buyer_affiliate"),
        flag(F.col("buyer_status") == "D").alias("buyer_distributor"),
        F.coalesce("has_line_discount", F.lit(0)).cast("double").alias("has_line_discount"),
        F.month(wall_clock("created_at", "UTC")).cast("double").alias("month_of_year"),
    )


def refund_likelihood(features: DataFrame) -> DataFrame:
    """Probability that each order is refunded, from an unregularised logistic regression.

    With an intercept and no penalty the fitted probabilities average to the observed refund
    share on the training orders, and the score depends on the features alone.
    """
    assembler = VectorAssembler(inputCols=REFUND_FEATURES, outputCol="features", handleInvalid="keep")
    data = assembler.transform(features)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=0.0, maxIter=40, tol=1e-7,
        standardization=True,
    )
    model = lr.fit(data)
    scored = model.transform(data)
    p = vector_to_array("probability")[1]
    return scored.select(
        "order_id", F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).cast("double").alias("refund_probability")
    )


def customer_segments(orders: DataFrame, customers: DataFrame, bins: int = 5) -> DataFrame:
    """Recency, frequency and spend scores (1..bins) per storefront customer, and a segment name.

    Scores come from approximate quantile boundaries of each measure (computed in one
    distributed pass); recency is days from the last order to the latest order in the data.
    """
    s = orders.where((F.col("order_source") == STOREFRONT) & F.col("customer_id").isNotNull())
    per = s.groupBy("customer_id").agg(
        F.max("created_at").alias("last_order_at"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_order_amount_cents").cast(CENTS).alias("monetary_cents"),
    )
    latest = s.select(F.max("created_at")).scalar()
    per = per.withColumn(
        "recency_days",
        F.datediff(F.to_date(wall_clock(latest, "UTC")), F.to_date(wall_clock("last_order_at", "UTC"))).cast("int"),
    )
    known = customers.select("customer_id", "email", "distributor_status")
    per = per.join(known, "customer_id", "left")
    probs = [i / bins for i in range(1, bins)]
    cuts = per.approxQuantile(["recency_days", "frequency", "monetary_cents"], probs, 0.001)

    def score(c: str, edges: list[float], higher_is_better: bool) -> F.Column:
        rank = F.lit(1)
        for e in edges:
            rank = rank + F.when(F.col(c).cast("double") > F.lit(e), 1).otherwise(0)
        return (F.lit(bins + 1) - rank if not higher_is_better else rank).cast("int")

    per = per.select(
        "*",
        score("recency_days", cuts[0], False).alias("r_score"),
        score("frequency", cuts[1], True).alias("f_score"),
        score("monetary_cents", cuts[2], True).alias("m_score"),
    )
    hi, lo = bins - 1, 2
    segment = (
        F.when((F.col("r_score") >= hi) & (F.col("f_score") >= hi) & (F.col("m_score") >= hi), "champions")
        .when((F.col("r_score") >= hi - 1) & (F.col("f_score") >= hi - 1), "loyal")
        .when((F.col("r_score") >= hi) & (F.col("f_score") <= lo), "new")
        .when((F.col("r_score") <= lo) & (F.col("f_score") >= hi - 1), "at_risk")
        .when((F.col("r_score") <= lo) & (F.col("f_score") <= lo), "lapsed")
        .otherwise("regular")
    )
    return per.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary_cents",
        "r_score",
        "f_score",
        "m_score",
        (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).alias("rfm_code"),
        segment.alias("segment"),
        "distributor_status",
    )


def sales_forecast(orders: DataFrame, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of net revenue per order system from a least-squares trend.

    Monthly net revenue is aggregated first (one row per system and month); the trend's slope
    and intercept come from sums over those rows, so the fit is a second small aggregation.
    Each forecast row carries the trend value and a residual spread for a rough interval.
    """
    from .analytics import with_order_month

    monthly = (
        with_order_month(orders)
        .where(F.col("order_month").isNotNull())
        .groupBy("order_source", "order_month")
        .agg(F.sum("total_order_amount_cents").cast("double").alias("net"))
    )
    idx = (F.year("order_month") * 12 + F.month("order_month") - 1).cast("double")
    m = monthly.withColumn("x", idx)
    fit = m.groupBy("order_source").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("net").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("net")).alias("sxy"),
        F.max("x").alias("last_x"),
    )
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    fit = fit.withColumn(
        "slope", F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(0.0)
    ).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    resid = (
        m.join(fit.select("order_source", "slope", "intercept"), "order_source")
        .withColumn("r", F.col("net") - (F.col("intercept") + F.col("slope") * F.col("x")))
        .groupBy("order_source")
        .agg(F.stddev_samp("r").alias("resid_sd"))
    )
    ahead = fit.join(resid, "order_source", "left").withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    x = F.col("last_x") + F.col("step")
    trend = F.col("intercept") + F.col("slope") * x
    sd = F.coalesce(F.col("resid_sd"), F.lit(0.0))
    return ahead.select(
        "order_source",
        F.make_date((x / 12).cast("int"), (x % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        F.col("step").cast("int").alias("months_ahead"),
        F.round(trend, 0).cast(CENTS).alias("forecast_net_cents"),
        F.round(trend - 1.96 * sd, 0).cast(CENTS).alias("lower_cents"),
        F.round(trend + 1.96 * sd, 0).cast(CENTS).alias("upper_cents"),
        F.col("n").cast("long").alias("history_months"),
    )
