"""Reports over the published marts: revenue, volume, products, customers, discounts and audits.

Every report is an aggregation whose partial (map-side) step runs before its shuffle, so a hot
key (the best-selling SKU, the house account, the welcome code) costs one pre-aggregated row
per task rather than one task holding all of its rows. Distinct counts are computed as a
group-by on (key, member) first, which is itself pre-aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import CENTS, sum_cents, utc_month
from ..operators.rows import live_rows, not_true
from ..settings import DEFAULT, Settings
from .catalog import dimension
from .marts import LEGACY, STOREFRONT


def with_order_month(orders: DataFrame) -> DataFrame:
    """Order month: the legacy business month, or the UTC calendar month of a storefront order."""
    return orders.withColumn(
        "order_month",
        F.when(F.col("order_source") == LEGACY, F.col("bonus_period")).otherwise(
            utc_month("created_at")
        ),
    )


def revenue_by_system(orders: DataFrame) -> DataFrame:
    """Orders, invoice, refunds and net revenue per order system and order month."""
    o = with_order_month(orders)
    return o.groupBy("order_source", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        sum_cents("order_invoice_amount_cents").alias("invoice_cents"),
        sum_cents("order_refund_amount_cents").alias("refund_cents"),
        sum_cents("total_order_amount_cents").alias("net_cents"),
    )


def distributor_volume(
    netted: DataFrame, orders: DataFrame, distributors: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Qualifying volume per legacy account and month from both systems."""
    lg = netted.where(
        F.coalesce(F.col("order_status"), F.lit(0)) != settings.cancelled_status
    ).select(
        "distributor_id",
        F.col("bonus_period").alias("month"),
        (F.col("pv_qualifying_amount_cents") - F.col("refund_pv_cents")).cast(CENTS).alias("v"),
    )
    links = distributors.select(
        F.col("storefront_customer_id").alias("customer_id"),
        F.col("brand_ambassador_id").alias("distributor_id"),
    ).where(F.col("distributor_id").isNotNull())
    # Orders are reduced to one row per (customer, month) before meeting the customer links,
    # so a customer with a very large share of the orders is a handful of rows in the join.
    st = (
        orders.where(F.col("order_source") == STOREFRONT)
        .groupBy("customer_id", utc_month("created_at").alias("month"))
        .agg(
            F.sum("pv_qualifying_amount_cents").alias("v"),
            F.count(F.lit(1)).alias("n"),
        )
        .join(links, "customer_id", "inner")
        .select("distributor_id", "month", "v", "n")
    )
    lg = lg.withColumn("n", F.lit(1).cast("long"))
    return (
        lg.unionByName(st)
        .where(F.col("distributor_id").isNotNull())
        .groupBy("distributor_id", "month")
        .agg(sum_cents("v").alias("volume_cents"), F.sum("n").cast("long").alias("orders"))
    )


def published_lines(
    store_lines: DataFrame, legacy_lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Priced lines of both systems whose order is in the orders mart, with the order month."""
    o = with_order_month(orders).select("order_source", "order_id", F.col("order_month").alias("month"))
    s = store_lines.select("order_id", "sku", "quantity", "subtotal_cents").withColumn(
        "order_source", F.lit(STOREFRONT)
    )
    lg = legacy_lines.select(
        "order_id", "sku", F.col("quantity_ordered").alias("quantity"), "subtotal_cents"
    ).withColumn("order_source", F.lit(LEGACY))
    return s.unionByName(lg).join(o, ["order_source", "order_id"], "inner")


def product_sales(lines: DataFrame) -> DataFrame:
    """Units, line count and line revenue per system, month and SKU (NULL SKU its own group)."""
    return lines.groupBy("order_source", "month", "sku").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).alias("lines"),
        sum_cents("subtotal_cents").alias("subtotal_cents"),
    )


def top_products(sales: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` SKUs with the highest line revenue (ties by SKU); the limit is the report."""
    per_sku = (
        sales.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(sum_cents("subtotal_cents").alias("subtotal_cents"), F.sum("units").cast("long").alias("units"))
    )
    ranked = per_sku.orderBy(F.col("subtotal_cents").desc(), F.col("sku").asc()).limit(n)
    w = Window.orderBy(F.col("subtotal_cents").desc(), F.col("sku").asc())
    # The window runs over at most n rows, after the global top-n.
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "sku", "subtotal_cents", "units"
    )


def category_sales(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Product sales per month and catalog category; the greatest (category, sub-category) of a SKU wins."""
    cats = (
        items.where(F.col("skuable_type") == "Product")
        .groupBy("sku")
        .agg(F.max(F.struct("category", "sub_category")).alias("c"))
        .select("sku", F.col("c.category").alias("category"), F.col("c.sub_category").alias("sub_category"))
    )
    return (
        sales.join(dimension(cats), "sku", "left")
        .groupBy("month", "category", "sub_category")
        .agg(
            F.sum("units").cast("long").alias("units"),
            F.sum("lines").cast("long").alias("lines"),
            sum_cents("subtotal_cents").alias("subtotal_cents"),
        )
    )


def storefront_units(store_orders: DataFrame, store_lines: DataFrame) -> DataFrame:
    """``order_id, sku, sold, refunded``: units of every line of live non-test orders and of its refunds."""
    o = live_rows(store_orders).where(not_true("test"))
    lines = store_lines.join(o.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    items = o.select(F.explode("refunds").alias("r")).select(F.inline("r.refund_line_items"))
    refunded = lines.select("order_id", F.col("id").alias("order_line_id"), "sku").join(
        items.select("order_line_id", F.col("quantity").alias("refunded")), "order_line_id"
    )
    return lines.select("order_id", "sku", F.col("quantity").alias("sold")).unionByName(
        refunded.drop("order_line_id"), allowMissingColumns=True
    )


def _units() -> list[F.Column]:
    sold, refunded = (F.coalesce(F.sum(c), F.lit(0)).cast("long") for c in ("sold", "refunded"))
    share = F.when(sold != 0, refunded / sold).cast("double")
    return [sold.alias("units_sold"), refunded.alias("units_refunded"), share.alias("refund_rate")]


def refund_rate(store_orders: DataFrame, store_lines: DataFrame) -> DataFrame:
    """Units sold and refunded per SKU over live non-test storefront orders, and their ratio."""
    return storefront_units(store_orders, store_lines).groupBy("sku").agg(*_units()).where("units_sold > 0")


def refund_rate_by_month(
    store_orders: DataFrame,
    store_lines: DataFrame,
    legacy_lines: DataFrame,
    legacy_refunds: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Units sold and refunded per system, SKU and month of the sale, whenever the refund came.

    Legacy sales count if they are in ``orders``. The rate is NULL where nothing was sold.
    """
    store = storefront_units(store_orders, store_lines).join(
        store_orders.groupBy(F.col("id").alias("order_id")).agg(F.min(utc_month("created_at")).alias("month")),
        "order_id",
    )
    legacy = legacy_lines.select("order_id", "sku", F.col("quantity_ordered").alias("sold")).unionByName(
        legacy_refunds.select("order_id", "sku", F.col("quantity").alias("refunded")), allowMissingColumns=True
    )
    sales = orders.where(F.col("order_source") == LEGACY).groupBy("order_id").agg(F.min("bonus_period").alias("month"))
    both = store.withColumn("order_source", F.lit(STOREFRONT)).unionByName(
        legacy.join(sales, "order_id").withColumn("order_source", F.lit(LEGACY))
    )
    return both.groupBy("order_source", "month", "sku").agg(*_units())


def storefront_orders_of(orders: DataFrame) -> DataFrame:
    """The storefront rows of an orders table."""
    return orders.where(F.col("order_source") == STOREFRONT)


def lifetime_value(orders: DataFrame) -> DataFrame:
    """Orders, first and last order time and net spend per storefront customer."""
    s = storefront_orders_of(orders).where(F.col("customer_id").isNotNull())
    return s.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        sum_cents("total_order_amount_cents").alias("net_cents"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Active customers per first-order month and months since.

    Customer months are reduced to distinct (customer, month) first; the house account that
    places a large share of orders then contributes one row per month, not one per order.
    """
    s = storefront_orders_of(orders).where(F.col("customer_id").isNotNull())
    cm = s.select("customer_id", utc_month("created_at").alias("month")).distinct()
    first = cm.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    j = cm.join(first, "customer_id", "inner").withColumn(
        "months_since",
        (
            (F.year("month") - F.year("cohort_month")) * 12
            + F.month("month")
            - F.month("cohort_month")
        ).cast("int"),
    )
    active = j.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "months_since", "active_customers", "cohort_size"
    )


def subscription_retention(orders: DataFrame) -> DataFrame:
    """First-time subscribers per start month and how many renew, at all and after three months."""
    s = storefront_orders_of(orders).where(F.col("customer_id").isNotNull())
    first = (
        s.where(F.array_contains("order_tag_type", "Subscription_First_Order"))
        .groupBy("customer_id")
        .agg(F.min("created_at").alias("start"))
        .withColumn("start_month", utc_month("start"))
    )
    # The latest recurring order per customer decides both flags: it is later than the start
    # if any is, and its month is the furthest from the start month.
    rec = (
        s.where(F.array_contains("order_tag_type", "Subscription_Recurring_Order"))
        .groupBy("customer_id")
        .agg(F.max("created_at").alias("latest"))
    )
    j = first.join(rec, "customer_id", "left")
    later = F.coalesce(F.col("latest") > F.col("start"), F.lit(False))
    months = (
        (F.year(utc_month("latest")) - F.year("start_month")) * 12
        + F.month(utc_month("latest"))
        - F.month("start_month")
    )
    return j.groupBy("start_month").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count(F.when(later, 1)).alias("renewed_any"),
        F.count(F.when(later & (months >= 3), 1)).alias("renewed_3"),
    )


def discount_code_usage(store_orders: DataFrame, orders: DataFrame, price_rules: DataFrame) -> DataFrame:
    """Observed uses and amounts per discount code against the usage recorded on price rules."""
    keys = storefront_orders_of(orders).select("order_id")
    codes = (
        store_orders.select(F.col("id").alias("order_id"), F.explode("discount_codes").alias("d"))
        .join(keys, "order_id", "left_semi")
        .select("order_id", F.col("d.code").alias("code"), F.col("d.amount").alias("amount"))
    )
    per_order = codes.groupBy("code", "order_id").agg(sum_cents(F.col("amount") * 100).alias("a"))
    observed = per_order.groupBy("code").agg(
        F.count(F.lit(1)).alias("orders_using"), sum_cents("a").alias("amount_cents")
    )
    recorded = (
        price_rules.select(F.explode("discount_codes").alias("c"))
        .groupBy(F.col("c.code").alias("code"))
        .agg(
            F.sum("c.usage_count").cast("long").alias("recorded_usage"),
            F.count(F.lit(1)).alias("price_rule_count"),
        )
    )
    j = observed.join(recorded, observed["code"].eqNullSafe(recorded["code"]), "full")
    return j.select(
        F.coalesce(observed["code"], recorded["code"]).alias("code"),
        F.coalesce("orders_using", F.lit(0)).cast("long").alias("orders_using"),
        F.coalesce("amount_cents", F.lit(0).cast(CENTS)).alias("amount_cents"),
        "recorded_usage",
        F.coalesce("price_rule_count", F.lit(0)).cast("long").alias("price_rule_count"),
    )


def host_credit_totals(credits: DataFrame, orders: DataFrame) -> DataFrame:
    """Host-credit rows, orders and value per system and order month."""
    o = with_order_month(orders).select("order_source", "order_id", F.col("order_month").alias("month"))
    return (
        credits.join(o, ["order_source", "order_id"], "inner")
        .groupBy("order_source", "month")
        .agg(
            F.count(F.lit(1)).alias("credits"),
            F.count_distinct("order_id").alias("orders"),
            sum_cents("host_credit_amount_cents").alias("credit_cents"),
        )
    )


def pop_up_redemptions(orders: DataFrame) -> DataFrame:
    """Pop-up reward orders and their net value per system and order month."""
    o = with_order_month(orders).where(F.col("redeemed_pop_up_reward") == F.lit(True))
    return o.groupBy("order_source", F.col("order_month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), sum_cents("total_order_amount_cents").alias("net_cents")
    )


def sales_tax_by_state(orders: DataFrame) -> DataFrame:
    """Orders and tax (sales plus storefront shipping tax) per system, ship-to state and month."""
    o = with_order_month(orders)
    st = F.upper(F.trim("ship_to_state"))
    tax = F.when(
        F.col("order_source") == STOREFRONT,
        F.col("sales_tax_amount_cents") + F.col("shipping_tax_amount_cents"),
    ).otherwise(F.col("sales_tax_amount_cents"))
    return o.groupBy(
        "order_source", F.when(st != "", st).alias("state"), F.col("order_month").alias("month")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum(tax).cast(CENTS).alias("tax_cents"))


def buyer_status_mix(orders: DataFrame) -> DataFrame:
    """Orders and net revenue per order month and buyer status at purchase."""
    o = with_order_month(orders)
    return o.groupBy(F.col("order_month").alias("month"), F.col("buyer_status").alias("status")).agg(
        F.count(F.lit(1)).alias("orders"), sum_cents("total_order_amount_cents").alias("net_cents")
    )


def shipping_net(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Storefront shipping charged, refunded and net per UTC month."""
    s = storefront_orders_of(orders).select("order_id", utc_month("created_at").alias("month"))
    t = totals.select("order_id", "shipping_amount_cents", "shipping_refund_cents")
    return (
        s.join(t, "order_id", "inner")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            sum_cents("shipping_amount_cents").alias("shipping_cents"),
            sum_cents("shipping_refund_cents").alias("shipping_refund_cents"),
        )
        .withColumn(
            "net_shipping_cents", (F.col("shipping_cents") - F.col("shipping_refund_cents")).cast(CENTS)
        )
    )


def copurchase_pairs(
    store_orders: DataFrame, store_lines: DataFrame, min_support: float = 0.001, min_orders: int = 2
) -> DataFrame:
    """Pairs of SKUs in at least ``min_support`` of multi-SKU baskets (and ``min_orders`` baskets).

    A pair can only be frequent if both its SKUs are, so SKUs below the threshold are dropped
    before pairs are formed (the a-priori rule). The surviving SKUs are few by construction:
    at most (average basket size / min_support) of them. Pairs are then formed per basket from
    frequent SKUs only by an equi-join on order id; the result is exact.
    """
    keys = live_rows(store_orders).where(not_true("test")).select(F.col("id").alias("order_id"))
    basket = (
        store_lines.where(F.col("sku").isNotNull())
        .join(keys, "order_id", "left_semi")
        .select("order_id", "sku")
        .distinct()
    )
    sizes = basket.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    multi = basket.join(sizes.where(F.col("n") >= 2).select("order_id"), "order_id", "left_semi")
    # Number of multi-SKU baskets, as a scalar subquery (no join needed).
    nb = sizes.where(F.col("n") >= 2).select(F.count(F.lit(1))).scalar()
    threshold = F.greatest(F.lit(float(min_orders)), nb * F.lit(min_support))
    frequent = multi.groupBy("sku").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= threshold)
    # At most (average basket size / min_support) SKUs can reach the threshold, so the set is
    # bounded by the threshold itself and is broadcast to the baskets.
    fb = multi.join(F.broadcast(frequent.select("sku")), "sku", "left_semi")
    a = fb.select("order_id", F.col("sku").alias("sku_a"))
    b = fb.select("order_id", F.col("sku").alias("sku_b"))
    pairs = (
        a.join(b, "order_id", "inner")
        .where(F.col("sku_a") < F.col("sku_b"))
        .groupBy("sku_a", "sku_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return pairs.where(F.col("orders") >= threshold).select(
        "sku_a", "sku_b", "orders", (F.col("orders") / nb).cast("double").alias("support")
    )


# ---------------------------------------------------------------------------- approximate


def approx_buyers_by_month(store_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Orders (exact) and distinct buyers (HyperLogLog++, relative error about ``rsd``) per month."""
    o = live_rows(store_orders).where(not_true("test") & F.col("customer_id").isNotNull())
    return o.groupBy(utc_month("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("buyers_estimate"),
    )


def approx_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of net order value per system (rank error 1/accuracy)."""
    q = F.percentile_approx("total_order_amount_cents", [0.5, 0.9, 0.99], accuracy)
    g = orders.groupBy("order_source").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return g.select(
        "order_source",
        "orders",
        *[F.col("q")[i].cast(CENTS).alias(n) for i, n in enumerate(["p50_cents", "p90_cents", "p99_cents"])],
    )


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values on at least ``share`` of all rows with their approximate row counts, in one pass.

    The mergeable summary tracks a fixed number of values per task, whatever the skew.
    """
    most = int(1 / share) + 1  # no more values can reach the share
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr(f"approx_top_k(`{column}`, {most}, {100 * most})").alias("top"),
    )
    return counts.select("rows", F.explode("top").alias("v")).where(
        F.col("v.item").isNotNull() & (F.col("v.count") >= F.col("rows") * share)
    ).select(
        F.col("v.item").alias(column), F.col("v.count").alias("estimated_lines")
    )
