"""Published marts: one order, line, refund, discount, credit and product model for both systems.

Most marts hold both order systems, labelled by ``order_source``. Legacy orders that a
storefront order names in its note (imported orders) are removed so that no sale is counted
twice, then storefront test orders are removed. The retired variants of the marts are options
of the same functions (``retired=True``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ..functions.columns import CENTS, cents, trimmed_long, wall_clock
from ..operators.rows import drop_mirrored, not_true, union_sources
from ..operators.precedence import merge_by_precedence
from ..settings import DEFAULT, Settings
from .catalog import dimension
from . import storefront as sf

STOREFRONT = "storefront"
LEGACY = "legacy"

# One shape for the three kinds of bundle facts carried by an order line: a legacy kit header,
# a subscription box, or a storefront line property (name/value).
BUNDLE_FACT = StructType(
    [
        StructField("kind", StringType()),
        StructField("set_sku", StringType()),
        StructField("set_name", StringType()),
        StructField("price_cents", DecimalType(38, 2)),
        StructField("quantity", IntegerType()),
        StructField("total_cents", DecimalType(38, 2)),
        StructField("bundle_line_id", LongType()),
        StructField("bundle_order_id", LongType()),
        StructField("name", StringType()),
        StructField("value", StringType()),
    ]
)
BUNDLE_FACTS = ArrayType(BUNDLE_FACT)


def _fact(**fields) -> F.Column:
    return F.struct(
        *[
            (fields[f.name] if f.name in fields else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in BUNDLE_FACT.fields
        ]
    )


# ---------------------------------------------------------------------------- orders


def orders(
    store_totals: DataFrame,
    legacy_netted: DataFrame,
    references: DataFrame,
    *,
    retired: bool = False,
    null_aware: bool = False,
) -> DataFrame:
    """One table of storefront and legacy orders.

    ``store_totals``: storefront order totals with their attributes (live orders);
    ``legacy_netted``: netted legacy sales with header fields; ``references``: legacy order numbers named by live storefront notes. Mirrored legacy
    sales are removed first, then storefront test orders (kept when ``retired``).
    """
    s = store_totals.withColumn("order_source_code", F.lit(None).cast("int"))
    if not retired:
        s = s.where(not_true("test"))
    store = s.select(
        "order_id",
        "order_number",
        "financial_status",
        "fulfillment_status",
        "order_invoice_amount_cents",
        "order_refund_amount_cents",
        "total_order_amount_cents",
        "shipping_tax_amount_cents",
        "sales_tax_amount_cents",
        "created_at",
        "customer_id",
        "test",
        F.lit(None).cast("date").alias("bonus_period"),
        F.col("distributor_status").alias("buyer_status"),
        F.col("shipping_address_province_code").alias("ship_to_state"),
        F.col("redeemed_pop_up_reward"),
        "pv_qualifying_amount_cents",
        "order_tag_type",
        "sponsor_id",
        "party_id",
        "host_id",
        "order_source_code",
    )
    legacy = drop_mirrored(
        legacy_netted, "order_number", references, "legacy_reference", null_aware=null_aware
    ).select(
        F.col("order_number").alias("order_id"),
        "order_number",
        "financial_status",
        "fulfillment_status",
        F.col("total_invoice_cents").alias("order_invoice_amount_cents"),
        F.col("refund_invoice_cents").alias("order_refund_amount_cents"),
        "total_order_amount_cents",
        F.lit(0).cast(CENTS).alias("shipping_tax_amount_cents"),
        F.col("sales_tax_cents").alias("sales_tax_amount_cents"),
        F.lit(None).cast("timestamp").alias("created_at"),
        F.lit(None).cast("long").alias("customer_id"),
        F.lit(None).cast("boolean").alias("test"),
        "bonus_period",
        F.upper(F.trim("distributor_status")).alias("buyer_status"),
        "ship_to_state",
        "redeemed_pop_up_reward",
        F.lit(None).cast(CENTS).alias("pv_qualifying_amount_cents"),
        F.col("order_tags").alias("order_tag_type"),
        F.lit(None).cast("string").alias("sponsor_id"),
        F.lit(None).cast("string").alias("party_id"),
        F.lit(None).cast("string").alias("host_id"),
        F.col("order_source").alias("order_source_code"),
    )
    return union_sources({STOREFRONT: store, LEGACY: legacy})


def processed(orders_df: DataFrame) -> DataFrame:
    """Orders that count as processed: fulfillment status NULL, or neither cancelled nor unfulfilled."""
    fs = F.col("fulfillment_status")
    return orders_df.where(fs.isNull() | ~fs.isin("cancelled", "unfulfilled"))


def paid(orders_df: DataFrame) -> DataFrame:
    """Orders whose financial status is exactly ``paid``."""
    return orders_df.where(F.col("financial_status") == "paid")


def _order_keys(orders_df: DataFrame) -> DataFrame:
    return orders_df.select("order_source", "order_id")


# ---------------------------------------------------------------------------- lines


def legacy_line_facts(priced: DataFrame, allocation: DataFrame) -> DataFrame:
    """Legacy sale lines with the facts of their kit header nested on each component."""
    headers = allocation.where(F.col("is_header")).select(
        F.col("order_line_id").alias("header_line_id"),
        F.col("sku").alias("h_sku"),
        F.col("product_name").alias("h_name"),
        F.col("retail_amount_cents").alias("h_price"),
        F.col("quantity_ordered").alias("h_qty"),
        F.col("order_number").alias("h_order"),
    )
    comps = allocation.where(~F.col("is_header")).select(
        F.col("order_line_id"), "header_line_id"
    )
    facts = comps.join(headers, "header_line_id", "inner").select(
        "order_line_id",
        F.array(
            _fact(
                kind=F.lit("legacy_kit"),
                set_sku=F.col("h_sku"),
                set_name=F.col("h_name"),
                price_cents=F.col("h_price"),
                quantity=F.col("h_qty"),
                total_cents=F.col("h_price") * F.col("h_qty"),
                bundle_line_id=F.col("header_line_id"),
                bundle_order_id=F.col("h_order"),
            )
        ).alias("bundle_properties"),
    )
    return priced.join(facts, "order_line_id", "left")


def storefront_line_facts(priced: DataFrame) -> DataFrame:
    """Storefront lines with their own properties, or their box, as bundle facts."""
    props = F.from_json(F.col("properties"), sf.NAME_VALUE)
    own = F.transform(
        props, lambda p: _fact(kind=F.lit("line_property"), name=p["name"], value=p["value"])
    )
    boxes = F.transform(
        F.col("boxes"),
        lambda b: _fact(
            kind=F.lit("subscription_box"),
            set_sku=b["box_sku"],
            set_name=b["box_title"],
            price_cents=b["box_price_cents"],
            quantity=b["box_quantity"],
            total_cents=b["box_pre_tax_cents"],
            bundle_line_id=b["box_line_id"],
            bundle_order_id=b["box_order_id"],
        ),
    )
    has_own = F.coalesce(F.size(props), F.lit(0)) > 0
    return priced.withColumn(
        "bundle_properties", F.when(has_own, own).when(F.col("boxes").isNotNull(), boxes)
    )


def order_lines(
    store_lines: DataFrame,
    legacy_lines: DataFrame,
    orders_df: DataFrame,
    *,
    retired: bool = False,
) -> DataFrame:
    """Lines of both systems restricted to orders of ``orders_df``, with buyer status and order facts.

    ``store_lines`` come from ``storefront_line_facts``, ``legacy_lines`` from
    ``legacy_line_facts``, which know no storefront product, variant or gift card. The inner join with
    the orders of the same system also drops the lines of mirrored and test orders.
    """
    cols = [
        "order_id",
        "order_line_id",
        "sku",
        "product_name",
        "quantity",
        "price_cents",
        "bundle_discount_cents",
        "subtotal_cents",
        "pre_tax_cents",
        "order_discount_cents",
        "bundle_properties",
        "bundle_line_kind",
        "line_position",
        "catalog_id",
        "product_id",
        "variant_id",
        "variant_name",
        "product_tag",
        "fulfillable_quantity",
        "line_price_cents",
        "gift_card",
    ]
    s = store_lines.select(
        "order_id",
        "order_line_id",
        "sku",
        F.col("title").alias("product_name"),
        "quantity",
        "price_cents",
        "bundle_discount_cents",
        "subtotal_cents",
        "pre_tax_cents",
        "order_discount_cents",
        "bundle_properties",
        F.col("catalog_type").alias("bundle_line_kind"),
        F.col("index").alias("line_position"),
        "catalog_id",
        "product_id",
        "variant_id",
        F.col("variant_title").alias("variant_name"),
        "product_tag",
        "fulfillable_quantity",
        "line_price_cents",
        "gift_card",
    ).select(*cols)
    lg = legacy_lines.select(
        "order_id",
        "order_line_id",
        "sku",
        "product_name",
        F.col("quantity_ordered").alias("quantity"),
        "price_cents",
        "bundle_discount_cents",
        "subtotal_cents",
        "pre_tax_cents",
        "order_discount_cents",
        "bundle_properties",
        F.col("catalog_type").alias("bundle_line_kind"),
        F.col("order_line").alias("line_position"),
        *[F.lit(None).cast("long").alias(c) for c in ("catalog_id", "product_id", "variant_id")],
        *[F.lit(None).cast("string").alias(c) for c in ("variant_name", "product_tag")],
        F.lit(None).cast("int").alias("fulfillable_quantity"),
        (F.col("price_cents") * F.col("quantity_ordered")).cast("decimal(38,2)").alias("line_price_cents"),
        F.lit(None).cast("boolean").alias("gift_card"),
    ).select(*cols)
    facts = ["order_number", "created_at", "bonus_period", "buyer_status"]

    def of_orders(lines: DataFrame, source: str) -> DataFrame:
        """Joined by order id alone, so that lines that already lie by order are not shuffled again."""
        o = orders_df.where(F.col("order_source") == source).select("order_id", *facts)
        return lines.join(o, "order_id", "inner")

    lines = union_sources({STOREFRONT: of_orders(s, STOREFRONT), LEGACY: of_orders(lg, LEGACY)})
    out = lines.select("order_source", *cols, *facts)
    if retired:
        out = out.drop("buyer_status")
    return out


# ---------------------------------------------------------------------------- refunds


def order_line_refunds(store_line_refunds: DataFrame, legacy_line_refunds: DataFrame) -> DataFrame:
    """Refunded line items of both systems; not restricted to surviving orders."""
    s = store_line_refunds.select(
        "refund_id", "order_line_id", "order_id", "sku", "quantity", "subtotal_refund_cents"
    )
    lg = legacy_line_refunds.select(
        F.lit(None).cast("long").alias("refund_id"),
        "order_line_id",
        "order_id",
        "sku",
        "quantity",
        "subtotal_refund_cents",
    )
    return union_sources({STOREFRONT: s, LEGACY: lg}).select(
        "order_source", "refund_id", "order_line_id", "order_id", "sku", "quantity", "subtotal_refund_cents"
    )


def refunds(store_refunds: DataFrame, legacy_refunds: DataFrame) -> DataFrame:
    """Refund events of both systems under the original order id."""
    cols = ["order_id", "refund_id", "refund_amount_cents", "refunded_at", "bonus_period"]
    return union_sources(
        {STOREFRONT: store_refunds.select(*cols), LEGACY: legacy_refunds.select(*cols)}
    ).select("order_source", *cols)


# ---------------------------------------------------------------------------- discounts, credits


def order_discounts(
    store_orders: DataFrame,
    legacy_lines: DataFrame,
    orders_df: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Discount codes and legacy discount lines of orders in ``orders_df``; distinct, amount > 0."""
    codes = store_orders.select(
        F.col("id").alias("order_id"), F.explode("discount_codes").alias("d")
    ).select(
        "order_id",
        F.col("d.code").alias("order_discount_code"),
        cents("d.amount").alias("discount_amount_cents"),
    )
    lines = legacy_lines.where(F.col("sku") == settings.discount_code_item).select(
        F.col("order_number").alias("order_id"),
        F.lit(settings.discount_code_item).alias("order_discount_code"),
        (-F.col("sales_price_cents")).cast(CENTS).alias("discount_amount_cents"),
    )
    cand = union_sources({STOREFRONT: codes, LEGACY: lines})
    kept = cand.where(F.col("discount_amount_cents") > 0).join(
        _order_keys(orders_df), ["order_source", "order_id"], "left_semi"
    )
    return kept.select(
        "order_source", "order_id", "order_discount_code", "discount_amount_cents"
    ).distinct()


def host_credits(
    discounts: DataFrame, legacy_credits: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Pop-up and spotlight codes on any order plus legacy host credits; distinct.

    ``legacy_credits`` are the legacy host-credit lines already restricted to processed orders.
    """
    pat = None
    for p in settings.host_credit_patterns:
        c = F.col("order_discount_code").contains(p)
        pat = c if pat is None else (pat | c)
    codes = discounts.where(pat).select(
        "order_source",
        "order_id",
        F.col("order_discount_code").alias("host_credit_code"),
        F.col("discount_amount_cents").alias("host_credit_amount_cents"),
    )
    credits = legacy_credits.select(
        F.lit(LEGACY).alias("order_source"),
        "order_id",
        F.lit(settings.host_credit_item).alias("host_credit_code"),
        F.col("credit_amount_cents").alias("host_credit_amount_cents"),
    )
    return codes.unionByName(credits).distinct()


def legacy_host_credits(
    legacy_lines: DataFrame, processed_orders: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Legacy host-credit lines on processed legacy orders, as positive amounts."""
    keys = processed_orders.where(F.col("order_source") == LEGACY).select(
        F.col("order_id").alias("order_number")
    )
    lines = legacy_lines.where(F.col("sku") == settings.host_credit_item).join(
        keys, "order_number", "left_semi"
    )
    return lines.select(
        F.col("order_number").alias("order_id"),
        F.col("id").alias("order_line_id"),
        (-F.col("sales_price_cents")).cast(CENTS).alias("credit_amount_cents"),
    )


def storefront_pop_credits(
    discounts: DataFrame, processed_orders: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Pop-up codes redeemed on processed storefront orders."""
    keys = _order_keys(processed_orders.where(F.col("order_source") == STOREFRONT))
    return (
        discounts.where(
            (F.col("order_source") == STOREFRONT)
            & F.col("order_discount_code").contains(settings.pop_up_credit_pattern)
        )
        .join(keys, ["order_source", "order_id"], "left_semi")
        .select("order_id", "order_discount_code", "discount_amount_cents")
        .distinct()
    )


def gift_card_payments(gift_cards: DataFrame, processed_orders: DataFrame) -> DataFrame:
    """Gift-card sales on processed storefront orders."""
    keys = processed_orders.where(F.col("order_source") == STOREFRONT).select("order_id")
    return gift_cards.join(keys, "order_id", "left_semi").select(
        "transaction_id", "order_id", "status", "gift_card_amount_cents"
    )


def stored_value_credits(gift_cards: DataFrame, legacy_credits: DataFrame) -> DataFrame:
    """Gift-card payments and legacy host credits, duplicates kept, origin exposed."""
    g = gift_cards.select("order_id", F.col("gift_card_amount_cents").alias("credit_amount_cents"))
    h = legacy_credits.select("order_id", "credit_amount_cents")
    return union_sources({STOREFRONT: g, LEGACY: h}, label="origin").select(
        "origin", "order_id", "credit_amount_cents"
    )


# ---------------------------------------------------------------------------- product models


def bundle_variants(
    store_products: DataFrame, items: DataFrame, settings: Settings = DEFAULT, *, retired: bool = False
) -> DataFrame:
    """Bundle variants matched between the storefront and the legacy catalog by SKU.

    Full outer match on exact SKU text; the legacy id and title win and mark the row legacy.
    A product with several bundle-type tags yields one row per tag.
    """
    v = sf.variants(store_products)
    bundle_tags = F.array(*[F.lit(t) for t in settings.bundle_tags])
    type_tags = F.array(*[F.lit(t) for t in settings.bundle_type_tags])
    store = (
        v.where(F.arrays_overlap("tags", bundle_tags))
        .withColumn(
            "bundle_type",
            F.explode_outer(F.array_intersect(F.array_distinct("tags"), type_tags)),
        )
        .select(
            F.col("sku").alias("s_sku"),
            trimmed_long("catalog_product_id").alias("s_catalog_id"),
            F.col("product_title").alias("s_title"),
            F.col("variant_id").alias("storefront_bundle_variant_id"),
            F.col("bundle_type").alias("s_type"),
        )
    )
    leg = items.select(
        F.col("sku").alias("l_sku"),
        F.col("item_id").alias("l_id"),
        F.col("name").alias("l_title"),
        F.col("skuable_type").alias("l_type"),
    )
    j = store.join(leg, store["s_sku"] == leg["l_sku"], "full")
    keep = F.coalesce(F.col("s_type").isin(list(settings.bundle_type_tags)), F.lit(False)) | F.coalesce(
        F.col("l_type") == "Bundle", F.lit(False)
    )
    out = merge_by_precedence(
        j.where(keep),
        {
            "sku": ["l_sku", "s_sku"],
            "catalog_id": ["l_id", "s_catalog_id"],
            "bundle_title": ["l_title", "s_title"],
            "bundle_type": ["s_type", "l_type"],
        },
    ).withColumn(
        "bundle_source", F.when(F.col("l_id").isNotNull(), F.lit(LEGACY)).otherwise(F.lit(STOREFRONT))
    )
    cols = ["sku", "catalog_id", "bundle_title", "storefront_bundle_variant_id", "bundle_type", "bundle_source"]
    if not retired:
        out = out.withColumn(
            "bundle_category_type",
            F.when(F.col("bundle_type") == settings.box_tag, F.lit("subscription")).otherwise(
                F.lit("bundle")
            ),
        )
        cols.append("bundle_category_type")
    return out.select(*cols)


def product_variants(
    store_products: DataFrame,
    items: DataFrame,
    bundle_skus: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Legacy catalog products with their non-bundle storefront variants.

    Variants whose SKU is a bundle SKU are removed; storefront-only variants never appear.
    """
    v = sf.variants(store_products)
    bskus = bundle_skus.where(F.col("sku").isNotNull()).select("sku").distinct()
    plain = v.join(dimension(bskus), "sku", "left_anti").select(
        F.col("sku").alias("v_sku"),
        F.col("variant_id").alias("storefront_variant_id"),
        F.col("product_id").alias("storefront_product_id"),
        F.col("product_title").alias("v_title"),
        F.array_contains("tags", settings.keep_storefront_title_tag).alias("keep_title"),
        F.col("variant_price").alias("v_price"),
    )
    prods = items.where(F.col("skuable_type") == "Product")
    j = prods.join(plain, prods["sku"] == plain["v_sku"], "left")
    title = F.when(F.coalesce(F.col("keep_title"), F.lit(False)), F.col("v_title")).otherwise(
        F.col("name")
    )
    return j.select(
        "sku",
        F.col("item_id").alias("catalog_id"),
        title.alias("product_title"),
        "storefront_variant_id",
        "storefront_product_id",
        F.coalesce("price", "v_price").cast("decimal(18,2)").alias("price"),
    )


def distributors(customers: DataFrame, accounts: DataFrame, *, retired: bool = False) -> DataFrame:
    """Storefront customers with their legacy account; storefront sponsor and status win."""
    c = customers.select(
        F.col("customer_id").alias("storefront_customer_id"),
        trimmed_long("brand_ambassador_id").alias("brand_ambassador_id"),
        trimmed_long("sponsor_id").alias("s_sponsor"),
        F.col("distributor_status").alias("s_status"),
        "phone",
    )
    a = accounts.select(
        F.col("distributor_id").alias("brand_ambassador_id"),
        "distributor_name",
        "email_address",
        F.col("sponsor_id").alias("l_sponsor"),
        F.col("distributor_status").alias("l_status"),
    )
    j = c.join(a, "brand_ambassador_id", "left")
    out = merge_by_precedence(
        j, {"sponsor_id": ["s_sponsor", "l_sponsor"], "distributor_status": ["s_status", "l_status"]}
    )
    cols = [
        "storefront_customer_id",
        "brand_ambassador_id",
        "distributor_name",
        "email_address",
        "sponsor_id",
        "distributor_status",
    ]
    if not retired:
        cols.append("phone")
    return out.select(*cols)


def promotions(price_rules: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per discount code with the terms of its price rule."""
    r = price_rules.select("*", F.explode("discount_codes").alias("c"))
    return r.select(
        F.col("c.id").alias("discount_code_id"),
        F.col("c.code").alias("code"),
        F.col("c.usage_count").alias("usage_count"),
        F.col("id").alias("price_rule_id"),
        "title",
        "value_type",
        cents("value").alias("value_cents"),
        wall_clock("starts_at", settings.business_zone).alias("starts_at"),
        wall_clock("ends_at", settings.business_zone).alias("ends_at"),
    )


# ---------------------------------------------------------------------------- bundle purchases


def bundle_purchases(
    lines: DataFrame, kit_allocation: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Bundle purchases rebuilt from order lines, in four branches.

    * ``legacy_kit``: one row per legacy kit header with components, valued at the header.
    * ``componentless``: legacy kit headers without components and storefront bundle lines
      without properties, valued at the line.
    * ``storefront_bundle``: storefront lines whose properties carry a numeric ``$price``, one
      row per (order, instance key); properties are read by position (name, ``$price``,
      instance key, quantity, comma-separated SKUs).
    * ``subscription_box``: one row per box line, valued at the box.

    The lines are read once: every line emits the branch rows it belongs to, and one group-by
    per (order, branch, purchase key) assembles the purchases. Component SKUs are sorted;
    price and pre-tax amounts are whole cents.
    """
    facts = F.coalesce(F.col("bundle_properties"), F.array().cast(BUNDLE_FACTS))
    first = F.get(facts, 0)
    price = F.trim(F.regexp_replace(F.get(facts, 1)["value"], r"\$", "")).try_cast("decimal(18,2)")
    qty = F.trim(F.get(facts, 3)["value"]).try_cast("int")
    candidate = StructType(
        [
            StructField("bundle_kind", StringType()),
            StructField("purchase_key", StringType()),
            StructField("bundle_line_id", LongType()),
            StructField("instance_key", StringType()),
            StructField("bundle_sku", StringType()),
            StructField("bundle_name", StringType()),
            StructField("quantity", IntegerType()),
            StructField("price_cents", DecimalType(38, 2)),
            StructField("pre_tax_cents", DecimalType(38, 2)),
            StructField("component_sku", StringType()),
            StructField("listed_skus", StringType()),
        ]
    )

    def cand(**v) -> F.Column:
        return F.struct(
            *[(v[f.name] if f.name in v else F.lit(None)).cast(f.dataType).alias(f.name) for f in candidate.fields]
        )

    grouped_facts = F.transform(
        F.filter(facts, lambda f: f["kind"].isin("legacy_kit", "subscription_box")),
        lambda f: cand(
            bundle_kind=F.when(f["kind"] == "legacy_kit", F.lit("legacy_kit")).otherwise(F.lit("subscription_box")),
            purchase_key=f["bundle_line_id"].cast("string"),
            bundle_line_id=f["bundle_line_id"],
            bundle_sku=f["set_sku"],
            bundle_name=f["set_name"],
            quantity=f["quantity"],
            price_cents=f["price_cents"],
            pre_tax_cents=f["total_cents"],
            component_sku=F.col("sku"),
        ),
    )
    store_bundle = F.when(
        (F.col("order_source") == STOREFRONT) & (first["kind"] == "line_property") & price.isNotNull(),
        cand(
            bundle_kind=F.lit("storefront_bundle"),
            purchase_key=F.get(facts, 2)["value"],
            instance_key=F.get(facts, 2)["value"],
            bundle_name=first["value"],
            quantity=qty,
            price_cents=price * 100,
            pre_tax_cents=price * 100 * qty,
            listed_skus=F.get(facts, 4)["value"],
        ),
    )
    bare = F.when(
        (F.col("order_source") == STOREFRONT) & (F.col("bundle_line_kind") == "Bundle") & (F.size(facts) == 0),
        cand(
            bundle_kind=F.lit("componentless"),
            purchase_key=F.col("order_line_id").cast("string"),
            bundle_line_id=F.col("order_line_id"),
            bundle_sku=F.col("sku"),
            bundle_name=F.col("product_name"),
            quantity=F.col("quantity"),
            price_cents=F.col("price_cents"),
            pre_tax_cents=F.col("pre_tax_cents"),
        ),
    )
    rows = lines.select(
        "order_source",
        "order_id",
        F.explode(
            F.concat(grouped_facts, F.filter(F.array(store_bundle, bare), lambda c: c.isNotNull()))
        ).alias("c"),
    ).select("order_source", "order_id", "c.*")
    assembled = rows.groupBy("order_source", "order_id", "bundle_kind", "purchase_key").agg(
        F.first("bundle_line_id", True).alias("bundle_line_id"),
        F.first("instance_key", True).alias("instance_key"),
        F.first("bundle_sku", True).alias("bundle_sku"),
        F.max("bundle_name").alias("bundle_name"),
        F.max("quantity").alias("quantity"),
        F.max("price_cents").alias("price_cents"),
        F.max("pre_tax_cents").alias("pre_tax_cents"),
        F.collect_list("component_sku").alias("_components"),
        F.max("listed_skus").alias("_listed"),
    )
    component_skus = (
        F.when(F.col("bundle_kind").isin("legacy_kit", "subscription_box"), F.array_sort("_components"))
        .when(F.col("bundle_kind") == "storefront_bundle", F.array_sort(F.split("_listed", ",")))
    )
    assembled = assembled.withColumn("component_skus", component_skus).drop("_components", "_listed", "purchase_key")
    # Legacy kit headers without components are not order lines; they come from the allocation.
    has_components = kit_allocation.where(~F.col("is_header")).select(
        F.col("header_line_id").alias("order_line_id")
    ).distinct()
    bare_headers = (
        kit_allocation.where(F.col("is_header"))
        .join(has_components, "order_line_id", "left_anti")
        .select(
            F.lit(LEGACY).alias("order_source"),
            F.col("order_number").alias("order_id"),
            F.lit("componentless").alias("bundle_kind"),
            F.col("order_line_id").alias("bundle_line_id"),
            F.lit(None).cast("string").alias("instance_key"),
            F.col("sku").alias("bundle_sku"),
            F.col("product_name").alias("bundle_name"),
            F.col("quantity_ordered").alias("quantity"),
            F.col("retail_amount_cents").alias("price_cents"),
            (F.col("retail_amount_cents") * F.col("quantity_ordered")).cast(CENTS).alias("pre_tax_cents"),
            F.lit(None).cast("array<string>").alias("component_skus"),
        )
    )
    keys = orders_df.select("order_source", "order_id", "buyer_status", "created_at", "bonus_period")
    out = assembled.unionByName(bare_headers).join(keys, ["order_source", "order_id"], "inner")
    return out.select(
        "order_source",
        "order_id",
        "bundle_kind",
        "bundle_line_id",
        "instance_key",
        "bundle_sku",
        "bundle_name",
        "quantity",
        F.round("price_cents", 0).cast(CENTS).alias("price_cents"),
        F.round("pre_tax_cents", 0).cast(CENTS).alias("pre_tax_cents"),
        "component_skus",
        "buyer_status",
        F.coalesce(F.to_date(wall_clock("created_at", "UTC")), F.col("bonus_period")).alias("purchased_on"),
    )
