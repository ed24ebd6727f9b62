"""The storefront: orders carry their children (codes, shipping, adjustments, refunds) as nested
arrays, while lines and payment transactions are separate tables keyed by order id.

Nested children are summed with higher-order array functions inside the order row, so they
need no shuffle at all. Lines and transactions are aggregated to one row per order (partial
aggregation runs before the shuffle) and then joined on order id, so the order side is
shuffled once and every child contributes exactly once.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ..functions.columns import (
    CENTS,
    WHOLE,
    cents,
    kv_lookup,
    note_reference,
    split_tokens,
    sum_cents,
    zero,
)
from ..operators.rows import live_rows, not_true
from ..operators.transforms import (
    allocate_pro_rata,
    extract_prefixed_tags,
    localize_times,
    map_tags,
    pivot_nested_attributes,
    rollup_children,
)
from ..settings import DEFAULT, Settings
from .catalog import dimension

NAME_VALUE = ArrayType(
    StructType([StructField("name", StringType()), StructField("value", StringType())])
)


def _array_sum(arr: Column, value) -> Column:
    """Σ over an array of ``value(element)``, NULL elements ignored, as exact decimal."""
    return F.aggregate(
        F.coalesce(arr, F.array()),
        F.lit(0).cast(CENTS),
        lambda acc, e: (acc + F.coalesce(value(e), F.lit(0)).cast(CENTS)).cast(CENTS),
    )


# ---------------------------------------------------------------------------- transactions


def transactions(txn: DataFrame) -> DataFrame:
    """Payment transactions with repeated deliveries removed (rows sharing an id are copies)."""
    return txn.dropDuplicates(["id"])


def payment_totals(txn: DataFrame) -> DataFrame:
    """Per order: successful sales (invoice) and successful refunds, each transaction once.

    Copies of a transaction are identical, so the status filter runs before de-duplication
    (and reaches the scan). The rows are clustered by order once; de-duplicating on
    (order, transaction) and summing per order then need no further exchange, and the result
    is already partitioned for the join with the orders.
    """
    t = txn.where(F.col("status") == "success").repartition("order_id")
    once = t.groupBy("order_id", "id").agg(F.first("kind").alias("kind"), F.first("amount").alias("amount"))
    return once.groupBy("order_id").agg(
        sum_cents(F.when(F.col("kind") == "sale", F.col("amount") * 100)).alias("invoice"),
        sum_cents(F.when(F.col("kind") == "refund", F.col("amount") * 100)).alias("refund"),
        F.max(F.when(F.col("kind") == "refund", F.lit(True))).alias("has_refund"),
    )


# ---------------------------------------------------------------------------- orders


def order_totals(
    orders: DataFrame, lines: DataFrame, txn: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Money totals of each live storefront order rebuilt from its children, in cents.

    Test orders are kept; the marts remove them.
    """
    o = live_rows(orders)
    pay = payment_totals(txn)
    refund_items = F.flatten(
        F.transform(F.coalesce(F.col("refunds"), F.array()), lambda r: r["refund_line_items"])
    )
    ship_refund = F.filter(F.col("adjustments"), lambda a: a["kind"] == "shipping_refund")
    other_adj = F.filter(
        F.col("adjustments"), lambda a: ~F.coalesce(a["kind"] == "shipping_refund", F.lit(False))
    )
    nested = o.select(
        F.col("id").alias("order_id"),
        (_array_sum(F.col("discount_codes"), lambda d: d["amount"]) * 100)
        .cast(CENTS)
        .alias("total_discount_amount_cents"),
        (_array_sum(F.col("shipping_lines"), lambda s: s["discounted_price"]) * 100)
        .cast(CENTS)
        .alias("shipping_amount_cents"),
        (
            _array_sum(
                F.col("shipping_lines"), lambda s: _array_sum(s["tax_lines"], lambda x: x)
            )
            * 100
        )
        .cast(CENTS)
        .alias("shipping_tax_amount_cents"),
        F.abs(_array_sum(refund_items, lambda i: i["subtotal"]) * 100)
        .cast(CENTS)
        .alias("subtotal_refund_cents"),
        F.abs(_array_sum(refund_items, lambda i: i["total_tax"]) * 100)
        .cast(CENTS)
        .alias("sales_tax_refund_cents"),
        F.abs(_array_sum(ship_refund, lambda a: a["amount"]) * 100)
        .cast(CENTS)
        .alias("shipping_refund_cents"),
        F.abs(_array_sum(ship_refund, lambda a: a["tax_amount"]) * 100)
        .cast(CENTS)
        .alias("shipping_tax_refund_cents"),
        (_array_sum(other_adj, lambda a: a["amount"]) * 100)
        .cast(CENTS)
        .alias("order_adjustment_amount_cents"),
        (_array_sum(other_adj, lambda a: a["tax_amount"]) * 100)
        .cast(CENTS)
        .alias("order_adjustment_tax_amount_cents"),
        "test",
        "created_at",
        "customer_id",
        "financial_status",
        "fulfillment_status",
        "shipping_address_province_code",
        "order_number",
        *attribute_columns(settings),
    )
    j = rollup_children(
        nested.join(pay, "order_id", "left"),
        lines,
        "order_id",
        {
            "subtotal": (F.col("price") * F.col("quantity") - F.col("total_discount")) * 100,
            "sales_tax": _array_sum(F.col("tax_lines"), lambda x: x) * 100,
        },
    )
    return j.select(
        "order_id",
        zero("invoice").alias("order_invoice_amount_cents"),
        zero("refund").alias("order_refund_amount_cents"),
        (zero("invoice") - zero("refund")).cast(CENTS).alias("total_order_amount_cents"),
        zero("subtotal").alias("subtotal_amount_cents"),
        zero("sales_tax").alias("sales_tax_amount_cents"),
        "total_discount_amount_cents",
        "shipping_amount_cents",
        "shipping_tax_amount_cents",
        "subtotal_refund_cents",
        "sales_tax_refund_cents",
        "shipping_refund_cents",
        "shipping_tax_refund_cents",
        "order_adjustment_amount_cents",
        "order_adjustment_tax_amount_cents",
        F.coalesce("has_refund", F.lit(False)).alias("has_refund"),
        "test",
        "created_at",
        "customer_id",
        "financial_status",
        "fulfillment_status",
        "shipping_address_province_code",
        "order_number",
        *ATTRIBUTE_NAMES,
    )


def note_attributes(c: str | Column = "note_attributes") -> Column:
    """Parse the JSON list of ``{name, value}`` note attributes; key order does not matter."""
    col = F.col(c) if isinstance(c, str) else c
    return F.from_json(col, NAME_VALUE, {"mode": "PERMISSIVE"})


def attribute(parsed: Column, name: str) -> Column:
    """Greatest value of the note attribute called ``name``, matched ignoring case."""
    vals = F.transform(
        F.filter(parsed, lambda a: (F.lower(a["name"]) == name.lower()) & a["value"].isNotNull()),
        lambda a: a["value"],
    )
    return F.array_max(vals)


def attribute_columns(settings: Settings = DEFAULT) -> list[Column]:
    """Per-order attribute expressions over a ``store_orders`` row: mapped tags, reward flag,
    buyer status, qualifying volume, attribution values and note references."""
    return list(_attribute_columns(settings))


@lru_cache(maxsize=8)
def _attribute_columns(settings: Settings) -> tuple[Column, ...]:
    status_map = F.create_map(*[F.lit(x) for pair in settings.buyer_status_map for x in pair])
    tags = F.filter(F.coalesce(F.col("tags"), F.array().cast("array<string>")), lambda t: t.isNotNull())
    mapped = map_tags(tags, settings.order_tag_map)
    statuses = F.filter(
        F.transform(
            F.filter(F.col("metafields"), lambda m: m["value"].isNotNull()),
            lambda m: F.try_element_at(status_map, m["value"]),
        ),
        lambda s: s.isNotNull(),
    )
    pv = kv_lookup("metafields", "pv_qualifying_amount")
    pv_cents = F.coalesce(
        (F.round(F.trim(pv).try_cast("decimal(38,6)"), 2) * 100).cast(CENTS),
        F.lit(0).cast(CENTS),
    )
    parsed = note_attributes()
    attrs = [
        F.coalesce(attribute(parsed, name), F.lit(settings.missing_attribute)).alias(col)
        for col, name in settings.attribution_names
    ]
    return (
        mapped.alias("order_tag_type"),
        F.array_contains(tags, settings.pop_up_tag).alias("redeemed_pop_up_reward"),
        F.array_max(statuses).alias("distributor_status"),
        pv_cents.alias("pv_qualifying_amount_cents"),
        *attrs,
        note_reference("note", 2).alias("portal_reference"),
        note_reference("note", 3).alias("legacy_reference"),
    )


ATTRIBUTE_NAMES = [
    "order_tag_type",
    "redeemed_pop_up_reward",
    "distributor_status",
    "pv_qualifying_amount_cents",
    "sponsor_id",
    "party_id",
    "host_id",
    "date_of_birth",
    "referrer",
    "pws",
    "party_web_alias",
    "portal_reference",
    "legacy_reference",
]


def order_attributes(orders: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per live storefront order: mapped tags, reward flag, buyer status, volume, attribution."""
    o = live_rows(orders)
    return o.select(
        F.col("id").alias("order_id"),
        *attribute_columns(settings),
        "customer_id",
        "created_at",
        "test",
    )


def legacy_references(orders: DataFrame) -> DataFrame:
    """Legacy order numbers named on line 3 of live storefront order notes, trimmed."""
    o = live_rows(orders)
    return o.select(
        F.col("id").alias("order_id"),
        F.trim(note_reference("note", 3)).alias("legacy_reference"),
        "test",
    )


# ---------------------------------------------------------------------------- refunds


def refund_events(txn: DataFrame, orders: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Successful non-test refund transactions with the refund's note, restock flag and local month."""
    t = transactions(
        txn.where((F.col("kind") == "refund") & (F.col("status") == "success") & not_true("test"))
    )
    r = orders.select(F.col("id").alias("order_id"), F.explode("refunds").alias("r")).select(
        "order_id",
        F.col("r.id").alias("refund_id"),
        F.col("r.note").alias("note"),
        F.col("r.restock").alias("restock"),
    )
    # One refund per (order, refund id) so a transaction never fans out.
    r = r.groupBy("order_id", "refund_id").agg(
        F.max("note").alias("note"), F.max("restock").alias("restock")
    )
    j = localize_times(
        t.join(r, ["order_id", "refund_id"], "left"),
        {"created_at": "refunded_at"},
        settings.business_zone,
        month="bonus_period",
    )
    return j.select(
        F.col("id").alias("transaction_id"),
        "order_id",
        "refund_id",
        cents("amount").alias("refund_amount_cents"),
        "refunded_at",
        "bonus_period",
        "note",
        "restock",
    )


def line_refunds(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Refunded line items of every storefront order, in cents, linked to their line's order."""
    r = orders.select(F.explode("refunds").alias("r")).select(
        F.col("r.id").alias("refund_id"), F.explode("r.refund_line_items").alias("i")
    )
    items = r.select(
        "refund_id",
        F.col("i.order_line_id").alias("order_line_id"),
        F.col("i.quantity").alias("quantity"),
        F.col("i.restock_type").alias("restock_type"),
        cents("i.subtotal").alias("subtotal_refund_cents"),
        cents("i.total_tax").alias("tax_refund_cents"),
        (F.col("i.subtotal") * 100 * F.col("i.quantity")).cast(CENTS).alias("pre_tax_refund_cents"),
    )
    ln = lines.select(F.col("id").alias("order_line_id"), "order_id", "sku")
    return items.join(ln, "order_line_id", "left").select(
        "refund_id",
        "order_line_id",
        "order_id",
        "sku",
        "quantity",
        "restock_type",
        "subtotal_refund_cents",
        "tax_refund_cents",
        "pre_tax_refund_cents",
    )


# ---------------------------------------------------------------------------- customers, products


def customers(cust: DataFrame) -> DataFrame:
    """Live storefront customers with legacy ids, site handles, default address and consent."""
    c = pivot_nested_attributes(
        live_rows(cust),
        "metafields",
        {"brand_ambassador_id": "LegacyID", "sponsor_id": "MentorID", "distributor_status": "distributor_status"},
    )
    c = extract_prefixed_tags(c, "tags", {"site": "site", "partner_site": "partner_site"})
    default = F.get(F.filter(F.col("addresses"), lambda a: a["is_default"] == F.lit(True)), 0)
    return c.select(
        F.col("id").alias("customer_id"),
        "email",
        "brand_ambassador_id",
        "sponsor_id",
        "distributor_status",
        "site",
        "partner_site",
        default["city"].alias("city"),
        default["province_code"].alias("state"),
        F.lower("email_marketing_consent_state").alias("email_marketing_consent_state"),
        "phone",
        "first_name",
        "last_name",
    )


def products(prod: DataFrame) -> DataFrame:
    """Live storefront products with their legacy catalog id and sub-category."""
    p = pivot_nested_attributes(
        live_rows(prod),
        "metafields",
        {"catalog_product_id": "catalog_id", "sub_category_name": "product_sub_category"},
    )
    return p.select(
        F.col("id").alias("product_id"),
        F.col("title").alias("product_title"),
        "product_type",
        "status",
        "created_at",
        "catalog_product_id",
        "sub_category_name",
        "tags",
        "variants",
    )


def variants(prod: DataFrame) -> DataFrame:
    """One row per variant of a live product, with the product's tags."""
    p = products(prod)
    return p.select(
        "product_id", "product_title", "catalog_product_id", "tags", F.explode("variants").alias("v")
    ).select(
        "product_id",
        "product_title",
        "catalog_product_id",
        "tags",
        F.col("v.id").alias("variant_id"),
        F.col("v.sku").alias("sku"),
        F.col("v.title").alias("variant_title"),
        F.col("v.price").alias("variant_price"),
    )


# ---------------------------------------------------------------------------- lines


def sold_variants(prod: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per variant of a live product: whether it is a subscription box, and its gift tag if it has one."""
    gift = settings.keep_storefront_title_tag
    return (
        variants(prod)
        .where(F.col("variant_id").isNotNull())
        .groupBy("variant_id")
        .agg(
            F.max(F.array_contains("tags", settings.box_tag)).alias("is_box"),
            F.max(F.when(F.array_contains("tags", gift), F.lit(gift))).alias("product_tag"),
        )
    )


def priced_lines(
    lines: DataFrame, orders: DataFrame, prod: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Storefront lines with a price waterfall; subscription-box members priced from their box.

    Of a line's discount allocations only those count that an explicit discount spreads across line
    items. A discount application titled ``<text> - <sku>`` links the box line of that SKU in the same
    order to the lines it is allocated to (its members). Box lines themselves are dropped. A
    member's share of the box is its price over the prices of the members of the same boxes;
    the box price and pre-tax price (rounded to whole dollars, at most the two boxes with the
    lowest line ids) are split by that share, exactly to the hundredth of a cent.

    Applications and box lines are looked up per order, so lines are shuffled once, by order.
    """
    ln = lines.join(dimension(sold_variants(prod, settings)), "variant_id", "left").withColumn(
        "is_box", F.coalesce("is_box", F.lit(False))
    )
    box = F.struct(
        F.col("id").alias("box_line_id"),
        F.round(F.col("price") * F.col("quantity"), 0).cast(WHOLE).alias("box_subtotal"),
        F.round(F.col("pre_tax_price"), 0).cast(WHOLE).alias("box_pre_tax"),
        F.col("sku").alias("box_sku"),
        F.col("order_id").alias("box_order_id"),
        F.col("title").alias("box_title"),
        F.col("quantity").alias("box_quantity"),
        cents("price").alias("box_price_cents"),
        cents("pre_tax_price").alias("box_pre_tax_cents"),
    )
    order_boxes = (
        ln.where(F.col("is_box") & F.col("sku").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list(box)).alias("order_boxes"))
    )
    apps = orders.select(
        F.col("id").alias("order_id"),
        F.transform(
            "discount_applications",
            lambda a: F.struct(
                a["index"].alias("index"),
                F.ltrim(F.get(split_tokens(a["title"], "-"), 1)).alias("box_sku"),
                (
                    (a["target_selection"] == "explicit")
                    & (a["target_type"] == "line_item")
                    & (a["allocation_method"] == "across")
                ).alias("counts"),
            ),
        ).alias("apps"),
    )
    m = ln.where(~F.col("is_box")).join(apps, "order_id", "left").join(order_boxes, "order_id", "left")
    allocated = F.array_distinct("discount_allocations")

    def applied(allocation: Column) -> Column:
        return F.filter("apps", lambda p: p["index"] == allocation["discount_application_index"])

    own_skus = F.flatten(F.transform(allocated, lambda al: F.transform(applied(al), lambda p: p["box_sku"])))
    counted = F.filter(allocated, lambda al: F.exists(applied(al), lambda p: p["counts"]))
    m = m.withColumns(
        {
            "boxes": F.filter("order_boxes", lambda b: F.array_contains(own_skus, b["box_sku"])),
            "bundle_discount_cents": (_array_sum(counted, lambda a: a["amount"]) * 100).cast(CENTS),
            "price_cents": cents("price"),
            "line_price_cents": (F.col("price") * F.col("quantity") * 100).cast(CENTS),
        }
    ).withColumn("is_member", F.coalesce(F.size("boxes"), F.lit(0)) > 0)
    m = m.withColumn("boxes", F.when(F.col("is_member"), F.col("boxes")))

    def dollars(field: str) -> Column:
        first_two = F.slice(F.col("boxes"), 1, 2)
        total = F.aggregate(first_two, F.lit(0).cast(WHOLE), lambda a, b: (a + b[field]).cast(WHOLE))
        return total * 100

    # Box values are whole dollars and shares exact to the hundredth of a cent. Ordinary lines pass
    # through as groups of their own without a weight.
    member = F.col("is_member")
    m = allocate_pro_rata(
        m.withColumns(
            {
                "box_key": F.when(member, F.transform("boxes", lambda b: b["box_line_id"])).otherwise(F.array("id")),
                "_weight": F.when(member, F.col("price_cents")),
                "_sub_total": dollars("box_subtotal"),
                "_pre_total": dollars("box_pre_tax"),
            }
        ),
        ["order_id", "box_key"],
        "_weight",
        {"_sub_share": "_sub_total", "_pre_share": "_pre_total"},
        small_groups=True,
    )
    discount = F.col("bundle_discount_cents")
    m = m.withColumns(
        {
            "subtotal_cents": F.when(member, F.col("_sub_share")).otherwise(
                (F.col("line_price_cents") - discount).cast(CENTS)
            ),
            "pre_tax_cents": F.when(member, F.col("_pre_share")).otherwise(cents("pre_tax_price")),
            "bundle_discount_cents": F.when(
                member, (F.col("price_cents") - F.col("_sub_share")).cast(CENTS)
            ).otherwise(discount),
        }
    )
    cols = [
        F.col("id").alias("order_line_id"),
        "order_id",
        "product_id",
        "variant_id",
        "variant_title",
        "product_tag",
        "index",
        "sku",
        "title",
        "properties",
        "quantity",
        "fulfillable_quantity",
        "price_cents",
        "line_price_cents",
        "bundle_discount_cents",
        "subtotal_cents",
        "pre_tax_cents",
        "is_member",
        "boxes",
        "gift_card",
    ]
    return m.select(*cols).withColumn(
        "order_discount_cents",
        F.round(F.col("subtotal_cents") - F.col("pre_tax_cents"), 0).cast(CENTS),
    )


# ---------------------------------------------------------------------------- payments


def gift_card_sales(txn: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Gift-card sale transactions of any status, once per transaction id."""
    t = transactions(
        txn.where((F.col("gateway") == settings.gift_card_gateway) & (F.col("kind") == "sale"))
    )
    return t.select(
        F.col("id").alias("transaction_id"),
        "order_id",
        "status",
        cents("amount").alias("gift_card_amount_cents"),
    )
