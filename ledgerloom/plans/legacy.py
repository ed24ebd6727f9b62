"""The legacy order system: headers, refunds netted against sales, kit allocation and line pricing.

Refunds are stored as headers (order_source 904) that point at their sale through
``original_order``. Kits are a header line followed by component lines whose ``kit_line`` is
their distance from the header. Every function here is a declarative DataFrame plan; joins are
on order number, so the planner shuffles each table once by order and reuses that layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import CENTS, cents, round_ratio, sum_cents, zero
from ..operators.rows import live_rows
from ..operators.transforms import assemble_times, classify_orders, normalize_money
from ..settings import DEFAULT, Settings
from .catalog import dimension, sku_index

# ---------------------------------------------------------------------------- headers


def order_headers(ordermaster: DataFrame) -> DataFrame:
    """Live legacy headers (sales and refunds) with money in cents and assembled times.

    ``bonus_period`` is the first day of the ``YYYYMM`` month; ``entered_at`` and ``posted_at``
    join a date with an ``HHMMSScc`` time. Invalid parts give NULL rather than failing the job.
    """
    h = normalize_money(
        live_rows(ordermaster),
        {
            "price_1": "retail_amount_cents",
            "price_2": "pv_qualifying_amount_cents",
            "discount_amount": "discount_amount_cents",
            "sales_tax": "sales_tax_cents",
            "freight_amount": "freight_amount_cents",
            "total_invoice": "total_invoice_cents",
        },
    )
    h = assemble_times(
        h,
        {"entered_at": ("entry_date", "entry_time"), "posted_at": ("post_date", "post_time")},
        period=("bonus_period", "bonus_period"),
    )
    return h.select(
        "order_number",
        "original_order",
        "order_source",
        "order_status",
        "distributor_id",
        "distributor_status",
        "bonus_period",
        "entered_at",
        "posted_at",
        "retail_amount_cents",
        "pv_qualifying_amount_cents",
        "discount_amount_cents",
        "sales_tax_cents",
        "freight_amount_cents",
        "total_invoice_cents",
        "currency_code",
        "country_code",
        "email_address",
        "ship_to_state",
        "last_update_time",
    )


def sales(headers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Headers that are sales (every order source but the refund code)."""
    return headers.where(F.col("order_source") != settings.refund_source)


def refunds(headers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Headers that are refunds."""
    return headers.where(F.col("order_source") == settings.refund_source)


# ---------------------------------------------------------------------------- refunds


def order_refund_pairs(headers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each sale paired with each of its refund headers, whatever the refund status.

    A sale without refunds appears once with a NULL refund and zero amounts. Refunds whose sale
    is missing do not appear.
    """
    s = sales(headers, settings).select("order_number", F.col("bonus_period").alias("sale_period"))
    r = refunds(headers, settings).select(
        F.col("original_order").alias("order_number"),
        F.col("order_number").alias("refund_order_number"),
        F.col("order_status").alias("refund_status"),
        F.col("retail_amount_cents").alias("refund_retail_cents"),
        F.col("discount_amount_cents").alias("refund_discount_cents"),
        F.col("sales_tax_cents").alias("refund_tax_cents"),
        F.col("freight_amount_cents").alias("refund_freight_cents"),
        F.col("total_invoice_cents").alias("refund_invoice_cents"),
        F.col("entered_at").alias("refund_entered_at"),
        F.col("bonus_period").alias("refund_period"),
    )
    paired = s.join(r, "order_number", "left")
    amounts = [
        "refund_retail_cents",
        "refund_discount_cents",
        "refund_tax_cents",
        "refund_freight_cents",
        "refund_invoice_cents",
    ]
    return paired.select(
        "order_number",
        "refund_order_number",
        "refund_status",
        *[zero(c).alias(c) for c in amounts],
        "refund_entered_at",
        "refund_period",
        "sale_period",
    )


def refund_events(headers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Refund events under the original order id, without unfulfilled, cancelled or status-less refunds."""
    pairs = order_refund_pairs(headers, settings)
    excluded = [settings.unfulfilled_status, settings.cancelled_status]
    return pairs.where(
        F.col("refund_order_number").isNotNull()
        & F.col("refund_status").isNotNull()
        & ~F.col("refund_status").isin(excluded)
    ).select(
        F.col("order_number").alias("order_id"),
        F.col("refund_order_number").alias("refund_id"),
        F.col("refund_invoice_cents").alias("refund_amount_cents"),
        F.col("refund_entered_at").alias("refunded_at"),
        F.col("refund_period").alias("bonus_period"),
    )


def counted_refund_totals(headers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per original order, the sums of refund headers that net against the sale (status not 9).

    Aggregating before the join keeps the sale side one row per order, whatever the number of
    refunds, and the partial aggregation runs before the shuffle.
    """
    r = refunds(headers, settings).where(
        F.col("order_status").isNotNull()
        & (F.col("order_status") != settings.cancelled_status)
        & F.col("original_order").isNotNull()
    )
    return r.groupBy(F.col("original_order").alias("order_number")).agg(
        F.count(F.lit(1)).alias("refund_count"),
        sum_cents("total_invoice_cents").alias("refund_invoice_cents"),
        sum_cents("pv_qualifying_amount_cents").alias("refund_pv_cents"),
        sum_cents("retail_amount_cents").alias("refund_retail_cents"),
        sum_cents("sales_tax_cents").alias("refund_tax_cents"),
    )


def netted_orders(headers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per live sale in storefront vocabulary, refunds netted.

    ``financial_status`` is ``refunded`` when refunded to exactly zero, ``partially_refunded``
    when refunded with something left, else ``paid`` (an over-refunded sale also reads ``paid``).
    A counted refund replaces ``order_source`` with the refund code, which clears tags and the
    pop-up reward flag.
    """
    totals = counted_refund_totals(headers, settings)
    s = sales(headers, settings).join(totals, "order_number", "left")
    refunded = F.col("refund_count").isNotNull()
    refund_invoice = zero("refund_invoice_cents")
    s = s.withColumns(
        {
            "refund_invoice_cents": refund_invoice,
            "total_order_amount_cents": (F.col("total_invoice_cents") - refund_invoice).cast(CENTS),
            "sale_order_source": F.col("order_source"),
            "order_source": F.when(refunded, F.lit(settings.refund_source)).otherwise(F.col("order_source")),
            "refund_pv_cents": zero("refund_pv_cents"),
        }
    )
    return classify_orders(
        s,
        source="order_source",
        status="order_status",
        refunded=refunded,
        total="total_order_amount_cents",
        tag_map=settings.legacy_tag_map,
        unfulfilled=settings.unfulfilled_status,
        cancelled=settings.cancelled_status,
        pop_up=settings.pop_up_source,
    )


def net_revenue_by_month(netted: DataFrame) -> DataFrame:
    """Net legacy revenue per business month and financial status."""
    return netted.groupBy("bonus_period", "financial_status").agg(
        F.count(F.lit(1)).alias("orders"),
        sum_cents("total_invoice_cents").alias("invoice_cents"),
        sum_cents("refund_invoice_cents").alias("refund_cents"),
        sum_cents("total_order_amount_cents").alias("net_cents"),
    )


# ---------------------------------------------------------------------------- lines


def catalog_lines(
    orderlines: DataFrame, skus: DataFrame, items: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Live legacy lines in cents with the catalog name, price and type of their SKU.

    The catalog lookup is one row per SKU (a broadcast of a fixed-size table), so lines never
    fan out and keep whatever partitioning they have.
    """
    idx = sku_index(skus, items)
    ln = live_rows(orderlines)
    j = ln.join(dimension(idx), ln["item_code"] == idx["sku"], "left").drop("sku")
    return j.select(
        "id",
        "order_number",
        "order_line",
        "kit_line",
        F.col("item_code").alias("sku"),
        F.coalesce("catalog_name", "item_name_1").alias("product_name"),
        "quantity_ordered",
        "quantity_returned",
        cents("price_1").alias("retail_amount_cents"),
        cents("sales_price").alias("sales_price_cents"),
        "flag_2",
        F.coalesce(F.col("promo_id"), F.lit(settings.default_promo)).alias("promo_key"),
        "promo_id",
        F.col("catalog_price"),
        F.col("catalog_type"),
        F.col("catalog_type").isNotNull().alias("known_sku"),
    )


def raw_lines(lines: DataFrame, headers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Catalog lines with buyer status and currency from headers of the cutoff month onward.

    Currency and buyer status come from the header only when its bonus period is on or after
    the cutoff; the cutoff never removes a line. Only the published raw-lines table needs this
    join, so the kit and pricing plans start from ``catalog_lines`` instead.
    """
    recent = headers.where(F.col("bonus_period") >= F.lit(settings.line_status_cutoff)).select(
        "order_number",
        F.col("distributor_status").alias("distributor_status"),
        F.col("currency_code").alias("currency_code"),
    )
    return lines.join(recent, "order_number", "left")


def _kit_lines(lines: DataFrame, settings: Settings) -> DataFrame:
    """Header and component flags of kit-related lines."""
    return lines.withColumn(
        "is_header",
        F.coalesce(F.col("flag_2").isin(list(settings.kit_header_flags)), F.lit(False))
        & F.col("known_sku"),
    )


def allocate_kits(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Allocate each kit header's price to its components pro rata to catalog value.

    ``lines`` are the raw lines of one kind of order (sales or refunds). A component is a line
    with ``kit_line`` n > 0 whose order holds a header n lines above it under the same promo.
    The header's price is shared by weight = catalog price × quantity over all components of
    the same (order, header SKU, promo); two copies of a kit under one promo therefore share a
    denominator. Allocations are rounded half up to whole hundredths of a cent exactly. Components
    of a header that carries no revenue get 0.
    """
    kl = _kit_lines(lines, settings)
    headers = kl.where(F.col("is_header"))
    # One header per position: repeated deliveries of a header line collapse to the lowest id.
    slot = headers.groupBy("order_number", "order_line", "promo_key").agg(
        F.min_by(
            F.struct(
                F.col("sku").alias("header_sku"),
                F.col("id").alias("header_line_id"),
                (F.col("retail_amount_cents") * F.col("quantity_ordered")).alias("header_total"),
            ),
            F.col("id"),
        ).alias("h")
    )
    comps = kl.where((F.col("kit_line") > 0) & ~F.col("is_header")).withColumn(
        "header_line", F.col("order_line") - F.col("kit_line")
    )
    matched = comps.join(
        slot.withColumnRenamed("order_line", "header_line"),
        ["order_number", "header_line", "promo_key"],
        "inner",
    ).select(
        "*",
        F.col("h.header_sku").alias("header_sku"),
        F.col("h.header_line_id").alias("header_line_id"),
        F.col("h.header_total").alias("header_total_cents"),
    ).drop("h")
    weight = F.when(F.col("known_sku"), F.col("catalog_price") * 100 * F.col("quantity_ordered"))
    matched = matched.withColumn("weight_cents", weight.cast(CENTS))
    group = ["order_number", "header_sku", "promo_key"]
    denoms = matched.groupBy(*group).agg(
        F.sum(F.coalesce("weight_cents", F.lit(0))).cast(CENTS).alias("denominator_cents")
    )
    comp_rows = matched.join(denoms, group, "inner")
    share = F.when(
        F.col("weight_cents").isNotNull() & (F.col("denominator_cents") != 0),
        round_ratio(F.col("weight_cents"), F.col("denominator_cents")),
    ).otherwise(F.lit(0).cast(CENTS))
    # A header that carries no revenue has none to share.
    priced = F.col("header_sku") != settings.zero_priced_header
    alloc = F.when(
        priced & F.col("weight_cents").isNotNull() & (F.col("denominator_cents") != 0),
        round_ratio(F.col("header_total_cents") * F.col("weight_cents"), F.col("denominator_cents")),
    ).otherwise(F.lit(0).cast(CENTS))
    comp_out = comp_rows.select(
        *_kit_out_columns(),
        F.lit(False).alias("is_header"),
        share.alias("share"),
        alloc.alias("allocated_revenue_cents"),
        "header_line_id",
        "header_total_cents",
        "denominator_cents",
        "weight_cents",
    )
    # Headers: their own row, valued at the component total for value-priced kit codes.
    hdr = headers.withColumn("header_sku", F.col("sku")).join(denoms, group, "left")
    own_total = F.col("retail_amount_cents") * F.col("quantity_ordered")
    denom = F.coalesce(F.col("denominator_cents"), own_total.cast(CENTS))
    header_alloc = F.when(
        F.col("sku").isin(list(settings.value_priced_headers)), denom.cast(CENTS)
    ).when(F.col("sku") == settings.zero_priced_header, F.lit(0).cast(CENTS))
    hdr_out = hdr.select(
        *_kit_out_columns(),
        F.lit(True).alias("is_header"),
        F.lit(None).cast(CENTS).alias("share"),
        header_alloc.cast(CENTS).alias("allocated_revenue_cents"),
        F.col("id").alias("header_line_id"),
        own_total.cast(CENTS).alias("header_total_cents"),
        denom.cast(CENTS).alias("denominator_cents"),
        F.lit(None).cast(CENTS).alias("weight_cents"),
    )
    out = comp_out.unionByName(hdr_out)
    free = F.coalesce(F.col("product_name").contains(settings.free_kit_marker), F.lit(False))
    return out.withColumn(
        "retail_amount_cents",
        F.when(free, F.lit(0).cast(CENTS)).otherwise(F.col("retail_amount_cents")),
    )


def _kit_out_columns() -> list:
    return [
        F.col("order_number"),
        F.col("id").alias("order_line_id"),
        F.col("order_line"),
        F.col("kit_line"),
        F.col("sku"),
        F.col("header_sku"),
        F.col("promo_key").alias("promo_id"),
        F.col("product_name"),
        F.col("quantity_ordered"),
        F.col("quantity_returned"),
        F.col("retail_amount_cents"),
        F.col("catalog_price"),
    ]


def sale_lines(lines: DataFrame, headers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Raw lines whose order is a live sale."""
    keys = sales(headers, settings).select("order_number")
    return lines.join(keys, "order_number", "left_semi")


def refund_lines(lines: DataFrame, headers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Raw lines of live refund headers, with the refund's original order."""
    keys = refunds(headers, settings).select("order_number", "original_order")
    return lines.join(keys, "order_number", "inner")


def priced_sale_lines(
    lines: DataFrame, allocation: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Sale lines in storefront vocabulary; kit components are valued at their allocation.

    ``lines`` are the raw lines of live sales, ``allocation`` their kit allocation. Pseudo
    lines, kit headers and lines without ``flag_2`` are dropped.
    """
    pseudo = [settings.discount_code_item, settings.host_credit_item]
    kept = lines.where(
        ~F.col("sku").isin(pseudo)
        & F.col("flag_2").isNotNull()
        & ~F.col("flag_2").isin(list(settings.kit_header_flags))
    )
    comps = allocation.where(~F.col("is_header")).select(
        F.col("order_line_id").alias("id"), "allocated_revenue_cents", F.lit(True).alias("_comp")
    )
    j = kept.join(comps, "id", "left")
    qty = F.col("quantity_ordered")
    is_comp = F.col("_comp").isNotNull()
    stray = ~is_comp & (F.col("kit_line") > 0)
    price = F.when(is_comp, F.when(F.col("known_sku"), F.col("catalog_price") * 100)).otherwise(
        F.col("retail_amount_cents")
    )
    plain_subtotal = F.col("retail_amount_cents") * qty
    subtotal = F.when(is_comp, F.col("allocated_revenue_cents")).when(stray, F.lit(None)).otherwise(
        plain_subtotal
    )
    bundle_discount = F.when(
        is_comp, F.col("price_cents") * qty - F.col("allocated_revenue_cents")
    ).when(stray, F.lit(None)).otherwise(F.lit(0))
    return (
        j.withColumn("price_cents", price.cast(CENTS))
        .withColumn("subtotal_cents", subtotal.cast(CENTS))
        .withColumn("pre_tax_cents", F.col("subtotal_cents"))
        .withColumn("bundle_discount_cents", bundle_discount.cast(CENTS))
        .withColumn(
            "order_discount_cents", (F.col("subtotal_cents") - F.col("pre_tax_cents")).cast(CENTS)
        )
        .withColumnRenamed("id", "order_line_id")
        .withColumn("order_id", F.col("order_number"))
    )


def priced_refund_lines(
    lines: DataFrame, allocation: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Refund lines under the original order; returned kit components at their allocation.

    ``lines`` are the raw lines of live refund headers (carrying ``original_order``).
    """
    pseudo = [settings.discount_code_item, settings.host_credit_item]
    kl = _kit_lines(lines, settings)
    kept = kl.where(~F.col("sku").isin(pseudo) & ~F.coalesce((F.col("kit_line") == 0) & F.col("is_header"), F.lit(False)))
    comps = allocation.where(~F.col("is_header")).select(
        F.col("order_line_id").alias("id"), "allocated_revenue_cents", F.lit(True).alias("_comp")
    )
    j = kept.join(comps, "id", "left")
    subtotal = F.when(F.col("_comp").isNotNull(), F.col("allocated_revenue_cents")).otherwise(
        F.col("retail_amount_cents") * F.col("quantity_ordered")
    )
    return j.select(
        F.col("id").alias("order_line_id"),
        F.col("original_order").alias("order_id"),
        "sku",
        F.col("quantity_ordered").alias("quantity"),
        F.col("quantity_returned").alias("nested_quantity"),
        subtotal.cast(CENTS).alias("subtotal_refund_cents"),
    )


# ---------------------------------------------------------------------------- kit checks


def allocation_balance(allocation: DataFrame) -> DataFrame:
    """Per (order, header SKU, promo) with components: header value against allocated revenue.

    ``balanced`` holds when the group has exactly one header and the allocations add back up to
    the header within half a hundredth of a cent per component (the rounding of each share).
    """
    group = ["order_number", "header_sku", "promo_id"]
    comps = (
        allocation.where(~F.col("is_header"))
        .groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("components"),
            sum_cents("allocated_revenue_cents").alias("allocated_cents"),
        )
    )
    hdrs = (
        allocation.where(F.col("is_header"))
        .groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("headers"),
            F.min_by("header_total_cents", F.struct("order_line", "order_line_id")).alias(
                "header_total_cents"
            ),
        )
    )
    j = comps.join(hdrs, group, "inner")
    tolerance = F.lit(0.005).cast("decimal(10,3)") * F.col("components")
    balanced = (F.col("headers") == 1) & (
        F.abs(F.col("header_total_cents") - F.col("allocated_cents")) <= tolerance
    )
    return j.select(
        *group,
        F.col("header_total_cents").cast(CENTS).alias("header_total_cents"),
        "allocated_cents",
        "components",
        "headers",
        F.coalesce(balanced, F.lit(False)).alias("balanced"),
    )


def component_popularity(allocation: DataFrame) -> DataFrame:
    """Component rows, orders and allocated revenue per kit SKU and component SKU."""
    return (
        allocation.where(~F.col("is_header"))
        .groupBy("header_sku", "sku")
        .agg(
            F.count(F.lit(1)).alias("components"),
            F.count_distinct("order_number").alias("orders"),
            sum_cents("allocated_revenue_cents").alias("allocated_cents"),
        )
    )


def distributor_accounts(distributors: DataFrame) -> DataFrame:
    """Legacy distributor accounts as the system holds them (it keeps no delete flag)."""
    return distributors.select(
        "distributor_id", "sponsor_id", "distributor_name", "email_address", "distributor_status", "enroll_date"
    )
